from __future__ import annotations

import random
from collections import Counter

import numpy as np
from made_texts import prose
from pyspark.sql import functions as F

from quiver.llm import substrings
from quiver.llm.fmindex import FMIndex


def brute(texts, n=substrings.WINDOW):
    """Kept words and removed counts by counting all windows."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + n]) for w in words for i in range(len(w) - n + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - n + 1) if seen[tuple(w[i:i + n])] > 1 for j in range(i, i + n)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(out)


def test_index_finds_maximal_repeats():
    rng = random.Random(4)
    parts = [[rng.randrange(3) for _ in range(rng.randint(4, 30))] for _ in range(12)]
    lengths = np.array([len(p) for p in parts])
    which, start, stop = FMIndex(np.array(sum(parts, [])), lengths).repeats(np.arange(12), lengths, 4)
    got = {(w, i) for w, a, b in zip(which, start, stop) for i in range(a, b - 3)}
    seen = Counter(tuple(p[i:i + 4]) for p in parts for i in range(len(p) - 3))
    assert got == {(w, i) for w, p in enumerate(parts) for i in range(len(p) - 3) if seen[tuple(p[i:i + 4])] > 1}


def test_removal_matches_counting_windows(make_docs, monkeypatch):
    shared = prose(1, 50)
    texts = [f"{prose(i, 40)} {shared} {prose(i + 50, 30)}" for i in range(2, 14)]
    texts += [prose(3, 34), "a " * 36, "b " * 35, f"{shared[3:]}  {shared}", prose(99, 400), prose(99, 200), prose(98, 5)]
    docs = make_docs(texts).withColumn("n_words", F.lit("own")).withColumn("row_key", F.lit(1))
    want = brute([r["text"] for r in docs.collect()])
    for group in (2_000, 3):  # with 3, the shared passage is searched for in several groups
        monkeypatch.setattr(substrings, "SHARD_GROUP", group)
        got = substrings.remove_repeats(docs)
        assert sorted(tuple(r) for r in got.select("n_words", "n_removed", "text").collect()) == want
    assert {"row_key", "lang", "n_chars"} <= set(got.columns)
    assert substrings.remove_repeats(docs.limit(0)).count() == 0
