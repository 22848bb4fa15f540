from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from made_texts import prose

from quiver.llm import middle

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet="ab \n\x0b\x0e\x08é界😀\xa0", max_size=40)), st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1)), max_size=12))
def test_cuts_lie_between_units(rows):
    n, before, between = middle.cut_units(pa.array([r[0] for r in rows], pa.string()), *np.array([r[1:] for r in rows], np.int64).reshape(-1, 2).T)
    for i, (text, first, second) in enumerate(rows):
        units = UNIT.findall(text or "")
        a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
        assert (n[i], before[i], between[i]) == (len(units), len("".join(units[:a])), len("".join(units[a:b])))


def by_hand(doc_id, text):
    draws = [int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * i: 8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    spm = draws[3] % 100 < 80
    return len(units), "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def test_documents_are_reordered_and_restored(spark, scratch, make_docs):
    texts = [prose(i, i % 7) + ("\n " if i % 3 else "") for i in range(120)] + ["a <P> b", "a < P> <", "x" * 100_000, prose(5, 30_000)]
    docs = make_docs(texts).withColumnRenamed("lang", "form").withColumnRenamed("source", "output")
    docs.write.parquet(f"{scratch}/documents.parquet")
    key = lambda r: (r["doc_id"] is None, r["doc_id"] or 0)
    rows = sorted(docs.collect(), key=key)
    full = sorted(middle.fill_in_middle(docs).collect(), key=key)
    digests = sorted(middle.middle_filled_documents(spark, scratch).collect(), key=key)
    assert len(full) == len(digests) == len(rows) and {r["form"] for r in full} == {"plain", "psm", "spm"}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for row, got, query in zip(rows, full, digests):
        want = by_hand(row["doc_id"], row["text"] or "")
        assert tuple(got[c] for c in middle.ADDED[:4]) + (got["output"],) == want and got["text"] == row["text"]
        assert tuple(query)[1:] == (*want[:4], digest(want[4]), digest(row["text"] or ""))
    assert middle.fill_in_middle(docs.limit(0)).count() == 0
