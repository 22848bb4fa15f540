from __future__ import annotations

import random

import numpy as np
import xxhash
from made_texts import prose
from pyspark.sql import functions as F

from quiver.llm import simhash
from quiver.llm.components import connected_components


def brute(fps, most=2):
    """The smallest value reachable from each over pairs at most so many bits apart."""
    root = {x: x for x in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= most and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_counts_bits_of_all_shingles():
    text = "Aa b C aa B c d"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint(text) % 2**64 == want
    assert simhash.fingerprint("A b") % 2**64 == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_links_connect_as_all_pairs_do(spark, monkeypatch):
    rng = random.Random(3)
    fps = {rng.getrandbits(64) for _ in range(30)}
    for x in list(fps)[:8]:
        fps |= {x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(12)}
    signed = sorted(int(np.uint64(x).astype(np.int64)) for x in fps)
    want = brute(signed)
    frame = spark.createDataFrame([(x,) for x in signed], "fp long")
    for bucket in (40, 2):  # with 2, all groups take the way for large groups
        monkeypatch.setattr(simhash, "BUCKET", bucket)
        roots = {r["node"]: r["root"] for r in connected_components(simhash.near_links(frame)).collect()}
        assert {x: roots.get(x, x) for x in signed} == want


def test_components_of_odd_graphs(spark):
    edges = spark.createDataFrame([(1, 1), (2, 3), (3, 4), (4, 2), (5, 4), (9, 8), (8, None), *((i, i + 1) for i in range(20, 45))], "a long, b long")
    got = dict(connected_components(edges).collect())
    assert got == {2: 2, 3: 2, 4: 2, 5: 2, 8: 8, 9: 8} | {i: 20 for i in range(20, 46)}
    assert connected_components(edges.limit(0)).count() == 0


def test_one_document_stays_per_group(make_docs):
    a, b = prose(1, 300), prose(2, 300)
    docs = make_docs([a, b, a, a.upper(), b]).withColumn("fp", F.lit("own")).withColumn("component_id", F.lit(1))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in kept.collect()) == [-1, 0, 1, 900]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
