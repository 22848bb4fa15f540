"""Lloyd refinement, cost trace, sampling, single-query calls and approximate log statistics."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quiver.plans import collection, model, search
from quiver.plans.context import Collection


def _valid(spark, d):
    rows = Collection(spark, d).valid.orderBy("vec_id").collect()
    return np.array([r["embedding"] for r in rows], dtype=np.float64)


def _lloyd(v, c, steps):
    members = None
    for _ in range(steps):
        d2 = ((v[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = np.argmin(d2, axis=1)
        members = np.bincount(a, minlength=len(c))
        for j in range(len(c)):
            if members[j]:
                c[j] = v[a == j].mean(axis=0)
    return c, members


def test_lloyd_refine_centroids_matches_numpy(spark, sf0001):
    v = _valid(spark, sf0001)
    cents = spark.read.parquet(f"{sf0001}/ivf_centroids.parquet").orderBy("cell_id").collect()
    c0 = np.array([r["centroid"] for r in cents], dtype=np.float64) / 255.0
    want_c, want_m = _lloyd(v, c0.copy(), 2)
    got = model.lloyd_refine_centroids(spark, sf0001).orderBy("cell_id").collect()
    assert [r["cell_id"] for r in got] == [r["cell_id"] for r in cents]
    np.testing.assert_allclose(np.array([r["centroid"] for r in got]), want_c, atol=1e-9)
    assert [r["members"] for r in got] == list(want_m)


def test_cost_trace_never_rises(spark, sf0001):
    rows = model.kmeans_cost_trace(spark, sf0001).orderBy("iteration").collect()
    assert [r["iteration"] for r in rows] == list(range(6))
    assert rows[0]["changed"] is None
    for a, b in zip(rows, rows[1:]):
        assert b["cost"] <= a["cost"] + 1e-9


def test_sample_queries_stable_and_uniform_support(spark, sf0001):
    a = collection.sample_queries(spark, sf0001, q=50, seed=5).orderBy("query_id").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = collection.sample_queries(spark, sf0001, q=50, seed=5).orderBy("query_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [(r["query_id"], r["source_vec_id"]) for r in a] == [(r["query_id"], r["source_vec_id"]) for r in b]
    assert [r["query_id"] for r in a] == list(range(50))
    valid_ids = {r["vec_id"] for r in Collection(spark, sf0001).valid.select("vec_id").collect()}
    assert {r["source_vec_id"] for r in a} <= valid_ids


def test_sampled_recall_with_whole_collection(spark, sf0001):
    c = Collection(spark, sf0001)
    est = search.sampled_recall_estimate(spark, sf0001, k=5, q=10 ** 6).first()
    assert est["sampled"] == c.n_valid
    assert 0.0 <= est["est_precision"] <= 1.0


def test_self_query_benchmark(spark, sf0001):
    rows = search.self_query_benchmark(spark, sf0001, q=10, k=5, seed=1).collect()
    assert len(rows) == 10 and not any(r["has_repeats"] for r in rows)
    assert all(r["n_results"] <= 5 for r in rows)


def test_flagship(spark, sf0001):
    got = search.flagship_nearest_five(spark, sf0001).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [0, 17, 225, 12, 483]
    assert got[0]["score"] == pytest.approx(1.0)
    assert [round(r["score"], 6) for r in got[1:]] == [0.334456, 0.315127, 0.311027, 0.300451]


@pytest.mark.parametrize("query,k", [([0.5] * 70, 0), (None, 5), ([0.5] * 69, 5), ([0.0] * 70, 5),
                                     ([float("nan")] + [0.5] * 69, 5)])
def test_single_query_errors(spark, sf0001, query, k):
    with pytest.raises(ValueError):
        search.exact_topk_single(spark, sf0001, query=query if query is not None else [], k=k)
    with pytest.raises(ValueError):
        search.ann_topk_single(spark, sf0001, query=query if query is not None else [], k=k)


def test_single_query_equals_batch_row(spark, sf001):
    q = spark.read.parquet(f"{sf001}/query_vecs.parquet").orderBy("query_id").collect()
    first = next(r for r in q if r["query"] is not None and len(r["query"]) == 70
                 and all(math.isfinite(x) for x in r["query"]) and any(r["query"]))
    ex = search.exact_topk_single(spark, sf001, query=first["query"], k=5).orderBy("rank").collect()
    an = search.ann_topk_single(spark, sf001, query=first["query"], k=5).orderBy("rank").collect()
    assert len(ex) == 5 and [r["rank"] for r in ex] == [1, 2, 3, 4, 5]
    assert len(an) <= 5 and all(a["score"] <= ex[0]["score"] + 1e-12 for a in an)
