"""Search on a two-dimensional collection small enough to work out by hand."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quiver.functions import vector as V
from quiver.operators import ivf
from quiver.operators.ivf_cells import ann_search
from quiver.operators.knn import exact_topk

ROWS = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 4.0]), (3, [4.0, 3.0]), (4, [2.0, 0.0]),
        (5, [-1.0, 0.0]), (6, [0.0, 0.0])]


@pytest.fixture(scope="module")
def model(spark):
    vectors = spark.createDataFrame(ROWS, "vec_id bigint, embedding array<float>")
    centroids = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "cell_id int, centroid array<double>")
    centroids = centroids.withColumn("norm", V.l2_norm("centroid"))
    codewords = spark.createDataFrame([(0, 0, [1.0, 0.0]), (0, 1, [4.0, 3.0]), (1, 0, [0.0, 1.0])],
                                      "cell_id int, code int, codeword array<float>")
    posts = ivf.postings(vectors, centroids, codewords, dim=2).cache()
    return vectors, centroids, codewords, posts


def _query(spark, vec, k):
    q = spark.createDataFrame([(0, vec, k)], "query_id bigint, query array<double>, top_k int")
    return ivf.valid_queries(q, dim=2)


def test_cells_and_codes(model):
    _, _, _, posts = model
    got = {r["vec_id"]: (r["cell_id"], r["code"]) for r in posts.collect()}
    assert got == {0: (0, 0), 1: (1, 0), 2: (1, 0), 3: (0, 1), 4: (0, 0), 5: (1, 0)}


@pytest.mark.parametrize("highest,expected", [(False, [0, 4, 3]), (True, [4, 0, 3])])
def test_exact_ties(spark, model, highest, expected):
    vectors = ivf.valid_vectors(model[0], dim=2)
    res = exact_topk(_query(spark, [1.0, 0.0], 3), vectors, highest_id_ties=highest, dim=2)
    assert [r["vec_id"] for r in res.orderBy("rank").collect()] == expected


@pytest.mark.parametrize("n_probe,shortlist,expected", [
    (2, 2, [3, 2]),  # agrees with exact search
    (1, 2, [3, 0]),  # a neighbour lost in an unprobed cell
    (2, 1, [3, 1]),  # a neighbour lost to a shortlist tie
    (1, 1, [3]),     # fewer than k results
])
def test_approximate_pruning(spark, model, n_probe, shortlist, expected):
    _, centroids, codewords, posts = model
    res = ann_search(_query(spark, [4.0, 3.0], 2), posts, centroids, codewords, n_valid=6, n_cells=2,
                         n_probe=n_probe, shortlist=shortlist, dim=2)
    assert [r["vec_id"] for r in res.orderBy("rank").collect()] == expected


def test_exact_matches_full_probe(spark, model):
    vectors = ivf.valid_vectors(model[0], dim=2)
    _, centroids, codewords, posts = model
    ex = exact_topk(_query(spark, [4.0, 3.0], 2), vectors, dim=2)
    assert [r["vec_id"] for r in ex.orderBy("rank").collect()] == [3, 2]
    dots = ex.join(vectors, "vec_id").select(V.dot("embedding", F.array(F.lit(4.0), F.lit(3.0))).alias("d"))
    assert sum(r["d"] for r in dots.collect()) / 2 == pytest.approx(24.5)


def test_zero_vector_is_not_indexed(model):
    assert model[3].where("vec_id = 6").count() == 0


def test_stored_postings_are_pruned_and_equal(spark, sf001, tmp_path, capsys):
    from quiver.plans.context import Collection

    derived = Collection(spark, sf001)
    stored = derived.store_postings(str(tmp_path / "postings"))
    q = derived.valid_queries
    a = stored.ann(q, n_probe=3)
    b = derived.ann(q, n_probe=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    capsys.readouterr()
    a.explain("formatted")
    assert re.search(r"PartitionFilters: \[[^\]]*cell_id#\d+ IN", capsys.readouterr().out)


def test_hot_code_gives_lowest_ids(spark):
    """Sixty rows share one code; a shortlist of 3 must be exactly its three lowest ids."""
    rows = [(i, [1.0, 0.01 * (i % 7)]) for i in range(60)] + [(100, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(5)
    centroids = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "cell_id int, centroid array<double>")
    centroids = centroids.withColumn("norm", V.l2_norm("centroid"))
    codewords = spark.createDataFrame([(0, 0, [1.0, 0.0]), (1, 0, [0.0, 1.0])],
                                      "cell_id int, code int, codeword array<float>")
    posts = ivf.postings(vectors, centroids, codewords, dim=2)
    q = _query(spark, [1.0, 0.2], 1)
    probes = ivf.probe_cells(q, centroids, n_valid=61, n_cells=2, n_probe=1, dim=2)
    got = ivf.shortlist_candidates(probes, q, posts, codewords, shortlist=3, dim=2).orderBy("pos").collect()
    assert [(r["cell_id"], r["pos"], r["vec_id"]) for r in got] == [(0, 1, 0), (0, 2, 1), (0, 3, 2)]
