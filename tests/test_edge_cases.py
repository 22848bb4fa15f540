"""Edge cases: empty and tiny collections, k above N, identical vectors, unknown ids, partitioning."""

from __future__ import annotations

import datetime as dt

import pytest

from quiver.plans import collection, search
from quiver.plans.context import Collection
from quiver.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def _folder(spark, path, vectors, queries):
    """Made up for the test: a collection and query set written as tables."""
    spark.createDataFrame([(i, v, 0) for i, v in vectors], SCHEMAS["vec_rows"]).write.parquet(f"{path}/vec_rows.parquet")
    spark.createDataFrame([(i, q, k, None, T0) for i, q, k in queries], SCHEMAS["query_vecs"]).write.parquet(
        f"{path}/query_vecs.parquet")
    return path


def _vec(*head):
    return list(head) + [0.5] * (70 - len(head))


def test_empty_collection(spark, tmp_path):
    d = _folder(spark, str(tmp_path), [], [(0, _vec(0.1), 5)])
    assert search.exact_batch_search(spark, d).count() == 0
    assert collection.count_vectors(spark, d).first()["max_vec_id"] is None


def test_k_above_n_and_identical_vectors(spark, tmp_path):
    same = _vec(0.25, 0.75)
    d = _folder(spark, str(tmp_path), [(7, same), (3, same), (5, same)], [(0, same, 10), (1, same, 2)])
    got = search.exact_batch_search(spark, d).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(0, 3), (0, 5), (0, 7), (1, 3), (1, 5)]
    assert all(r["score"] == pytest.approx(1.0) for r in got)


def test_unknown_id_lookup_raises(spark, sf0001):
    with pytest.raises(KeyError):
        collection.lookup_vector(spark, sf0001, 10 ** 12)
    first = spark.read.parquet(f"{sf0001}/vec_rows.parquet").orderBy("vec_id").first()
    assert collection.lookup_vector(spark, sf0001, first["vec_id"]) == first["embedding"]


def test_same_result_under_other_partitioning(spark, sf001):
    base = sorted(map(tuple, search.exact_batch_search(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        c = Collection(spark, sf001)
        spread = c.valid.repartition(11)
        c2 = c.replace(valid=spread)
        other = sorted(map(tuple, c2.exact(c2.valid_queries).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert other == base
