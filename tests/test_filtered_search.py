"""Approximate search among the rows of chosen load batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import rows
from quiver.operators.ivf_cells import ann_search
from quiver.plans.context import Collection
from quiver.plans.search import _batch_queries


def test_naming_every_batch_changes_nothing(spark, sf0001):
    c = Collection(spark, sf0001)
    every = c.vec_rows.agg(F.collect_set("batch_id").alias("batches"))
    got = c.ann(c.valid_queries.crossJoin(every))
    assert rows(got.collect()) == rows(c.ann(c.valid_queries).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_cells_and_stored_postings_give_the_same_rows(spark, data_root, scratch, folder):
    c = Collection(spark, f"{data_root}/{folder}")
    queries = _batch_queries(c)
    want = rows(c.ann(queries).collect())
    stored = c.store_postings(f"{scratch}/postings")
    assert want and rows(stored.ann(queries).collect()) == want
    posts = c.postings.join(c.vec_rows.select("vec_id", "batch_id"), "vec_id")
    split = ann_search(queries, posts, c.centroids, c.codewords, c.n_valid, c.n_cells, rows_per_piece=40, queries_per_part=3)
    assert rows(split.collect()) == want
