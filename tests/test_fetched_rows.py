"""Postings of probed cells: every pair comes once, however the cells are cut into tasks."""

import pytest

from quiver.plans.search import _pair_by_cell


@pytest.mark.parametrize("per_task", [1, 7, 1_000_000])
def test_large_cells_are_joined_in_several_tasks(spark, per_task):
    probes = spark.createDataFrame([(q, c) for q in range(6) for c in (q % 2, 2)], "query_id long, cell_id int")
    posts = spark.createDataFrame([(v, 2 if v < 20 else v % 4, None if v % 3 else v) for v in range(40)], "vec_id long, cell_id int, code int")
    found = _pair_by_cell(probes, posts, per_task)
    key = ["query_id", "cell_id", "vec_id", "code"]
    assert sorted(found.select(key).na.fill(-1).collect()) == sorted(probes.join(posts, "cell_id").select(key).na.fill(-1).collect())
    assert found.rdd.getNumPartitions() >= found.count() / per_task
