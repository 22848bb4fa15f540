"""The nearest-centre join gives the same rows on every path: broadcast, blocked, co-grouped."""

from __future__ import annotations

import pytest

from quiver.operators import ivf
from quiver.plans.context import Collection


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def coll(spark, sf0001):
    return Collection(spark, sf0001)


def test_assign_blocked_equals_broadcast(coll):
    wide = ivf.assign_cells(coll.valid, coll.centroids)
    narrow = ivf.assign_cells(coll.valid, coll.centroids, budget_bytes=2_000)
    assert _rows(narrow, ["vec_id", "cell_id", "score"]) == _rows(wide, ["vec_id", "cell_id", "score"])


def test_equal_rows_stay_apart_on_the_blocked_path(coll):
    vectors = coll.valid.select("embedding").limit(40)
    twice = vectors.unionByName(vectors)
    wide = ivf.assign_cells(twice, coll.centroids, keep=["embedding"])
    narrow = ivf.assign_cells(twice, coll.centroids, keep=["embedding"], budget_bytes=2_000)
    assert narrow.count() == 80 and _rows(narrow, ["cell_id", "score"]) == _rows(wide, ["cell_id", "score"])


def test_encode_cogrouped_equals_broadcast(coll):
    a = ivf.assign_cells(coll.valid, coll.centroids, keep=["vec_id", "embedding"])
    wide = ivf.encode(a, coll.codewords)
    narrow = ivf.encode(a, coll.codewords, budget_bytes=2_000)
    cols = ["vec_id", "cell_id", "code", "code_score"]
    assert _rows(narrow, cols) == _rows(wide, cols)


def test_probes_blocked_equals_broadcast(coll):
    q = coll.valid_queries
    wide = ivf.probe_cells(q, coll.centroids, coll.n_valid, coll.n_cells)
    narrow = ivf.probe_cells(q, coll.centroids, coll.n_valid, coll.n_cells, budget_bytes=2_000)
    cols = ["query_id", "probe_rank", "cell_id", "score"]
    assert _rows(narrow, cols) == _rows(wide, cols)


def test_search_with_tiny_budget(spark, sf0001):
    wide = Collection(spark, sf0001)
    narrow = Collection(spark, sf0001, budget_bytes=2_000)
    q = wide.valid_queries
    cols = ["query_id", "rank", "vec_id", "score"]
    assert _rows(narrow.ann(q), cols) == _rows(wide.ann(q), cols)
    assert _rows(narrow.exact(q), cols) == _rows(wide.exact(q), cols)


def test_search_with_split_cells(spark, sf001):
    from quiver.operators.ivf_cells import ann_search

    c = Collection(spark, sf001)
    q = c.valid_queries
    cols = ["query_id", "rank", "vec_id", "score"]
    probes = ivf.probe_cells(q, c.centroids, c.n_valid, c.n_cells)
    want = _rows(ivf.rerank(ivf.shortlist_candidates(probes, q, c.postings, c.codewords, None, True), q), cols)
    assert _rows(Collection(spark, sf001).ann(q), cols) == want
    for options in ({"rows_per_piece": 40}, {"queries_per_part": 3}, {"rows_per_piece": 40, "queries_per_part": 3}, {"budget_bytes": 4_000}):
        assert _rows(ann_search(q, c.postings, c.centroids, c.codewords, c.n_valid, c.n_cells, **options), cols) == want


def test_a_search_task_returns_the_best_rows_of_all_its_cells(coll):
    from quiver.operators.ivf_cells import cell_candidates

    q = coll.valid_queries
    one_task = cell_candidates(q, coll.postings, coll.centroids, coll.codewords, coll.n_valid, coll.n_cells, tasks_per_core=0)
    cols = ["query_id", "vec_id", "score"]
    assert _rows(one_task, cols) == _rows(coll.ann(q), cols)
