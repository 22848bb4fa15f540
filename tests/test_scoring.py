"""Scoring many rows against many queries in bounded memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quiver.functions.scoring import BestRows, count_better, fold_norms, grid_cosine, top_matches
from quiver.operators.knn import _local_counts


def _made(n, dim, seed):
    m = np.random.default_rng(seed).random((n, dim))
    m[n // 2:n // 2 + 5] = m[0]  # rows that tie
    return m, fold_norms(m)


def _batch(m, norms):
    return pa.record_batch({"__v": pa.FixedSizeListArray.from_arrays(pa.array(m.ravel()), m.shape[1]), "__id": np.arange(len(m)), "__n": norms})


def test_positions_equal_a_full_ranking():
    (v, vn), (q, qn) = _made(300, 6, 1), _made(7, 6, 2)
    q[3], qn[3] = v[0], vn[0]
    cos = grid_cosine(q, v, qn, vn)
    ids = [np.array(sorted({0, 150, 152, 7 * i, 299}, key=lambda x: (cos[i, x], x))) for i in range(7)]
    first, t_id = np.r_[0, np.cumsum([len(x) for x in ids])], np.concatenate(ids)
    t_score = np.concatenate([cos[i, x] for i, x in enumerate(ids)])
    (got,) = _local_counts((np.arange(7), q, qn, first, t_score, t_id), [_batch(v, vn)], 6)
    want = [int(((cos[i] > cos[i, x]) | ((cos[i] == cos[i, x]) & (np.arange(300) < x))).sum()) for i in range(7) for x in ids[i]]
    assert got.column("n_better").to_pylist() == want


def test_positions_of_many_queries_take_little_memory():
    (v, vn), (q, qn) = _made(20_000, 4, 1), _made(3_000, 4, 2)
    targets = (np.arange(3_000), q, qn, np.arange(3_001), np.full(3_000, 0.999), np.zeros(3_000, np.int64))
    batch = _batch(v, vn)
    tracemalloc.start()
    list(_local_counts(targets, [batch], 4))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000  # all cosines at once would take 480 MB


def test_best_rows_over_batches_equal_a_full_ranking():
    (v, vn), (q, qn) = _made(500, 6, 3), _made(9, 6, 4)
    q[2], qn[2] = v[0], vn[0]
    k, cos = np.array([1, 3, 4, 600, 0, 5, 20, 2, 9]), grid_cosine(q, v, qn, vn)
    best = BestRows(q, qn, k)
    for s in range(0, 500, 90):
        best.add(v[s:s + 90], np.arange(s, min(s + 90, 500)), vn[s:s + 90], most=40)
    query, ids, score = best.result()
    want = [(i, x) for i in range(9) for x in np.lexsort((np.arange(500), -cos[i]))[:k[i]]]
    assert list(zip(query, ids)) == want and (score == cos[query, ids]).all()


def test_few_positions_of_a_query_are_counted_without_sorting_the_rows(monkeypatch):
    (v, vn), (q, qn) = _made(2_000, 6, 5), _made(4, 6, 6)
    cos = grid_cosine(q, v, qn, vn)
    ids = [np.argsort(cos[i], kind="stable")[[0, 700, 1_999]] for i in range(4)]
    t_score = np.concatenate([cos[i, x] for i, x in enumerate(ids)])
    sort, longest = np.argsort, []
    monkeypatch.setattr(np, "argsort", lambda a, *rest, **more: longest.append(len(a)) or sort(a, *rest, **more))
    got = count_better(v, np.arange(2_000), vn, q, qn, np.arange(0, 13, 3), t_score, np.concatenate(ids))
    assert got.tolist() == [int(((cos[i] > cos[i, x]) | ((cos[i] == cos[i, x]) & (np.arange(2_000) < x))).sum()) for i in range(4) for x in ids[i]]
    assert not longest


def test_rows_that_all_tie_are_counted_in_little_memory():
    v = np.ones((50_000, 70))
    tracemalloc.start()
    got = count_better(v, np.arange(50_000), fold_norms(v), v[:20], fold_norms(v[:20]), np.arange(21), np.ones(20), np.full(20, 9))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got.tolist() == [9] * 20 and peak < 100_000_000  # gathering the pairs at once would take 220 MB


@pytest.mark.parametrize("metric", ["cos", "l2"])
def test_ranking_many_centres_for_each_row_takes_little_memory(metric):
    (q, _), (c, _) = _made(1_000, 70, 7), _made(500, 70, 8)
    tracemalloc.start()
    row, center, score, rank = top_matches(q, c, np.arange(500), 400, metric)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(row) == 400_000 and peak < 100_000_000  # the vectors of all pairs would take 450 MB
    exact = grid_cosine(q[:5], c, fold_norms(q[:5]), fold_norms(c)) if metric == "cos" else -((q[:5, None] - c) ** 2).sum(axis=2)
    best = np.take_along_axis(exact, center[:2_000].reshape(5, 400), axis=1)
    assert np.allclose(best, -np.sort(-exact, axis=1)[:, :400])
