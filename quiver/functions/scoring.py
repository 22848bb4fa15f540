"""NumPy routines that score many vectors against many inside one Arrow batch.

They run inside ``mapInArrow`` / ``applyInArrow`` tasks: Spark partitions and
shuffles the work, these routines only do the dense arithmetic of one batch.

Scores are found in two passes.  A matrix product (BLAS), in single precision
where whole collections are compared, ranks every pair quickly; then every pair that could matter (within ``eps`` of the cut-off) is
re-scored with a left fold over the elements in order, exactly like the column
expressions in :mod:`quiver.functions.vector`.  The second pass makes results
independent of BLAS blocking, so identical vectors always tie exactly and the
tie-break on the lowest id holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Pairs scored per matrix product; few enough that the passes over them stay in a core's cache.
_CHUNK_PAIRS = 500_000
# The same for products in single precision, whose results are looked at once.
_COARSE_PAIRS = 4_000_000
# Slack between the BLAS score and the exactly folded score.
_COS_EPS = 1e-9
# Pairs whose vectors are gathered at once to be folded exactly.
_FOLD_PAIRS = 10_000
# Scored pairs that wait to be merged or settled together.
_WAITING_PAIRS = 200_000
# Targets of one query up to which counting for each is faster than sorting the rows.
_FEW_TARGETS = 64


def list_matrix(arr, dim: int) -> np.ndarray:
    """An Arrow list column whose rows all hold ``dim`` values, as float64 (n, dim)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, dim))
    vals = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return vals.reshape(n, dim)


def matrix_list(m: np.ndarray, value_type=pa.float64()) -> pa.Array:
    """A 2-D array as an Arrow list column, one row per list."""
    n, d = m.shape
    offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int32), type=pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(m.ravel(), type=value_type))


def fold_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise dot products of paired rows, summed left to right from 0.0."""
    acc = np.zeros(a.shape[0])
    for j in range(a.shape[1]):
        acc += a[:, j] * b[:, j]
    return acc


def fold_sqdist(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise squared Euclidean distances of paired rows, folded in order."""
    acc = np.zeros(a.shape[0])
    for j in range(a.shape[1]):
        d = a[:, j] - b[:, j]
        acc += d * d
    return acc


def fold_norms(m: np.ndarray) -> np.ndarray:
    """Row norms, folded in order (the same value as ``l2_norm``)."""
    return np.sqrt(fold_dot(m, m))


def fold_cosine(a, b, na, nb) -> np.ndarray:
    return fold_dot(a, b) / (na * nb)


def unit_rows(m: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in single precision, for :func:`coarse_slack`."""
    return (m / norms[:, None]).astype(np.float32)


def coarse_slack(dim: int) -> float:
    """More than a product of two :func:`unit_rows` can differ from their cosine."""
    return (dim + 8) * 1.2e-7


def chosen_cosines(a, b, na, nb, ai: np.ndarray, bi: np.ndarray) -> np.ndarray:
    """Exact cosine of row ``ai[i]`` of ``a`` with row ``bi[i]`` of ``b``, a bounded number of pairs at once."""
    out = np.empty(len(ai))
    for s in range(0, len(ai), _FOLD_PAIRS):
        i, j = ai[s:s + _FOLD_PAIRS], bi[s:s + _FOLD_PAIRS]
        out[s:s + _FOLD_PAIRS] = fold_cosine(a[i], b[j], na[i], nb[j])
    return out


def chosen_sqdists(a, b, ai: np.ndarray, bi: np.ndarray) -> np.ndarray:
    """Exact squared distance of row ``ai[i]`` of ``a`` and row ``bi[i]`` of ``b``, a bounded number of pairs at once."""
    out = np.empty(len(ai))
    for s in range(0, len(ai), _FOLD_PAIRS):
        out[s:s + _FOLD_PAIRS] = fold_sqdist(a[ai[s:s + _FOLD_PAIRS]], b[bi[s:s + _FOLD_PAIRS]])
    return out


def grid_cosine(a, b, na, nb) -> np.ndarray:
    """Cosine of every row of ``a`` with every row of ``b``, summed in the same order as :func:`fold_cosine`."""
    total = np.zeros((len(a), len(b)))
    for j in range(a.shape[1]):
        total += a[:, j, None] * b[None, :, j]
    return total / (na[:, None] * nb[None, :])


def rank_within(groups: np.ndarray) -> np.ndarray:
    """Zero-based position of each element inside its run of equal, sorted group ids."""
    n = len(groups)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    starts = np.r_[0, np.flatnonzero(np.diff(groups)) + 1]
    lengths = np.diff(np.r_[starts, n])
    return np.arange(n) - np.repeat(starts, lengths)


def top_matches(q, c, c_ids, k, metric: str = "cos", q_norms=None, c_norms=None):
    """For each row of ``q``, its best ``k`` rows of ``c``.

    ``metric`` is ``"cos"`` (highest cosine first) or ``"l2"`` (least squared
    distance first).  Ties go to the lowest ``c_ids``.  ``k`` is a scalar or
    one value per row of ``q``.  Returns ``(q_index, c_index, score, rank)``
    arrays, rank from 0; for ``"l2"`` the score is the squared distance.
    """
    nq, nc = q.shape[0], c.shape[0]
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    if nq == 0 or nc == 0:
        return empty
    k = np.minimum(np.broadcast_to(np.asarray(k, dtype=np.int64), (nq,)), nc)
    c_ids = np.asarray(c_ids)
    if metric == "cos":
        qn = fold_norms(q) if q_norms is None else np.asarray(q_norms, dtype=np.float64)
        cn = fold_norms(c) if c_norms is None else np.asarray(c_norms, dtype=np.float64)
        unit = (c / cn[:, None]).T
    else:
        qsq = fold_dot(q, q)
        csq = fold_dot(c, c)
    step = max(1, _CHUNK_PAIRS // nc)
    parts = []
    for s in range(0, nq, step):
        e = min(nq, s + step)
        kk = k[s:e]
        kmax = int(kk.max())
        if kmax <= 0:
            continue
        if metric == "cos":
            sc = (q[s:e] / qn[s:e, None]) @ unit
            eps = np.full(e - s, _COS_EPS)
        else:
            sc = (2.0 * q[s:e]) @ c.T
            sc -= csq
            sc -= qsq[s:e, None]
            eps = 1e-9 * (1.0 + qsq[s:e] + csq.max())
        if kmax == 1:
            thr = sc.max(axis=1)
        elif kmax >= nc:
            thr = sc.min(axis=1)
        else:
            top = np.partition(sc, nc - kmax, axis=1)[:, nc - kmax:]
            top = -np.sort(-top, axis=1)
            thr = top[np.arange(e - s), np.maximum(kk, 1) - 1]
        ri, ci = np.divmod(np.flatnonzero(sc >= (thr - eps)[:, None]), nc)
        if metric == "cos":
            exact = chosen_cosines(q, c, qn, cn, s + ri, ci)
            key = -exact
        else:
            exact = chosen_sqdists(q, c, s + ri, ci)
            key = exact
        order = np.lexsort((c_ids[ci], key, ri))
        ri, ci, exact = ri[order], ci[order], exact[order]
        rank = rank_within(ri)
        keep = rank < kk[ri]
        parts.append((ri[keep] + s, ci[keep], exact[keep], rank[keep]))
    if not parts:
        return empty
    return tuple(np.concatenate([p[i] for p in parts]) for i in range(4))


def nearest_rows(m: np.ndarray, c: np.ndarray) -> np.ndarray:
    """For each row of ``m``, the place of the row of ``c`` at the least Euclidean distance, ties to the first."""
    half, length = (c * c).sum(axis=1) / 2, np.sqrt((m * m).sum(axis=1))
    slack = coarse_slack(c.shape[1]) * np.sqrt(2 * half.max()) * (length + np.sqrt(2 * half.max()))
    few, near = c.T.astype(np.float32), np.empty(len(m), np.int64)
    step = max(1, _COARSE_PAIRS // len(c))
    for s in range(0, len(m), step):
        score = m[s:s + step].astype(np.float32) @ few - half.astype(np.float32)
        near[s:s + step] = score.argmax(axis=1)
        low = score[np.arange(len(score)), near[s:s + step]] - 2 * slack[s:s + step]
        close = np.flatnonzero(np.count_nonzero(score >= low[:, None], axis=1) > 1) + s
        near[close] = top_matches(m[close], c, np.arange(len(c)), 1, "l2")[1]
    return near


def keep_best(group, ids, score, k, descending: bool = True):
    """Keep, per group, the ``k`` entries of best score (ties lowest id).

    ``k`` is a scalar or an array indexed by group value.  Returns the index
    array of kept entries, ordered by group then rank, and their ranks.
    """
    key = -score if descending else score
    order = np.lexsort((ids, key, group))
    g = group[order]
    rank = rank_within(g)
    kk = k[g] if np.ndim(k) else k
    keep = rank < kk
    return order[keep], rank[keep]


class BestRows:
    """The ``k`` rows of highest cosine for every query, over any number of batches of rows.

    ``k`` holds one value per query.  Ties go to the lowest key.  Once a query
    has ``k`` rows, later ones are looked at only if they reach its lowest
    score.  ``floor`` gives such a lowest score from the start; ``own`` is a
    key per query that it never gets.
    """

    def __init__(self, q: np.ndarray, norms: np.ndarray, k: np.ndarray, floor: np.ndarray | None = None, own: np.ndarray | None = None):
        self.q, self.norms, self.k, self.own = q, norms, k, own
        self.unit, self.slack = unit_rows(q, norms), coarse_slack(q.shape[1])
        self.floor = np.full(len(q), -np.inf) if floor is None else floor.copy()
        self.held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.found, self.n_found = [], 0

    def add(self, rows: np.ndarray, keys: np.ndarray, norms: np.ndarray, most: int = 10_000) -> None:
        """Compare every query with ``rows``, ``most`` of them at once."""
        for s in range(0, len(rows), most):
            self._add(rows[s:s + most], keys[s:s + most], norms[s:s + most])

    def _add(self, rows, keys, norms):
        unit, n = unit_rows(rows, norms).T, len(rows)
        step = max(1, _COARSE_PAIRS // n)
        for s in range(0, len(self.q), step):
            coarse = self.unit[s:s + step] @ unit
            low = self.floor[s:s + step].copy()
            wanted = self.k[s:s + step] + (self.own is not None)
            new = np.flatnonzero(np.isneginf(low) & (wanted < n))
            if len(new):  # no lowest score yet: that of the best rows of this batch
                most = max(1, int(wanted[new].max()))
                seen = coarse[new]
                width = n // (4 * most)
                if width > 1:  # the best of each few rows bound it as well, and are found much faster
                    seen = seen[:, :n - n % width].reshape(len(new), -1, width).max(axis=2)
                cut = seen.shape[1] - most
                top = np.sort(np.partition(seen, cut, axis=1)[:, cut:], axis=1)
                low[new] = top[np.arange(len(new)), most - np.maximum(wanted[new], 1)] - self.slack
            query, row = np.divmod(np.flatnonzero(coarse >= (low - self.slack).astype(np.float32)[:, None]), n)
            query += s
            if self.own is not None:
                other = keys[row] != self.own[query]
                query, row = query[other], row[other]
            exact = chosen_cosines(self.q, rows, self.norms, norms, query, row)
            good = exact >= self.floor[query]
            self.found.append((query[good], keys[row[good]], exact[good]))
            self.n_found += int(good.sum())
            if self.n_found > max(_WAITING_PAIRS, len(self.held[0])):
                self._merge()
        if self.n_found > len(self.held[0]) // 4:
            self._merge()

    def _merge(self):
        query, key, score = (np.concatenate(x) for x in zip(self.held, *self.found))
        at, rank = keep_best(query, key, score, self.k)
        self.held, self.found, self.n_found = (query[at], key[at], score[at]), [], 0
        last = rank == self.k[self.held[0]] - 1
        self.floor[self.held[0][last]] = self.held[2][last]

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, key, score)`` in the order of queries and ranks."""
        self._merge()
        return self.held


def count_better(v, v_ids, v_norms, q, q_norms, first, t_score, t_id, most: int = 10_000):
    """For each target, how many rows of ``v`` beat it.

    The targets of query ``i`` are ``first[i]`` up to ``first[i + 1]``, by
    ascending score: target ``t`` has exact cosine ``t_score[t]`` to a row with
    id ``t_id[t]``.  A row beats it with a higher cosine to that query, or an
    equal cosine and a lower id.
    """
    out = np.zeros(len(t_score), dtype=np.int64)
    if len(t_score) == 0:
        return out
    slack, unit_q = coarse_slack(q.shape[1]), unit_rows(q, q_norms)
    above, below = (t_score + slack).astype(np.float32), (t_score - slack).astype(np.float32)
    t_query = np.repeat(np.arange(len(q)), np.diff(first))

    def settle(close):
        t, row = (np.concatenate(x) for x in zip(*close))
        exact = chosen_cosines(q, v, q_norms, v_norms, t_query[t], row)
        np.add.at(out, t[(exact > t_score[t]) | ((exact == t_score[t]) & (v_ids[row] < t_id[t]))], 1)

    for s in range(0, len(v), most):
        unit = unit_rows(v[s:s + most], v_norms[s:s + most]).T
        step = max(1, _COARSE_PAIRS // unit.shape[1])
        close, n_close = [], 0
        for a in range(0, len(q), step):
            for i, coarse in enumerate(unit_q[a:a + step] @ unit, start=a):
                lo, hi = first[i], first[i + 1]
                if lo == hi:
                    continue
                if hi - lo <= _FEW_TARGETS:
                    for t in range(lo, hi):
                        reach, sure = coarse >= below[t], coarse > above[t]
                        n_reach, n_sure = np.count_nonzero(reach), np.count_nonzero(sure)
                        if n_reach == 0:  # nor do any reach the better targets after it
                            break
                        out[t] += n_sure
                        if n_reach > n_sure:
                            near = np.flatnonzero(reach ^ sure) + s
                            close.append((np.full(len(near), t), near))
                            n_close += len(near)
                    if n_close > _WAITING_PAIRS:
                        settle(close)
                        close, n_close = [], 0
                    continue
                rows = np.flatnonzero(coarse >= below[lo])
                if len(rows) == 0:
                    continue
                order = np.argsort(coarse[rows])
                rows, ranked = rows[order], coarse[rows[order]]
                sure, maybe = np.searchsorted(ranked, above[lo:hi], "right"), np.searchsorted(ranked, below[lo:hi], "left")
                out[lo:hi] += len(rows) - sure
                for t in np.flatnonzero(sure > maybe):
                    near = rows[maybe[t]:sure[t]] + s
                    close.append((np.full(len(near), lo + t), near))
                    n_close += len(near)
                    if n_close > _WAITING_PAIRS:
                        settle(close)
                        close, n_close = [], 0
        if close:
            settle(close)
    return out
