"""Approximate search for any number of queries, executed by groups of cells.

Cells are dealt into groups of about ``rows_per_piece`` postings.  A task gets
one group's postings and codebooks and up to ``queries_per_part`` queries that
probe some of its cells, so a query's vector is sent once per group, not once
per cell.  In each cell the task scores the queries against the codewords,
takes each query's shortlist and reranks it by true cosine.  It emits only the
best ``k`` rows per query over all its cells, so the shuffle after it carries
``queries x groups x k`` small rows.

A cell with more postings than ``rows_per_piece`` is cut into pieces by a
hash of vec_id, each with a copy of the codebook.  A piece then emits its
whole local shortlist; the global shortlist of the cell is the best of the
pieces' shortlists, taken by a window afterwards.

Queries may name the load batches whose rows they want (a column ``batches``).
Other rows then take no place in the query's shortlists.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.functions.scoring import chosen_cosines, coarse_slack, fold_norms, grid_cosine, keep_best, list_matrix, rank_within, unit_rows
from quiver.functions.vector import DIM
from quiver.operators import ivf
from quiver.operators.nearest import BROADCAST_BUDGET
from quiver.session import materialize

ROWS_PER_PIECE = 100_000
QUERIES_PER_PART = 20_000
_CHUNK = 1_000_000
# Best cosines held by a task for all its queries; a query for more rows than fit is searched without a lowest one.
_HELD = 20_000_000
# More than a BLAS cosine differs from the exactly folded one.
_EPS = 1e-9

_OUT = T.StructType([
    T.StructField("query_id", T.LongType()), T.StructField("cell_id", T.IntegerType()),
    T.StructField("probe_rank", T.IntegerType()), T.StructField("vec_id", T.LongType()),
    T.StructField("approx_score", T.DoubleType()), T.StructField("score", T.DoubleType()),
    T.StructField("top_k", T.IntegerType()), T.StructField("__limit", T.IntegerType()),
])


def _wanted_rows(batches: pa.ChunkedArray, row_batches: np.ndarray) -> np.ndarray:
    """Which rows each query may return, as a (queries, rows) mask: those of the batches it lists."""
    lists = batches.combine_chunks()
    known, row_at = np.unique(row_batches, return_inverse=True)
    query = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    named = lists.flatten().to_numpy()
    at = np.minimum(np.searchsorted(known, named), len(known) - 1)
    wanted = np.zeros((len(lists), len(known)), bool)
    wanted[query[known[at] == named], at[known[at] == named]] = True
    return wanted[:, row_at]


def _best_scored(scores: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Mask of the ``limit`` best columns of every row, ties to the first."""
    most = max(1, int(limit.max()))
    top = np.argsort(-scores, axis=1, kind="stable")[:, :most]
    row, place = np.nonzero(np.arange(most) < limit[:, None])
    best = np.zeros(scores.shape, bool)
    best[row, top[row, place]] = True
    return best


def _shortlists(q, q_norm, words, w_norm, word_of, place, members, limit, wanted=None) -> np.ndarray:
    """Which postings of a cell each query shortlists, as a (queries, postings) mask.

    Postings are in vec_id order; ``word_of`` is their codeword, ``place`` how
    many before them share it, and ``members`` the postings of each codeword.
    ``wanted`` masks the rows that a query may return.
    """
    if wanted is not None:
        scores = grid_cosine(q, words, q_norm, w_norm)[:, word_of]
        return _best_scored(np.where(wanted, scores, -np.inf), np.minimum(limit, wanted.sum(axis=1)))
    if limit.min() >= len(word_of):
        return np.ones((len(q), len(word_of)), bool)
    scores = (q / q_norm[:, None]) @ (words / w_norm[:, None]).T
    order = np.argsort(-scores, axis=1)
    size = members[order]
    before = np.cumsum(size, axis=1) - size
    taken = np.empty(scores.shape, np.int32)
    np.put_along_axis(taken, order, np.clip(limit[:, None] - before, 0, size).astype(np.int32), axis=1)
    chosen = place < taken[:, word_of]
    # The limit falls into one codeword's postings. If another codeword scores about the same, exact scores decide.
    last = np.maximum((before < limit[:, None]).sum(axis=1) - 1, 0)
    edge = np.take_along_axis(scores, np.take_along_axis(order, last[:, None], axis=1), axis=1)
    close = np.flatnonzero((np.abs(scores - edge) <= _EPS).sum(axis=1) > 1)
    if len(close):
        exact = grid_cosine(q[close], words, q_norm[close], w_norm)[:, word_of]
        chosen[close] = _best_scored(exact, np.minimum(limit[close], len(word_of)))
    return chosen


_OUT_ARROW = pa.schema([("query_id", pa.int64()), ("cell_id", pa.int32()), ("probe_rank", pa.int32()), ("vec_id", pa.int64()),
                        ("approx_score", pa.float64()), ("score", pa.float64()), ("top_k", pa.int32()), ("__limit", pa.int32())])


def _by_cell(cells: np.ndarray) -> dict[int, np.ndarray]:
    """The places of each cell's entries."""
    order = np.argsort(cells, kind="stable")
    known, first = np.unique(cells[order], return_index=True)
    return dict(zip(known.tolist(), np.split(order, first[1:])))


def _group_kernel(dim: int, query_bc=None):
    """Search of one group of cells; query vectors come with the rows or, when broadcast, by id."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return _OUT_ARROW.empty_table()
        right = right.sort_by("__id")
        kind, codes, vectors = right.column("__kind").to_numpy(), right.column("__code").to_numpy(), list_matrix(right.column("__v"), dim)
        norms, ids = right.column("__n").to_numpy(), right.column("__id").to_numpy()
        row_batches = right.column("batch_id") if "batches" in left.column_names else None
        q_ids, q_k = left.column("query_id").to_numpy(), left.column("top_k").to_numpy().astype(np.int64)
        q_limit = left.column("__limit").to_numpy().astype(np.int64)
        if query_bc is None:
            q_mat, q_norm = list_matrix(left.column("query"), dim), left.column("qnorm").to_numpy()
        else:
            b_ids, b_mat, b_norm = query_bc.value
            at = np.searchsorted(b_ids, q_ids)
            q_mat, q_norm = b_mat[at], b_norm[at]
        probes = left.column("__probes").combine_chunks()
        prober = np.repeat(np.arange(len(q_ids)), probes.value_lengths().to_numpy())
        probed, probe_rank, split = (probes.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
        words = np.flatnonzero(kind == 1)
        norms = norms.copy()
        norms[words] = fold_norms(vectors[words])
        q_unit, unit, slack = unit_rows(q_mat, q_norm), unit_rows(vectors, norms), coarse_slack(dim)
        # The best cosines that each query has got so far, ascending; a row below its k-th is of no use to it.
        most = max(1, min(int(q_k.max()), len(kind), _HELD // len(q_ids)))
        top, kth = np.full((len(q_ids), most), -2, np.float32), most - np.minimum(q_k, most)
        found = [(np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.float32),)]
        places = _by_cell(right.column("cell_id").to_numpy())

        def lowest(query: np.ndarray) -> np.ndarray:
            """The least single-precision cosine of a row that may be among the best ``k`` of each query."""
            return np.where(q_k[query] <= most, np.maximum(top[query, kth[query]] - 2 * slack, -1.5), -1.5).astype(np.float32)

        for cell, asked in _by_cell(probed).items():
            here = places.get(cell, np.zeros(0, np.int64))
            words, posts = here[kind[here] == 1], here[kind[here] == 0]
            if len(words) == 0 or len(posts) == 0:
                continue
            words = words[np.argsort(codes[words], kind="stable")]
            word_of = np.minimum(np.searchsorted(codes[words], codes[posts]), len(words) - 1)
            coded = codes[words][word_of] == codes[posts]
            posts, word_of = posts[coded], word_of[coded]
            if len(posts) == 0:
                continue
            by_word = np.argsort(word_of, kind="stable")
            place = np.empty(len(posts), np.int32)
            place[by_word] = rank_within(word_of[by_word])
            members, step = np.bincount(word_of, minlength=len(words)), max(1, _CHUNK // max(len(posts), len(words)))
            for s in range(0, len(asked), step):
                part = asked[s:s + step]
                q = prober[part]
                wanted = None
                if row_batches is not None:
                    wanted = _wanted_rows(left.column("batches").take(pa.array(q)), row_batches.take(pa.array(posts)).to_numpy())
                chosen = _shortlists(q_mat[q], q_norm[q], vectors[words], norms[words], word_of, place, members, q_limit[q], wanted)
                if split[part[0]]:  # the other pieces of the cell decide which of these count
                    i, row = np.nonzero(chosen)
                    cosine = np.full(len(i), np.inf, np.float32)
                else:
                    coarse = np.where(chosen, q_unit[q] @ unit[posts].T, np.float32(-2))
                    better = np.flatnonzero(coarse.max(axis=1) > top[q, kth[q]])
                    if len(better):
                        both = np.concatenate([top[q[better]], coarse[better]], axis=1)
                        top[q[better]] = np.sort(np.partition(both, len(posts), axis=1)[:, len(posts):], axis=1)
                    i, row = np.divmod(np.flatnonzero(coarse >= lowest(q)[:, None]), len(posts))
                    cosine = coarse[i, row]
                found.append((q[i], posts[row], words[word_of[row]], part[i], cosine))
        q, post, word, probe, cosine = (np.concatenate(x) for x in zip(*found))
        q, post, word, probe = (x[cosine >= lowest(q)] for x in (q, post, word, probe))
        score, whole = chosen_cosines(q_mat, vectors, q_norm, norms, q, post), ~split[probe]
        best = np.flatnonzero(whole)
        best = np.r_[best[keep_best(q[best], ids[post[best]], score[best], q_k)[0]], np.flatnonzero(~whole)]
        q, post, word, probe, score = (x[best] for x in (q, post, word, probe, score))
        approx = chosen_cosines(q_mat, vectors, q_norm, norms, q, word)
        return pa.Table.from_arrays([pa.array(x) for x in (q_ids[q], probed[probe], probe_rank[probe], ids[post], approx, score, q_k[q], q_limit[q])],
                                    names=_OUT_ARROW.names).cast(_OUT_ARROW)
    return run


def _probes_by_group(batches):
    """Probes, one per row, as one row per query and piece of a group; a query cut by the end of a batch gets two."""
    for b in batches:
        if b.num_rows:
            query, group, piece = (b.column(c).to_numpy() for c in ("query_id", "q_group", "q_piece"))
            order = np.lexsort((piece, group, query))
            query, group, piece = query[order], group[order], piece[order]
            first = np.flatnonzero(np.r_[True, (np.diff(query) != 0) | (np.diff(group) != 0) | (np.diff(piece) != 0)])
            fields = ["cell_id", "probe_rank", "split"]
            probes = pa.StructArray.from_arrays([b.column(c).take(pa.array(order)) for c in fields], fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query[first]), pa.array(group[first]), pa.array(piece[first]), pa.ListArray.from_arrays(pa.array(np.r_[first, len(query)].astype(np.int32)), probes)],
                names=["query_id", "q_group", "q_piece", "__probes"])


def cell_candidates(queries: DataFrame, posts, centroids: DataFrame, codewords: DataFrame,
                    n_valid: int, n_cells: int, n_probe: int | None = None, shortlist: int | None = None,
                    dim: int = DIM, budget_bytes: int = BROADCAST_BUDGET,
                    rows_per_piece: int = ROWS_PER_PIECE, queries_per_part: int = QUERIES_PER_PART,
                    tasks_per_core: int = 4) -> DataFrame:
    """Reranked candidates of every query, computed inside tasks that hold a group of cells.

    ``posts`` are postings, or a function from a table of cells to
    ``(postings, sizes)`` of those cells, so that no other cell is encoded.
    Queries with a column ``batches`` get rows of those batches alone, which
    needs ``batch_id`` in the postings.
    Output: ``(query_id, cell_id, probe_rank, vec_id, approx_score, score,
    top_k)``; every row of a query's true top ``k`` is among them.
    """
    # The probes feed several joins below; computing them once keeps the centroid scoring to one pass.
    probes = materialize(ivf.probe_cells(queries, centroids, n_valid, n_cells, n_probe, dim, budget_bytes))
    probed = probes.select("cell_id").distinct()
    if callable(posts):
        coded, sizes = posts(probed)
    else:
        coded = posts.join(F.broadcast(probed), "cell_id", "left_semi")
        sizes = coded.groupBy("cell_id").agg(F.count(F.lit(1)).alias("__n"))
    coded = coded.where(F.col("code").isNotNull())
    sizes = materialize(sizes)
    n_q = queries.count()
    parts = max(1, math.ceil(n_q / queries_per_part))
    total = sizes.agg(F.count(F.lit(1)).alias("cells"), F.sum("__n").alias("rows")).first()
    # Searching takes long for the bytes it reads, so there are several tasks per core, however small the cells are.
    n_tasks = tasks_per_core * queries.sparkSession.sparkContext.defaultParallelism
    groups = max(1, math.ceil((total["rows"] or 0) / rows_per_piece), min(total["cells"], math.ceil(n_tasks / parts)))
    cells = sizes.select("cell_id", F.pmod(F.xxhash64("cell_id"), F.lit(groups)).cast("int").alias("__group"),
                         F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(rows_per_piece))).cast("int").alias("__pieces"))
    limit = (F.col("top_k") * F.lit(20)) if shortlist is None else F.lit(int(shortlist))
    # Query vectors travel with the queries of each group unless the query set fits the broadcast budget,
    # in which case they are broadcast once and the groups get ids only.
    query_bc = None
    q_cols = ["query_id", "query", "qnorm", "top_k"]
    if n_q * (dim * 8 + 32) <= budget_bytes:
        tbl = queries.select("query_id", "query", "qnorm").toArrow()
        ids = tbl.column("query_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        mat = list_matrix(tbl.column("query"), dim)[order]
        query_bc = queries.sparkSession.sparkContext.broadcast(
            (ids[order], mat, tbl.column("qnorm").to_numpy()[order]))
        q_cols = ["query_id", "top_k"]
    row_cols = []
    if "batches" in queries.columns:
        q_cols, row_cols = [*q_cols, "batches"], ["batch_id"]
    every_piece = F.explode(F.sequence(F.lit(0), F.col("__pieces") - 1))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("__part")
    # The probes of a query lie together, so they are gathered where they are, without a shuffle.
    asked = (probes.select("query_id", "cell_id", "probe_rank").join(F.broadcast(cells), "cell_id").withColumn("__piece", every_piece)
             .select("query_id", F.col("__group").alias("q_group"), F.col("__piece").alias("q_piece"), "cell_id", "probe_rank", (F.col("__pieces") > 1).alias("split"))
             .mapInArrow(_probes_by_group, "query_id long, q_group int, q_piece int, __probes array<struct<cell_id: int, probe_rank: int, split: boolean>>"))
    # Spark can't tell how many cells the queries probe, so the way to join is named.
    known = queries.select(*q_cols)
    left = (asked.join(known.hint("merge") if query_bc is None else F.broadcast(known), "query_id")
            .withColumn("__limit", limit.cast("int"))
            .withColumn("q_part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")))
    p_side = (coded.join(F.broadcast(cells), "cell_id")
              .select("cell_id", "__group", F.pmod(F.xxhash64("vec_id"), F.col("__pieces")).cast("int").alias("__piece"), every_part,
                      F.lit(0).alias("__kind"), F.col("vec_id").alias("__id"), F.col("code").alias("__code"),
                      F.col("embedding").alias("__v"), F.col("norm").alias("__n"), *row_cols))
    w_side = (ivf.usable_codewords(codewords, dim).join(F.broadcast(cells), "cell_id").withColumn("__piece", every_piece)
              .select("cell_id", "__group", "__piece", every_part,
                      F.lit(1).alias("__kind"), F.col("code").cast("long").alias("__id"),
                      F.col("code").alias("__code"), F.col("codeword").alias("__v"),
                      F.lit(None).cast("double").alias("__n"), *[F.lit(None).cast("long").alias(c) for c in row_cols]))
    right = p_side.unionByName(w_side)
    # An explicit task count, which adaptive execution will not coalesce away.
    n_tasks, q_keys, keys = max(n_tasks, groups * parts), ("q_group", "q_piece", "q_part"), ("__group", "__piece", "__part")
    left, right = left.repartition(n_tasks, *q_keys), right.repartition(n_tasks, *keys)
    cand = left.groupBy(*q_keys).cogroup(right.groupBy(*keys)).applyInArrow(_group_kernel(dim, query_bc), _OUT)
    if (total["rows"] or 0) <= rows_per_piece:  # then no cell is in pieces
        return cand.drop("__limit")
    w = Window.partitionBy("query_id", "cell_id").orderBy(F.col("approx_score").desc(), F.col("vec_id").asc())
    return (cand.repartition("query_id").withColumn("__pos", F.row_number().over(w)).where(F.col("__pos") <= F.col("__limit"))
            .select("query_id", "cell_id", "probe_rank", "vec_id", "approx_score", "score", "top_k"))


def ann_search(queries: DataFrame, posts, centroids: DataFrame, codewords: DataFrame,
               n_valid: int, n_cells: int, n_probe: int | None = None, shortlist: int | None = None,
               dim: int = DIM, budget_bytes: int = BROADCAST_BUDGET, **split) -> DataFrame:
    """Approximate top-k for every valid query: ``(query_id, rank, vec_id, score)``.

    ``queries`` are valid queries (see :func:`quiver.operators.ivf.valid_queries`);
    ``posts`` and ``split`` are as in :func:`cell_candidates`.
    """
    cand = cell_candidates(queries, posts, centroids, codewords, n_valid, n_cells, n_probe, shortlist, dim,
                           budget_bytes, **split)
    return ivf.best_k(cand)
