"""Exact k-nearest-neighbour join and exact rank positions.

The query side is broadcast if its checked size fits a budget; otherwise
blocks of queries meet blocks of the collection in tasks of their own.  Each
task keeps only the best ``k`` rows per query for its own split (a map-side
top-k), so the shuffle that merges them carries ``splits x queries x k``
rows, never ``queries x collection``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quiver.functions.scoring import BestRows, count_better, list_matrix
from quiver.functions.vector import DIM
from quiver.operators.nearest import BROADCAST_BUDGET

# Vectors per block where the query side is too large to broadcast.
VECTORS_PER_BLOCK = 200_000


def _query_arrays(tbl: pa.Table, dim: int):
    """``(ids, matrix, norms, k)`` of a table of queries."""
    return (tbl.column("__qid").to_numpy(), list_matrix(tbl.column("__q"), dim), tbl.column("__qn").to_numpy(),
            tbl.column("__k").to_numpy().astype(np.int64))


def _local_topk(queries, batches, dim: int, highest_id_ties: bool, exclude_self: bool):
    """The best ``k`` rows of some Arrow batches for every query: at most one batch."""
    qids, qmat, qnorm, qk = queries
    sign = -1 if highest_id_ties else 1
    best = BestRows(qmat, qnorm, qk, own=sign * qids if exclude_self else None)
    for b in batches:
        if b.num_rows and len(qids):
            best.add(list_matrix(b.column("__v"), dim), sign * b.column("__id").to_numpy(zero_copy_only=False),
                     b.column("__n").to_numpy(zero_copy_only=False))
    qi, key, score = best.result()
    if len(qi):
        yield pa.RecordBatch.from_arrays([pa.array(qids[qi]), pa.array(sign * key), pa.array(score), pa.array(qk[qi])],
                                         names=["query_id", "vec_id", "score", "__k"])


def _score_all(few: DataFrame, vectors: DataFrame, key: str, few_bytes: int, budget_bytes: int, arrays, score, schema) -> DataFrame:
    """``score(arrays(table of few rows), batches of vectors)`` over every pair of a row in ``few`` and a vector.

    ``few`` is broadcast where its ``few_bytes`` fit the budget, and the vectors are scored
    where they are read. Beyond it both sides are dealt into blocks, and each
    pair of blocks is one task of its own; nothing passes through the driver.
    """
    if few_bytes <= budget_bytes:
        shared = few.sparkSession.sparkContext.broadcast(arrays(few.toArrow()))
        return vectors.mapInArrow(lambda batches: score(shared.value, batches), schema)
    blocks = math.ceil(few_bytes / budget_bytes)
    vector_blocks = max(1, math.ceil(vectors.count() / VECTORS_PER_BLOCK))

    def dealt(df: DataFrame, column: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64(column), F.lit(n_own)).cast("int")).withColumn(other, every)

    left = dealt(few, key, "__qb", blocks, "__vb", vector_blocks).groupBy("__qb", "__vb")
    right = dealt(vectors, "__id", "__vb", vector_blocks, "__qb", blocks).groupBy("__qb", "__vb")
    empty = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def block(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = list(score(arrays(queries), rows.to_batches())) if queries.num_rows and rows.num_rows else []
        return pa.Table.from_batches(found).cast(empty) if found else empty.empty_table()

    return left.cogroup(right).applyInArrow(block, schema)


def exact_topk(
    queries: DataFrame,
    vectors: DataFrame,
    *,
    query_id: str = "query_id",
    query: str = "query",
    query_norm: str = "qnorm",
    k_col: str = "top_k",
    vec_id: str = "vec_id",
    vec: str = "embedding",
    vec_norm: str = "norm",
    highest_id_ties: bool = False,
    exclude_self: bool = False,
    dim: int = DIM,
    budget_bytes: int = BROADCAST_BUDGET,
) -> DataFrame:
    """Exact top-k cosine neighbours of every query: ``(query_id, rank, vec_id, score)``.

    Queries and vectors must be valid and ``k_col`` at least 1.  Ties go to
    the lowest vec_id (or the highest with ``highest_id_ties``).  With
    ``exclude_self`` a vector never matches the query of the same id.
    """
    q = queries.select(F.col(query_id).alias("__qid"), F.col(query).alias("__q"),
                       F.col(query_norm).alias("__qn"), F.col(k_col).cast("int").alias("__k"))
    v = vectors.select(F.col(vec_id).alias("__id"), F.col(vec).alias("__v"), F.col(vec_norm).alias("__n"))
    schema = T.StructType.fromDDL("query_id long, vec_id long, score double, __k long")

    def score(arrays, batches):
        return _local_topk(arrays, batches, dim, highest_id_ties, exclude_self)

    allp = _score_all(q, v, "__qid", q.count() * (dim * 8 + 32), budget_bytes, lambda tbl: _query_arrays(tbl, dim), score, schema)
    tie = F.col("vec_id").desc() if highest_id_ties else F.col("vec_id").asc()
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), tie)
    return (allp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("__k"))
            .select(F.col("query_id").alias(query_id), "rank", "vec_id", "score"))


def _target_arrays(tbl: pa.Table, dim: int):
    """``(query_ids, matrix, norms, first target of each query, target scores, target ids)``."""
    scores, ids = tbl.column("scores").combine_chunks(), tbl.column("ids").combine_chunks()
    first = np.r_[0, np.cumsum(scores.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
    return (tbl.column("query_id").to_numpy(), list_matrix(tbl.column("query"), dim), tbl.column("qnorm").to_numpy(),
            first, scores.flatten().to_numpy(), ids.flatten().to_numpy())


def _local_counts(targets, batches, dim: int):
    query_ids, qmat, qnorm, first, t_score, t_id = targets
    total = np.zeros(len(t_id), dtype=np.int64)
    for b in batches:
        if b.num_rows and len(t_id):
            total += count_better(list_matrix(b.column("__v"), dim), b.column("__id").to_numpy(zero_copy_only=False),
                                  b.column("__n").to_numpy(zero_copy_only=False), qmat, qnorm, first, t_score, t_id)
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, np.diff(first))), pa.array(t_id), pa.array(total)],
                                     names=["query_id", "vec_id", "n_better"])


def true_positions(
    targets: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    *,
    dim: int = DIM,
    budget_bytes: int = BROADCAST_BUDGET,
) -> DataFrame:
    """Zero-based true rank of chosen ``(query_id, vec_id)`` pairs.

    ``targets`` holds distinct ``(query_id, vec_id, score)`` of valid queries
    and valid stored rows, with ``score`` their exact cosine.  ``queries`` is
    ``(query_id, query, qnorm)``; ``vectors`` is ``(vec_id, embedding, norm)``.
    The position counts the stored rows with a higher cosine, or an equal one
    and a lower vec_id.  Each task counts for its own split and the partial
    counts are summed, so no task ever holds a whole ranking.
    """
    v = vectors.select(F.col("vec_id").alias("__id"), F.col("embedding").alias("__v"), F.col("norm").alias("__n"))
    # One row per query, so that its vector is held and compared once however many targets it has.
    wanted = targets.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("t"))
    tq = wanted.join(queries.select("query_id", "query", "qnorm"), "query_id").select(
        "query_id", "query", "qnorm", F.col("t.score").alias("scores"), F.col("t.vec_id").alias("ids"))
    n = targets.agg(F.count(F.lit(1)).alias("targets"), F.countDistinct("query_id").alias("queries")).first()
    allp = _score_all(tq, v, "query_id", n["queries"] * (dim * 8 + 32) + n["targets"] * 16, budget_bytes, lambda tbl: _target_arrays(tbl, dim),
                      lambda arrays, batches: _local_counts(arrays, batches, dim),
                      T.StructType.fromDDL("query_id long, vec_id long, n_better long"))
    counts = allp.groupBy("query_id", "vec_id").agg(F.sum("n_better").alias("true_pos"))
    return targets.join(counts, ["query_id", "vec_id"]).select("query_id", "vec_id", "true_pos", "score")
