"""Nearest centres: score every row of a large table against a small set of centres.

This is the join behind cell assignment, probing, encoding and Lloyd steps.
The centres are collected and broadcast only after their size is checked
against ``budget_bytes``; beyond it they are split into blocks (one scan per
block, best kept per row) or, for per-cell centre sets, co-grouped with the
rows by cell in salted pieces.  The large side is never shuffled on the fast
path: each Arrow batch is scored where it is read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.functions.scoring import list_matrix, top_matches
from quiver.functions.vector import DIM
from quiver.session import materialize

# Default ceiling for anything collected to the driver and broadcast.
BROADCAST_BUDGET = 128 * 1024 * 1024


def _collect_centers(centers: DataFrame, center_id: str, vec: str, group: str | None, dim: int):
    """Centres as ``{group: (ids, matrix)}``; ``None`` is the only group when ungrouped."""
    cols = [center_id, vec] + ([group] if group else [])
    tbl = centers.select(*cols).toArrow()
    ids = tbl.column(center_id).to_numpy()
    mat = list_matrix(tbl.column(vec), dim)
    if group is None:
        order = np.argsort(ids, kind="stable")
        return {None: (ids[order], np.ascontiguousarray(mat[order]))}
    groups = tbl.column(group).to_numpy()
    out = {}
    order = np.lexsort((ids, groups))
    groups, ids, mat = groups[order], ids[order], mat[order]
    bounds = np.r_[0, np.flatnonzero(np.diff(groups)) + 1, len(groups)]
    for s, e in zip(bounds[:-1], bounds[1:]):
        if e > s:
            out[groups[s].item()] = (ids[s:e], np.ascontiguousarray(mat[s:e]))
    return out


def _out_schema(points: DataFrame, keep: list[str], center_id: str, center_type, score: str, rank: str | None):
    fields = [points.schema[c] for c in keep]
    fields.append(T.StructField(center_id, center_type))
    fields.append(T.StructField(score, T.DoubleType()))
    if rank:
        fields.append(T.StructField(rank, T.IntegerType()))
    return T.StructType(fields)


def _make_scorer(bc, vec, keep, k, k_col, group, metric, dim, center_arrow, keep_unmatched, rank):
    def score_batches(batches):
        table = bc.value
        for b in batches:
            if b.num_rows == 0:
                continue
            pts = list_matrix(b.column(vec), dim)
            kk = (b.column(k_col).to_numpy(zero_copy_only=False).astype(np.int64)
                  if k_col else np.full(b.num_rows, k, dtype=np.int64))
            if group is None:
                items = [(np.arange(b.num_rows), table.get(None))]
            else:
                g = b.column(group).to_numpy(zero_copy_only=False)
                order = np.argsort(g, kind="stable")
                gs = g[order]
                bounds = np.r_[0, np.flatnonzero(gs[1:] != gs[:-1]) + 1, len(gs)]
                items = [(order[s:e], table.get(gs[s].item())) for s, e in zip(bounds[:-1], bounds[1:])]
            take, cids, scores, ranks, miss = [], [], [], [], []
            for idx, entry in items:
                if entry is None:
                    miss.append(idx)
                    continue
                ids, mat = entry
                qi, ci, sc, rk = top_matches(pts[idx], mat, ids, kk[idx], metric)
                take.append(idx[qi])
                cids.append(ids[ci])
                scores.append(sc)
                ranks.append(rk + 1)
            n_hit = sum(len(t) for t in take)
            if keep_unmatched:
                take.extend(miss)
            if not take:
                continue
            rows = np.concatenate(take)
            hit = np.arange(len(rows)) < n_hit
            pad = len(rows) - n_hit
            c = np.r_[np.concatenate(cids) if cids else np.zeros(0, np.int64), np.zeros(pad, np.int64)]
            sc = np.r_[np.concatenate(scores) if scores else np.zeros(0), np.zeros(pad)]
            rk = np.r_[np.concatenate(ranks) if ranks else np.zeros(0, np.int64), np.zeros(pad, np.int64)]
            idx_arr = pa.array(rows)
            cols = [b.column(col).take(idx_arr) for col in keep]
            cols.append(pa.array(c.astype(np.int64), mask=~hit).cast(center_arrow))
            cols.append(pa.array(sc, mask=~hit))
            names = keep + ["__c", "__s"]
            if rank:
                cols.append(pa.array(rk.astype(np.int32), mask=~hit))
                names.append("__r")
            yield pa.RecordBatch.from_arrays(cols, names=names)
    return score_batches


def nearest_centers(
    points: DataFrame,
    centers: DataFrame,
    *,
    vec: str,
    center_id: str,
    center_vec: str,
    keep: list[str],
    k: int = 1,
    k_col: str | None = None,
    metric: str = "cos",
    group: str | None = None,
    score: str = "score",
    rank: str | None = None,
    keep_unmatched: bool = False,
    dim: int = DIM,
    budget_bytes: int = BROADCAST_BUDGET,
) -> DataFrame:
    """For each row of ``points``, its best ``k`` centres (or ``k_col`` per row).

    ``metric`` is ``"cos"`` (highest cosine) or ``"l2"`` (least squared
    distance); ties go to the lowest centre id.  With ``group`` set, a row is
    scored only against centres of its own group (a cell's codebook).  Rows
    must hold valid vectors.  Output: ``keep`` columns, ``center_id``,
    ``score`` and, when ``rank`` is named, the rank from 1.  With
    ``keep_unmatched`` a row whose group has no centre is kept with NULLs.
    """
    center_type = centers.schema[center_id].dataType
    n_centers = centers.count()
    size = n_centers * dim * 8
    if size <= budget_bytes:
        return _broadcast_pass(points, centers, vec, center_id, center_vec, keep, k, k_col, metric,
                               group, score, rank, keep_unmatched, dim, center_type)
    if group is None:
        return _blocked(points, centers, n_centers, vec, center_id, center_vec, keep, k, k_col,
                        metric, score, rank, dim, center_type, budget_bytes)
    return _cogrouped(points, centers, vec, center_id, center_vec, keep, k, k_col, metric, group,
                      score, rank, keep_unmatched, dim, center_type, budget_bytes)


def _broadcast_pass(points, centers, vec, center_id, center_vec, keep, k, k_col, metric, group,
                    score, rank, keep_unmatched, dim, center_type):
    spark = points.sparkSession
    table = _collect_centers(centers, center_id, center_vec, group, dim)
    bc = spark.sparkContext.broadcast(table)
    needed = list(dict.fromkeys(keep + [vec] + ([k_col] if k_col else []) + ([group] if group else [])))
    src = points.select(*needed)
    center_arrow = pa.int32() if isinstance(center_type, T.IntegerType) else pa.int64()
    fn = _make_scorer(bc, vec, keep, k, k_col, group, metric, dim, center_arrow, keep_unmatched, rank)
    schema = _out_schema(src, keep, "__c", center_type, "__s", "__r" if rank else None)
    out = src.mapInArrow(fn, schema)
    out = out.withColumnRenamed("__c", center_id).withColumnRenamed("__s", score)
    if rank:
        out = out.withColumnRenamed("__r", rank)
    return out


def _blocked(points, centers, n_centers, vec, center_id, center_vec, keep, k, k_col, metric, score,
             rank, dim, center_type, budget_bytes):
    """Centres beyond the budget: one broadcast pass per block, then the best ``k`` per row.

    Rows get a number of their own, fixed by writing them, since several may be equal in all of ``keep``.
    """
    needed = dict.fromkeys(keep + [vec] + ([k_col] if k_col else []))
    points = materialize(points.select(*needed, F.monotonically_increasing_id().alias("__row")))
    n_blocks = math.ceil(n_centers * dim * 8 / budget_bytes)
    blk = F.pmod(F.xxhash64(F.col(center_id)), F.lit(n_blocks))
    # Each block pass carries the per-row k along, for the final cut across blocks.
    carry = [*keep, *([k_col] if k_col and k_col not in keep else []), "__row"]
    parts = []
    for b in range(n_blocks):
        part = centers.where(blk == b)
        parts.append(_broadcast_pass(points, part, vec, center_id, center_vec, carry, k, k_col, metric,
                                     None, score, "__blk_rank", False, dim, center_type))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    order = F.col(score).desc() if metric == "cos" else F.col(score).asc()
    w = Window.partitionBy("__row").orderBy(order, F.col(center_id).asc())
    limit = F.col(k_col) if k_col else F.lit(k)
    out = allp.withColumn("__rk", F.row_number().over(w)).where(F.col("__rk") <= limit)
    out = out.drop("__blk_rank", *[c for c in carry if c not in keep])
    if rank:
        return out.withColumnRenamed("__rk", rank)
    return out.drop("__rk")


def _cogrouped(points, centers, vec, center_id, center_vec, keep, k, k_col, metric, group, score,
               rank, keep_unmatched, dim, center_type, budget_bytes, rows_per_piece: int = 200_000):
    """Per-group centre sets beyond the budget: co-group rows and centres by group.

    A hot group is cut into pieces of about ``rows_per_piece`` rows by hashing
    the row key; its centres are repeated once per piece, so no task holds
    more than one piece of rows.
    """
    counts = points.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    pieces = counts.select(group, F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(rows_per_piece))).cast("int").alias("__pieces"))
    pts = (points.join(F.broadcast(pieces), group)
           .withColumn("__piece", F.pmod(F.xxhash64(*[F.col(c) for c in keep]), F.col("__pieces")).cast("int")))
    cts = (centers.join(F.broadcast(pieces), group)
           .withColumn("__piece", F.explode(F.sequence(F.lit(0), F.col("__pieces") - 1)))
           .select(group, "__piece", center_id, center_vec))
    needed = list(dict.fromkeys(keep + [vec, group, "__piece"] + ([k_col] if k_col else [])))
    pts = pts.select(*needed)
    out_fields = [pts.schema[c] for c in keep] + [
        T.StructField(center_id, center_type), T.StructField(score, T.DoubleType())]
    if rank:
        out_fields.append(T.StructField(rank, T.IntegerType()))
    out_schema = T.StructType(out_fields)
    center_arrow = pa.int32() if isinstance(center_type, T.IntegerType) else pa.int64()
    names = keep + [center_id, score] + ([rank] if rank else [])

    def assemble(left: pa.Table, idx: np.ndarray, ids, sc, rk, hit: bool) -> pa.Table:
        take = pa.array(idx, pa.int64())
        cols = [left.column(c).take(take) for c in keep]
        n = len(idx)
        mask = None if hit else np.ones(n, bool)
        cols.append(pa.array(np.asarray(ids, np.int64), mask=mask).cast(center_arrow))
        cols.append(pa.array(np.asarray(sc, np.float64), mask=mask))
        if rank:
            cols.append(pa.array(np.asarray(rk, np.int64), mask=mask).cast(pa.int32()))
        return pa.Table.from_arrays(cols, names=names)

    def per_piece(left: pa.Table, right: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        if left.num_rows == 0:
            return assemble(left, none, none, np.zeros(0), none, True)
        if right.num_rows == 0:
            if not keep_unmatched:
                return assemble(left, none, none, np.zeros(0), none, True)
            n = left.num_rows
            return assemble(left, np.arange(n), np.zeros(n, np.int64), np.zeros(n), np.zeros(n, np.int64), False)
        ids = right.column(center_id).to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        mat = list_matrix(right.column(center_vec), dim)[order]
        p = list_matrix(left.column(vec), dim)
        kk = left.column(k_col).to_numpy().astype(np.int64) if k_col else np.full(left.num_rows, k, np.int64)
        qi, ci, sc, rk = top_matches(p, mat, ids, kk, metric)
        return assemble(left, qi, ids[ci], sc, rk + 1, True)

    return pts.groupBy(group, "__piece").cogroup(cts.groupBy(group, "__piece")).applyInArrow(per_piece, out_schema)
