"""Inverted-file index: cells, codes, postings and approximate search.

A stored model is two small tables: ``centroids(cell_id, centroid)`` with
byte codes (value = code / 255) and ``codewords(cell_id, code, codeword)``,
one codebook per cell.  A valid vector's *cell* is the centroid of highest
cosine; its *code* is the codeword of its cell of highest cosine.  A
*posting* is ``(cell_id, code, vec_id)`` plus the vector itself, so that
reranking reads only the probed cells.

Approximate search for a query of ``k`` wanted rows:

1. probe the ``n_probe`` cells of highest centroid cosine;
2. score the query against each probed cell's codewords (a few per cell);
3. per probed cell keep the ``shortlist`` postings of highest codeword score,
   ties to the lowest vec_id.  All postings that share a code tie, so this is
   decided on per-code counts first and only the chosen codes' postings are
   joined in;
4. rescore the shortlist by the true cosine and keep the best ``k``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.functions import vector as V
from quiver.operators.nearest import BROADCAST_BUDGET, nearest_centers
from quiver.operators.pairs import pair_cosine

# Row count above which the larger size tier applies.
TIER_1 = 1_000_000
TIER_2 = 10_000_000
# Effectively "every codeword of the cell" for a per-row k.
_ALL = 1 << 30


def centroid_vectors(ivf_centroids: DataFrame) -> DataFrame:
    """Byte-coded centroids as ``(cell_id, centroid ARRAY<DOUBLE>, norm)``."""
    c = ivf_centroids.select("cell_id", F.transform("centroid", lambda x: x.cast("double") / F.lit(255.0)).alias("centroid"))
    return c.withColumn("norm", V.l2_norm("centroid"))


def matchable(centroids: DataFrame, dim: int = V.DIM) -> DataFrame:
    """Centroids that a cosine can select: full length, finite, non-zero."""
    return centroids.where(V.is_valid("centroid", dim))


def usable_codewords(codewords: DataFrame, dim: int = V.DIM) -> DataFrame:
    """Codewords a cosine can select (full length, finite, non-zero)."""
    return codewords.where(V.is_valid("codeword", dim)).select("cell_id", "code", "codeword")


def valid_vectors(df: DataFrame, vec: str = "embedding", dim: int = V.DIM) -> DataFrame:
    """Valid rows only, with their ``norm``."""
    return df.where(V.is_valid(vec, dim)).withColumn("norm", V.l2_norm(vec))


def valid_queries(queries: DataFrame, dim: int = V.DIM) -> DataFrame:
    """Answerable queries: a valid vector and ``top_k >= 1``; adds ``qnorm``."""
    return (queries.where(V.is_valid("query", dim) & (F.col("top_k") >= 1))
            .withColumn("query", F.col("query").cast("array<double>"))
            .withColumn("qnorm", V.l2_norm("query")))


def assign_cells(vectors: DataFrame, centroids: DataFrame, keep: list[str] | None = None,
                 dim: int = V.DIM, budget_bytes: int = BROADCAST_BUDGET) -> DataFrame:
    """Cell of every valid vector: ``keep`` + ``cell_id`` + ``score`` (its cosine)."""
    keep = keep or ["vec_id"]
    return nearest_centers(vectors, matchable(centroids, dim), vec="embedding", center_id="cell_id",
                           center_vec="centroid", keep=keep, k=1, dim=dim, budget_bytes=budget_bytes)


def encode(assigned: DataFrame, codewords: DataFrame, keep: list[str] | None = None,
           dim: int = V.DIM, budget_bytes: int = BROADCAST_BUDGET) -> DataFrame:
    """Code of every assigned vector within its own cell (NULL without a codebook).

    ``assigned`` holds ``cell_id`` and ``embedding``; output is ``keep`` +
    ``code`` + ``code_score``.
    """
    keep = keep or ["vec_id", "cell_id"]
    return nearest_centers(assigned, usable_codewords(codewords, dim), vec="embedding", center_id="code",
                           center_vec="codeword", keep=keep, k=1, group="cell_id", score="code_score",
                           keep_unmatched=True, dim=dim, budget_bytes=budget_bytes)


def postings(vectors: DataFrame, centroids: DataFrame, codewords: DataFrame, dim: int = V.DIM,
             budget_bytes: int = BROADCAST_BUDGET, extra: list[str] | None = None) -> DataFrame:
    """Postings of every valid row: vec_id, cell_id, cell_score, code, code_score, embedding, norm.

    ``vectors`` are raw rows; invalid ones are left out.
    """
    extra = extra or []
    valid = valid_vectors(vectors, dim=dim)
    assigned = assign_cells(valid, centroids, keep=["vec_id", "embedding", "norm"] + extra, dim=dim,
                            budget_bytes=budget_bytes).withColumnRenamed("score", "cell_score")
    return encode(assigned, codewords, keep=["vec_id", "cell_id", "cell_score", "embedding", "norm"] + extra,
                  dim=dim, budget_bytes=budget_bytes)


def n_probe_expr(k, n_valid: int, n_cells: int):
    """Default probe count: ``min(L, max(5, 10k))``, or ``7k`` above 1,000,000 rows."""
    per_k = 10 if n_valid <= TIER_1 else 7
    return F.least(F.lit(n_cells), F.greatest(F.lit(5), k * F.lit(per_k))).cast("int")


def probe_cells(queries: DataFrame, centroids: DataFrame, n_valid: int, n_cells: int,
                n_probe: int | None = None, dim: int = V.DIM,
                budget_bytes: int = BROADCAST_BUDGET) -> DataFrame:
    """Cells each valid query probes: ``(query_id, probe_rank, cell_id, score)``.

    ``queries`` are valid (see :func:`valid_queries`).  ``n_probe`` overrides
    the default (still at most the stored cell count).
    """
    if n_probe is None:
        npe = n_probe_expr(F.col("top_k"), n_valid, n_cells)
    else:
        npe = F.least(F.lit(n_cells), F.lit(int(n_probe))).cast("int")
    q = queries.withColumn("__np", npe).withColumnRenamed("query", "embedding")
    return nearest_centers(q, matchable(centroids, dim), vec="embedding", center_id="cell_id",
                           center_vec="centroid", keep=["query_id"], k_col="__np", rank="probe_rank",
                           dim=dim, budget_bytes=budget_bytes).select("query_id", "probe_rank", "cell_id", "score")


def codeword_scores(probes: DataFrame, queries: DataFrame, codewords: DataFrame, dim: int = V.DIM,
                    budget_bytes: int = BROADCAST_BUDGET) -> DataFrame:
    """Cosine of each query with every codeword of each cell it probes.

    Output: ``(query_id, cell_id, probe_rank, code, approx_score)``.
    """
    pq = probes.select("query_id", "cell_id", "probe_rank").join(
        queries.select("query_id", F.col("query").alias("embedding")), "query_id")
    return (nearest_centers(pq, usable_codewords(codewords, dim), vec="embedding", center_id="code",
                            center_vec="codeword", keep=["query_id", "cell_id", "probe_rank"], k=_ALL,
                            group="cell_id",
                            score="approx_score", dim=dim, budget_bytes=budget_bytes))


def shortlist_candidates(probes: DataFrame, queries: DataFrame, posts: DataFrame, codewords: DataFrame,
                         shortlist: int | None = None, with_vectors: bool = False, dim: int = V.DIM,
                         budget_bytes: int = BROADCAST_BUDGET) -> DataFrame:
    """Per query and probed cell, the best postings by codeword score.

    Keeps ``shortlist`` (default ``20 * top_k``) postings per (query, cell),
    ties to the lowest vec_id.  Output: ``(query_id, cell_id, probe_rank,
    pos, vec_id, approx_score)`` and, with ``with_vectors``, ``embedding``
    and ``norm``.
    """
    scores = codeword_scores(probes, queries, codewords, dim, budget_bytes)
    coded = posts.where(F.col("code").isNotNull())
    counts = coded.groupBy("cell_id", "code").agg(F.count(F.lit(1)).alias("__n"))
    limit = (F.col("top_k") * F.lit(20)) if shortlist is None else F.lit(int(shortlist))
    qk = queries.select("query_id", "top_k")
    scored = scores.join(counts, ["cell_id", "code"]).join(qk, "query_id").withColumn("__limit", limit)
    w = Window.partitionBy("query_id", "cell_id").orderBy(F.col("approx_score").desc())
    upto = F.sum("__n").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    peers = F.sum("__n").over(w.rangeBetween(Window.currentRow, Window.currentRow))
    chosen = (scored.withColumn("__before", upto - peers).where(F.col("__before") < F.col("__limit"))
              .select("query_id", "cell_id", "probe_rank", "code", "approx_score", "__limit", "__before"))
    cols = ["cell_id", "code", "vec_id"] + (["embedding", "norm"] if with_vectors else [])
    # All rows of a code tie on approx_score, so a code can only ever give its lowest-id
    # (limit - before) rows.  Keeping each code's first `need` rows is a row_number filter with a
    # literal, which Spark applies partially before the shuffle: a hot code never reaches one task whole.
    if shortlist is None:
        need = 20 * int(queries.agg(F.max("top_k")).first()[0] or 0)
    else:
        need = int(shortlist)
    wc = Window.partitionBy("cell_id", "code").orderBy("vec_id")
    firsts = coded.select(*cols).withColumn("__rin", F.row_number().over(wc)).where(F.col("__rin") <= need)
    cand = (chosen.join(firsts, ["cell_id", "code"])
            .where(F.col("__rin") <= F.col("__limit") - F.col("__before")))
    w2 = Window.partitionBy("query_id", "cell_id").orderBy(F.col("approx_score").desc(), F.col("vec_id").asc())
    out = cand.withColumn("pos", F.row_number().over(w2)).where(F.col("pos") <= F.col("__limit"))
    sel = (["query_id", "cell_id", "probe_rank", "pos", "vec_id", "approx_score"]
           + (["embedding", "norm"] if with_vectors else []))
    return out.select(*sel)


def true_scores(cands: DataFrame, queries: DataFrame, dim: int = V.DIM) -> DataFrame:
    """True cosine of each shortlisted row: ``(query_id, vec_id, probe_rank, top_k, score)``."""
    j = cands.select("query_id", "vec_id", "probe_rank", "embedding", "norm").join(
        queries.select("query_id", "query", "qnorm", "top_k"), "query_id")
    return pair_cosine(j, "query", "embedding", keep=["query_id", "vec_id", "probe_rank", "top_k"],
                       out="score", norm_a="qnorm", norm_b="norm", dim=dim)


def best_k(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Best ``top_k`` rows per query (and ``by``), ties lowest vec_id, ranked from 1."""
    keys = ["query_id"] + (by or [])
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("vec_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("top_k"))
            .select(*(by or []), "query_id", "rank", "vec_id", "score"))


def rerank(cands: DataFrame, queries: DataFrame, dim: int = V.DIM) -> DataFrame:
    """Rescore shortlisted rows by true cosine and keep the best ``top_k`` per query."""
    return best_k(true_scores(cands, queries, dim))


def cell_count_defaults(n: int) -> int:
    """Default cell count for ``n`` valid rows (at least 1, at most ``n``; 0 when empty).

    ``floor(sqrt(n))`` up to 1,000,000 rows, ``floor(sqrt(n/6))`` up to
    10,000,000, else ``floor(sqrt(n/2)) // 3``.
    """
    if n <= 0:
        return 0
    if n <= TIER_1:
        cells = math.isqrt(n)
    elif n <= TIER_2:
        cells = math.isqrt(n // 6)
    else:
        return max(1, min(n, math.isqrt(n // 2))) // 3
    return max(1, min(n, cells))


def codewords_for(n_members: int, n_total: int) -> int:
    """Codewords for a cell of ``n_members`` rows in a collection of ``n_total``.

    ``floor(4*sqrt(n))`` up to 1,000,000 rows in the collection,
    ``floor(sqrt(n))`` up to 10,000,000, else ``floor(sqrt(n/3))``; within 1..n.
    """
    if n_members <= 0:
        return 0
    if n_total <= TIER_1:
        m = math.isqrt(16 * n_members)
    elif n_total <= TIER_2:
        m = math.isqrt(n_members)
    else:
        m = math.isqrt(n_members // 3)
    return min(n_members, max(1, m))


def codewords_expr(n_members, n_total: int):
    """:func:`codewords_for` as a column expression over a member-count column."""
    n = n_members.cast("double")
    if n_total <= TIER_1:
        m = F.floor(F.lit(4.0) * F.sqrt(n))
    elif n_total <= TIER_2:
        m = F.floor(F.sqrt(n))
    else:
        m = F.floor(F.sqrt(F.floor(n / F.lit(3.0))))
    return F.least(n_members, F.greatest(F.lit(1), m)).cast("int")
