"""Search jobs: exact and approximate top-k, singly and as joins over a query table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions import vector as V
from quiver.operators import ivf
from quiver.operators.cellwise import exact_by_cells
from quiver.operators.knn import exact_topk
from quiver.plans import sqlparts as _S
from quiver.plans.context import Collection
from quiver.sources.tables import read_table
from quiver.session import materialize

# Probe counts of the search-quality curve.
NPROBE_CURVE = [1, 2, 4, 8, 16, 32]
# Rows that one task returns when postings are fetched.
FETCHED_PER_TASK = 5_000_000


def exact_batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top-k cosine neighbours of every valid query over every valid stored row.

    A k-nearest-neighbour join: ``(query_id, rank, vec_id, score)``, ties to
    the lowest vec_id; invalid queries and ``top_k < 1`` give no rows.
    """
    c = Collection(spark, data_dir)
    return c.exact(c.valid_queries)


def exact_topk_highest_id_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`exact_batch_search`, but equal cosines go to the highest vec_id first."""
    c = Collection(spark, data_dir)
    return c.exact(c.valid_queries, highest_id_ties=True)


def ann_batch_search(spark: SparkSession, data_dir: str, output: str | None = None,
                     n_probe: int | None = None, shortlist: int | None = None) -> DataFrame:
    """Approximate top-k for every valid query with the stored index; writes the results table.

    Probes ``n_probe`` cells (default ``min(L, max(5, 10k))``), keeps
    ``shortlist`` postings per cell by codeword score (default ``20k``),
    reranks them by true cosine.  The results are written to ``output``
    (a new folder under the checkpoint folder by default) and read back.
    """
    c = Collection(spark, data_dir)
    res = c.ann(c.valid_queries, n_probe, shortlist)
    out = output or c.scratch("ann-results")
    res.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _search_by_cells(c: Collection, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    members = ivf.assign_cells(c.valid, c.centroids, keep=["vec_id", "embedding", "norm"], dim=c.dim, budget_bytes=c.budget)
    return exact_by_cells(queries, materialize(members.withColumnRenamed("score", "cell_score")), c.centroids, c.n_cells, dim=c.dim, budget_bytes=c.budget)


def exact_cell_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of :func:`exact_batch_search`, found without comparing queries with cells that can't hold one."""
    c = Collection(spark, data_dir)
    return _search_by_cells(c, materialize(c.valid_queries))[0]


def skipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the collection exact search by cells reads: ``(query_id, top_k, cells, rows, skipped_share)`` per query."""
    c = Collection(spark, data_dir)
    queries = materialize(c.valid_queries)
    read = _search_by_cells(c, queries)[1].groupBy("query_id").agg(F.count(F.lit(1)).alias("cells"), F.sum("n_rows").alias("rows"))
    return queries.select("query_id", "top_k").join(read, "query_id").withColumn("skipped_share", 1 - F.col("rows") / F.lit(c.n_valid))


def _batch_queries(c: Collection) -> DataFrame:
    """Answerable queries that name load batches, with the distinct ``batches`` they may return rows from."""
    chosen = c.table("query_batches").groupBy("query_id").agg(F.collect_set("batch_id").alias("batches"))
    return c.valid_queries.join(chosen, "query_id")


def _filtered_report(c: Collection, queries: DataFrame, results: DataFrame) -> DataFrame:
    per_batch = c.valid.groupBy("batch_id").agg(F.count(F.lit(1)).alias("__n"))
    allowed = (queries.select("query_id", F.explode("batches").alias("batch_id")).join(per_batch, "batch_id")
               .groupBy("query_id").agg(F.sum("__n").alias("allowed_rows")))
    found = results.groupBy("query_id").agg(F.count(F.lit(1)).alias("found"))
    out = queries.select("query_id", "top_k").join(allowed, "query_id", "left").join(found, "query_id", "left")
    return out.fillna(0, ["allowed_rows", "found"])


def ann_search_filtered(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Approximate top-k among the rows of the load batches that each query names in ``query_batches``.

    Cells are probed as in :func:`ann_batch_search`, but only rows of the
    query's batches compete for the shortlists, so that other rows can't push
    them out.  Queries without batches give no rows.  Writes ``results`` and a
    ``report`` of what each query asked for, could get and got to ``output``
    (a new folder under the checkpoint folder by default).
    """
    c = Collection(spark, data_dir)
    queries = materialize(_batch_queries(c))
    out = output or c.scratch("filtered-search")
    c.ann(queries).write.parquet(f"{out}/results")
    results = spark.read.parquet(f"{out}/results")
    _filtered_report(c, queries, results).write.parquet(f"{out}/report")
    return results


def filtered_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query that names load batches: ``top_k``, valid rows in those batches, and rows that the search found.

    Shows where a filter leaves too little in the probed cells: ``found`` below both other numbers.
    """
    c = Collection(spark, data_dir)
    out = c.scratch("filtered-search")
    ann_search_filtered(spark, data_dir, out)
    return spark.read.parquet(f"{out}/report")


def _check_single(query, k: int, dim: int):
    if k is None or int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if query is None:
        raise ValueError("query is NULL")
    vals = [float(x) for x in query]
    if len(vals) != dim:
        raise ValueError(f"query has {len(vals)} elements, expected {dim}")
    if not all(math.isfinite(x) for x in vals):
        raise ValueError("query holds NaN or infinite values")
    if sum(x * x for x in vals) <= 0:
        raise ValueError("query has norm 0")
    return vals


def _single_queries(c: Collection, query, k: int) -> DataFrame:
    """One query row: the given vector, or by default the first valid stored query (by id, then vector)."""
    if query is None:
        first = c.valid_queries.orderBy("query_id", "query").limit(1)
        return first.select(F.lit(0).cast("long").alias("query_id"), "query", "qnorm",
                            F.lit(int(k)).alias("top_k"))
    vals = _check_single(query, k, c.dim)
    df = c.spark.createDataFrame([(0, vals, int(k))], "query_id long, query array<double>, top_k int")
    return df.withColumn("qnorm", V.l2_norm("query"))


def exact_topk_single(spark: SparkSession, data_dir: str, query=None, k: int = 5) -> DataFrame:
    """Exact top-k for one query vector: ``(rank, vec_id, score)``.

    ``k < 1`` or an invalid query raise ``ValueError``.  Without a query the
    first valid stored query is used.
    """
    c = Collection(spark, data_dir)
    if k is None or int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    return c.exact(_single_queries(c, query, k)).select("rank", "vec_id", "score")


def ann_topk_single(spark: SparkSession, data_dir: str, query=None, k: int = 5,
                    n_probe: int | None = None, shortlist: int | None = None) -> DataFrame:
    """Approximate top-k for one query vector with the stored index: ``(rank, vec_id, score)``."""
    c = Collection(spark, data_dir)
    if k is None or int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    return c.ann(_single_queries(c, query, k), n_probe, shortlist).select("rank", "vec_id", "score")


def flagship_nearest_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings most cosine-similar to the embedding of vec_id 0, itself included.

    Reads the ``embeddings`` table, whose dimension is that of the query.
    """
    emb = read_table(spark, data_dir, "embeddings")
    q = emb.where(F.col("vec_id") == 0)
    row = q.select(F.size("embedding").alias("n")).first()
    if row is None or row["n"] is None or row["n"] <= 0:
        return spark.createDataFrame([], "rank int, vec_id bigint, score double")
    dim = int(row["n"])
    queries = ivf.valid_queries(q.select(F.lit(0).cast("long").alias("query_id"),
                                         F.col("embedding").alias("query"), F.lit(5).alias("top_k")), dim)
    vectors = ivf.valid_vectors(emb, dim=dim).select("vec_id", "embedding", "norm")
    return exact_topk(queries, vectors, dim=dim).select("rank", "vec_id", "score")


def probe_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid query, the cells it probes, ranked by centroid cosine."""
    c = Collection(spark, data_dir)
    return ivf.probe_cells(c.valid_queries, c.centroids, c.n_valid, c.n_cells, None, c.dim, c.budget)


def fetch_postings(spark: SparkSession, data_dir: str, postings_dir: str | None = None) -> DataFrame:
    """For every query, the postings of the cells it probes, NULL codes included.

    Postings are stored partitioned by cell; the read is restricted to the
    probed cells so other cells' files are never opened (a partition filter).
    """
    c = Collection(spark, data_dir)
    probes = ivf.probe_cells(c.valid_queries, c.centroids, c.n_valid, c.n_cells, None, c.dim, c.budget)
    probes = materialize(probes.select("query_id", "cell_id"))
    path = postings_dir or c.scratch("postings")
    if postings_dir is None:
        c.postings.select("cell_id", "vec_id", "code").hint("rebalance", "cell_id").write.partitionBy("cell_id").parquet(path)
    cells = [r["cell_id"] for r in probes.select("cell_id").distinct().collect()]
    stored = spark.read.parquet(path).where(F.col("cell_id").isin(cells))
    return _pair_by_cell(probes, stored).select("query_id", "cell_id", "vec_id", "code")


def _pair_by_cell(probes: DataFrame, posts: DataFrame, per_task: int = FETCHED_PER_TASK) -> DataFrame:
    """``probes`` joined with the postings of their cells, in tasks of about ``per_task`` joined rows.

    Both sides are small beside what they give, so Spark would join them in a
    few tasks.  A cell that gives more rows is cut into pieces by its postings.
    """
    count = lambda df, name: df.groupBy("cell_id").agg(F.count(F.lit(1)).alias(name))
    sizes = materialize(count(probes, "__q").join(count(posts, "__n"), "cell_id").select("cell_id", (F.col("__q") * F.col("__n")).alias("__rows")))
    pieces = F.broadcast(sizes.select("cell_id", F.ceil(F.col("__rows") / F.lit(per_task)).cast("int").alias("__pieces")))
    tasks = max(math.ceil((sizes.agg(F.sum("__rows")).first()[0] or 0) / per_task), probes.sparkSession.sparkContext.defaultParallelism)
    left = probes.join(pieces, "cell_id").withColumn("__piece", F.explode(F.sequence(F.lit(0), F.col("__pieces") - 1))).drop("__pieces")
    right = posts.join(pieces, "cell_id").withColumn("__piece", F.pmod(F.xxhash64("vec_id"), F.col("__pieces")).cast("int")).drop("__pieces")
    keys = ["cell_id", "__piece"]
    return left.repartition(tasks, *keys).join(right.repartition(tasks, *keys).hint("shuffle_hash"), keys)


def shortlist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query and probed cell, the ``20 * top_k`` postings of best codeword cosine."""
    c = Collection(spark, data_dir)
    probes = ivf.probe_cells(c.valid_queries, c.centroids, c.n_valid, c.n_cells, None, c.dim, c.budget)
    s = ivf.shortlist_candidates(probes, c.valid_queries, c.postings, c.codewords, None, False, c.dim, c.budget)
    return s.select("query_id", "cell_id", "pos", "vec_id", "approx_score")


def _both(c: Collection):
    q = c.valid_queries
    return c.exact(q), c.ann(q)


def score_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, the similarity approximate search gives up against exact search."""
    c = Collection(spark, data_dir)
    ex, an = _both(c)
    ex_stats = ex.groupBy("query_id").agg(F.avg("score").alias("exact_mean"), F.count(F.lit(1)).alias("__n"))
    an_stats = an.groupBy("query_id").agg(F.avg("score").alias("ann_mean"))
    kq = c.valid_queries.select("query_id", "top_k")
    base = ex_stats.join(kq, "query_id").withColumn("__r", F.least(F.col("top_k"), F.col("__n")).cast("int"))
    ex_k = ex.select("query_id", F.col("rank").alias("__r"), F.col("score").alias("__ex"))
    an_k = an.select("query_id", F.col("rank").alias("__r"), F.col("score").alias("__an"))
    out = (base.join(an_stats, "query_id", "left").join(ex_k, ["query_id", "__r"], "left")
           .join(an_k, ["query_id", "__r"], "left"))
    return out.select("query_id", "exact_mean", "ann_mean",
                      (F.col("exact_mean") - F.col("ann_mean")).alias("regret"),
                      (F.col("__ex") - F.col("__an")).alias("kth_gap"))


def precision_against(ex: DataFrame, an: DataFrame, queries: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per query (and ``by``): approximate rows, common ids and precision against exact."""
    by = by or []
    keys = by + ["query_id"]
    ex_q = ex.select("query_id").distinct()
    common = (an.select(*keys, "vec_id").distinct().join(ex.select("query_id", "vec_id"), ["query_id", "vec_id"])
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_common")))
    n_ann = an.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_ann"))
    base = ex_q.join(queries.select("query_id", "top_k"), "query_id")
    if by:
        base = base.withColumn(by[0], F.explode(F.array(*[F.lit(v) for v in NPROBE_CURVE])))
    out = (base.join(n_ann, keys, "left").join(common, keys, "left")
           .fillna(0, ["n_ann", "n_common"]))
    return out.withColumn("precision", F.col("n_common") / F.col("top_k"))


def compare_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, precision at k of approximate against exact search, common ids counted."""
    c = Collection(spark, data_dir)
    ex, an = _both(c)
    out = precision_against(ex, an, c.valid_queries)
    return out.select("query_id", "top_k", F.col("n_ann").cast("int").alias("n_ann"),
                      F.col("n_common").cast("int").alias("n_common"), "precision")


def compare_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate and exact results side by side per query, with each id's cosine."""
    c = Collection(spark, data_dir)
    ex, an = _both(c)
    a = an.select("query_id", "vec_id", F.col("rank").alias("ann_rank"), F.col("score").alias("__sa"))
    e = ex.select("query_id", "vec_id", F.col("rank").alias("exact_rank"), F.col("score").alias("__se"))
    j = a.join(e, ["query_id", "vec_id"], "full_outer")
    return j.select("query_id", "vec_id", "ann_rank", "exact_rank",
                    F.coalesce("__sa", "__se").alias("score"),
                    (F.col("ann_rank").isNotNull() & F.col("exact_rank").isNotNull()).alias("in_both"))


def precision_by_nprobe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision at k of approximate search for 1, 2, 4, ... 32 probed cells.

    The shortlist of a (query, cell) pair does not depend on how many cells
    are probed, so candidates are built once for the widest probe and each
    curve point keeps the candidates of its first ``n_probe`` cells.
    """
    c = Collection(spark, data_dir)
    q = c.valid_queries
    widest = min(max(NPROBE_CURVE), c.n_cells)
    probes = ivf.probe_cells(q, c.centroids, c.n_valid, c.n_cells, widest, c.dim, c.budget)
    cands = ivf.shortlist_candidates(probes, q, c.postings, c.codewords, None, True, c.dim, c.budget)
    scored = ivf.true_scores(cands, q, c.dim)
    curve = F.array(*[F.lit(v) for v in NPROBE_CURVE])
    per_n = scored.withColumn(
        "n_probe", F.explode(F.filter(curve, lambda n: F.col("probe_rank") <= F.least(n, F.lit(c.n_cells)))))
    an = ivf.best_k(per_n, by=["n_probe"])
    ex = c.exact(q)
    prec = precision_against(ex, an, q, by=["n_probe"])
    return (prec.groupBy("n_probe").agg(F.count(F.lit(1)).alias("queries"),
                                        F.avg("precision").alias("mean_precision"),
                                        F.avg("n_ann").cast("double").alias("mean_returned")))


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.

EXACT_BATCH_SEARCH_SQL = f"""
WITH v AS ({_S.valid_rows()}),
q AS ({_S.valid_queries()}),
{_S.exact_ctes()}
SELECT query_id, rank::INTEGER AS rank, vec_id, score FROM ex
"""

EXACT_TOPK_HIGHEST_ID_TIES_SQL = EXACT_BATCH_SEARCH_SQL.replace("ORDER BY score DESC, vec_id)", "ORDER BY score DESC, vec_id DESC)")

ANN_BATCH_SEARCH_SQL = f"""
WITH {_S.postings_ctes()},
{_S.probes_ctes()},
{_S.ann_ctes()}
SELECT query_id, rank::INTEGER AS rank, vec_id, score FROM ann
"""

_BATCH_ROWS = """JOIN vec_rows r ON r.vec_id = post.vec_id
  JOIN (SELECT DISTINCT query_id, batch_id FROM query_batches) b ON b.query_id = probes.query_id AND b.batch_id = r.batch_id"""

ANN_SEARCH_FILTERED_SQL = f"""
WITH {_S.postings_ctes()},
{_S.probes_ctes()},
{_S.ann_ctes(_BATCH_ROWS)}
SELECT query_id, rank::INTEGER AS rank, vec_id, score FROM ann
"""

FILTERED_SEARCH_REPORT_SQL = f"""
WITH {_S.postings_ctes()},
{_S.probes_ctes()},
{_S.ann_ctes(_BATCH_ROWS)},
b AS (SELECT DISTINCT query_id, batch_id FROM query_batches)
SELECT query_id, top_k,
       (SELECT count(*) FROM b JOIN vec_rows r USING (batch_id) JOIN v USING (vec_id) WHERE b.query_id = q.query_id) AS allowed_rows,
       (SELECT count(*) FROM ann WHERE ann.query_id = q.query_id) AS found
FROM q WHERE query_id IN (SELECT query_id FROM b)
"""

PROBE_CELLS_SQL = f"""
WITH v AS ({_S.valid_rows()}),
cn AS ({_S.centroids()}),
{_S.probes_ctes()}
SELECT query_id, probe_rank::INTEGER AS probe_rank, cell_id, score FROM probes
"""


def _self_queries(rows: DataFrame, k: int) -> DataFrame:
    """Stored rows as queries for ``k`` results: ``(query_id, query, qnorm, top_k)``, query_id = vec_id."""
    return rows.select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("query"),
                       V.l2_norm("embedding").alias("qnorm"), F.lit(int(k)).alias("top_k"))


def sampled_recall_estimate(spark: SparkSession, data_dir: str, k: int = 10, q: int = 1000,
                            seed: int = 42) -> DataFrame:
    """Collection-wide precision at ``k`` of approximate search, estimated from a seeded sample.

    Draws ``q`` valid stored rows without replacement (all of them when fewer)
    as queries and averages their precision against exact search: one row
    ``(sampled, est_precision)``.  The draw is a bounded top-``q`` by a seeded
    hash, the same under any partitioning.
    """
    from quiver.plans.collection import draw_without_replacement

    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    c = Collection(spark, data_dir)
    sample = materialize(_self_queries(draw_without_replacement(c.valid, q, seed), k))
    prec = precision_against(c.exact(sample), c.ann(sample), sample)
    return prec.agg(F.count(F.lit(1)).alias("sampled"), F.avg("precision").alias("est_precision"))


def self_query_benchmark(spark: SparkSession, data_dir: str, q: int = 10, k: int = 5, seed: int = 42) -> DataFrame:
    """Stored rows drawn with replacement, searched approximately, with mean raw dot score and repeat check.

    Returns ``(query_id, source_vec_id, n_results, mean_dot, has_repeats)``;
    raises ``RuntimeError`` when a search returned some id twice.
    """
    from quiver.operators.pairs import pair_dot
    from quiver.plans.collection import draw_with_replacement

    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    c = Collection(spark, data_dir)
    draws = materialize(draw_with_replacement(c.valid, q, seed))
    queries = draws.select("query_id", "query", V.l2_norm("query").alias("qnorm"), F.lit(int(k)).alias("top_k"))
    res = c.ann(queries).join(c.valid.select("vec_id", "embedding"), "vec_id").join(
        queries.select("query_id", "query"), "query_id")
    dots = pair_dot(res, "query", "embedding", keep=["query_id", "vec_id"])
    per_q = dots.groupBy("query_id").agg(F.count(F.lit(1)).alias("__n"), F.countDistinct("vec_id").alias("__d"),
                                         F.avg("dot").alias("mean_dot"))
    out = materialize(draws.join(per_q, "query_id", "left").select(
        "query_id", "source_vec_id", F.coalesce("__n", F.lit(0)).cast("int").alias("n_results"), "mean_dot",
        (F.coalesce("__n", F.lit(0)) != F.coalesce("__d", F.lit(0))).alias("has_repeats")))
    if out.where("has_repeats").limit(1).count():
        raise RuntimeError("approximate search returned a repeated id")
    return out

FLAGSHIP_NEAREST_FIVE_SQL = f"""
WITH q AS (SELECT embedding AS e, {_S.norm('embedding')} AS n, len(embedding) AS d FROM embeddings WHERE vec_id = 0),
v AS (
  SELECT vec_id, embedding AS e, {_S.norm('embedding')} AS n FROM embeddings, q
  WHERE embedding IS NOT NULL AND len(embedding) = q.d AND {_S.finite('embedding')} AND {_S.sumsq('embedding')} > 0
),
s AS (SELECT v.vec_id, {_S.cos('q.e', 'q.n', 'v.e', 'v.n')} AS score FROM v, q),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, vec_id) AS rank FROM s)
SELECT rank::INTEGER AS rank, vec_id, score FROM r WHERE rank <= 5
"""

EXACT_TOPK_SINGLE_SQL = f"""
WITH v AS ({_S.valid_rows()}),
q AS ({_S.first_query()}),
{_S.exact_ctes()}
SELECT rank::INTEGER AS rank, vec_id, score FROM ex
"""

ANN_TOPK_SINGLE_SQL = f"""
WITH {_S.postings_ctes()},
{_S.probes_ctes(_S.first_query())},
{_S.ann_ctes()}
SELECT rank::INTEGER AS rank, vec_id, score FROM ann
"""

FETCH_POSTINGS_SQL = f"""
WITH {_S.postings_ctes()},
{_S.probes_ctes()}
SELECT probes.query_id, post.cell_id, post.vec_id, post.code FROM probes JOIN post USING (cell_id)
"""

SHORTLIST_CANDIDATES_SQL = f"""
WITH {_S.postings_ctes()},
{_S.probes_ctes()},
{_S.ann_ctes()}
SELECT sl.query_id, sl.cell_id, sl.pos::INTEGER AS pos, sl.vec_id, sl.approx_score
FROM sl JOIN q USING (query_id) WHERE sl.pos <= 20 * q.top_k
"""

SCORE_REGRET_SQL = f"""
WITH {_S.both_ctes()},
es AS (SELECT query_id, avg(score) AS exact_mean, count(*) AS n FROM ex GROUP BY query_id),
an AS (SELECT query_id, avg(score) AS ann_mean FROM ann GROUP BY query_id),
kq AS (SELECT es.*, least(q.top_k, es.n) AS r FROM es JOIN q USING (query_id))
SELECT kq.query_id, kq.exact_mean, an.ann_mean, kq.exact_mean - an.ann_mean AS regret,
       e.score - a.score AS kth_gap
FROM kq LEFT JOIN an USING (query_id)
LEFT JOIN ex e ON e.query_id = kq.query_id AND e.rank = kq.r
LEFT JOIN ann a ON a.query_id = kq.query_id AND a.rank = kq.r
"""

COMPARE_RETRIEVAL_SQL = f"""
WITH {_S.both_ctes()},
eq AS (SELECT DISTINCT query_id FROM ex),
na AS (SELECT query_id, count(*) AS n_ann FROM ann GROUP BY query_id),
nc AS (SELECT a.query_id, count(DISTINCT a.vec_id) AS n_common FROM ann a JOIN ex e USING (query_id, vec_id)
       GROUP BY a.query_id)
SELECT eq.query_id, q.top_k, coalesce(na.n_ann, 0)::INTEGER AS n_ann, coalesce(nc.n_common, 0)::INTEGER AS n_common,
       coalesce(nc.n_common, 0) / q.top_k::DOUBLE AS precision
FROM eq JOIN q USING (query_id) LEFT JOIN na USING (query_id) LEFT JOIN nc USING (query_id)
"""

COMPARE_RESULTS_SQL = f"""
WITH {_S.both_ctes()}
SELECT coalesce(a.query_id, e.query_id) AS query_id, coalesce(a.vec_id, e.vec_id) AS vec_id,
       a.rank::INTEGER AS ann_rank, e.rank::INTEGER AS exact_rank, coalesce(a.score, e.score) AS score,
       a.rank IS NOT NULL AND e.rank IS NOT NULL AS in_both
FROM ann a FULL OUTER JOIN ex e ON a.query_id = e.query_id AND a.vec_id = e.vec_id
"""

PRECISION_BY_NPROBE_SQL = f"""
WITH {_S.postings_ctes()},
curve AS (SELECT unnest({NPROBE_CURVE}) AS np),
{_S.probes_ctes()},
pr2 AS (
  SELECT curve.np, pr.query_id, pr.cell_id FROM pr, curve, nl WHERE pr.probe_rank <= least(curve.np, nl.nl)
),
sc AS (
  SELECT pr2.np, pr2.query_id, post.cell_id, post.vec_id, {_S.cos('q.e', 'q.n', 'cw.e', 'cw.n')} AS approx_score
  FROM pr2 JOIN post USING (cell_id) JOIN cw USING (cell_id, code) JOIN q USING (query_id)
),
sl AS (
  SELECT sc.*, row_number() OVER (PARTITION BY np, query_id, cell_id ORDER BY approx_score DESC, vec_id) AS pos
  FROM sc
),
cand AS (
  SELECT sl.np, sl.query_id, q.top_k, sl.vec_id, {_S.cos('q.e', 'q.n', 'v.e', 'v.n')} AS score
  FROM sl JOIN q USING (query_id) JOIN v USING (vec_id) WHERE sl.pos <= 20 * q.top_k
),
annr AS (SELECT cand.*, row_number() OVER (PARTITION BY np, query_id ORDER BY score DESC, vec_id) AS rank FROM cand),
ann AS (SELECT np, query_id, vec_id FROM annr WHERE rank <= top_k),
{_S.exact_ctes()},
per_q AS (
  SELECT curve.np, eq.query_id, q.top_k,
         (SELECT count(*) FROM ann WHERE ann.np = curve.np AND ann.query_id = eq.query_id) AS n_ann,
         (SELECT count(DISTINCT ann.vec_id) FROM ann JOIN ex ON ann.query_id = ex.query_id AND ann.vec_id = ex.vec_id
          WHERE ann.np = curve.np AND ann.query_id = eq.query_id) AS n_common
  FROM (SELECT DISTINCT query_id FROM ex) eq JOIN q USING (query_id), curve
)
SELECT np::INTEGER AS n_probe, count(*) AS queries, avg(n_common / top_k::DOUBLE) AS mean_precision,
       avg(n_ann)::DOUBLE AS mean_returned
FROM per_q GROUP BY np
"""
