"""Streaming jobs: the insert feed, arriving queries and the search log, read as streams.

Every job keeps its progress in a checkpoint folder and writes in a way that
a replayed micro-batch cannot duplicate:

* appends are idempotent by key (:class:`quiver.sources.store.AppendStore`);
* per-batch results are written into a partition named by the batch id,
  replaced whole when a batch is replayed, and keys already written by an
  earlier batch are skipped;
* the hourly log windows are a native streaming aggregation whose state
  (seen log ids, window totals) lives in the checkpoint.

No watermark drops data: late rows must still count, so de-duplication state
is kept for every key (in the checkpoint's state store, or in the written
tables themselves).
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators import ivf
from quiver.plans import ingest, search, searchlog
from quiver.plans.context import Collection, method_norm
from quiver.plans.ingest import open_store
from quiver.sources.store import read_if_exists
from quiver.sources.tables import SCHEMAS, table_path

# Length of the search-log windows.
WINDOW = "1 hour"


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a stream of its Parquet files, with its declared schema.

    A table stored as one file is streamed from its folder with a file-name
    filter, since a file stream reads folders.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = urlparse(path).scheme in ("", "file")
    if local and os.path.isfile(urlparse(path).path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Run ``handler`` on every micro-batch until the available input is consumed."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if available_now else w).start()
    q.awaitTermination()
    return q


def _epoch_write(df: DataFrame, path: str, epoch: int) -> None:
    """Write ``df`` as the partition of batch ``epoch``, replacing it if the batch is replayed."""
    (df.withColumn("epoch", F.lit(int(epoch)).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def _earlier(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    t = read_if_exists(spark, path)
    return None if t is None else t.where(F.col("epoch") < int(epoch))


def stream_inserts(spark: SparkSession, data_dir: str, store: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the ``vec_inserts`` feed as a stream, indexing new rows with the stored model.

    Each ``(batch_id, seq)`` is appended at most once however often or late
    it arrives; invalid rows are quarantined; ids fill upward from the largest
    stored id without gaps.  Progress is kept in ``store/_progress``, so a
    restart resumes without loss or duplicates.  Returns one row per appended
    key: ``(batch_id, seq, vec_id, cell_id, code)``.
    """
    c = Collection(spark, data_dir)
    s = open_store(c, store)

    def handle(batch: DataFrame, epoch: int) -> None:
        s.append(batch)

    _run(read_stream(spark, data_dir, "vec_inserts", max_files_per_trigger), handle, f"{s.path}/_progress")
    s.index_missing()
    return s.appended().select("batch_id", "seq", "vec_id", "cell_id", "code")


def stream_ann_queries(spark: SparkSession, data_dir: str, output: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer ``query_vecs`` as they arrive with approximate search; append to a results table.

    A query id already answered by an earlier batch is not answered again.
    The collection's postings are written once to ``output/postings``,
    partitioned by cell, and reused by every batch and every restart.
    Returns the results table: ``(query_id, rank, vec_id, score)``.
    """
    c = Collection(spark, data_dir)
    out = (output or c.scratch("stream-ann")).rstrip("/")
    results = f"{out}/results"
    # Index the collection once; every micro-batch then reads only the cells it probes.
    stored = f"{out}/postings"
    if read_if_exists(spark, stored) is None:
        c = c.store_postings(stored, overwrite=True)
    else:
        c = Collection(spark, data_dir, postings_dir=stored)

    def handle(batch: DataFrame, epoch: int) -> None:
        q = ivf.valid_queries(batch.dropDuplicates(["query_id"]), c.dim)
        seen = _earlier(spark, results, epoch)
        if seen is not None:
            q = q.join(seen.select("query_id").distinct(), "query_id", "left_anti")
        _epoch_write(c.ann(q), results, epoch)

    _run(read_stream(spark, data_dir, "query_vecs", max_files_per_trigger), handle, f"{out}/_progress")
    res = read_if_exists(spark, results)
    if res is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return res.select("query_id", "rank", "vec_id", "score")


def stream_rank_penalty(spark: SparkSession, data_dir: str, output: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Grade ``search_log`` records as they stream in; per-method quality figures over all graded records.

    Every distinct log_id is graded once, against ground truth over the whole
    collection; graded records are kept in ``output/graded``.  Returns the
    per-method summary of :func:`quiver.plans.searchlog.summarize`.
    """
    c = Collection(spark, data_dir)
    out = (output or c.scratch("stream-grades")).rstrip("/")
    graded = f"{out}/graded"

    def handle(batch: DataFrame, epoch: int) -> None:
        log = batch.dropDuplicates(["log_id"])
        seen = _earlier(spark, graded, epoch)
        if seen is not None:
            log = log.join(seen.select("log_id"), "log_id", "left_anti")
        _epoch_write(searchlog.grade(c, log), graded, epoch)

    _run(read_stream(spark, data_dir, "search_log", max_files_per_trigger), handle, f"{out}/_progress")
    g = read_if_exists(spark, graded)
    if g is None:
        return spark.createDataFrame([], "method string, records bigint, graded bigint, mean_penalty double, "
                                         "mean_dot double, mean_run_time double")
    return searchlog.summarize(g.drop("epoch"))


def search_log_windows(log: DataFrame) -> DataFrame:
    """Hourly counts and run times per method over distinct log ids (batch or streaming input)."""
    recs = log.withColumn("method", method_norm()).dropDuplicates(["log_id"])
    return (recs.groupBy(F.window("logged_at", WINDOW).alias("w"), "method")
            .agg(F.count(F.lit(1)).alias("records"), F.count("run_time").alias("timed"),
                 F.avg("run_time").alias("mean_run_time"), F.max("run_time").alias("max_run_time"))
            .select(F.col("w.start").alias("window_start"), "method", "records", "timed",
                    "mean_run_time", "max_run_time"))


def stream_search_log_windows(spark: SparkSession, data_dir: str, output: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly search counts and run times per method, maintained from the search log as a stream.

    A streaming de-duplication on log_id and a windowed aggregation, both
    with state in the checkpoint; every trigger rewrites the (small) table of
    windows at ``output/windows``.  Late records still count: no watermark.
    """
    c = Collection(spark, data_dir)
    out = (output or c.scratch("stream-windows")).rstrip("/")
    stream = search_log_windows(read_stream(spark, data_dir, "search_log", max_files_per_trigger))

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/windows")

    q = (stream.writeStream.outputMode("complete").foreachBatch(handle)
         .option("checkpointLocation", f"{out}/_progress").trigger(availableNow=True).start())
    q.awaitTermination()
    res = read_if_exists(spark, f"{out}/windows")
    if res is None:
        return spark.createDataFrame([], "window_start timestamp, method string, records bigint, timed bigint, "
                                         "mean_run_time double, max_run_time double")
    return res


# Reference SQL (DuckDB, tables as views under their names).

STREAM_SEARCH_LOG_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT ON (log_id) log_id, lower(trim(method)) AS method, run_time, logged_at
           FROM search_log ORDER BY log_id)
SELECT time_bucket(INTERVAL 1 HOUR, logged_at) AS window_start, method, count(*) AS records,
       count(run_time) AS timed, avg(run_time) AS mean_run_time, max(run_time) AS max_run_time
FROM r GROUP BY ALL
"""

STREAM_ANN_QUERIES_SQL = search.ANN_BATCH_SEARCH_SQL

STREAM_RANK_PENALTY_SQL = searchlog.EVALUATION_SUMMARY_SQL

# Ids are open under other arrival groupings; one batch numbers them as the batch append does.
STREAM_INSERTS_SQL = f"""
WITH a AS ({ingest.INSERT_AND_INDEX_SQL})
SELECT batch_id, seq, vec_id, cell_id, code FROM a
"""
