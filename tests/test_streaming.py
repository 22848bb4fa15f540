"""Streaming jobs: inputs arrive as several files in two runs; the end state equals the batch job."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from helpers import rows
from quiver.plans import search
from quiver.streaming import jobs

STATIC = ["vec_rows", "query_vecs", "search_log", "vec_inserts", "ivf_centroids", "ivf_codewords"]


def _stage(spark, src, dst, streamed, parts=4):
    """Copy the tables to ``dst``; the streamed one is cut into ``parts`` files kept back in a side folder."""
    for name in STATIC:
        if name != streamed:
            spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")
    side = f"{dst}/_incoming"
    spark.read.parquet(f"{src}/{streamed}.parquet").repartition(parts).write.parquet(side)
    os.makedirs(f"{dst}/{streamed}.parquet")
    return sorted(glob.glob(f"{side}/part-*.parquet"))


def _arrive(files, dst, streamed):
    for f in files:
        shutil.move(f, f"{dst}/{streamed}.parquet/{os.path.basename(f)}")


def _two_runs(spark, src, tmp_path, streamed, run):
    dst = str(tmp_path / "data")
    files = _stage(spark, src, dst, streamed)
    _arrive(files[:2], dst, streamed)
    run(dst)
    _arrive(files[2:], dst, streamed)
    return dst, run(dst)


def test_stream_search_log_windows(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    _, got = _two_runs(spark, sf001, tmp_path, "search_log",
                       lambda d: jobs.stream_search_log_windows(spark, d, output=out, max_files_per_trigger=1))
    want = jobs.search_log_windows(spark.read.parquet(f"{sf001}/search_log.parquet"))
    assert rows(got.collect()) == rows(want.collect())


def test_stream_ann_queries(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    _, got = _two_runs(spark, sf001, tmp_path, "query_vecs",
                       lambda d: jobs.stream_ann_queries(spark, d, output=out, max_files_per_trigger=1))
    want = search.ann_batch_search(spark, sf001, output=str(tmp_path / "batch"))
    assert rows(got.collect()) == rows(want.collect())
