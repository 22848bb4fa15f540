"""Exact search that skips cells."""

from __future__ import annotations

from pyspark.sql import functions as F
from quiver.plans.search import skipped_rows


def test_share_of_skipped_rows(spark, sf001):
    got = skipped_rows(spark, sf001).collect()
    assert got and all(0 <= r["skipped_share"] < 1 for r in got)
