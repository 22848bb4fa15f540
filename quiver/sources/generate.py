"""Seeded synthetic vectors, identical under any partitioning.

Element ``j`` of row ``i`` is the first 24 bits of ``md5("<seed>:<i>:<j>")``
divided by 2^24, a uniform value in [0, 1).  Every value depends only on
``(seed, i, j)``, so any executor can generate any slice of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.vector import DIM

_SCALE = float(1 << 24)


def seeded_element(seed: int, row, pos) -> F.Column:
    """The uniform value of element ``pos`` of row ``row`` for ``seed``."""
    key = F.concat_ws(":", F.lit(str(int(seed))), row.cast("string"), pos.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 6), 16, 10).cast("double") / F.lit(_SCALE)


def generate_vectors(spark: SparkSession, n: int, seed: int = 42, dim: int = DIM, start: int = 0,
                     partitions: int | None = None) -> DataFrame:
    """``n`` rows ``(vec_id, embedding ARRAY<FLOAT>)`` with ids ``start .. start+n-1``."""
    ids = spark.range(int(start), int(start) + int(n), numPartitions=partitions)
    emb = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                      lambda j: seeded_element(seed, F.col("id"), j).cast("float"))
    return ids.select(F.col("id").alias("vec_id"), emb.alias("embedding"))


def generate_queries(spark: SparkSession, q: int, seed: int = 7, dim: int = DIM, top_k: int = 5) -> DataFrame:
    """``q`` random queries ``(query_id, query ARRAY<DOUBLE>, top_k)`` drawn like the vectors."""
    v = generate_vectors(spark, q, seed, dim)
    return v.select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("query"),
                    F.lit(int(top_k)).alias("top_k"))
