"""Declared schemas and readers for the collection, its feeds and its index.

Every table is a Parquet file or directory ``<data_dir>/<name>.parquet``.
Readers check the stored schema against the declared one, so a collection
written with the wrong element type fails at read time instead of scoring
garbage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VEC_ROWS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("batch_id", T.LongType()),
    ]
)
VEC_INSERTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("sent_at", T.TimestampType()),
    ]
)
QUERY_VECS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("query", T.ArrayType(T.DoubleType())),
        T.StructField("top_k", T.IntegerType()),
        T.StructField("source_vec_id", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
    ]
)
SEARCH_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("query_id", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("top_k", T.IntegerType()),
        T.StructField("db_ids", T.ArrayType(T.LongType())),
        T.StructField("run_time", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)
IVF_CENTROIDS = T.StructType(
    [
        T.StructField("cell_id", T.IntegerType()),
        T.StructField("centroid", T.ArrayType(T.ShortType())),
    ]
)
IVF_REBUILT_CENTROIDS = T.StructType([
    T.StructField("cell_id", T.LongType()),
    T.StructField("centroid", T.ArrayType(T.ShortType())),
])
IVF_CODEWORDS = T.StructType(
    [
        T.StructField("cell_id", T.IntegerType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("codeword", T.ArrayType(T.FloatType())),
    ]
)
RAW_VEC_BLOBS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)
EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

QUERY_BATCHES = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("batch_id", T.LongType())])

SCHEMAS = {
    "vec_rows": VEC_ROWS,
    "vec_inserts": VEC_INSERTS,
    "query_vecs": QUERY_VECS,
    "query_batches": QUERY_BATCHES,
    "search_log": SEARCH_LOG,
    "ivf_centroids": IVF_CENTROIDS,
    "ivf_codewords": IVF_CODEWORDS,
    "ivf_rebuilt_centroids": IVF_REBUILT_CENTROIDS,
    "raw_vec_blobs": RAW_VEC_BLOBS,
    "embeddings": EMBEDDINGS,
}


class SchemaMismatch(ValueError):
    """A stored table does not have its declared schema."""


def _shape(dt: T.DataType):
    """A type with nullability stripped, for comparing schemas."""
    if isinstance(dt, T.ArrayType):
        return ("array", _shape(dt.elementType))
    if isinstance(dt, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dt.fields))
    return dt.simpleString()


def check_schema(df: DataFrame, expected: T.StructType, name: str = "table") -> DataFrame:
    """Raise :class:`SchemaMismatch` unless ``df`` has exactly the expected columns."""
    got = [(f.name, _shape(f.dataType)) for f in df.schema.fields]
    want = [(f.name, _shape(f.dataType)) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored schema {df.schema.simpleString()} "
                             f"differs from declared {expected.simpleString()}")
    return df


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, checking the declared schema if known."""
    df = spark.read.parquet(table_path(data_dir, name))
    if check and name in SCHEMAS:
        df = check_schema(df, SCHEMAS[name], name)
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan has too few splits.

    A large collection is read in thousands of splits and is returned as is;
    a small file of one row group would otherwise be scored by a single task.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
