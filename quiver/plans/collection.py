"""Collection jobs: scans, validation, profiles, duplicates, quantization and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions import vector as V
from quiver.operators import ivf
from quiver.operators.ids import dense_index, seeded_fraction
from quiver.plans import sqlparts as S
from quiver.plans.context import Collection
from quiver.sources.tables import read_table

# The collection's declared value range.
RANGE_LO, RANGE_HI = 0.0, 1.0


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, searchable rows and the largest vec_id, in one row."""
    v = read_table(spark, data_dir, "vec_rows")
    return v.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(V.is_valid("embedding"), F.lit(1))).alias("n_valid"),
                 F.max("vec_id").alias("max_vec_id"))


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row as declared, with its element count (the read checks the schema)."""
    v = read_table(spark, data_dir, "vec_rows")
    return v.select("vec_id", "batch_id", "embedding", V.n_elements("embedding").alias("n_elements"))


def validate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that cannot be searched or leave the [0, 1) range, with the first reason."""
    v = read_table(spark, data_dir, "vec_rows")
    r = v.select("vec_id", V.invalid_reason("embedding").alias("reason"), V.n_elements("embedding").alias("n_elements"))
    return r.where(F.col("reason").isNotNull())


def validate_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries that cannot be answered, with the first reason (range is not checked)."""
    q = read_table(spark, data_dir, "query_vecs")
    reason = F.coalesce(V.invalid_reason("query", check_range=False),
                        F.when(F.col("top_k") < 1, F.lit("bad_k")))
    return q.select("query_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean length of every stored vector (NULL unless 70 finite elements) and validity."""
    v = read_table(spark, data_dir, "vec_rows")
    full = F.col("embedding").isNotNull() & (F.size("embedding") == V.DIM) & V.all_finite("embedding")
    norm = F.when(full, V.l2_norm("embedding"))
    return (v.select("vec_id", V.n_elements("embedding").alias("n_elements"), norm.alias("norm"))
            .withColumn("valid", F.coalesce(F.col("norm") > 0, F.lit(False))))


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid stored vector scaled to unit length, in double."""
    v = ivf.valid_vectors(read_table(spark, data_dir, "vec_rows"))
    return v.select("vec_id", V.normalize("embedding", "norm").alias("unit"))


def _dedup_key(col="embedding"):
    """The embedding with -0.0 turned into 0.0, so equal values group together."""
    return F.transform(F.col(col), lambda x: x + F.lit(0.0).cast("float"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more valid stored rows with identical embeddings.

    One shuffle on the embedding value; counts and minimum ids are combined
    map-side, and the id list of a group is assembled from per-task partial
    lists.
    """
    v = ivf.valid_vectors(read_table(spark, data_dir, "vec_rows"))
    g = v.groupBy(_dedup_key().alias("__e")).agg(
        F.min("vec_id").alias("first_vec_id"), F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))
    return g.where(F.col("n_rows") >= 2).select("first_vec_id", "n_rows", "vec_ids")


def collection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health report: counts of each defect, duplicates and batches."""
    v = read_table(spark, data_dir, "vec_rows").withColumn("__r", V.invalid_reason("embedding"))
    base = v.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col("__r") == r, F.lit(1))).alias(f"n_{r}")
          for r in ["null", "wrong_length", "non_finite", "zero", "out_of_range"]],
        F.count(F.when(F.col("__r").isNull() | (F.col("__r") == "out_of_range"), F.lit(1))).alias("n_valid"),
        F.countDistinct("batch_id").alias("n_batches"))
    valid = v.where(F.col("__r").isNull() | (F.col("__r") == "out_of_range"))
    dups = (valid.groupBy(_dedup_key().alias("__e")).agg(F.count(F.lit(1)).alias("__n"))
            .agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("n_duplicate")))
    top = (v.groupBy("batch_id").agg(F.count(F.lit(1)).alias("__n"))
           .agg(F.max("__n").alias("__top")))
    out = one_row_join(base, dups, top)
    return out.select("n_rows", "n_null", "n_wrong_length", "n_non_finite", "n_zero", "n_out_of_range",
                      "n_valid", "n_duplicate", "n_batches",
                      F.try_divide(F.col("__top").cast("double"), F.col("n_rows").cast("double")).alias("top_batch_share"))


def one_row_join(df: DataFrame, *singles: DataFrame) -> DataFrame:
    """Attach the columns of one-row aggregates to every row of ``df`` (a broadcast equi-join)."""
    out = df.withColumn("__one", F.lit(1))
    for s in singles:
        out = out.join(F.broadcast(s.withColumn("__one", F.lit(1))), "__one")
    return out.drop("__one")


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, searchable rows, share and id range per load batch."""
    v = read_table(spark, data_dir, "vec_rows")
    per = v.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(V.is_valid("embedding"), F.lit(1))).alias("n_valid"),
        F.min("vec_id").alias("first_vec_id"), F.max("vec_id").alias("last_vec_id"))
    total = v.agg(F.count(F.lit(1)).alias("__total"))
    return (one_row_join(per, total)
            .select("batch_id", "n_rows", "n_valid",
                    (F.col("n_rows") / F.col("__total")).alias("share"), "first_vec_id", "last_vec_id"))


def quantize_collection(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Every valid stored vector as one byte per element (scale, truncate, clamp) and decoded back."""
    v = ivf.valid_vectors(read_table(spark, data_dir, "vec_rows"))
    q = v.select("vec_id", V.quantize("embedding", lo, hi).alias("codes"))
    return q.withColumn("decoded", V.dequantize("codes", lo, hi))


def dequantize_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored byte-coded centroids as vectors (code / 255) with their norm."""
    return ivf.centroid_vectors(read_table(spark, data_dir, "ivf_centroids"))


def size_tier_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default cells, probes, shortlist and codebook size implied by the valid row count."""
    v = read_table(spark, data_dir, "vec_rows")
    n = v.agg(F.count(F.when(V.is_valid("embedding"), F.lit(1))).alias("n_rows"))
    nd = F.col("n_rows").cast("double")
    cells = (F.when(F.col("n_rows") <= 0, F.lit(0))
             .when(F.col("n_rows") <= ivf.TIER_1, F.floor(F.sqrt(nd)))
             .when(F.col("n_rows") <= ivf.TIER_2, F.floor(F.sqrt(F.floor(nd / 6))))
             .otherwise(F.floor(F.sqrt(F.floor(nd / 2))) / 3))
    cells = F.when(F.col("n_rows") > ivf.TIER_2, F.floor(cells)).otherwise(
        F.when(F.col("n_rows") <= 0, F.lit(0)).otherwise(F.greatest(F.lit(1), F.least(F.col("n_rows"), cells))))
    ks = n.withColumn("k", F.explode(F.array(*[F.lit(x) for x in (1, 5, 10, 50)]))).withColumn("cells", cells.cast("int"))
    per_k = F.when(F.col("n_rows") <= ivf.TIER_1, F.lit(10)).otherwise(F.lit(7))
    n_probe = F.least(F.col("cells"), F.greatest(F.lit(5), F.col("k") * per_k))
    mean_n = F.floor(F.try_divide(nd, F.col("cells").cast("double")))
    md = mean_n.cast("double")
    words = (F.when(F.col("n_rows") <= ivf.TIER_1, F.floor(F.lit(4.0) * F.sqrt(md)))
             .when(F.col("n_rows") <= ivf.TIER_2, F.floor(F.sqrt(md)))
             .otherwise(F.floor(F.sqrt(F.floor(md / 3)))))
    words = F.when(F.col("cells") > 0, F.least(mean_n, F.greatest(F.lit(1), words)))
    return ks.select(F.col("k").cast("int").alias("k"), F.col("n_rows").cast("long").alias("n_rows"), "cells",
                     n_probe.cast("int").alias("n_probe"), (F.col("k") * 20).cast("int").alias("shortlist"),
                     words.cast("int").alias("codewords_mean_cell"))


def insert_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client batch of the insert feed: lines, distinct rows, re-sent copies, invalid rows, gaps."""
    f = read_table(spark, data_dir, "vec_inserts")
    rows = f.groupBy("batch_id", "seq").agg(F.count(F.lit(1)).alias("__lines"),
                                            F.max(V.is_valid("embedding").cast("int")).alias("__valid"),
                                            F.min("sent_at").alias("__sent"))
    per = rows.groupBy("batch_id").agg(
        F.sum("__lines").alias("n_lines"), F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("__valid") == 0, F.lit(1))).alias("n_invalid"),
        F.min("__sent").alias("sent_at"), F.max("seq").alias("max_seq"))
    return per.select("batch_id", F.col("n_lines").cast("long").alias("n_lines"), "n_rows",
                      (F.col("n_lines") - F.col("n_rows")).cast("long").alias("n_copies"), "n_invalid", "sent_at",
                      "max_seq", (F.col("max_seq") + 1 - F.col("n_rows")).cast("long").alias("gaps"))


def lookup_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors of every distinct id a logged search returned; unknown ids give no row."""
    log = read_table(spark, data_dir, "search_log")
    ids = log.select(F.explode("db_ids").alias("vec_id")).where(F.col("vec_id").isNotNull()).distinct()
    v = read_table(spark, data_dir, "vec_rows")
    return v.join(ids, "vec_id", "left_semi").select("vec_id", "embedding")


def lookup_vector(spark: SparkSession, data_dir: str, vec_id: int):
    """The stored embedding of one id; a missing id raises ``KeyError``."""
    v = read_table(spark, data_dir, "vec_rows")
    row = v.where(F.col("vec_id") == int(vec_id)).select("embedding").limit(1).collect()
    if not row:
        raise KeyError(f"no stored row with vec_id {vec_id}")
    return row[0]["embedding"]


def sample_queries(spark: SparkSession, data_dir: str, q: int = 10, seed: int = 42) -> DataFrame:
    """``q`` stored vectors drawn uniformly with replacement as queries (query_id 0..q-1).

    Valid rows are numbered densely in vec_id order; each draw picks a
    position from a seeded hash of its query_id, so the same seed gives the
    same draws under any partitioning.
    """
    c = Collection(spark, data_dir)
    return draw_with_replacement(c.valid, q, seed)


def draw_with_replacement(valid: DataFrame, q: int, seed: int) -> DataFrame:
    """``q`` draws, uniform with replacement, from the valid rows: ``(query_id, source_vec_id, query)``.

    Only ids are numbered (densely, in vec_id order); the drawn rows' vectors
    are fetched afterwards, so the numbering never carries the vectors.
    """
    spark = valid.sparkSession
    indexed = dense_index(valid.select("vec_id"), ["vec_id"], out="__pos")
    n = indexed.count()
    if n == 0 or q <= 0:
        return spark.createDataFrame([], "query_id bigint, source_vec_id bigint, query array<double>")
    draws = (spark.range(int(q)).withColumnRenamed("id", "query_id")
             .withColumn("__pos", F.floor(seeded_fraction(seed, F.col("query_id")) * F.lit(n)).cast("long")))
    picked = draws.join(indexed, "__pos").select("query_id", F.col("vec_id").alias("source_vec_id"))
    vecs = valid.select(F.col("vec_id").alias("source_vec_id"), F.col("embedding").cast("array<double>").alias("query"))
    return picked.join(vecs, "source_vec_id").select("query_id", "source_vec_id", "query")


def draw_without_replacement(valid: DataFrame, q: int, seed: int) -> DataFrame:
    """``q`` distinct valid rows, uniformly: those of the smallest seeded hash (a bounded top-q)."""
    return (valid.withColumn("__h", seeded_fraction(seed, F.col("vec_id")))
            .orderBy("__h", "vec_id").limit(int(q)).drop("__h"))


# Reference SQL (DuckDB) for the jobs above that SQL can state exactly.
COUNT_VECTORS_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE {S.valid('embedding')}) AS n_valid, max(vec_id) AS max_vec_id
FROM vec_rows
"""

_REASON = f"""CASE WHEN embedding IS NULL THEN 'null'
  WHEN len(embedding) <> 70 THEN 'wrong_length'
  WHEN NOT {S.finite('embedding')} THEN 'non_finite'
  WHEN {S.sumsq('embedding')} <= 0 THEN 'zero'
  WHEN list_bool_or(list_transform(embedding, lambda x: x < 0 OR x >= 1)) THEN 'out_of_range' END"""

VALIDATE_VECTORS_SQL = f"""
SELECT vec_id, reason, n_elements FROM (
  SELECT vec_id, {_REASON} AS reason, len(embedding)::INTEGER AS n_elements FROM vec_rows
) WHERE reason IS NOT NULL
"""

VALIDATE_QUERIES_SQL = f"""
SELECT query_id, reason FROM (
  SELECT query_id, CASE WHEN query IS NULL THEN 'null'
    WHEN len(query) <> 70 THEN 'wrong_length'
    WHEN NOT {S.finite('query')} THEN 'non_finite'
    WHEN {S.sumsq('query')} <= 0 THEN 'zero'
    WHEN top_k < 1 THEN 'bad_k' END AS reason
  FROM query_vecs
) WHERE reason IS NOT NULL
"""

VECTOR_NORMS_SQL = f"""
SELECT vec_id, n_elements, norm, coalesce(norm > 0, false) AS valid FROM (
  SELECT vec_id, len(embedding)::INTEGER AS n_elements,
         CASE WHEN embedding IS NOT NULL AND len(embedding) = 70 AND {S.finite('embedding')}
              THEN {S.norm('embedding')} END AS norm
  FROM vec_rows
)
"""

BATCH_PROFILE_SQL = f"""
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE {S.valid('embedding')}) AS n_valid,
       count(*) / (SELECT count(*) FROM vec_rows)::DOUBLE AS share, min(vec_id) AS first_vec_id,
       max(vec_id) AS last_vec_id
FROM vec_rows GROUP BY batch_id
"""

INSERT_FEED_REPORT_SQL = f"""
WITH r AS (
  SELECT batch_id, seq, count(*) AS lines, max(CASE WHEN {S.valid('embedding')} THEN 1 ELSE 0 END) AS ok,
         min(sent_at) AS sent
  FROM vec_inserts GROUP BY batch_id, seq
)
SELECT batch_id, sum(lines)::BIGINT AS n_lines, count(*) AS n_rows, (sum(lines) - count(*))::BIGINT AS n_copies,
       count(*) FILTER (WHERE ok = 0) AS n_invalid, min(sent) AS sent_at, max(seq) AS max_seq,
       (max(seq) + 1 - count(*))::BIGINT AS gaps
FROM r GROUP BY batch_id
"""

DEQUANTIZE_CENTROIDS_SQL = f"""
SELECT cell_id, e AS centroid, {S.norm('e')} AS norm
FROM (SELECT cell_id, list_transform(centroid, lambda x: x::DOUBLE / 255.0) AS e FROM ivf_centroids)
"""

LOOKUP_VECTORS_SQL = """
SELECT vec_id, embedding FROM vec_rows
WHERE vec_id IN (SELECT DISTINCT unnest(db_ids) FROM search_log)
"""

DUPLICATE_EMBEDDINGS_SQL = f"""
SELECT min(vec_id) AS first_vec_id, count(*) AS n_rows, list_sort(list(vec_id)) AS vec_ids
FROM vec_rows WHERE {S.valid('embedding')}
GROUP BY list_transform(embedding, lambda x: x + 0.0::FLOAT)
HAVING count(*) >= 2
"""

NORMALIZE_VECTORS_SQL = f"""
SELECT vec_id, list_transform(embedding, lambda x: x::DOUBLE / n) AS unit
FROM (SELECT vec_id, embedding, {S.norm('embedding')} AS n FROM vec_rows WHERE {S.valid('embedding')})
"""

QUANTIZE_COLLECTION_SQL = f"""
SELECT vec_id, codes, list_transform(codes, lambda c: 0.0 + c::DOUBLE / 255.0 * 1.0) AS decoded FROM (
  SELECT vec_id, list_transform(embedding, lambda x: least(greatest(floor((x::DOUBLE - 0.0) / 1.0 * 255.0), 0), 255)::SMALLINT) AS codes
  FROM vec_rows WHERE {S.valid('embedding')}
)
"""

SCAN_COLLECTION_SQL = """
SELECT vec_id, batch_id, embedding, len(embedding)::INTEGER AS n_elements FROM vec_rows
"""


SIZE_TIER_DEFAULTS_SQL = f"""
WITH nv AS (SELECT count(*) AS n FROM vec_rows WHERE {S.valid('embedding')}),
c AS (
  SELECT n, CASE WHEN n = 0 THEN 0 ELSE least(n, greatest(1,
           CASE WHEN n <= 1000000 THEN floor(sqrt(n)) WHEN n <= 10000000 THEN floor(sqrt(n / 6.0))
                ELSE floor(floor(sqrt(n / 2.0)) / 3) END)) END AS cells FROM nv
),
ks AS (SELECT unnest([1, 5, 10, 50]) AS k),
m AS (SELECT c.*, CASE WHEN cells > 0 THEN floor(n / cells) END AS mean_n FROM c)
SELECT k::INTEGER AS k, n::BIGINT AS n_rows, cells::INTEGER AS cells,
       least(cells, greatest(5, k * CASE WHEN n <= 1000000 THEN 10 ELSE 7 END))::INTEGER AS n_probe,
       (20 * k)::INTEGER AS shortlist,
       CASE WHEN cells > 0 THEN least(mean_n, greatest(1,
           CASE WHEN n <= 1000000 THEN floor(4 * sqrt(mean_n)) WHEN n <= 10000000 THEN floor(sqrt(mean_n))
                ELSE floor(sqrt(floor(mean_n / 3))) END)) END::INTEGER AS codewords_mean_cell
FROM ks, m
"""

COLLECTION_PROFILE_SQL = f"""
WITH r AS (SELECT vec_id, batch_id, embedding, {_REASON} AS reason FROM vec_rows),
dup AS (
  SELECT coalesce(sum(c - 1), 0) AS n_duplicate FROM (
    SELECT count(*) AS c FROM r WHERE reason IS NULL OR reason = 'out_of_range'
    GROUP BY list_transform(embedding, lambda x: x + 0.0::FLOAT))
),
top AS (SELECT max(c) AS top FROM (SELECT count(*) AS c FROM r GROUP BY batch_id))
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE reason = 'null') AS n_null,
       count(*) FILTER (WHERE reason = 'wrong_length') AS n_wrong_length,
       count(*) FILTER (WHERE reason = 'non_finite') AS n_non_finite,
       count(*) FILTER (WHERE reason = 'zero') AS n_zero,
       count(*) FILTER (WHERE reason = 'out_of_range') AS n_out_of_range,
       count(*) FILTER (WHERE reason IS NULL OR reason = 'out_of_range') AS n_valid,
       any_value(dup.n_duplicate)::BIGINT AS n_duplicate,
       count(DISTINCT batch_id) AS n_batches,
       any_value(top.top) / count(*)::DOUBLE AS top_batch_share
FROM r, dup, top
"""
