"""Stored-model jobs: cells, codes, balance, margins, quantization error, Lloyd refinement."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quiver.functions import vector as V
from quiver.operators import ivf
from quiver.operators.kmeans import lloyd_step, run_lloyd
from quiver.operators.nearest import nearest_centers
from quiver.plans import sqlparts as S
from quiver.plans.context import Collection
from quiver.sources.tables import read_table
from quiver.session import materialize

# Refinement steps of the Lloyd jobs, and iterations of the cost trace.
REFINE_STEPS = 2
TRACE_ITERATIONS = 5


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored cell by cosine of every valid stored vector: ``(vec_id, cell_id, score)``."""
    c = Collection(spark, data_dir)
    return ivf.assign_cells(c.valid, c.centroids, keep=["vec_id"], budget_bytes=c.budget)


def cell_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted-list size and share of every stored cell, empty ones included."""
    c = Collection(spark, data_dir)
    a = ivf.assign_cells(c.valid, c.centroids, keep=["vec_id"], budget_bytes=c.budget)
    counts = a.groupBy("cell_id").agg(F.count(F.lit(1)).alias("members"))
    total = counts.agg(F.coalesce(F.sum("members"), F.lit(0)).alias("__t"))
    books = c.codewords.select("cell_id").distinct().withColumn("has_codebook", F.lit(True))
    cells = c.table("ivf_centroids").select("cell_id")
    out = (cells.join(counts, "cell_id", "left").join(books, "cell_id", "left")
           .withColumn("__one", F.lit(1)).join(F.broadcast(total.withColumn("__one", F.lit(1))), "__one"))
    members = F.coalesce(F.col("members"), F.lit(0)).cast("long")
    return out.select("cell_id", members.alias("members"),
                      F.when(F.col("__t") > 0, members / F.col("__t")).otherwise(F.lit(0.0)).alias("share"),
                      F.coalesce(F.col("has_codebook"), F.lit(False)).alias("has_codebook"))


def encode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell and code (most cosine-similar codeword of the cell) of every valid stored vector."""
    c = Collection(spark, data_dir)
    return c.postings.select("vec_id", "cell_id", "code", "code_score")


def decode_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coded posting with its codeword as stored; a dangling code is an error."""
    c = Collection(spark, data_dir)
    p = c.postings.where(F.col("code").isNotNull()).select("vec_id", "cell_id", "code")
    j = p.join(c.codewords, ["cell_id", "code"], "left")
    checked = F.when(F.col("codeword").isNull(),
                     F.raise_error(F.concat(F.lit("no codeword for code "), F.col("code").cast("string"),
                                            F.lit(" of cell "), F.col("cell_id").cast("string"))))
    return j.select("vec_id", "cell_id", "code", F.coalesce(checked, F.col("codeword")).alias("codeword"))


def quantization_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell with members: how well the codewords stand in for the members (cosine)."""
    c = Collection(spark, data_dir)
    return c.postings.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("members"), F.count("code").alias("coded"),
        F.avg("code_score").alias("mean_cosine"), F.min("code_score").alias("min_cosine"))


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: members and the sum of squared Euclidean distances to the stored centroid."""
    c = Collection(spark, data_dir)
    a = ivf.assign_cells(c.valid, c.centroids, keep=["vec_id", "embedding"], budget_bytes=c.budget)
    j = a.join(F.broadcast(c.centroids.select("cell_id", "centroid")), "cell_id")
    return (j.select("cell_id", V.squared_distance("embedding", "centroid").alias("__d"))
            .groupBy("cell_id").agg(F.count(F.lit(1)).alias("members"), F.sum("__d").alias("cost")))


def cell_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and second-best cell by cosine of every valid row, and the margin between them."""
    c = Collection(spark, data_dir)
    top2 = nearest_centers(c.valid, ivf.matchable(c.centroids), vec="embedding", center_id="cell_id",
                           center_vec="centroid", keep=["vec_id"], k=2, rank="__r", budget_bytes=c.budget)
    g = top2.groupBy("vec_id").agg(
        F.max(F.when(F.col("__r") == 1, F.col("cell_id"))).alias("cell_id"),
        F.max(F.when(F.col("__r") == 1, F.col("score"))).alias("best"),
        F.max(F.when(F.col("__r") == 2, F.col("cell_id"))).alias("second_cell"),
        F.max(F.when(F.col("__r") == 2, F.col("score"))).alias("second"))
    return g.withColumn("margin", F.col("best") - F.col("second"))


def insert_cell_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stored versus newly inserted rows per stored cell, and the shift between them."""
    c = Collection(spark, data_dir)
    feed = c.table("vec_inserts").dropDuplicates(["batch_id", "seq"])
    ins = ivf.valid_vectors(feed).select(F.xxhash64("batch_id", "seq").alias("vec_id"), "embedding", "norm")
    st = ivf.assign_cells(c.valid, c.centroids, keep=["vec_id"], budget_bytes=c.budget)
    it = ivf.assign_cells(ins, c.centroids, keep=["vec_id"], budget_bytes=c.budget)
    sc = st.groupBy("cell_id").agg(F.count(F.lit(1)).alias("stored"))
    ic = it.groupBy("cell_id").agg(F.count(F.lit(1)).alias("inserted"))
    cells = c.table("ivf_centroids").select("cell_id")
    j = cells.join(sc, "cell_id", "left").join(ic, "cell_id", "left").fillna(0, ["stored", "inserted"])
    tot = j.agg(F.sum("stored").alias("__ts"), F.sum("inserted").alias("__ti"))
    j = j.withColumn("__one", F.lit(1)).join(F.broadcast(tot.withColumn("__one", F.lit(1))), "__one")
    ss = F.when(F.col("__ts") > 0, F.col("stored") / F.col("__ts")).otherwise(F.lit(0.0))
    iss = F.when(F.col("__ti") > 0, F.col("inserted") / F.col("__ti")).otherwise(F.lit(0.0))
    return j.select("cell_id", F.col("stored").cast("long").alias("stored"),
                    F.col("inserted").cast("long").alias("inserted"),
                    ss.alias("stored_share"), iss.alias("inserted_share"), (iss - ss).alias("shift"))


def rebuild_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell of a rebuilt index, how many stored rows changed cell against the previous build.

    The builds number their cells independently: a new cell continues a
    previous one if each shares more rows with the other than with any other
    cell (ties to the lowest cell_id).  Returns ``(cell_id, members,
    previous_cell, changed, changed_share)``, empty cells included.
    """
    c = Collection(spark, data_dir)
    rebuilt = read_table(spark, data_dir, "ivf_rebuilt_centroids")
    before = ivf.assign_cells(c.valid, c.centroids, keep=["embedding"], dim=c.dim).select("embedding", F.col("cell_id").alias("old"))
    both = ivf.assign_cells(before, ivf.centroid_vectors(rebuilt), keep=["old"], dim=c.dim)
    shared = materialize(both.groupBy("old", "cell_id").agg(F.count(F.lit(1)).alias("n")))
    heir = shared.groupBy("old").agg(F.max_by("cell_id", F.struct("n", -F.col("cell_id"))).alias("cell_id"))
    cells = shared.groupBy("cell_id").agg(F.sum("n").alias("members"), F.max_by("old", F.struct("n", -F.col("old"))).alias("old"), F.max("n").alias("n"))
    continued = cells.join(heir, ["cell_id", "old"]).select("cell_id", F.col("old").cast("int").alias("previous_cell"), F.col("n").alias("stayed"))
    members = F.coalesce("members", F.lit(0)).cast("long")
    changed = members - F.coalesce("stayed", F.lit(0))
    return (rebuilt.select("cell_id").join(cells.select("cell_id", "members"), "cell_id", "left").join(continued, "cell_id", "left")
            .select("cell_id", members.alias("members"), "previous_cell", changed.alias("changed"),
                    F.when(members > 0, changed / members).otherwise(F.lit(0.0)).alias("changed_share")))


def open_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stored index cell by cell before any search uses it.

    Raises when the centroid table is missing or empty; warns for every cell
    without a codebook.
    """
    try:
        cents = read_table(spark, data_dir, "ivf_centroids")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no centroid table under {data_dir}") from exc
    if cents.limit(1).count() == 0:
        raise ValueError(f"centroid table under {data_dir} is empty")
    words = read_table(spark, data_dir, "ivf_codewords")
    books = words.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("__n"), F.countDistinct("code").alias("__d"),
        F.min("code").alias("__lo"), F.max("code").alias("__hi"),
        F.min((F.size("codeword") == V.DIM) & V.all_finite("codeword")).alias("__ok"))
    ok_codes = F.forall("centroid", lambda x: (x >= 0) & (x <= 255))
    out = cents.join(books, "cell_id", "left").select(
        "cell_id",
        F.coalesce((F.size("centroid") == V.DIM) & ok_codes, F.lit(False)).alias("centroid_ok"),
        F.coalesce(F.forall("centroid", lambda x: x == 0), F.lit(False)).alias("zero_centroid"),
        F.coalesce(F.col("__n"), F.lit(0)).cast("int").alias("n_codewords"),
        F.coalesce((F.col("__n") > 0) & (F.col("__d") == F.col("__n")) & (F.col("__lo") == 0)
                   & (F.col("__hi") == F.col("__n") - 1) & F.col("__ok"), F.lit(False)).alias("codebook_ok"))
    missing = [r["cell_id"] for r in out.where(F.col("n_codewords") == 0).select("cell_id").collect()]
    for cell in missing:
        warnings.warn(f"cell {cell} has no codebook; its rows cannot be found by approximate search")
    return out


def lloyd_refine_centroids(spark: SparkSession, data_dir: str, steps: int = REFINE_STEPS) -> DataFrame:
    """The stored centres after ``steps`` Euclidean Lloyd steps over all valid rows."""
    c = Collection(spark, data_dir)
    cents = c.centroids.select("cell_id", "centroid")
    cur = cents.withColumn("members", F.lit(None).cast("long"))
    if steps > 0:
        cur = run_lloyd(c.valid, cents, steps, vec="embedding", point_keep=["vec_id"], center_id="cell_id",
                        center_vec="centroid", budget_bytes=c.budget)
    return cur.select("cell_id", "centroid", "members")


def lloyd_refine_codebooks(spark: SparkSession, data_dir: str, steps: int = REFINE_STEPS) -> DataFrame:
    """Every stored codebook after ``steps`` Lloyd steps over its cell's members."""
    c = Collection(spark, data_dir)
    members = ivf.assign_cells(c.valid, c.centroids, keep=["vec_id", "embedding"], budget_bytes=c.budget)
    members = materialize(members)
    words = c.codewords.select("cell_id", "code", F.col("codeword").cast("array<double>").alias("codeword"))
    cur = words.withColumn("members", F.lit(None).cast("long"))
    if steps > 0:
        cur = run_lloyd(members, words, steps, vec="embedding", point_keep=["vec_id"], center_id="code",
                        center_vec="codeword", group="cell_id", budget_bytes=c.budget)
    return cur.select("cell_id", "code", "codeword", "members")


def kmeans_cost_trace(spark: SparkSession, data_dir: str, iterations: int = TRACE_ITERATIONS) -> DataFrame:
    """Total k-means cost at each Lloyd iteration from the stored centres, and rows that moved."""
    c = Collection(spark, data_dir)
    cur = c.centroids.select("cell_id", F.col("centroid"))
    pts = c.valid.select("vec_id", "embedding")
    rows = []
    prev = None
    for it in range(iterations + 1):
        new, assigned = lloyd_step(pts, cur, vec="embedding", point_keep=["vec_id"], center_id="cell_id",
                                   center_vec="centroid", budget_bytes=c.budget)
        assigned = materialize(assigned.select("vec_id", F.col("cell_id").alias(f"__c{it}"), "dist2"))
        cost = assigned.agg(F.sum("dist2").alias("cost"))
        if prev is None:
            stat = cost.select(F.lit(it).alias("iteration"), "cost", F.lit(None).cast("long").alias("changed"))
        else:
            moved = assigned.join(prev, "vec_id").agg(
                F.count(F.when(F.col(f"__c{it}") != F.col(f"__c{it - 1}"), F.lit(1))).alias("changed"))
            stat = cost.withColumn("__one", F.lit(1)).join(moved.withColumn("__one", F.lit(1)), "__one").select(
                F.lit(it).alias("iteration"), "cost", "changed")
        rows.append(stat.collect()[0])
        prev = assigned.select("vec_id", f"__c{it}")
        cur = materialize(new.select("cell_id", "centroid"))
    return spark.createDataFrame([(int(r["iteration"]), float(r["cost"]) if r["cost"] is not None else None,
                                   None if r["changed"] is None else int(r["changed"])) for r in rows],
                                 "iteration int, cost double, changed bigint")


# Reference SQL (DuckDB) for the jobs above that SQL can state exactly.
ASSIGN_CELLS_SQL = f"""
WITH {S.postings_ctes()}
SELECT vec_id, cell_id, score FROM cell
"""

ENCODE_VECTORS_SQL = f"""
WITH {S.postings_ctes()}
SELECT vec_id, cell_id, code, code_score FROM post
"""

CELL_BALANCE_SQL = f"""
WITH {S.postings_ctes()},
m AS (SELECT cell_id, count(*) AS members FROM cell GROUP BY cell_id),
t AS (SELECT count(*) AS t FROM cell)
SELECT c.cell_id, coalesce(m.members, 0) AS members,
       CASE WHEN t.t > 0 THEN coalesce(m.members, 0) / t.t::DOUBLE ELSE 0.0 END AS share,
       EXISTS (SELECT 1 FROM ivf_codewords w WHERE w.cell_id = c.cell_id) AS has_codebook
FROM ivf_centroids c LEFT JOIN m USING (cell_id), t
"""

QUANTIZATION_ERROR_SQL = f"""
WITH {S.postings_ctes()}
SELECT cell_id, count(*) AS members, count(code) AS coded, avg(code_score) AS mean_cosine,
       min(code_score) AS min_cosine
FROM post GROUP BY cell_id
"""

DECODE_POSTINGS_SQL = f"""
WITH {S.postings_ctes()}
SELECT post.vec_id, post.cell_id, post.code, w.codeword
FROM post JOIN ivf_codewords w USING (cell_id, code)
"""

CELL_MARGIN_SQL = f"""
WITH v AS ({S.valid_rows()}),
cn AS ({S.centroids()}),
r AS (
  SELECT v.vec_id, cn.cell_id, {S.cos('v.e', 'v.n', 'cn.e', 'cn.n')} AS score,
         row_number() OVER (PARTITION BY v.vec_id ORDER BY {S.cos('v.e', 'v.n', 'cn.e', 'cn.n')} DESC, cn.cell_id) AS r
  FROM v, cn
)
SELECT a.vec_id, a.cell_id, a.score AS best, b.cell_id AS second_cell, b.score AS second, a.score - b.score AS margin
FROM (SELECT * FROM r WHERE r = 1) a LEFT JOIN (SELECT * FROM r WHERE r = 2) b USING (vec_id)
"""

OPEN_INDEX_SQL = f"""
WITH b AS (
  SELECT cell_id, count(*) AS n, count(DISTINCT code) AS d, min(code) AS lo, max(code) AS hi,
         bool_and(len(codeword) = 70 AND {S.finite('codeword')}) AS ok
  FROM ivf_codewords GROUP BY cell_id
)
SELECT c.cell_id,
       coalesce(len(c.centroid) = 70 AND list_bool_and(list_transform(c.centroid, lambda x: x >= 0 AND x <= 255)), false) AS centroid_ok,
       coalesce(list_bool_and(list_transform(c.centroid, lambda x: x = 0)), false) AS zero_centroid,
       coalesce(b.n, 0)::INTEGER AS n_codewords,
       coalesce(b.n > 0 AND b.d = b.n AND b.lo = 0 AND b.hi = b.n - 1 AND b.ok, false) AS codebook_ok
FROM ivf_centroids c LEFT JOIN b USING (cell_id)
"""

CLUSTERING_COST_SQL = f"""
WITH {S.postings_ctes()}
SELECT cell.cell_id, count(*) AS members, sum({S.sqdist('v.e', 'cn.e')}) AS cost
FROM cell JOIN v USING (vec_id) JOIN cn USING (cell_id) GROUP BY cell.cell_id
"""

INSERT_CELL_SHIFT_SQL = f"""
WITH feed AS (SELECT DISTINCT ON (batch_id, seq) * FROM vec_inserts ORDER BY batch_id, seq),
cn AS ({S.centroids()}),
rows_all AS (
  SELECT 's' AS side, embedding AS e FROM vec_rows WHERE {S.valid('embedding')}
  UNION ALL SELECT 'i' AS side, embedding AS e FROM feed WHERE {S.valid('embedding')}
),
x AS (SELECT row_number() OVER () AS rid, side, e, {S.norm('e')} AS n FROM rows_all),
a AS (
  SELECT x.rid, x.side, cn.cell_id,
         row_number() OVER (PARTITION BY x.rid ORDER BY {S.cos('x.e', 'x.n', 'cn.e', 'cn.n')} DESC, cn.cell_id) AS r
  FROM x, cn
),
m AS (SELECT cell_id, count(*) FILTER (WHERE side = 's') AS stored, count(*) FILTER (WHERE side = 'i') AS inserted
      FROM a WHERE r = 1 GROUP BY cell_id),
j AS (SELECT c.cell_id, coalesce(m.stored, 0) AS stored, coalesce(m.inserted, 0) AS inserted
      FROM ivf_centroids c LEFT JOIN m USING (cell_id)),
t AS (SELECT sum(stored) AS ts, sum(inserted) AS ti FROM j)
SELECT cell_id, stored, inserted,
       CASE WHEN ts > 0 THEN stored / ts::DOUBLE ELSE 0.0 END AS stored_share,
       CASE WHEN ti > 0 THEN inserted / ti::DOUBLE ELSE 0.0 END AS inserted_share,
       CASE WHEN ti > 0 THEN inserted / ti::DOUBLE ELSE 0.0 END - CASE WHEN ts > 0 THEN stored / ts::DOUBLE ELSE 0.0 END AS shift
FROM j, t
"""
