"""Shared inputs of the jobs: the tables of one data folder and what derives from them."""

from __future__ import annotations

import copy
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions import vector as V
from quiver.operators import ivf
from quiver.operators.nearest import BROADCAST_BUDGET
from quiver.session import materialize, work_dir
from quiver.sources.tables import read_table, spread


# Columns of a posting: the row, its cell and code with their cosines, and the vector for reranking.
POSTING_COLUMNS = ["vec_id", "cell_id", "cell_score", "code", "code_score", "embedding", "norm"]


class Collection:
    """The collection, its query set, its search log and its stored index in one folder.

    Derived inputs (valid rows, postings under the stored model, counts) are
    built lazily, once per object.  Postings are materialised with
    ``checkpoint()`` into the cluster's checkpoint folder because every
    search reads them twice (code counts, then candidates).
    """

    def __init__(self, spark: SparkSession, data_dir: str, dim: int = V.DIM,
                 budget_bytes: int = BROADCAST_BUDGET, postings_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.dim = dim
        self.budget = budget_bytes
        self.postings_dir = postings_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def vec_rows(self) -> DataFrame:
        return self.table("vec_rows")

    @cached_property
    def valid(self) -> DataFrame:
        """Valid stored rows with ``norm``, spread over the cluster."""
        return ivf.valid_vectors(spread(self.vec_rows), dim=self.dim).select("vec_id", "embedding", "norm", "batch_id")

    @cached_property
    def n_valid(self) -> int:
        return self.valid.count()

    @cached_property
    def centroids(self) -> DataFrame:
        return ivf.centroid_vectors(self.table("ivf_centroids"))

    @cached_property
    def codewords(self) -> DataFrame:
        return self.table("ivf_codewords")

    @cached_property
    def n_cells(self) -> int:
        return self.table("ivf_centroids").count()

    @cached_property
    def queries(self) -> DataFrame:
        return self.table("query_vecs")

    @cached_property
    def valid_queries(self) -> DataFrame:
        return ivf.valid_queries(self.queries, self.dim)

    @cached_property
    def search_log(self) -> DataFrame:
        return self.table("search_log")

    @cached_property
    def postings(self) -> DataFrame:
        """Postings of every valid row under the stored model, with vectors.

        Read from ``postings_dir`` when the collection was indexed once and
        stored (see :meth:`store_postings`); a search then reads only the
        partitions of the cells it probes.  Otherwise derived from the rows
        and the stored model, and checkpointed because a search reads them
        twice.
        """
        if self.postings_dir:
            return self.spark.read.parquet(self.postings_dir).select(*POSTING_COLUMNS)
        p = ivf.postings(spread(self.vec_rows), self.centroids, self.codewords, self.dim, self.budget)
        return checkpointed(p.select(*POSTING_COLUMNS))

    def store_postings(self, path: str, overwrite: bool = False) -> "Collection":
        """Write this collection's postings partitioned by cell; returns a collection that reads them."""
        p = ivf.postings(spread(self.vec_rows), self.centroids, self.codewords, self.dim, self.budget)
        mode = "overwrite" if overwrite else "errorifexists"
        p.select(*POSTING_COLUMNS).hint("rebalance", "cell_id").write.mode(mode).partitionBy("cell_id").parquet(path)
        return Collection(self.spark, self.data_dir, self.dim, self.budget, postings_dir=path)

    def postings_in(self, cells: DataFrame, batches: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Postings of the rows in ``cells(cell_id)`` and the number ``__n`` of them per cell.

        Stored postings are read for those cells alone.  Otherwise every row
        is assigned to its cell, but only rows of ``cells`` are encoded, and
        nothing is written.  With ``batches(batch_id)``, only rows of those
        load batches are returned, each with its ``batch_id``.
        """
        rows, extra = self.valid, []
        if batches is not None:
            rows, extra = rows.join(batches, "batch_id", "left_semi"), ["batch_id"]

        def only(df: DataFrame) -> DataFrame:
            return df.join(F.broadcast(cells), "cell_id", "left_semi")

        if self.postings_dir and "postings" not in self.__dict__:
            # Literal ids make Spark skip the other cells' files; there are far fewer cells than rows.
            stored = self.spark.read.parquet(self.postings_dir).select(*POSTING_COLUMNS)
            posts = assigned = stored.where(F.col("cell_id").isin([r[0] for r in cells.collect()]))
        elif "postings" in self.__dict__:
            posts = assigned = only(self.postings)
        else:
            assigned = only(ivf.assign_cells(rows, self.centroids, keep=["vec_id", "embedding", "norm", *extra], dim=self.dim,
                                             budget_bytes=self.budget).withColumnRenamed("score", "cell_score"))
            posts = ivf.encode(assigned, self.codewords, keep=["vec_id", "cell_id", "cell_score", "embedding", "norm", *extra],
                               dim=self.dim, budget_bytes=self.budget)
        if extra and "batch_id" not in posts.columns:  # stored postings don't say which batch a row is from
            posts = assigned = posts.join(rows.select("vec_id", "batch_id"), "vec_id")
        return posts, assigned.groupBy("cell_id").agg(F.count(F.lit(1)).alias("__n"))

    def ann(self, queries: DataFrame, n_probe: int | None = None, shortlist: int | None = None) -> DataFrame:
        """Approximate search of valid ``queries`` against the stored index.

        A query with a column ``batches ARRAY<BIGINT>`` gets rows of those load batches alone.
        """
        from quiver.operators.ivf_cells import ann_search
        posts = self.postings_in
        if "batches" in queries.columns:
            posts = partial(posts, batches=queries.select(F.explode("batches").alias("batch_id")).distinct())
        return ann_search(queries, posts, self.centroids, self.codewords, self.n_valid,
                          self.n_cells, n_probe, shortlist, self.dim, self.budget)

    def exact(self, queries: DataFrame, highest_id_ties: bool = False) -> DataFrame:
        from quiver.operators.knn import exact_topk
        return exact_topk(queries, self.valid, highest_id_ties=highest_id_ties, dim=self.dim,
                          budget_bytes=self.budget)

    def replace(self, **parts) -> "Collection":
        """A copy of this collection with some derived inputs given explicitly.

        ``parts`` may name ``valid``, ``postings``, ``centroids``, ``codewords``
        or ``n_cells``; counts that follow from a replaced input are derived
        again.  Used to search an enlarged collection or a freshly built model.
        """
        allowed = {"valid", "postings", "centroids", "codewords", "n_cells"}
        unknown = set(parts) - allowed
        if unknown:
            raise ValueError(f"cannot replace {sorted(unknown)}")
        c = copy.copy(self)
        kept = {k: v for k, v in self.__dict__.items() if not ("valid" in parts and k == "n_valid")}
        c.__dict__ = {**kept, **parts}
        return c

    def with_appended(self, rows: DataFrame | None, posts: DataFrame | None) -> "Collection":
        """This collection enlarged by appended rows and their postings (see :mod:`quiver.sources.store`)."""
        parts = {}
        if rows is not None:
            extra = rows.select("vec_id", "embedding", V.l2_norm("embedding").alias("norm"), "batch_id")
            parts["valid"] = self.valid.unionByName(extra)
        if posts is not None:
            own = self.__dict__.get("postings")
            if own is None and self.postings_dir:
                own = self.spark.read.parquet(self.postings_dir)
            elif own is None:
                own = self.postings
            parts["postings"] = own.select(*POSTING_COLUMNS).unionByName(posts.select(*POSTING_COLUMNS))
        return self.replace(**parts)

    def scratch(self, purpose: str) -> str:
        return work_dir(self.spark, purpose)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the checkpoint folder, lineage cut."""
    return materialize(df)


def method_norm(col="method"):
    """Search method, lower-cased and trimmed."""
    return F.lower(F.trim(F.col(col)))
