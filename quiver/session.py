"""Session helpers: a local session for tests and tools, and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "quiver") -> SparkSession:
    """A local session configured as the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh temporary folder; on a
    cluster an unset folder is an error, since machine-local storage would
    not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="quiver-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the checkpoint root for one run's outputs.

    The path itself does not exist yet, so a writer can create it.
    """
    root = checkpoint_root(spark)
    return root.rstrip("/") + f"/quiver/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """``df`` written to the checkpoint folder and read back, its lineage cut.

    Used where a result is read more than once or an iteration would
    otherwise grow its plan; survives lost executors, unlike a local
    checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
