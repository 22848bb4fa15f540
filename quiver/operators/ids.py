"""Dense row numbering and seeded draws without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.session import materialize

_LOW_BITS = (1 << 33) - 1
_FRACTION = float(1 << 53)


def dense_index(df: DataFrame, order: list[str], out: str = "pos", start=0) -> DataFrame:
    """Number the rows of ``df`` densely from ``start`` in the order of ``order``.

    The rows are range-partitioned and sorted, materialised with
    ``checkpoint()`` so their partitioning is fixed, counted per partition,
    and each row gets its partition's offset plus its place in the
    partition.  Only one small row per partition reaches the driver's
    planner; no window ever runs over the whole table in one task.
    ``start`` may be an int or a one-row DataFrame column expression value.
    """
    n_parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    ordered = materialize(ordered.withColumn("__mid", F.monotonically_increasing_id()))
    with_pid = ordered.withColumn("__pid", F.shiftright(F.col("__mid"), 33))
    counts = with_pid.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__cnt").over(w), F.lit(0))).select("__pid", "__off")
    base = F.lit(start) if isinstance(start, int) else start
    return (with_pid.join(F.broadcast(offsets), "__pid")
            .withColumn(out, base + F.col("__off") + F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)))
            .drop("__pid", "__off", "__mid"))


def seeded_fraction(seed: int, *cols) -> F.Column:
    """A uniform number in [0, 1) from a hash of ``seed`` and ``cols``, the same on any partitioning."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_FRACTION)


def running_total(df: DataFrame, order: list[str], weight: str, out: str = "offset") -> DataFrame:
    """Add ``out``: the sum of ``weight`` over every row before this one in ``order``.

    An exclusive prefix sum without a window over the whole table: rows are
    range-partitioned on ``order`` and materialised, each partition's total
    is found, partition offsets are summed over the (few) partitions, and
    each row adds the running sum inside its own partition.  ``order``
    should be unique.
    """
    n_parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = materialize(df.repartitionByRange(n_parts, *order).withColumn("__pid", F.spark_partition_id()))
    totals = ranged.groupBy("__pid").agg(F.sum(weight).alias("__tot"))
    w_all = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", F.coalesce(F.sum("__tot").over(w_all), F.lit(0)).alias("__off"))
    w_in = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), "__pid")
            .withColumn(out, (F.col("__off") + F.coalesce(F.sum(weight).over(w_in), F.lit(0))).cast("long"))
            .drop("__pid", "__off"))
