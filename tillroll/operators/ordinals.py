"""Consecutive ordinals over a global order, computed without a single-partition window.

Rows are range-partitioned on the order, sorted inside each partition and checkpointed, so
partition bounds and row positions are fixed even if a task is recomputed. Each row's place
inside its partition comes from its row id; the offset of each partition is the running sum
of the partition sizes, a table with one row per partition that the driver turns into a map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _with_offsets(ranged: DataFrame, size: Column) -> DataFrame:
    """Add _offset, the sum of ``size`` over all partitions before the row's own (column _pid)."""
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_pid").agg(size.alias("_size")).select(
        "_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition, so this side stays small at any input size.
    return ranged.join(F.broadcast(offsets), "_pid")


def assign_ordinals(df: DataFrame, order: Sequence[str | Column], out: str, start: Column | int = 0) -> DataFrame:
    """Add ``out`` = start + 1, start + 2, ... following ``order`` over the whole DataFrame.

    Ties in ``order`` get distinct ordinals in a fixed but unspecified order.
    """
    checkpoint_root(df.sparkSession)
    cols = _order_cols(order)
    ranged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted(ranged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, n in sizes:
        offsets += [F.lit(pid), F.lit(running)]
        running += n
    offset = F.element_at(F.create_map(*offsets), F.col("_pid")) if offsets else F.lit(0)
    local = F.col("_row") - F.shiftleft(F.col("_pid").cast("long"), 33)
    base = F.lit(start) if isinstance(start, int) else start
    return ranged.withColumn(out, (base + offset + local + 1).cast("long")).drop("_pid", "_row")


def count_strictly_before(df: DataFrame, value: str, out: str, descending: bool = False) -> DataFrame:
    """Add ``out`` = number of rows whose ``value`` is strictly smaller (larger if descending).

    Rows are counted per distinct value first, so a value that most rows share is one row of the
    running totals. Rows without a value drop out.
    """
    checkpoint_root(df.sparkSession)
    order = F.col(value).desc() if descending else F.col(value).asc()
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.col("_offset")
    return df.join(_with_offsets(ranged, F.sum("_n")).select(value, earlier.cast("long").alias(out)), value)
