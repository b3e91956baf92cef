"""Keep-last deduplication and duplicate counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the whole row with the greatest ``order`` per key, NULLs included.

    A ``row_number() = 1`` filter is planned as a per-task group limit before the shuffle and
    a final one after it, so a hot key ships at most one row per task.
    """
    ordering = [(F.col(o) if isinstance(o, str) else o).desc() for o in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_last", F.row_number().over(w)).where(F.col("_last") == 1).drop("_last")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the whole row with the smallest ``order`` per key."""
    ordering = [(F.col(o) if isinstance(o, str) else o).asc() for o in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def duplicate_summary(df: DataFrame, group: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per ``group``: rows_in, rows_out (distinct keys) and duplicates = rows_in - rows_out.

    Counted with two aggregations that both combine partially before shuffling, so a key
    repeated many times is collapsed inside each task first.
    """
    per_key = df.groupBy(*group, *keys).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_key.groupBy(*group)
        .agg(F.sum("_n").alias("rows_in"), F.count(F.lit(1)).alias("rows_out"))
        .withColumn("duplicates", F.col("rows_in") - F.col("rows_out"))
    )
