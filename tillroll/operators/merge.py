"""Merges that a warehouse would run as MERGE/UPDATE statements, as DataFrame plans.

Each merge is a function (target, source) -> new target: one outer or left join on the key,
then a projection choosing source or target values. The caller writes the result as a new
version of the table, so the swap is atomic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import blank_if_null
from tillroll.operators.keys import assign_keys


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Add source rows whose key is not in the target; existing rows never change.

    Returns (new target, inserted rows).
    """
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new), new


def scd1_merge(target: DataFrame, source: DataFrame, key: str, overwrite: Sequence[str],
               surrogate: str, after: int, new_columns: dict[str, Column], order: Sequence[str | Column]) -> tuple[DataFrame, DataFrame]:
    """Type 1 merge: matched target rows take the source values of ``overwrite`` (NULL
    included); unmatched source rows become new rows with the keys that follow ``after``.

    ``source`` holds ``key`` and the ``overwrite`` columns, one row per key. ``new_columns``
    gives the remaining columns of inserted rows. Target rows absent from the source stay.
    Returns (new target, inserted rows).
    """
    src = source.select(key, *[F.col(c).alias(f"_src_{c}") for c in overwrite], F.lit(True).alias("_present"))
    joined = target.join(src, key, "left")
    merged = joined.select(*[
        F.when(F.col("_present"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) if c in overwrite else F.col(c)
        for c in target.columns
    ])
    new = source.join(target.select(key), key, "left_anti")
    keyed = assign_keys(new, order, surrogate, after)
    inserted = keyed.select(*[
        F.col(c) if c in keyed.columns else new_columns[c].alias(c) for c in target.columns
    ])
    return merged.unionByName(inserted), inserted


def changed(current: dict[str, Column], incoming: dict[str, Column]) -> Column:
    """True when any tracked value differs, NULL counting as '' and text compared exactly."""
    out = F.lit(False)
    for name, col in current.items():
        out = out | (blank_if_null(col) != blank_if_null(incoming[name]))
    return out


def scd2_merge(target: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], surrogate: str,
               after: int, run_ts: dt.datetime, order: Sequence[str | Column]) -> tuple[DataFrame, DataFrame]:
    """Type 2 merge. ``target`` need only hold the current versions.

    Each current version of a source key, compared alone, is closed (valid_to = run_ts,
    is_current false) when a tracked value changed. Then every source key without a current
    version gets a new open version with the keys that follow ``after``. Versions of keys
    absent from the source, and history, stay as they are. ``source`` has one row per key.
    Returns (new target, opened versions).
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    src = source.select(key, *[F.col(c).alias(f"_src_{c}") for c in tracked], F.lit(True).alias("_present"))
    joined = target.join(src, (target[key] == src[key]) & target["is_current"], "left").drop(src[key])
    is_changed = F.coalesce(F.col("_present"), F.lit(False)) & changed(
        {c: F.col(c) for c in tracked}, {c: F.col(f"_src_{c}") for c in tracked})
    flagged = joined.withColumn("_closed", is_changed)
    updated = flagged.select(*[
        F.when(F.col("_closed"), ts).otherwise(F.col("valid_to")).alias("valid_to") if c == "valid_to" else
        F.when(F.col("_closed"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current") if c == "is_current" else
        F.col(c)
        for c in target.columns
    ])
    still_current = updated.where(F.col("is_current")).select(key)
    new = source.join(still_current, key, "left_anti")
    keyed = assign_keys(new, order, surrogate, after)
    opened = keyed.select(*[
        F.col(c) if c in keyed.columns and c not in ("valid_from", "valid_to", "is_current", "created_at") else
        ts.alias(c) if c in ("valid_from", "created_at") else
        F.lit(None).cast("timestamp_ntz").alias(c) if c == "valid_to" else
        F.lit(True).alias(c)
        for c in target.columns
    ])
    return updated.unionByName(opened), opened
