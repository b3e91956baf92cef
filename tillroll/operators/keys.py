"""Surrogate keys that continue after the largest existing key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordinals import assign_ordinals


def max_key(table: DataFrame, key: str) -> int:
    """The largest key of a table, 0 when it is empty (one scalar aggregate)."""
    return table.agg(F.max(key)).first()[0] or 0


def assign_keys(rows: DataFrame, order: Sequence[str | Column], key: str, after: int) -> DataFrame:
    """Give each row ``key`` = after + its rank in ``order`` (1, 2, ...).

    Keys are unique and consecutive and do not depend on how the rows are partitioned.
    """
    return assign_ordinals(rows, order, key, start=int(after))
