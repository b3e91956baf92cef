"""Rules that rows must keep while they are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require(rows: DataFrame, rule: Column, message: Column) -> DataFrame:
    """The same rows; whatever job reads one that breaks ``rule`` (false or NULL) fails with ``message``."""
    return rows.where(F.when(rule, F.lit(True)).otherwise(F.raise_error(message)))
