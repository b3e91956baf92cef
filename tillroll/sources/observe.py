"""Row counts gathered while a DataFrame is written, instead of in extra jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def rows() -> Column:
    return F.count(F.lit(1)).alias("rows")


def written(df: DataFrame, write: Callable[[DataFrame], None], *metrics: Column) -> dict:
    """Run ``write`` on ``df`` and return the named ``metrics`` (default: the row count)
    computed by the same job."""
    obs = Observation()
    write(df.observe(obs, *(metrics or (rows(),))))
    return dict(obs.get)


def dates_written(df: DataFrame, write: Callable[[DataFrame], None]) -> set[dt.date]:
    """Run ``write`` on ``df`` and return the ingestion dates of its rows."""
    found = written(df, write, F.collect_set(F.col("ingestion_date").cast("string")).alias("dates"))
    return {dt.date.fromisoformat(d) for d in found["dates"]}
