"""Helpers shared by the runnable jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import configure


def start(spark: SparkSession) -> SparkSession:
    return configure(spark)


def latest_date(feed: DataFrame) -> dt.date | None:
    """The latest snapshot date of a feed (one scalar aggregate)."""
    return feed.agg(F.max("ingestion_date")).first()[0]


def midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


def small_frame(spark: SparkSession, rows: list[dict], ddl: str) -> DataFrame:
    """A DataFrame of a few summary rows (counts per table), in the order given."""
    names = [c.strip().split(" ")[0] for c in ddl.split(",")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], ddl)
