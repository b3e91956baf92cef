"""Landing selection over the feeds: a later attempt of a snapshot date replaces earlier ones."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDING_COLUMNS = ["ingestion_date", "landing_id", "landed_at"]


def landings(feed: DataFrame) -> DataFrame:
    """One row per landing attempt: ingestion_date, landing_id, landed_at, records.

    A partial aggregate per task and one small shuffle; the output has one row per attempt.
    """
    return feed.groupBy("ingestion_date", "landing_id").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("records")
    )


def latest_landing_ids(feed: DataFrame) -> DataFrame:
    """Per ingestion_date, the landing with the latest landed_at (ties: greatest landing_id)."""
    return (
        landings(feed)
        .groupBy("ingestion_date")
        .agg(F.max_by("landing_id", F.struct("landed_at", "landing_id")).alias("landing_id"))
    )


def for_dates(feed: DataFrame, dates: Iterable[dt.date] | None) -> DataFrame:
    """Restrict a feed to some ingestion dates; the filter reaches the Parquet scan."""
    if dates is None:
        return feed
    wanted = sorted(set(dates))
    return feed.where(F.col("ingestion_date").isin(wanted))


def latest_landing(feed: DataFrame, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Rows of the latest landing of each date (optionally only some dates).

    The chosen landings are one row per date and go to every task. A shuffle on the landing would
    put all records of a date into one task.
    """
    rows = for_dates(feed, dates)
    return rows.join(F.broadcast(latest_landing_ids(rows)), ["ingestion_date", "landing_id"], "left_semi")
