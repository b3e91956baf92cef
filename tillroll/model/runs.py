"""Run history from the append-only run event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINAL_STATUSES = ("success", "failed")
COUNTERS = ("extracted_rows", "inserted_rows", "updated_rows", "rejected_rows")


def run_states(events: DataFrame) -> DataFrame:
    """Latest state of every run: status of its latest event, start and finish times and the
    final event's counters; names and date come from the latest event carrying them. Repeated
    identical events collapse (max/min/max_by are idempotent), so no separate deduplication
    pass is needed; a run with only its start stays 'running'."""
    final = F.col("status").isin(*FINAL_STATUSES)
    order = F.struct("event_at", F.when(final, 1).otherwise(0))
    fin = F.struct(*COUNTERS, "error_message")

    def latest_known(c: str):
        # the value of the latest event that carries one
        return F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c)

    agg = events.groupBy("run_id").agg(
        latest_known("pipeline_name"),
        latest_known("source_name"),
        latest_known("ingestion_date"),
        F.max_by("status", order).alias("status"),
        F.min(F.when(F.col("status") == "running", F.col("event_at"))).alias("started_at"),
        F.max(F.when(final, F.col("event_at"))).alias("finished_at"),
        F.max_by(F.when(final, fin), F.when(final, F.col("event_at"))).alias("_fin"),
        F.max("event_at").alias("last_event_at"),
    )
    return agg.select(
        "run_id", "pipeline_name", "source_name", "ingestion_date", "status", "started_at", "finished_at",
        *[F.col(f"_fin.{c}").alias(c) for c in COUNTERS], F.col("_fin.error_message").alias("error_message"),
        "last_event_at",
    )


def run_history(events: DataFrame) -> DataFrame:
    return run_states(events).drop("last_event_at")
