"""A streaming monitor of pipeline runs over the run event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.model.runs import FINAL_STATUSES

RUN_LOG_SCHEMA = (
    "run_id long, pipeline_name string, source_name string, status string, event_at timestamp_ntz, "
    "ingestion_date date, extracted_rows long, inserted_rows long, updated_rows long, rejected_rows long, "
    "error_message string"
)
STALL_AFTER_HOURS = 6


def run_event_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(RUN_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_state_aggregate(events: DataFrame) -> DataFrame:
    """Per run: latest status, start, finish and latest event time. Repeated identical
    events change none of these aggregates, so duplicates need no extra state."""
    final = F.col("status").isin(*FINAL_STATUSES)
    return events.groupBy("run_id").agg(
        F.max_by("status", F.struct("event_at", F.when(final, 1).otherwise(0))).alias("status"),
        F.min(F.when(F.col("status") == "running", F.col("event_at"))).alias("started_at"),
        F.max(F.when(final, F.col("event_at"))).alias("finished_at"),
        F.max("event_at").alias("last_event_at"),
    )


def with_stalled(states: DataFrame) -> DataFrame:
    """Flag runs with no final event when the log already holds an event six hours or more
    after their start."""
    latest = states.agg(F.max("last_event_at")).first()[0]
    limit = F.col("started_at") + F.expr(f"INTERVAL {STALL_AFTER_HOURS} HOURS")
    stalled = F.col("finished_at").isNull() & F.col("started_at").isNotNull() & (F.lit(latest) >= limit)
    return states.select("run_id", "status", "started_at", "finished_at",
                         F.coalesce(stalled, F.lit(False)).alias("stalled"))


class MonitorWriter:
    """foreachBatch body: the complete run table of each epoch replaces the output."""

    def __init__(self, output: str):
        self.output = output

    def __call__(self, states: DataFrame, epoch: int) -> None:
        with_stalled(states).write.mode("overwrite").parquet(self.output)


def start_run_monitor(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Aggregate run events in the state store (restart-safe through ``checkpoint``)."""
    return (run_state_aggregate(stream).writeStream.outputMode("complete").foreachBatch(MonitorWriter(output))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
