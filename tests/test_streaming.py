"""The cart stream equals the batch result, also after a stop and restart part-way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from tillroll.model import refine
from tillroll.session import new_workspace
from tillroll.streaming import runs as rs


def _stage(feed, folder, landing_ids):
    for lid in landing_ids:
        feed.where(F.col("landing_id") == lid).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{lid}")


def test_run_monitor_flags_stalled_runs(spark):
    work = new_workspace(spark, "monitor-test")
    t = dt.datetime(2025, 1, 1, 3)
    events = [
        (1, "p", None, "running", t, None, None, None, None, None, None),
        (1, "p", None, "success", t + dt.timedelta(hours=1), None, 1, 1, 0, 0, None),
        (2, "p", None, "running", t + dt.timedelta(hours=2), None, None, None, None, None, None),
        (2, "p", None, "running", t + dt.timedelta(hours=2), None, None, None, None, None, None),
        (3, "p", None, "running", t + dt.timedelta(hours=7), None, None, None, None, None, None),
        (4, "p", None, "running", t + dt.timedelta(hours=8, minutes=30), None, None, None, None, None, None),
    ]
    spark.createDataFrame(events, rs.RUN_LOG_SCHEMA).coalesce(1).write.parquet(f"{work}/in/0")
    q = rs.start_run_monitor(rs.run_event_stream(spark, f"{work}/in/*"), f"{work}/out", f"{work}/ckpt")
    q.awaitTermination()
    rows = {r["run_id"]: (r["status"], r["stalled"]) for r in spark.read.parquet(f"{work}/out").collect()}
    assert rows == {1: ("success", False), 2: ("running", True), 3: ("running", False), 4: ("running", False)}
