"""A warehouse folder keeps what separate calls load, and reports read from it."""

import datetime as dt

from tillroll.__main__ import arguments
from tillroll.model import reports
from tillroll.plans import warehouse
from tillroll.session import new_workspace
from tillroll.sources import tables


def test_dates_loaded_by_separate_calls_add_up(spark, sf001):
    root = new_workspace(spark, "kept")
    latest = [r[0] for r in tables.feed(spark, sf001, "carts").select("ingestion_date").distinct()
              .orderBy("ingestion_date").collect()][-2:]
    at = dt.datetime(2030, 1, 1)
    for i, d in enumerate(latest):
        warehouse.silver_to_warehouse(spark, sf001, d, at + dt.timedelta(days=i), root=root)
    stored = warehouse.warehouse_tables(spark, sf001, root)
    trend = reports.revenue_trend(stored["fact_orders"]).collect()
    assert set(latest) <= {r["full_date"] for r in trend}
    database = warehouse.Workspace(spark, sf001, root).wh.database
    assert spark.table(f"{database}.fact_orders").count() == stored["fact_orders"].count()

    rows = {n: t.count() for n, t in stored.items()}
    warehouse.silver_to_warehouse(spark, sf001, latest[1], at + dt.timedelta(days=9), root=root)
    again = warehouse.warehouse_tables(spark, sf001, root)
    assert reports.revenue_trend(again["fact_orders"]).collect() == trend
    assert {n: t.count() for n, t in again.items()} == rows


def test_command_line_dates():
    assert arguments(["feeds", "root", "--date", "2025-04-07"]).date == dt.date(2025, 4, 7)
    assert arguments(["feeds", "root"]).date == dt.datetime.now(dt.timezone.utc).date()
