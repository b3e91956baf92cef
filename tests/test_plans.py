"""Physical plans of the read-only jobs: no Cartesian products or nested-loop joins, no
row-at-a-time Python, filters and column pruning reaching the Parquet scans."""

import datetime as dt
import inspect

import pytest
from pyspark.sql import functions as F

from helpers import D1, landed
from tillroll.model import refine
from tillroll.plans import analytics, reports, snapshots
from tillroll.sources import records, tables
from tillroll.sources.feeds import latest_landing

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _jobs():
    out = []
    for mod in (reports, snapshots, analytics):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == mod.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "sf_dir"]:
                out.append((f"{mod.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return out


@pytest.mark.parametrize("name,job", _jobs(), ids=[n for n, _ in _jobs()])
def test_no_forbidden_operators(spark, sf001, name, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_single_date_refine_pushes_the_date_into_the_scan(spark, sf001):
    df = refine.products(latest_landing(tables.feed(spark, sf001, "products"), [dt.date(2025, 8, 4)]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ingestion_date,2025-08-04)" in plan
    assert "WindowGroupLimit" in plan


def test_records_of_one_landing_stay_in_several_tasks(spark):
    feed = landed(spark, [{"id": i} for i in range(400)]).repartition(4)
    parts = latest_landing(feed, [D1]).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 4 and sum(r["count"] for r in parts) == 400


def test_lines_without_id_keep_the_text_of_their_cart(spark):
    carts = [{"id": 1, "products": [{"id": 5}]}, {"id": 2, "products": [{"id": 5}, {"title": "no id"}]}, {"id": 3}, "cut off"]
    rows = refine.parsed_once(records.CART, landed(spark, carts)).orderBy("pos").collect()
    assert [r["record"] is None for r in rows] == [True, False, True, False]


def test_reports_read_only_the_columns_they_need(spark, sf001):
    plan = reports.revenue_by_category(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_key:bigint,quantity:int,net_amount:decimal(18,2)>" in plan
