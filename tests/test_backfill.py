"""Loading many dates at once against loading them one after another, and the files that loads leave alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.model import backfill, jobs, stages
from tillroll.plans.common import midnight
from tillroll.plans.warehouse import Workspace
from tillroll.session import new_workspace
from tillroll.sources.stored_tables import RepeatedKey
from tillroll.sources.tables import folders

TABLES = ("raw_products", "raw_users", "raw_carts", "raw_cart_items", "dim_date", "dim_product", "dim_customer", "fact_orders")


def contents(ws):
    return {t: sorted(map(repr, ws.wh.read(t).drop("ingested_at").collect())) for t in TABLES}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dates_loaded_at_once_equal_dates_loaded_in_turn(spark, data_dir, folder):
    one, many = (Workspace(spark, f"{data_dir}/{folder}") for _ in range(2))
    dates = sorted(r[0] for r in one.feeds["carts"].select("ingestion_date").distinct().collect())[::3]
    for ws in (one, many):
        stages.land_dates(ws.lake, ws.feeds, dates)
        stages.refine_dates(ws.lake, dates)
    for d in dates:
        jobs.silver_to_warehouse(one.lake, one.wh, d, midnight(d))
    backfill.load_dates(many.lake, many.wh, dates)
    expected = contents(one)
    for table, rows in contents(many).items():
        assert rows == expected[table], table
    backfill.load_dates(many.lake, many.wh, dates)
    assert contents(many) == expected


def closed_files(ws):
    return set(folders(ws.spark, f"{ws.wh.root}/dim_customer/version=*/open=false/part-*"))


def test_a_load_leaves_closed_versions_in_their_files(spark, sf001):
    ws = Workspace(spark, sf001)
    history = ws.wh.read("dim_customer").where("NOT is_current").count()
    before = closed_files(ws)
    days = [dt.date(2025, 1, 6), dt.date(2025, 8, 4)]
    closed = []
    for d in days:
        ws.refine(d, midnight(d), ("users",))
        jobs.load_raw_snapshot(ws.lake, ws.wh, d, names=("users",))
        closed.append(jobs.load_customers(ws.wh, midnight(d))[1])
        assert before <= closed_files(ws)
        before = closed_files(ws)
    assert sum(closed) > 0
    assert ws.wh.read("dim_customer").where("NOT is_current").count() == history + sum(closed)


def test_repeated_keys_fail_the_load_and_change_nothing(spark, sf001):
    ws = Workspace(spark, sf001)
    d = dt.date(2025, 8, 4)
    ws.refine(d, midnight(d), ("products",))
    jobs.load_raw_snapshot(ws.lake, ws.wh, d, names=("products",))
    before = ws.wh.read("raw_products").count()
    silver = ws.lake.read_silver("products", [d]).drop("ingestion_date").checkpoint()
    ws.lake.write_silver("products", d, silver.unionByName(silver.limit(1)))
    with pytest.raises(RepeatedKey, match="product_id"):
        jobs.load_raw_snapshot(ws.lake, ws.wh, d, names=("products",))
    assert ws.wh.read("raw_products").count() == before


def test_other_sessions_find_tables_by_name(spark, sf001):
    ws = Workspace(spark, sf001, new_workspace(spark, "named"))
    ws.wh.declare()
    ws.wh.declare()
    other = spark.newSession()
    for name in ("fact_orders", "dim_customer", "dim_product", "raw_users"):
        assert other.table(f"{ws.wh.database}.{name}").count() == ws.wh.read(name).count()
    d = dt.date(2025, 8, 4)
    ws.refine(d, midnight(d), ("users",))
    jobs.load_raw_snapshot(ws.lake, ws.wh, d, names=("users",))
    jobs.load_customers(ws.wh, midnight(d))
    ws.wh.declare()
    assert other.table(f"{ws.wh.database}.dim_customer").where(F.col("valid_from") == midnight(d)).count() > 0
    assert other.table(f"{ws.wh.database}.raw_users").count() == ws.wh.read("raw_users").count() > 0


def test_an_empty_warehouse_has_all_its_names(spark, sf001):
    ws = Workspace(spark, sf001, from_exports=False)
    ws.wh.declare()
    for name in ws.wh.defs:
        table = spark.table(f"{ws.wh.database}.{name}")
        assert sorted(table.columns) == sorted(ws.wh.read(name).columns) and table.count() == 0
