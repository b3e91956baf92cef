"""Warehouse loads: rerun and backfill laws, stops part-way, deletes and atomic versions."""

import datetime as dt
import threading

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillroll.model import jobs, stages
from tillroll.plans import warehouse as plans
from tillroll.plans.warehouse import Workspace
from tillroll.session import new_workspace
from tillroll.sources.lake import Lake
from tillroll.sources.stored_tables import RepeatedKey, TableDef, Warehouse
from tillroll.sources.tables import few_rows

D = dt.date(2025, 8, 4)
D_OTHER = dt.date(2025, 7, 7)


def test_rerun_of_a_date_only_updates(spark, sf001):
    ws = Workspace(spark, sf001)
    t1 = dt.datetime(2025, 8, 4)
    ws.refine(D, t1)
    first = {r["table_name"]: r for r in jobs.silver_to_warehouse(ws.lake, ws.wh, D, t1)}
    facts_before = {(r["order_id"], r["order_item_id"]): (r["order_key"], r["customer_key"])
                    for r in ws.wh.read("fact_orders").where(F.col("order_date_key") == 20250804).collect()}
    t2 = dt.datetime(2025, 8, 5)
    second = {r["table_name"]: r for r in jobs.silver_to_warehouse(ws.lake, ws.wh, D, t2)}
    for table in ("dim_date", "dim_product", "dim_customer", "fact_orders"):
        assert second[table]["inserted"] == 0
    assert second["dim_customer"]["updated"] == 0
    assert second["fact_orders"]["updated"] == first["fact_orders"]["inserted"] + first["fact_orders"]["updated"]
    after = ws.wh.read("fact_orders").where(F.col("order_date_key") == 20250804)
    assert {(r["order_id"], r["order_item_id"]): (r["order_key"], r["customer_key"]) for r in after.collect()} == facts_before
    assert after.agg(F.min("loaded_at")).first()[0] == t2


def test_backfill_adds_a_date_and_keeps_the_other(spark, sf001):
    ws = Workspace(spark, sf001)
    for d in (D_OTHER, D):
        ws.refine(d, dt.datetime(d.year, d.month, d.day))
        jobs.silver_to_warehouse(ws.lake, ws.wh, d, dt.datetime(d.year, d.month, d.day))
    keys = {r[0] for r in ws.wh.read("fact_orders").select("order_date_key").distinct().collect()}
    assert {20250707, 20250804} <= keys
    seeded = spark.read.parquet(f"{sf001}/order_line_facts.parquet").count()
    assert ws.wh.read("fact_orders").where(F.col("order_date_key") < 20250000).count() == seeded
    keys_unique = ws.wh.read("fact_orders").groupBy("order_key").count().where("count > 1").count()
    assert keys_unique == 0


def test_stop_then_rerun_equals_clean_run(spark, sf001):
    stopped = {r["table_name"]: r["rows"] for r in plans.restart_after_stop(spark, sf001, stop_at="dim_product").collect()}
    ws = Workspace(spark, sf001)
    jobs.snapshot_run(ws.lake, ws.wh, ws.runs, ws.feeds, dt.date(2025, 4, 7), dt.datetime(2025, 4, 7, 1))
    clean = {r["table_name"]: r["rows"] for r in spark.createDataFrame(plans.table_counts(ws)).collect()}
    assert stopped == clean


def test_stopped_run_stays_running(spark, sf001):
    ws = Workspace(spark, sf001)

    def stop(stage):
        if stage == "refine":
            raise jobs.RunStopped(stage)

    with pytest.raises(jobs.RunStopped):
        jobs.snapshot_run(ws.lake, ws.wh, ws.runs, ws.feeds, D, dt.datetime(2025, 8, 4), interrupt=stop)
    from tillroll.model.runs import run_history

    rows = run_history(ws.runs.events()).collect()
    assert [r["status"] for r in rows] == ["running"] and rows[0]["finished_at"] is None


def test_failed_run_records_error(spark, sf001):
    ws = Workspace(spark, sf001)
    with pytest.raises(ValueError):
        # A run time before the dimension's latest valid_from is refused by the customer merge.
        jobs.snapshot_run(ws.lake, ws.wh, ws.runs, ws.feeds, D, dt.datetime(2020, 1, 1))
    statuses = sorted(r["status"] for r in ws.runs.events().collect())
    assert statuses == ["failed", "running"]


def test_delete_dates_is_idempotent(spark, sf001):
    once = sorted(tuple(r) for r in plans.delete_fact_dates(spark, sf001, [20240108, 20991231]).collect())
    ws = Workspace(spark, sf001)
    for _ in range(2):
        ws.wh.empty_partitions("fact_orders", [20240108, 20991231])
    twice = sorted(tuple(r) for r in ws.wh.read("fact_orders").groupBy("order_date_key").agg(
        F.count(F.lit(1)), F.sum("net_amount").cast("decimal(28,2)")).collect())
    assert once == twice and 20240108 not in {r[0] for r in once}


def test_uncommitted_version_is_invisible(spark):
    root = new_workspace(spark, "wh-test")
    wh = Warehouse(spark, root, {"t": TableDef("t", "a long")})
    wh.replace("t", spark.createDataFrame([(1,)], "a long"))
    spark.createDataFrame([(2,)], "a long").write.parquet(f"{root}/t/version=9999999999999999/_temporary/0")
    assert [r[0] for r in wh.read("t").collect()] == [1]


def test_dim_date_offers_are_inserted_once(spark, sf001):
    dates = plans.load_dim_date(spark, sf001)
    assert dates.count() == dates.select("date_key").distinct().count()
    row = dates.where(F.col("full_date") == dt.date(2025, 1, 6)).first()
    assert (row["day_name"], row["month_name"], row["week_number"], row["is_weekend"]) == ("Monday", "January", 1, False)


def test_null_measure_fails_the_load_and_leaves_the_date(spark, sf001):
    ws = Workspace(spark, sf001)
    t1 = dt.datetime(2025, 8, 4)
    ws.refine(D, t1)
    jobs.silver_to_warehouse(ws.lake, ws.wh, D, t1)
    before = ws.wh.read("fact_orders").where(F.col("order_date_key") == 20250804).count()
    items = ws.wh.read("raw_cart_items")
    one = items.select("cart_id", "product_id").limit(1).first()
    broken = items.withColumn("discounted_total", F.when(
        (F.col("cart_id") == one[0]) & (F.col("product_id") == one[1]), F.lit(None)).otherwise(F.col("discounted_total")))
    ws.wh.replace("raw_cart_items", broken.checkpoint())
    with pytest.raises(PySparkException, match="NULL required value"):
        jobs.load_facts(ws.wh, D, dt.datetime(2025, 8, 5))
    assert ws.wh.read("fact_orders").where(F.col("order_date_key") == 20250804).count() == before


def test_refining_a_date_twice_gives_the_same_silver(spark, sf001):
    ws = Workspace(spark, sf001)
    ts = dt.datetime(2025, 8, 4)
    from tillroll.model import stages

    stages.land(ws.lake, ws.feeds, D)
    first = stages.refine_date(ws.lake, D, ts)
    snap = {t: sorted(tuple(r) for r in ws.lake.read_silver(t, [D]).collect()) for t in stages.SILVER_TABLES}
    second = stages.refine_date(ws.lake, D, ts)
    assert first == second
    assert snap == {t: sorted(tuple(r) for r in ws.lake.read_silver(t, [D]).collect()) for t in stages.SILVER_TABLES}


def test_a_date_without_landing_writes_empty_typed_partitions(spark, sf001):
    ws = Workspace(spark, sf001)
    from tillroll.model import stages

    missing = dt.date(2030, 1, 1)
    landed = stages.land(ws.lake, ws.feeds, missing)
    assert [(r["records"], r["landing_id"]) for r in landed] == [(0, None)] * 3
    counts = stages.refine_date(ws.lake, missing, dt.datetime(2030, 1, 1))
    assert all(r["rows_out"] == 0 and r["rows_in"] == 0 for r in counts)
    assert ws.lake.read_silver("users", [missing]).count() == 0
    assert "user_id" in ws.lake.read_silver("users", [missing]).columns


def test_entities_are_landed_at_the_same_time(spark, sf001, monkeypatch):
    all_begun, write = threading.Barrier(len(stages.ENTITIES), timeout=60), Lake.write_bronze

    def write_together(lake, *args):
        all_begun.wait()
        return write(lake, *args)

    monkeypatch.setattr(Lake, "write_bronze", write_together)
    ws = Workspace(spark, sf001)
    assert [r["entity"] for r in stages.land(ws.lake, ws.feeds, D)] == list(stages.ENTITIES)


def test_few_rows_need_no_python_worker(spark):
    rows = [(1, None, dt.date(2025, 8, 4), dt.datetime(2025, 8, 4, 3, 15, 0, 120)), (2, "it's", None, None)]
    made = few_rows(spark, rows, "n long, name string, day date, at timestamp_ntz")
    assert [tuple(r) for r in made.collect()] == rows
    assert "ExistingRDD" not in made._jdf.queryExecution().toString()
    assert few_rows(spark, [], "n long").count() == 0
