"""Warehouse jobs: land, refine and load snapshot dates into the star schema.

Each job works in a folder that holds a dated lake, a warehouse and a run log. Given ``root``, the
folder stays and later jobs go on from what earlier ones loaded; without it, a job uses a fresh
folder under the session's checkpoint folder. A new warehouse starts from the exported warehouse
tables (customer and product dimensions and the order-line facts), which are read in place and
never modified. Unless given, the snapshot date is the latest one landed and the run time is
midnight of that date.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_of_key
from tillroll.model import backfill, jobs, refine, stages
from tillroll.model.runs import run_history
from tillroll.model import warehouse as wm
from tillroll.plans.common import latest_date, midnight, small_frame, start
from tillroll.session import checkpoint_root, new_workspace
from tillroll.sources import tables
from tillroll.sources.feeds import latest_landing
from tillroll.sources.lake import Lake


class Workspace:
    """A dated lake, a seeded warehouse and a run log under one folder, fresh unless ``root`` names it."""

    def __init__(self, spark: SparkSession, sf_dir: str, root: str | None = None, from_exports: bool = True):
        start(spark)
        self.spark = spark
        self.root = new_workspace(spark, "warehouse") if root is None else root.rstrip("/")
        self.feeds = {e: tables.feed(spark, sf_dir, e) for e in stages.ENTITIES}
        self.lake = Lake(spark, f"{self.root}/lake")
        self.wh = wm.open_warehouse(spark, f"{self.root}/warehouse", sf_dir if from_exports else None)
        self.runs = jobs.RunLog(spark, f"{self.root}/run_events")

    def snapshot_date(self, date: dt.date | None) -> dt.date:
        return date or latest_date(self.feeds["carts"])

    def refine(self, d: dt.date, run_ts: dt.datetime, entities: tuple[str, ...] = stages.ENTITIES) -> None:
        stages.land(self.lake, self.feeds, d, entities)
        stages.refine_date(self.lake, d, run_ts, entities)

    def upto_raw(self, d: dt.date, run_ts: dt.datetime) -> list[dict]:
        self.refine(d, run_ts)
        return jobs.load_raw_snapshot(self.lake, self.wh, d)

    def upto_raw_of(self, entity: str, d: dt.date, run_ts: dt.datetime) -> None:
        """Land, refine and load the raw table of products or users alone."""
        self.refine(d, run_ts, (entity,))
        jobs.load_raw_snapshot(self.lake, self.wh, d, names=(entity,))

    def register(self) -> None:
        """Store the latest state of every run, and declare all tables by name for this session and later ones."""
        self.wh.replace("pipeline_runs", pipeline_runs(self.runs.events()))
        self.wh.declare()

    def upto_dimensions(self, d: dt.date, run_ts: dt.datetime) -> None:
        self.upto_raw(d, run_ts)
        jobs.load_dates(self.wh, tables.few_rows(self.spark, [(d,)], "full_date date"))
        jobs.load_products(self.wh, run_ts)
        jobs.load_customers(self.wh, run_ts)


def _params(ws: Workspace, date, run_ts):
    d = ws.snapshot_date(date)
    return d, run_ts or midnight(d)


def load_raw_snapshot(spark: SparkSession, sf_dir: str, date: dt.date | None = None,
                      run_ts: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Replace the four raw tables with date D's silver snapshot conformed to warehouse types."""
    ws = Workspace(spark, sf_dir, root)
    d, ts = _params(ws, date, run_ts)
    rows = ws.upto_raw(d, ts)
    return small_frame(spark, rows, "table_name string, rows_loaded long, rows_rejected long, replaced boolean")


def load_dim_date(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """The date dimension for every snapshot date of the feeds and every fact date."""
    ws = Workspace(spark, sf_dir, root)
    feed_dates = [f.select(F.col("ingestion_date").alias("full_date")) for f in ws.feeds.values()]
    fact_dates = tables.facts(spark, sf_dir).select(
        date_of_key(F.col("order_date_key")).alias("full_date"))
    offered = feed_dates[0].unionByName(feed_dates[1]).unionByName(feed_dates[2]).unionByName(fact_dates)
    jobs.load_dates(ws.wh, offered)
    return ws.wh.read("dim_date")


def load_dim_product(spark: SparkSession, sf_dir: str, date: dt.date | None = None,
                     run_ts: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Type 1 merge of date D's raw products into the product dimension; the whole result."""
    ws = Workspace(spark, sf_dir, root)
    d, ts = _params(ws, date, run_ts)
    ws.upto_raw_of("products", d, ts)
    jobs.load_products(ws.wh, ts)
    return ws.wh.read("dim_product")


def load_dim_customer(spark: SparkSession, sf_dir: str, date: dt.date | None = None,
                      run_ts: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Type 2 merge of date D's raw users into the customer dimension; the whole result."""
    ws = Workspace(spark, sf_dir, root)
    d, ts = _params(ws, date, run_ts)
    ws.upto_raw_of("users", d, ts)
    jobs.load_customers(ws.wh, ts)
    return ws.wh.read("dim_customer")


def load_fact_orders(spark: SparkSession, sf_dir: str, date: dt.date | None = None,
                     run_ts: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Upsert date D's cart lines into the facts after D's dimension loads; facts of D."""
    ws = Workspace(spark, sf_dir, root)
    d, ts = _params(ws, date, run_ts)
    ws.upto_dimensions(d, ts)
    jobs.load_facts(ws.wh, d, ts)
    return ws.wh.read("fact_orders").where(F.col("order_date_key") == jobs.date_key_of(d))


def rejected_fact_lines(spark: SparkSession, sf_dir: str, date: dt.date | None = None,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """Cart lines of date D that cannot become facts, with the first reason."""
    ws = Workspace(spark, sf_dir)
    d, ts = _params(ws, date, run_ts)
    ws.upto_dimensions(d, ts)
    return jobs.rejected_lines(ws.wh)


def silver_to_warehouse(spark: SparkSession, sf_dir: str, date: dt.date | None = None,
                        run_ts: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Load refined date D into raw tables, dimensions and facts; counts per table.

    The tables are then declared by name in the catalog.
    """
    ws = Workspace(spark, sf_dir, root)
    d, ts = _params(ws, date, run_ts)
    ws.refine(d, ts)
    rows = jobs.silver_to_warehouse(ws.lake, ws.wh, d, ts)
    ws.register()
    return small_frame(spark, rows, "table_name string, inserted long, updated long, rejected long")


_FINAL_EVENT = ("pipeline_name string, ingestion_date date, status string, extracted_rows long, inserted_rows long, "
                "updated_rows long, rejected_rows long, error_message string")


def snapshot_run(spark: SparkSession, sf_dir: str, date: dt.date | None = None,
                 run_ts: dt.datetime | None = None, pipeline_name: str = "retail_snapshot",
                 root: str | None = None, from_exports: bool = True) -> DataFrame:
    """Land, refine and load date D (default: today in UTC) under a recorded run; the run's final event.

    The run time is midnight of D unless given, and the present time for today. A new warehouse starts
    from the exported tables, or empty without ``from_exports``.
    """
    ws = Workspace(spark, sf_dir, root, from_exports)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    d = date or now.date()
    ts = run_ts or (midnight(d) if date else now)
    final = jobs.snapshot_run(ws.lake, ws.wh, ws.runs, ws.feeds, d, ts, pipeline_name)
    ws.register()
    return small_frame(spark, [final], _FINAL_EVENT)


def warehouse_tables(spark: SparkSession, sf_dir: str, root: str) -> dict[str, DataFrame]:
    """Current contents of every table of the warehouse under ``root``, as the reports take them; read them anew after a load."""
    ws = Workspace(spark, sf_dir, root)
    return {name: ws.wh.read(name) for name in WAREHOUSE_TABLES}


def backfill_dates(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Land every date, refine them from stored bronze, then load them as if in calendar order,
    each with run time midnight of its date; facts per date afterwards.

    Every step takes all dates at once. Repeating it on a kept warehouse changes no row.
    """
    ws = Workspace(spark, sf_dir, root)
    dates = sorted(r[0] for r in ws.feeds["carts"].select("ingestion_date").unionByName(
        ws.feeds["users"].select("ingestion_date")).unionByName(
        ws.feeds["products"].select("ingestion_date")).distinct().collect())
    stages.land_dates(ws.lake, ws.feeds, dates)
    stages.refine_dates(ws.lake, dates)
    backfill.load_dates(ws.lake, ws.wh, dates)
    return jobs.fact_summary(ws.wh.read("fact_orders")).select(
        "order_date_key", "fact_rows", "units", F.col("net_revenue").cast("decimal(28,2)"), "customers")


WAREHOUSE_TABLES = ("raw_products", "raw_users", "raw_carts", "raw_cart_items", "dim_date", "dim_product",
                    "dim_customer", "fact_orders")


def table_counts(ws: Workspace) -> list[dict]:
    return [{"table_name": t, "rows": ws.wh.read(t).count()} for t in WAREHOUSE_TABLES]


def restart_after_stop(spark: SparkSession, sf_dir: str, date: dt.date = dt.date(2025, 4, 7),
                       stop_at: str = "dim_customer") -> DataFrame:
    """A run of D stopped after stage ``stop_at``, then a fresh run of D with a later run
    time: row counts per warehouse table, equal to those of one clean run."""
    ws = Workspace(spark, sf_dir)
    t1 = midnight(date)
    t2 = t1 + dt.timedelta(hours=1)

    def stop(stage: str) -> None:
        if stage == stop_at:
            raise jobs.RunStopped(stage)

    try:
        jobs.snapshot_run(ws.lake, ws.wh, ws.runs, ws.feeds, date, t1, interrupt=stop)
    except jobs.RunStopped:
        pass
    jobs.snapshot_run(ws.lake, ws.wh, ws.runs, ws.feeds, date, t2)
    return small_frame(spark, table_counts(ws), "table_name string, rows long")


def delete_fact_dates(spark: SparkSession, sf_dir: str, keys: list[int] | None = None, root: str | None = None) -> DataFrame:
    """Delete the facts of date keys K (default: the earliest loaded date), then those dates
    from the date dimension; facts per remaining date."""
    ws = Workspace(spark, sf_dir, root)
    facts = ws.wh.read("fact_orders")
    if keys is None:
        keys = [facts.agg(F.min("order_date_key")).first()[0]]
    keys = sorted({int(k) for k in keys if k is not None})
    dates = facts.select(date_of_key(F.col("order_date_key")).alias("full_date"))
    jobs.load_dates(ws.wh, dates)
    if keys:
        ws.wh.empty_partitions("fact_orders", keys)
        ws.wh.replace("dim_date", ws.wh.read("dim_date").where(~F.col("date_key").isin(keys)))
    left = ws.wh.read("fact_orders")
    return left.groupBy("order_date_key").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("net_amount").cast("decimal(28,2)").alias("net_revenue"))


def pipeline_runs(events: DataFrame) -> DataFrame:
    """The run table: latest state of every run from the run event log."""
    return run_history(events).select(
        F.col("run_id").alias("pipeline_run_id"), "pipeline_name", "source_name", "status", "started_at",
        "finished_at", "extracted_rows", "inserted_rows", "updated_rows", "rejected_rows", "error_message")


def warehouse_catalog(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Declare the nine warehouse tables by name in the catalog and list them.

    The tables are those under ``root``, by default a folder kept for these exports. Ones never written
    start from the exported dimensions, facts and run events, or empty. Existing tables keep their rows.
    """
    kept = f"{checkpoint_root(start(spark))}/catalog-{hashlib.md5(sf_dir.encode()).hexdigest()[:12]}"
    ws = Workspace(spark, sf_dir, root or kept)
    if not ws.wh.exists("pipeline_runs"):
        ws.wh.replace("pipeline_runs", pipeline_runs(tables.run_log(spark, sf_dir)))
    ws.wh.declare()
    rows = []
    for name in ws.wh.defs:
        t = spark.table(f"{ws.wh.database}.{name}")
        rows.append({"table_name": name, "column_count": len(t.columns), "rows": t.count()})
    return small_frame(spark, rows, "table_name string, column_count int, rows long")


def assign_surrogate_keys(spark: SparkSession, sf_dir: str, date: dt.date | None = None) -> DataFrame:
    """Keys for users of date D not yet in the customer dimension, after its largest key."""
    start(spark)
    feed = tables.feed(spark, sf_dir, "users")
    d = date or latest_date(feed)
    users = refine.users(latest_landing(feed, [d]))
    return wm.new_customer_keys(tables.customers(spark, sf_dir), users)


def customer_change_preview(spark: SparkSession, sf_dir: str, date: dt.date | None = None) -> DataFrame:
    """Customers a type 2 merge of date D would version, and which attributes changed."""
    ws = Workspace(spark, sf_dir)
    d, ts = _params(ws, date, None)
    users = wm.conform("users", refine.users(latest_landing(ws.feeds["users"], [d]), ts))
    return wm.change_preview(ws.wh.read("dim_customer"), users.where("reject_reason IS NULL"))


def conform_types(spark: SparkSession, sf_dir: str, date: dt.date | None = None) -> DataFrame:
    """Date D's refined products cast to warehouse types, naming the first misfit."""
    start(spark)
    feed = tables.feed(spark, sf_dir, "products")
    d = date or latest_date(feed)
    return wm.conform_product_types(refine.products(latest_landing(feed, [d])))
