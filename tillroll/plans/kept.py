"""Jobs on tables that are kept: a warehouse built run by run, repaired and restored tables, accumulated orders."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_of_key
from tillroll.model import backfill, orders, refine, repair, stages
from tillroll.model import late as late_loads
from tillroll.model import warehouse as wm
from tillroll.plans.common import small_frame, start
from tillroll.plans.warehouse import Workspace, snapshot_run
from tillroll.session import new_workspace, stored
from tillroll.sources import records, tables
from tillroll.sources.feeds import landings, latest_landing
from tillroll.sources.stored_tables import Warehouse

REPAIR_WAREHOUSE_SQL = """
WITH p AS (SELECT product_key AS old, MIN(product_key) OVER (PARTITION BY product_id) AS new FROM product_dimension),
c AS (SELECT customer_key AS old, MIN(customer_key) OVER (PARTITION BY customer_id, valid_from) AS new FROM customer_dimension),
f AS (SELECT f.* REPLACE (c.new AS customer_key, p.new AS product_key)
      FROM order_line_facts f JOIN c ON f.customer_key = c.old JOIN p ON f.product_key = p.old
      WHERE try_strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL AND order_date_key >= 10000101)
SELECT MIN(order_key) AS order_key, order_id, order_item_id, arg_min(customer_key, order_key) AS customer_key,
       arg_min(product_key, order_key) AS product_key, order_date_key, arg_max(quantity, (loaded_at, order_key)) AS quantity,
       arg_max(unit_price, (loaded_at, order_key)) AS unit_price, arg_max(discount_amount, (loaded_at, order_key)) AS discount_amount,
       arg_max(gross_amount, (loaded_at, order_key)) AS gross_amount, arg_max(net_amount, (loaded_at, order_key)) AS net_amount,
       arg_max_null(order_status, (loaded_at, order_key)) AS order_status, arg_min_null(source_system, order_key) AS source_system,
       MAX(loaded_at) AS loaded_at
FROM f GROUP BY order_id, order_item_id, order_date_key
"""


def _exported(spark: SparkSession, sf_dir: str) -> repair.Repaired:
    fixed = repair.repair(tables.facts(spark, sf_dir), tables.customers(spark, sf_dir), tables.products(spark, sf_dir))
    return repair.Repaired(*(stored(part, name) for part, name in zip(fixed, ("customers", "products", "facts", "removed_facts"))))


def repair_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exported facts once every key is unique and every fact finds its customer, product and date.

    The repaired dimensions, and the facts taken out with their reasons, are stored beside them.
    """
    start(spark)
    return _exported(spark, sf_dir).facts


def restore_warehouse(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Load the exported warehouse, then its repaired form, into empty tables that enforce keys and references.

    An attempt with a refused row changes no table. Refused rows are stored with the key or reference they break.
    """
    start(spark)
    wh = wm.open_warehouse(spark, root or new_workspace(spark, "restored"), None)
    fixed = _exported(spark, sf_dir)
    given = repair.Repaired(tables.customers(spark, sf_dir), tables.products(spark, sf_dir), tables.facts(spark, sf_dir), fixed.removed)
    out = []
    for attempt, rows in (("exported", given), ("repaired", fixed)):
        dates = wm.calendar(rows.facts.select(date_of_key(F.col("order_date_key")).alias("full_date")))
        offered = {"dim_customer": rows.customers, "dim_product": rows.products, "dim_date": dates, "fact_orders": rows.facts}
        bound = {"customer_key": rows.customers.select("customer_key"), "product_key": rows.products.select("product_key"),
                 "order_date_key": dates.select("date_key")}
        refused = {name: stored(repair.refused(part, name, bound if name == "fact_orders" else None), f"refused_{name}").count()
                   for name, part in offered.items()}
        if not any(refused.values()):
            for name, part in offered.items():
                wh.replace(name, part, whole=True)
        out += [{"attempt": attempt, "table_name": name, "rows_offered": part.count(), "rows_refused": refused[name],
                 "rows_stored": wh.read(name).count()} for name, part in offered.items()]
    wh.declare()
    return small_frame(spark, out, "attempt string, table_name string, rows_offered long, rows_refused long, rows_stored long")


def warehouse_across_runs(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Build a warehouse from nothing by one run for each snapshot date, in the order in which the dates were landed.

    The runs share only the folder ``root``. The result is read from the stored tables by name: what each run added.
    """
    start(spark)
    root = root or new_workspace(spark, "runs")
    landed = functools.reduce(DataFrame.unionByName, (landings(tables.feed(spark, sf_dir, e)) for e in records.SPECS))
    runs = landed.groupBy("ingestion_date").agg(F.max("landed_at").cast("timestamp_ntz").alias("run_time")).orderBy("run_time", "ingestion_date").collect()
    for r in runs:
        snapshot_run(spark, sf_dir, r["ingestion_date"], r["run_time"], root=root, from_exports=False)
    database = wm.open_warehouse(spark, f"{root}/warehouse", None).database
    dates = spark.createDataFrame([tuple(r) for r in runs], "full_date date, run_time timestamp_ntz")
    facts = spark.table(f"{database}.fact_orders").groupBy(date_of_key(F.col("order_date_key")).alias("full_date")).agg(
        F.count("*").alias("order_lines"), F.count_distinct("order_id").alias("orders"), F.sum("net_amount").alias("net_revenue"))
    opened = spark.table(f"{database}.dim_customer").groupBy(F.col("valid_from").alias("run_time")).agg(F.count("*").alias("versions_opened"))
    zero = lambda c, kind="long": F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return dates.join(facts, "full_date", "left").join(opened, "run_time", "left").select(
        "full_date", zero("order_lines"), zero("orders"), zero("net_revenue", "decimal(28,2)"), zero("versions_opened"))


def accumulate_orders(spark: SparkSession, sf_dir: str, dates: list[dt.date] | None = None, root: str | None = None) -> DataFrame:
    """One row per order over all snapshots loaded so far, so that revenue counts each order once.

    Loads the given snapshot dates (default: all). A date loaded again replaces what it had said.
    """
    start(spark)
    kept = Warehouse(spark, root or new_workspace(spark, "orders"), {orders.LISTINGS.name: orders.LISTINGS})
    carts, items = refine.carts_and_items(latest_landing(tables.feed(spark, sf_dir, "carts"), dates))
    kept.replace("order_listings", orders.listings(carts, items))
    return orders.accumulate(kept.read("order_listings"))


# Text fields that the store began to send, by entity: record field and column.
NEW_FIELDS = {"products": {"badge": "badge"}, "users": {"loyaltyTier": "loyalty_tier"}, "carts": {"channel": "channel"}}


def add_source_fields(spark: SparkSession, sf_dir: str, fields: dict[str, dict[str, str]] = NEW_FIELDS) -> DataFrame:
    """Write snapshots of every date that have further top-level text fields; how frequent each value is.

    Sensitive fields are refused. Silver tables and their columns stay as they are.
    """
    start(spark)
    if secret := {f for own in fields.values() for f in own} & set(records.SENSITIVE_USER_FIELDS):
        raise ValueError(f"sensitive fields may not enter snapshots: {', '.join(sorted(secret))}")
    counted = []
    for entity, own in fields.items():
        spec = records.SPECS[entity]
        path = f"{new_workspace(spark, 'extended')}/{entity}"
        refine.with_text_fields(spec, latest_landing(tables.feed(spark, sf_dir, entity)), own).write.partitionBy("ingestion_date").parquet(path)
        rows = spark.read.parquet(path)
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in own.values()]))
        counted.append(rows.select(F.lit(entity).alias("table_name"), "ingestion_date", values.alias("v"))
                       .groupBy("table_name", "ingestion_date", "v.column_name", "v.value").agg(F.count("*").alias("rows")))
    return functools.reduce(DataFrame.unionByName, counted)


def load_late_snapshot(spark: SparkSession, sf_dir: str, date: dt.date | None = None) -> DataFrame:
    """Load date D (default: the one landed last) after all others; the customer versions that this touches."""
    ws = Workspace(spark, sf_dir, from_exports=False)
    arrived = landings(ws.feeds["users"]).groupBy("ingestion_date").agg(F.max("landed_at").alias("landed_at"))
    dates = [r["ingestion_date"] for r in arrived.orderBy(F.desc("landed_at"), "ingestion_date").collect()]
    late = date or dates[0]
    others = sorted(set(dates) - {late})
    for part in (others, [late]):
        stages.land_dates(ws.lake, ws.feeds, part)
        stages.refine_dates(ws.lake, part)
        if part == others:
            backfill.load_dates(ws.lake, ws.wh, others)
            late_loads.rebuild_customers(ws.lake, ws.wh)
    return late_loads.load_date(ws.lake, ws.wh, late)
