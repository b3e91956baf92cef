"""Load a snapshot that arrives after later dates, where it belongs in time.

The customer history is put together anew from all stored snapshots, so it does not depend on the order in
which dates were loaded. Versions that stay keep their keys, and sales move only where their version went.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_of_key
from tillroll.model import backfill, jobs
from tillroll.model import warehouse as wm
from tillroll.model.snapshots import history_from_snapshots
from tillroll.operators.dedupe import keep_last
from tillroll.operators.keys import assign_keys
from tillroll.operators.merge import scd1_merge
from tillroll.session import stored
from tillroll.sources.lake import Lake
from tillroll.sources.stored_tables import Warehouse
from tillroll.sources.tables import few_rows

VERSION = ["customer_id", "valid_from"]


def rebuild_customers(lake: Lake, wh: Warehouse) -> DataFrame:
    """Replace the customer dimension by the history over all stored snapshots, and bind sales to it.

    Returns the versions that this opened, removed or moved (another valid_to): customer_id, valid_from, change,
    valid_to and state afterwards.
    """
    before = stored(wh.read("dim_customer"), "customers_before")
    history = history_from_snapshots(lake.read_silver("users"))
    old = before.select(*VERSION, "customer_key", "created_at", F.col("valid_to").alias("_old_to"), F.lit(True).alias("_was"))
    both = stored(history.withColumn("_is", F.lit(True)).join(old, VERSION, "full_outer"), "customer_versions")
    opened = assign_keys(both.where("_was IS NULL").drop("customer_key"), ["valid_from", F.col("customer_id").cast("long")], "customer_key",
                         wh.highest_key("dim_customer"))
    wh.reserve_keys("dim_customer", opened.count())
    kept = both.where("_was AND _is").unionByName(opened.withColumn("created_at", F.col("valid_from")))
    customers = stored(kept.select(before.columns), "customers")
    wh.replace("dim_customer", customers, whole=True)
    change = (F.when(F.col("_was").isNull(), "opened").when(F.col("_is").isNull(), "removed")
              .when(~F.col("valid_to").eqNullSafe(F.col("_old_to")), "moved"))
    changes = stored(both.select(*VERSION, change.alias("change"), "valid_to", "state").where("change IS NOT NULL"), "changes")
    _move_sales(wh, before, customers, changes)
    return changes


def _spans(customers: DataFrame) -> DataFrame:
    """The dates on which each version was current."""
    return customers.select("customer_id", "customer_key", "valid_from", F.to_date("valid_from").alias("since"), F.to_date("valid_to").alias("until"))


def _move_sales(wh: Warehouse, before: DataFrame, customers: DataFrame, changes: DataFrame) -> None:
    """Bind the sales of customers with changed versions to the version valid on their date. Dates without such sales stay."""
    moved = before.join(changes.select("customer_id").distinct(), "customer_id", "left_semi").select("customer_id", "customer_key")
    now = _spans(customers).select("customer_id", F.col("customer_key").alias("_key"), "since", "until")
    day = date_of_key(F.col("order_date_key"))
    facts = wh.read("fact_orders")
    target = (facts.join(moved, "customer_key").withColumn("_day", day).join(now, "customer_id")
              .where((F.col("_day") >= F.col("since")) & (F.col("until").isNull() | (F.col("_day") < F.col("until"))))
              .where("_key != customer_key").select("order_key", "order_date_key", "_key"))
    target = stored(target, "moved_sales")
    dates = [r[0] for r in target.select("order_date_key").distinct().collect()]
    if dates:
        rebound = facts.where(F.col("order_date_key").isin(dates)).join(target.drop("order_date_key"), "order_key", "left")
        wh.replace("fact_orders", stored(rebound.withColumn("customer_key", F.coalesce("_key", "customer_key")), "facts"))


def load_date(lake: Lake, wh: Warehouse, d: dt.date) -> DataFrame:
    """Load the refined snapshot of date d, whatever dates were loaded before; the customer versions it touched."""
    changes = rebuild_customers(lake, wh)
    jobs.load_dates(wh, few_rows(wh.spark, [(d,)], "full_date date"))
    # a product keeps the labels of the last date that listed it
    conformed = wm.conform("products", lake.read_silver("products"), ["ingestion_date"]).where("reject_reason IS NULL")
    last = keep_last(conformed, ["product_id"], ["ingestion_date"])
    source = wm.product_source(last).withColumn("created_at", F.lit(d).cast("timestamp_ntz"))
    merged, new = scd1_merge(wh.read("dim_product"), source, "product_id", ["product_name", "category", "brand"], "product_key",
                             wh.highest_key("dim_product"), {"subcategory": F.lit(None).cast("string")}, ["_id"])
    wh.reserve_keys("dim_product", new.count())
    wh.replace("dim_product", merged)
    raw = {t: wm.conform(t, lake.read_silver(t, [d]), ["ingestion_date"]).where("reject_reason IS NULL")
           .withColumnRenamed("ingestion_date", backfill.DAY) for t in ("carts", "cart_items")}
    products = wh.read("dim_product").groupBy("product_id").agg(F.min("product_key").alias("product_key")).withColumn("since", F.lit(None).cast("date"))
    bound = backfill.bind_lines(raw["carts"], raw["cart_items"], _spans(wh.read("dim_customer")), products)
    day = F.col(backfill.DAY)
    incoming = wm.fact_values(bound, day, day.cast("timestamp_ntz"), jobs.SOURCE_SYSTEM)
    existing = wh.read("fact_orders").where(F.col("order_date_key") == jobs.date_key_of(d))
    jobs.store_facts(wh, stored(wm.merge_facts(existing, incoming, wh.highest_key("fact_orders")), "facts"))
    return changes
