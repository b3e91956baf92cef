"""Load many refined snapshot dates into the warehouse in one pass.

The result equals loading the dates one after another, each at midnight of its date. Instead of a
merge for every date, the history of each customer and product over all dates is put together with
window functions, and every cart line is bound to the version that its own date would have found. The
number of jobs does not depend on the number of dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key
from tillroll.model import jobs
from tillroll.model import warehouse as wm
from tillroll.operators.dedupe import keep_first, keep_last
from tillroll.operators.keys import assign_keys
from tillroll.operators.merge import changed, scd1_merge
from tillroll.session import stored
from tillroll.sources.lake import Lake
from tillroll.sources.stored_tables import Warehouse
from tillroll.sources.tables import few_rows

DAY = "load_date"


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def _loaded_on(time: Column, dates: list[dt.date]) -> Column:
    """Which of the dates a row came with, NULL if it was there before them."""
    return F.when(F.date_trunc("day", time).cast("timestamp_ntz") == time, F.when(F.to_date(time).isin(dates), F.to_date(time)))


def _raw_of_dates(lake: Lake, wh: Warehouse, table: str, dates: list[dt.date]) -> DataFrame:
    """The rows that the raw table holds on each date, in DAY; rows that do not fit go to the quarantine.

    A date without rows leaves the table as the date before it did.
    """
    silver = lake.read_silver(table, dates)
    filled = sorted(r[0] for r in silver.select("ingestion_date").distinct().collect())
    held = [(max((f for f in filled if f <= d), default=None), d) for d in dates]
    days = few_rows(wh.spark, [h for h in held if h[0]], f"ingestion_date date, {DAY} date")
    conformed = wm.conform(table, silver, ["ingestion_date"])
    bad = F.col("reject_reason").isNotNull()
    lake.write_quarantine_dates(f"raw_{table}", conformed.where(bad).select(
        "ingestion_date", F.lit(None).cast("long").alias("pos"), F.lit(None).cast("int").alias("line_index"),
        F.col("reject_reason").alias("reason"),
        F.to_json(F.struct(*[c for c in conformed.columns if c not in ("reject_reason", "ingestion_date")])).alias("record")), dates)
    # one row for each date, whatever the size of the tables
    return stored(conformed.where(~bad).drop("reject_reason").join(F.broadcast(days), "ingestion_date").drop("ingestion_date"), f"raw_{table}")


def product_history(wh: Warehouse, raw: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Type 1 merge of all dates: a product takes the labels of its last date, a new one starts on its first.

    Returns (product_id, product_key, since), since being the date that added the product, NULL if it was there before.
    """
    listed = wm.product_source(raw, [DAY])
    last = keep_last(listed, ["product_id"], [DAY]).drop(DAY)
    first = listed.groupBy("product_id").agg(F.min(DAY).alias("since"))
    source = last.join(first, "product_id").withColumn("created_at", _midnight(F.col("since")))
    target = wh.read("dim_product")
    merged, inserted = scd1_merge(target, source, "product_id", ["product_name", "category", "brand"], "product_key",
                                  wh.highest_key("dim_product"), {"subcategory": F.lit(None).cast("string")}, ["since", "_id"])
    merged = stored(merged, "dim_product")
    wh.reserve_keys("dim_product", inserted.count())
    wh.replace("dim_product", merged)
    return keep_first(merged, ["product_id"], ["product_key"]).select(
        "product_id", "product_key", _loaded_on(F.col("created_at"), dates).alias("since"))


def customer_history(wh: Warehouse, raw: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Type 2 merge of all dates. Returns (customer_id, customer_key, valid_from, since, until): when each version was current.

    since is NULL for versions that were there before, until for those still current. Dates that the
    dimension has already seen change no version.
    """
    current = wh.read_open("dim_customer")
    latest = current.agg(F.max("valid_from")).first()[0]
    listed = wm.customer_source(raw, [DAY]).where(F.lit(latest is None) | (_midnight(F.col(DAY)) > F.lit(latest).cast("timestamp_ntz")))
    tracked = wm.CUSTOMER_TRACKED
    seen = listed.select("customer_id", DAY, *[F.col(c).alias(f"_new_{c}") for c in tracked])
    differs = changed({c: F.col(c) for c in tracked}, {c: F.col(f"_new_{c}") for c in tracked})
    closed = current.join(seen, "customer_id").where(differs).groupBy("customer_key").agg(F.min(DAY).alias("until"))
    versions = stored(current.join(closed, "customer_key", "left"), "current_versions")
    # the first date on which a customer has no current version left
    free = versions.groupBy("customer_id").agg(F.when(F.count("until") == F.count("*"), F.max("until")).alias("_free"), F.lit(True).alias("_known"))
    by_date = Window.partitionBy("customer_id").orderBy(DAY)
    later = listed.join(free, "customer_id", "left").where(F.col("_known").isNull() | (F.col(DAY) >= F.col("_free")))
    moved = changed({c: F.col(c) for c in tracked}, {c: F.lag(c).over(by_date) for c in tracked})
    opens = later.withColumn("_opens", (F.row_number().over(by_date) == 1) | moved).where("_opens")
    opened = assign_keys(opens.withColumn("until", F.lead(DAY).over(by_date)), [DAY, "_id"], "customer_key", wh.highest_key("dim_customer"))
    opened = stored(opened.withColumn("since", F.col(DAY)).withColumn("valid_from", _midnight(F.col(DAY))), "opened_versions")
    wh.reserve_keys("dim_customer", opened.count())
    new = opened.select("customer_key", "customer_id", *tracked, "valid_from", _midnight(F.col("until")).alias("valid_to"),
                        F.col("until").isNull().alias("is_current"), F.col("valid_from").alias("created_at"))
    ended = F.col("until").isNotNull()
    kept = versions.withColumn("valid_to", F.when(ended, _midnight(F.col("until"))).otherwise(F.col("valid_to"))).withColumn("is_current", ~ended)
    wh.replace("dim_customer", kept.select(new.columns).unionByName(new))
    span = ["customer_id", "customer_key", "valid_from", "since", "until"]
    return versions.withColumn("since", _loaded_on(F.col("valid_from"), dates)).select(span).unionByName(opened.select(span))


def bind_lines(carts: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines of all dates that have their cart, customer version and product on their own date."""
    buyers = carts.where("user_id IS NOT NULL").select(DAY, F.col("user_id").cast("string").alias("customer_id")).distinct()
    alive = (F.col("since").isNull() | (F.col("since") <= F.col(DAY))) & (F.col("until").isNull() | (F.col("until") > F.col(DAY)))
    version = (buyers.join(customers, "customer_id").where(alive).groupBy(DAY, "customer_id")
               .agg(F.max(F.struct("valid_from", "customer_key"))["customer_key"].alias("customer_key")))
    owner = carts.select(DAY, "cart_id", F.col("user_id").cast("string").alias("customer_id"))
    known = products.withColumnRenamed("since", "_since")
    return (items.join(owner, [DAY, "cart_id"]).join(version, [DAY, "customer_id"])
            .withColumn("_item", F.col("product_id").cast("string")).join(known.withColumnRenamed("product_id", "_item"), "_item")
            .where(F.col("_since").isNull() | (F.col("_since") <= F.col(DAY))))


def load_dates(lake: Lake, wh: Warehouse, dates: list[dt.date], source: str = jobs.SOURCE_SYSTEM) -> None:
    """Load refined dates, in calendar order, into all tables of the warehouse."""
    dates = sorted(set(dates))
    raw = {t: _raw_of_dates(lake, wh, t, dates) for t in jobs.RAW_TABLES}
    for table, rows in raw.items():
        of_last = rows.where(F.col(DAY) == F.lit(dates[-1]))
        if not of_last.isEmpty():
            wh.check_key(f"raw_{table}", of_last)
            wh.replace(f"raw_{table}", of_last)
    jobs.load_dates(wh, few_rows(wh.spark, [(d,) for d in dates], "full_date date"))
    products = product_history(wh, raw["products"], dates)
    customers = customer_history(wh, raw["users"], dates)
    bound = bind_lines(raw["carts"], raw["cart_items"], customers, products)
    incoming = wm.fact_values(bound, F.col(DAY), _midnight(F.col(DAY)), source)
    keys = [jobs.date_key_of(d) for d in dates]
    merged = wm.merge_facts(wh.read("fact_orders").where(F.col("order_date_key").isin(keys)), incoming, wh.highest_key("fact_orders"))
    jobs.store_facts(wh, stored(merged, "facts"))
