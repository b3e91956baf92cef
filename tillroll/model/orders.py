"""One row for each order, however many snapshots list its cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import to_decimal
from tillroll.sources.stored_tables import TableDef

MONEY = "decimal(28,2)"
LISTINGS = TableDef(
    "order_listings", f"cart_id long, user_id long, order_lines long, units long, revenue {MONEY}, ingestion_date date", partition="ingestion_date")


def listings(carts: DataFrame, items: DataFrame) -> DataFrame:
    """What each snapshot says of each order: its user, lines, units and discounted total."""
    amounts = items.groupBy("ingestion_date", "cart_id").agg(
        F.count("*").alias("order_lines"), F.sum("quantity").alias("units"),
        F.sum(to_decimal(F.col("discounted_total"), 18, 2)).cast(MONEY).alias("revenue"))
    zero = lambda c, kind="long": F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return carts.join(amounts, ["ingestion_date", "cart_id"], "left").select(
        "cart_id", "user_id", zero("order_lines"), zero("units"), zero("revenue", MONEY), "ingestion_date")


def accumulate(listed: DataFrame) -> DataFrame:
    """One row per order, with the state of its last date and the revenue that earlier dates had counted too."""
    last = F.max_by(F.struct("user_id", "order_lines", "units", "revenue"), "ingestion_date").alias("last")
    found = listed.groupBy("cart_id").agg(F.min("ingestion_date").alias("first_date"), F.max("ingestion_date").alias("last_date"),
                                          F.count("*").cast("int").alias("dates_listed"), last, F.sum("revenue").alias("all"))
    return found.select("cart_id", "last.user_id", "first_date", "last_date", "dates_listed", "last.order_lines", "last.units",
                        F.col("last.revenue").cast(MONEY).alias("net_revenue"), (F.col("all") - F.col("last.revenue")).cast(MONEY).alias("repeated_revenue"))
