"""Bring tables that never enforced their keys into a state that does, and check rows offered to those that do."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import is_valid_date_key

FACT_KEY = ("order_id", "order_item_id", "order_date_key")
FIRST_LOADED = ("order_key", "customer_key", "product_key", "source_system")
LAST_LOADED = ("quantity", "unit_price", "discount_amount", "gross_amount", "net_amount", "order_status", "loaded_at")
# Columns whose values no two rows of a table may share.
UNIQUE = {
    "dim_customer": (("customer_key",), ("customer_id", "valid_from")),
    "dim_product": (("product_key",), ("product_id",)),
    "dim_date": (("date_key",),),
    "fact_orders": (("order_key",), FACT_KEY),
}


class Repaired(NamedTuple):
    customers: DataFrame
    products: DataFrame
    facts: DataFrame
    removed: DataFrame  # facts taken out, with their reason


def _merged(rows: DataFrame, key: Sequence[str], surrogate: str) -> tuple[DataFrame, DataFrame]:
    """One row for each key, that with the smallest surrogate, and which surrogate each row's became."""
    whole = F.struct(*rows.columns)
    kept = rows.groupBy(*key).agg(F.min_by(whole, surrogate).alias("r")).select("r.*")
    moved = rows.select(*key, F.col(surrogate).alias("_old")).join(kept.select(*key, F.col(surrogate).alias("_new")), list(key))
    return kept, moved.select("_old", "_new")


def repair(facts: DataFrame, customers: DataFrame, products: DataFrame) -> Repaired:
    """Merge rows that share a business key, move their facts, and take out facts that lead nowhere.

    Facts that then share an order, item and date become one, as repeated loads would have left it: keys and
    source from the first, amounts, status and load time from the last. Closed customer versions are not current.
    """
    kept_customers, customer_keys = _merged(customers, ["customer_id", "valid_from"], "customer_key")
    kept_products, product_keys = _merged(products, ["product_id"], "product_key")
    found = facts
    for column, keys in (("customer_key", customer_keys), ("product_key", product_keys)):
        found = found.join(keys.withColumnRenamed("_new", f"_{column}"), F.col(column) == F.col("_old"), "left").drop("_old")
    reason = (F.when(F.col("_customer_key").isNull(), "no_customer").when(F.col("_product_key").isNull(), "no_product")
              .when(~is_valid_date_key(F.col("order_date_key")), "no_date"))
    found = found.withColumn("reason", reason)
    good = found.where("reason IS NULL").withColumns({c: F.col(f"_{c}") for c in ("customer_key", "product_key")})
    one = good.groupBy(*FACT_KEY).agg(F.min_by(F.struct(*FIRST_LOADED), "order_key").alias("a"),
                                      F.max_by(F.struct(*LAST_LOADED), F.struct("loaded_at", "order_key")).alias("b"))
    closed = F.col("valid_to").isNull() & F.col("is_current")
    return Repaired(kept_customers.withColumn("is_current", closed), kept_products,
                    one.select(*FACT_KEY, "a.*", "b.*").select(facts.columns), found.where("reason IS NOT NULL").select(*facts.columns, "reason"))


def refused(rows: DataFrame, table: str, references: dict[str, Column | DataFrame] | None = None) -> DataFrame:
    """Rows that share a unique value with another, or whose ``references`` (column: offered values) lead nowhere; with ``broken``."""
    broken, found = [], rows
    for i, key in enumerate(UNIQUE[table]):
        twice = rows.groupBy(*key).count().where("count > 1").select(*key, F.lit(True).alias(f"_twice{i}"))
        found = found.join(twice, list(key), "left")
        broken.append(F.when(F.col(f"_twice{i}"), F.lit(", ".join(key))))
    for column, offered in (references or {}).items():
        known = offered.select(F.col(offered.columns[0]).alias(column)).distinct().withColumn(f"_has_{column}", F.lit(True))
        found = found.join(known, column, "left")
        broken.append(F.when(F.col(f"_has_{column}").isNull(), F.lit(f"unknown {column}")))
    return found.withColumn("broken", F.coalesce(*broken)).where("broken IS NOT NULL").select(*rows.columns, "broken")
