"""Integrity checks a relational warehouse would enforce, run as DataFrame plans.

Each check returns the offending rows (or one count per rule) instead of failing, so a load
can quarantine or stop on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import is_valid_date_key

# Required (NOT NULL) columns per warehouse table.
REQUIRED = {
    "customer_dimension": ["customer_key", "customer_id", "valid_from", "is_current", "created_at"],
    "product_dimension": ["product_key", "product_id", "created_at"],
    "order_line_facts": ["order_key", "order_id", "order_item_id", "customer_key", "product_key", "order_date_key",
                         "quantity", "unit_price", "discount_amount", "gross_amount", "net_amount", "loaded_at"],
}

# Maximum text length in characters per warehouse column.
MAX_LENGTH = {
    "customer_dimension": {"customer_id": 100, "customer_name": 255, "email": 255, "city": 100, "state": 100,
                           "country": 100, "customer_segment": 100},
    "product_dimension": {"product_id": 100, "product_name": 255, "category": 100, "subcategory": 100, "brand": 100},
    "order_line_facts": {"order_id": 100, "order_item_id": 100, "order_status": 50, "source_system": 100},
}

# Primary and unique keys per warehouse table.
KEYS = {
    "customer_dimension": [["customer_key"], ["customer_id", "valid_from"]],
    "product_dimension": [["product_key"], ["product_id"]],
    "order_line_facts": [["order_key"], ["order_id", "order_item_id", "order_date_key"]],
}


def row_violations(name: str, table: DataFrame) -> DataFrame:
    """One row per rule of a table with the number of rows breaking it; one pass over it."""
    rules, aggs = [], []
    for col in REQUIRED.get(name, []):
        rules.append((col, "not_null"))
        aggs.append(F.count_if(F.col(col).isNull()))
    for col, n in MAX_LENGTH.get(name, {}).items():
        rules.append((col, "max_length"))
        aggs.append(F.count_if(F.char_length(F.col(col)) > n))
    counts = table.agg(*[a.alias(f"r{i}") for i, a in enumerate(aggs)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").cast("long").alias("violations"))
        for i, (col, rule) in enumerate(rules)
    ]))
    return counts.select(stacked.alias("v")).select(F.lit(name).alias("table_name"), "v.*")


def _key_text(c: str, table: DataFrame) -> F.Column:
    t = dict(table.dtypes)[c]
    col = F.col(c)
    if t.startswith("timestamp"):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def key_violations(name: str, table: DataFrame) -> DataFrame:
    """Key values held by more than one row, per declared key of the table."""
    parts = []
    for key in KEYS[name]:
        present = F.lit(True)
        for c in key:
            present = present & F.col(c).isNotNull()
        rows = table.where(present)
        dup = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1").withColumn(
            "key_value", F.concat_ws("|", *[F.coalesce(_key_text(c, table), F.lit("")) for c in key]))
        parts.append(dup.select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
                                "key_value", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_facts(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Facts missing their customer version, product or a real calendar date."""
    f = facts.select("order_key", "customer_key", "product_key", "order_date_key")
    no_cust = f.join(customers.select("customer_key"), "customer_key", "left_anti").select(
        "order_key", F.lit("customer").alias("missing"))
    no_prod = f.join(products.select("product_key"), "product_key", "left_anti").select(
        "order_key", F.lit("product").alias("missing"))
    no_date = f.where(~is_valid_date_key(F.col("order_date_key"))).select("order_key", F.lit("date").alias("missing"))
    return no_cust.unionByName(no_prod).unionByName(no_date)


def scd2_integrity(customers: DataFrame) -> DataFrame:
    """Per customer, problems with its version history; customers without problems give no row."""
    w = Window.partitionBy("customer_id").orderBy("valid_from", "customer_key")
    v = customers.select(
        "customer_id", "valid_from", "valid_to", "is_current",
        F.lead("valid_from").over(w).alias("_next_from"),
    )
    per = v.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("_current"),
        F.count_if(F.col("is_current") & F.col("valid_to").isNotNull()).alias("_closed_current"),
        F.count_if(F.col("valid_to").isNull() & ~F.coalesce(F.col("is_current"), F.lit(False))).alias("_open_not_current"),
        F.count_if(F.col("_next_from").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("_next_from"))).alias("_gap"),
        F.count_if(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).alias("_bad"),
    )
    checks = [
        ("several_current", F.col("_current") > 1),
        ("no_current", F.col("_current") == 0),
        ("closed_current", F.col("_closed_current") > 0),
        ("open_not_current", F.col("_open_not_current") > 0),
        ("gap_or_overlap", F.col("_gap") > 0),
        ("bad_interval", F.col("_bad") > 0),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return per.select("customer_id", F.explode(problems).alias("problem"), "versions")


def fact_amount_consistency(facts: DataFrame) -> DataFrame:
    """Facts breaking the amount arithmetic, one row per (order_key, rule)."""
    g, n, d, u, q = (F.col(c) for c in ("gross_amount", "net_amount", "discount_amount", "unit_price", "quantity"))
    rules = [
        ("gross_split", g != n + d),
        ("negative_amount", (u < 0) | (g < 0) | (n < 0) | (d < 0)),
        ("net_above_gross", n > g),
        ("bad_quantity", q < 1),
        ("unit_price_mismatch", g != u * q),
    ]
    broken = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules]),
                      lambda x: x.isNotNull())
    return facts.select("order_key", F.explode(broken).alias("rule"))
