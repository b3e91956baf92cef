"""Customer analytics over facts bound to customer versions.

A fact belongs to the customer_id of its own customer version (customer_key); facts whose
key has no dimension row drop out. All figures are per person across versions and dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import date_of_key
from tillroll.model.reports import per_key
from tillroll.operators.ordinals import count_strictly_before


def person_facts(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Facts, or sums of facts per customer_key and date, with the customer_id of their version
    and the date they name."""
    return facts.join(customers.select("customer_key", "customer_id"), "customer_key").withColumn(
        "full_date", date_of_key(F.col("order_date_key")))


def lifetime_value(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer_id: orders, order dates, units, net revenue, first and last purchase date."""
    orders = per_key(facts, ["customer_key", "order_id", "order_date_key"], "quantity", "net_amount")
    return person_facts(orders, customers).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("order_date_key").alias("order_dates"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("net_amount").cast("decimal(28,2)").alias("net_revenue"),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
    )


def rfm_features(facts: DataFrame, customers: DataFrame, reference_date: dt.date | None = None) -> DataFrame:
    """Per customer_id: recency_days (to the reference date), frequency and monetary value.

    The reference date defaults to the day after the latest order date.
    """
    ltv = lifetime_value(facts, customers)
    if reference_date is None:
        latest = ltv.agg(F.max("last_date")).first()[0]
        reference_date = latest + dt.timedelta(days=1) if latest else None
    ref = F.lit(reference_date).cast("date")
    return ltv.select(
        "customer_id",
        F.datediff(ref, F.col("last_date")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("net_revenue").alias("monetary"),
    )


def rfm_scores(facts: DataFrame, customers: DataFrame, reference_date: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5: 1 + floor(5 * s / n), where s counts
    customers with a strictly worse value. Equal values get equal scores whatever the order
    of rows; ranks come from running counts over the distinct values."""
    feats = rfm_features(facts, customers, reference_date).checkpoint()
    n = feats.count()
    scored = count_strictly_before(feats, "frequency", "_sf")
    scored = count_strictly_before(scored, "monetary", "_sm")
    scored = count_strictly_before(scored, "recency_days", "_sr", descending=True)

    def score(s: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(s) / F.lit(max(n, 1)))).cast("int")

    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_sr").alias("r_score"), score("_sf").alias("f_score"), score("_sm").alias("m_score"),
    )


def active_dates(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every (customer_id, full_date) with a purchase, once."""
    days = facts.select("customer_key", "order_date_key").distinct()
    return person_facts(days, customers).select("customer_id", "full_date").distinct()


def cohort_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first-purchase cohort and later loaded date: cohort size, active members, retention."""
    active = active_dates(facts, customers)
    first = active.groupBy("customer_id").agg(F.min("full_date").alias("cohort_date"))
    sizes = first.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = active.join(first, "customer_id").groupBy("cohort_date", F.col("full_date").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("active"))
    return per.join(sizes, "cohort_date").select(
        "cohort_date", "activity_date", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def new_vs_returning(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per loaded date: buyers, first-time buyers and returning buyers."""
    active = active_dates(facts, customers)
    first = active.groupBy("customer_id").agg(F.min("full_date").alias("first_date"))
    return (
        active.join(first, "customer_id")
        .groupBy("full_date")
        .agg(F.count(F.lit(1)).alias("buyers"),
             F.sum(F.when(F.col("full_date") == F.col("first_date"), 1).otherwise(0)).cast("long").alias("new_buyers"))
        .withColumn("returning_buyers", F.col("buyers") - F.col("new_buyers"))
        .orderBy("full_date")
    )


def top_customers(facts: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest net revenue across versions and dates."""
    ltv = lifetime_value(facts, customers).orderBy(F.desc("net_revenue"), F.asc("customer_id")).limit(k)
    names = customers.groupBy("customer_id").agg(
        F.max_by("customer_name", F.struct("valid_from", "customer_key")).alias("customer_name"))
    return ltv.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", "net_revenue", "orders").orderBy(F.desc("net_revenue"), F.asc("customer_id"))


def revenue_by_state_as_of(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue by the state each buyer lived in on the order date (version validity).

    Facts are first reduced to one row per (customer_id, order date) before the validity
    lookup, so the range condition is checked against a customer's few versions only.
    """
    pf = person_facts(per_key(facts, ["customer_key", "order_date_key"], "net_amount"), customers)
    per_day = pf.groupBy("customer_id", "full_date").agg(F.sum("net_amount").alias("net_amount"))
    versions = customers.select(
        "customer_id", F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"), F.col("state").alias("_state"))
    moment = F.col("full_date").cast("timestamp_ntz")
    cand = per_day.join(versions, "customer_id", "left").where(
        F.col("_vf").isNull() | ((F.col("_vf") <= moment) & (F.col("_vt").isNull() | (F.col("_vt") > moment))))
    valid = cand.where(F.col("_vf").isNotNull()).groupBy("customer_id", "full_date").agg(
        F.max_by("_state", "_vf").alias("state"))
    resolved = per_day.join(valid, ["customer_id", "full_date"], "left")
    return resolved.groupBy("state").agg(
        F.count_distinct("customer_id").alias("customers"), F.sum("net_amount").cast("decimal(28,2)").alias("net_revenue"))


def customer_moves(customers: DataFrame) -> DataFrame:
    """State-to-state moves between consecutive versions of each customer."""
    w = Window.partitionBy("customer_id").orderBy("valid_from", "customer_key")
    pairs = customers.select("customer_id", F.lag("state").over(w).alias("from_state"), F.col("state").alias("to_state"),
                             F.row_number().over(w).alias("_n"))
    moves = pairs.where((F.col("_n") > 1) & ~F.col("from_state").eqNullSafe(F.col("to_state")))
    return moves.groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("customer_id").alias("customers"))


def version_coverage(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Facts, buyers and net revenue by the state of the customer version each fact is bound
    to: 'current', 'closed', or 'missing' when the key has no dimension row."""
    versions = customers.select("customer_key", F.when(F.col("is_current"), "current").otherwise("closed").alias("v"))
    sums = facts.groupBy("customer_key").agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("net_amount").alias("net_amount"))
    joined = sums.join(versions, "customer_key", "left")
    return joined.groupBy(F.coalesce(F.col("v"), F.lit("missing")).alias("version_state")).agg(
        F.sum("fact_rows").alias("fact_rows"), F.count_distinct("customer_key").alias("customer_keys"),
        F.sum("net_amount").cast("decimal(28,2)").alias("net_revenue"))
