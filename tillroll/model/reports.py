"""Revenue reports over the order-line facts and their dimensions.

Reports cover all loaded dates. Sums are exact decimals (Spark widens decimal(18,2) sums to
decimal(28,2)); averages round half away from zero. Every report is a plain aggregate plan:
partial aggregation in each task, one shuffle on the group keys, and a top-k or sort at the
end, so a hot key (one customer or product holding a large share of facts) is combined
inside each task before it is shuffled. Facts are summed per dimension key before they meet a
dimension, so a join moves one row per key however many facts there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import date_of_key


def _ratio(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to 2 places; NULL when den is 0 or NULL."""
    return F.round(F.try_divide(num, den), 2).cast("decimal(38,2)")


def per_key(facts: DataFrame, keys: list[str], *amounts: str) -> DataFrame:
    """Facts summed to one row per combination of keys; each amount keeps its name."""
    return facts.groupBy(*keys).agg(*[F.sum(a).alias(a) for a in amounts])


def _money(amount: str) -> Column:
    """Total of an amount that per_key has summed already."""
    return F.sum(amount).cast("decimal(28,2)")


def with_full_date(facts: DataFrame) -> DataFrame:
    return facts.withColumn("full_date", date_of_key(F.col("order_date_key")))


def revenue_overview(facts: DataFrame) -> DataFrame:
    """One row of headline figures over every fact of every date."""
    agg = facts.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_order_lines"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_units_sold"),
        F.sum("net_amount").alias("total_net_revenue"),
        F.sum("discount_amount").alias("total_discount_given"),
    )
    return agg.withColumn("avg_order_value", _ratio(F.col("total_net_revenue"), F.col("total_orders")))


def revenue_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Units and net revenue per product category, highest revenue first."""
    joined = per_key(facts, ["product_key"], "quantity", "net_amount").join(
        products.select("product_key", "category"), "product_key")
    return (
        joined.groupBy("category")
        .agg(F.sum("quantity").cast("long").alias("units_sold"), _money("net_amount").alias("net_revenue"))
        .orderBy(F.desc("net_revenue"), F.asc_nulls_last("category"))
    )


def revenue_by_brand(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Units, net revenue and buying customer versions per brand, highest revenue first."""
    joined = per_key(facts, ["product_key", "customer_key"], "quantity", "net_amount").join(
        products.select("product_key", "brand"), "product_key")
    return (
        joined.groupBy("brand")
        .agg(F.sum("quantity").cast("long").alias("units_sold"), _money("net_amount").alias("net_revenue"),
             F.count_distinct("customer_key").alias("customers"))
        .orderBy(F.desc("net_revenue"), F.asc_nulls_last("brand"))
    )


def top_products(facts: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k product labels (name, category, brand) with the highest net revenue."""
    joined = per_key(facts, ["product_key"], "quantity", "net_amount").join(
        products.select("product_key", "product_name", "category", "brand"), "product_key")
    return (
        joined.groupBy("product_name", "category", "brand")
        .agg(F.sum("quantity").cast("long").alias("units_sold"), _money("net_amount").alias("net_revenue"))
        .orderBy(F.desc("net_revenue"), F.asc_nulls_last("product_name"), F.asc_nulls_last("category"),
                 F.asc_nulls_last("brand"))
        .limit(k)
    )


def customer_segments(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, revenue and revenue per buyer per age segment of the fact's customer version."""
    joined = per_key(facts, ["customer_key"], "net_amount").join(
        customers.select("customer_key", "customer_segment"), "customer_key")
    agg = joined.groupBy("customer_segment").agg(
        F.count_distinct("customer_key").alias("customers"), _money("net_amount").alias("net_revenue"))
    return agg.withColumn("revenue_per_customer", _ratio(F.col("net_revenue"), F.col("customers"))).orderBy(
        F.desc("net_revenue"), F.asc_nulls_last("customer_segment"))


def revenue_by_geography(facts: DataFrame, customers: DataFrame, column: str = "state", k: int = 10) -> DataFrame:
    """The k values of a customer geography column (state, country or city) by net revenue."""
    if column not in ("state", "country", "city"):
        raise ValueError(f"unsupported geography column: {column}")
    joined = per_key(facts, ["customer_key"], "net_amount").join(customers.select("customer_key", column), "customer_key")
    return (
        joined.groupBy(column)
        .agg(F.count_distinct("customer_key").alias("customers"), _money("net_amount").alias("net_revenue"))
        .orderBy(F.desc("net_revenue"), F.asc_nulls_last(column))
        .limit(k)
    )


def revenue_trend(facts: DataFrame) -> DataFrame:
    """Net revenue and distinct orders per loaded date, oldest first."""
    per_key = facts.groupBy("order_date_key").agg(
        F.sum("net_amount").alias("net_revenue"), F.count_distinct("order_id").alias("orders"))
    return with_full_date(per_key).select("full_date", "net_revenue", "orders").orderBy("full_date")


def loaded_dates(facts: DataFrame) -> DataFrame:
    """Dates present in the facts with their fact counts."""
    per_key = facts.groupBy("order_date_key").agg(F.count(F.lit(1)).alias("fact_rows"))
    return with_full_date(per_key).select("full_date", "fact_rows").orderBy("full_date")


def current_customers(customers: DataFrame) -> DataFrame:
    """The live version of every customer; among several current rows the latest valid_from
    (then greatest customer_key) wins."""
    cur = customers.where(F.col("is_current"))
    best = cur.groupBy("customer_id").agg(
        F.max_by(F.struct(*[c for c in cur.columns if c != "customer_id"]),
                 F.struct("valid_from", "customer_key")).alias("v"))
    return best.select(
        "customer_id", "v.customer_key", "v.customer_name", "v.email", "v.city", "v.state", "v.country",
        "v.customer_segment", "v.valid_from")


def discount_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Gross, discount, net and discount rate per product category."""
    joined = per_key(facts, ["product_key"], "gross_amount", "discount_amount", "net_amount").join(
        products.select("product_key", "category"), "product_key")
    agg = joined.groupBy("category").agg(
        _money("gross_amount").alias("gross"), _money("discount_amount").alias("discount"),
        _money("net_amount").alias("net"))
    rate = F.when(F.col("gross") != 0, F.col("discount").cast("double") / F.col("gross").cast("double"))
    return agg.withColumn("discount_rate", rate)


def brand_share_in_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Each brand's share of its category's net revenue."""
    joined = per_key(facts, ["product_key"], "net_amount").join(
        products.select("product_key", "category", "brand"), "product_key")
    per_brand = joined.groupBy("category", "brand").agg(_money("net_amount").alias("net_revenue"))
    per_cat = per_brand.groupBy("category").agg(F.sum("net_revenue").cast("decimal(28,2)").alias("category_revenue"))
    out = per_brand.join(per_cat, per_brand["category"].eqNullSafe(per_cat["category"])).drop(per_cat["category"])
    share = F.when(F.col("category_revenue") != 0,
                   F.col("net_revenue").cast("double") / F.col("category_revenue").cast("double"))
    return out.select("category", "brand", "net_revenue", "category_revenue", share.alias("share"))


def top_products_per_category(facts: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products by net revenue within each category."""
    per_product = facts.select("product_key", "net_amount").groupBy("product_key").agg(
        F.sum("net_amount").alias("net_revenue"))
    joined = per_product.join(products.select("product_key", "product_name", "category"), "product_key")
    w = Window.partitionBy("category").orderBy(F.desc("net_revenue"), F.asc("product_key"))
    ranked = joined.withColumn("product_rank", F.row_number().over(w)).where(F.col("product_rank") <= k)
    return ranked.select("category", F.col("product_rank").cast("int"), "product_key", "product_name", "net_revenue")


ORDER_VALUE_BUCKETS = [0, 10, 25, 50, 100, 250, 500, 1000, 2500]  # lower bounds of money buckets


def order_values(facts: DataFrame) -> DataFrame:
    """One row per order (order_id, order_date_key) with its value, the sum of net_amount."""
    return facts.groupBy("order_id", "order_date_key").agg(F.sum("net_amount").alias("order_value"))


def order_value_histogram(facts: DataFrame) -> DataFrame:
    """Orders and revenue per fixed money bucket of order value."""
    v = F.col("order_value")
    bucket = F.lit(None).cast("decimal(10,2)")
    for low in ORDER_VALUE_BUCKETS:
        bucket = F.when(v >= low, F.lit(low).cast("decimal(10,2)")).otherwise(bucket)
    return (
        order_values(facts).withColumn("bucket_low", bucket)
        .groupBy("bucket_low")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").cast("decimal(28,2)").alias("net_revenue"))
        .orderBy(F.asc_nulls_first("bucket_low"))
    )


def per_date_revenue(facts: DataFrame) -> DataFrame:
    """One row per loaded date: net revenue and distinct orders (a table of dates, not facts)."""
    return with_full_date(
        facts.groupBy("order_date_key").agg(
            F.sum("net_amount").alias("net_revenue"), F.count_distinct("order_id").alias("orders"))
    )


def daily_revenue_running(facts: DataFrame) -> DataFrame:
    """Per loaded date: net revenue, running total and a three-date moving average.

    The windows run over the per-date table (one row per date), never over facts.
    """
    days = per_date_revenue(facts)
    w = Window.orderBy("full_date")
    return days.select(
        "full_date", "net_revenue",
        F.sum("net_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,2)").alias("running_net_revenue"),
        _ratio(F.sum("net_revenue").over(w.rowsBetween(-2, 0)), F.count(F.lit(1)).over(w.rowsBetween(-2, 0))).alias("moving_avg_3"),
    ).orderBy("full_date")


def day_over_day_change(facts: DataFrame) -> DataFrame:
    """Change in revenue and orders from each loaded date to the previous loaded date."""
    days = per_date_revenue(facts)
    w = Window.orderBy("full_date")
    prev_rev = F.lag("net_revenue").over(w)
    prev_orders = F.lag("orders").over(w)
    change = (F.col("net_revenue") - F.col("_prev_rev")).cast("decimal(29,2)")
    pct = F.when(F.col("_prev_rev") != 0, F.round(F.try_divide(change * 100, F.col("_prev_rev")), 2)).cast("decimal(38,2)")
    return days.select(
        "full_date", "net_revenue", "orders", F.lag("full_date").over(w).alias("previous_date"),
        prev_rev.alias("_prev_rev"), prev_orders.alias("_prev_orders"),
    ).select(
        "full_date", "net_revenue", "orders", "previous_date", change.alias("revenue_change"),
        pct.alias("revenue_change_pct"), (F.col("orders") - F.col("_prev_orders")).alias("orders_change"),
    ).orderBy("full_date")


def revenue_category_date_rollup(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue by category and date, with category, date and grand subtotals."""
    joined = with_full_date(per_key(facts, ["product_key", "order_date_key"], "quantity", "net_amount")).join(
        products.select("product_key", "category"), "product_key")
    cubed = joined.cube("category", "full_date").agg(
        F.sum("quantity").cast("long").alias("units"), _money("net_amount").alias("net_revenue"),
        F.grouping_id("category", "full_date").alias("_g"))
    level = (F.when(F.col("_g") == 0, "category_date").when(F.col("_g") == 1, "category")
             .when(F.col("_g") == 2, "date").otherwise("total"))
    return cubed.select(level.alias("level"), "category", "full_date", "units", "net_revenue")


def revenue_geo_rollup(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and buyers rolled up country > state > city, with subtotals at each level."""
    joined = per_key(facts, ["customer_key"], "net_amount").join(
        customers.select("customer_key", "country", "state", "city"), "customer_key")
    rolled = joined.rollup("country", "state", "city").agg(
        F.count_distinct("customer_key").alias("customers"), _money("net_amount").alias("net_revenue"),
        F.grouping_id("country", "state", "city").alias("_g"))
    level = (F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "state")
             .when(F.col("_g") == 3, "country").otherwise("total"))
    return rolled.select(level.alias("level"), "country", "state", "city", "customers", "net_revenue")


def product_version_restatement(facts: DataFrame, products: DataFrame, labels: DataFrame) -> DataFrame:
    """Revenue per category by the ``labels`` (product_key, date_key, category) of each order date, and by the current products.

    Facts without either label count on neither side.
    """
    sold = facts.groupBy("product_key", "order_date_key").agg(F.sum("net_amount").alias("net"))
    both = (sold.join(labels.select("product_key", F.col("date_key").cast("int").alias("order_date_key"), F.col("category").alias("at_load")),
                      ["product_key", "order_date_key"])
            .join(products.select("product_key", F.col("category").alias("now")), "product_key"))
    sides = F.array(F.struct(F.col("at_load").alias("category"), F.col("net").alias("load"), F.lit(0).cast("decimal(1,0)").alias("current")),
                    F.struct(F.col("now").alias("category"), F.lit(0).cast("decimal(1,0)").alias("load"), F.col("net").alias("current")))
    total = both.select(F.explode(sides).alias("s")).groupBy("s.category").agg(
        F.sum("s.load").cast("decimal(28,2)").alias("revenue_at_load"), F.sum("s.current").cast("decimal(28,2)").alias("revenue_current"))
    return total.withColumn("restatement", (F.col("revenue_current") - F.col("revenue_at_load")).cast("decimal(29,2)"))
