"""Analytics over the history of refined snapshots: change capture, price and category
history, stock status, data-quality profiles and identity resolution.

Inputs are silver tables covering any number of snapshot dates (column ingestion_date).
Windows are always partitioned by an entity id, so each window group is one product's or
user's few listings, never a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import money
from tillroll.functions.segments import age_segment
from tillroll.functions.text import full_name
from tillroll.operators.graph import connected_components

TRACKED = ["customer_name", "email", "city", "state", "country", "customer_segment"]


def stock_status_by_date(products: DataFrame) -> DataFrame:
    return products.groupBy("ingestion_date", "availability_status").agg(
        F.count(F.lit(1)).alias("products"), F.sum("stock").cast("long").alias("total_stock"),
        F.count_if(F.col("stock") == 0).alias("zero_stock"))


def _previous_dates(dates: DataFrame) -> DataFrame:
    """(ingestion_date, previous_date) over a table of snapshot dates (one row per date)."""
    dates = dates.select("ingestion_date").distinct()
    w = Window.orderBy("ingestion_date")
    return dates.select("ingestion_date", F.lag("ingestion_date").over(w).alias("previous_date"))


def snapshot_changes(snap: DataFrame, entity: str, key: str, dates: DataFrame | None = None) -> DataFrame:
    """Ids added, removed or changed between consecutive snapshot dates of one entity.

    ``dates`` lists the snapshot dates (a date whose records were all rejected still counts
    as an empty snapshot); by default the dates present in ``snap``.
    """
    compare = [c for c in snap.columns if c not in ("ingestion_date", key, "ingested_at")]
    links = _previous_dates(snap if dates is None else dates).where(F.col("previous_date").isNotNull())
    cur = snap.select("ingestion_date", key, F.struct(*compare).alias("cur"))
    prev = snap.join(links.withColumnRenamed("ingestion_date", "_next"),
                     snap["ingestion_date"] == F.col("previous_date")).select(
        F.col("_next").alias("ingestion_date"), key, F.struct(*compare).alias("prev"))
    cur = cur.join(links.select("ingestion_date"), "ingestion_date", "left_semi")
    both = cur.join(prev, ["ingestion_date", key], "full_outer")
    change = (F.when(F.col("prev").isNull(), F.lit("added"))
              .when(F.col("cur").isNull(), F.lit("removed"))
              .when(~F.col("cur").eqNullSafe(F.col("prev")), F.lit("changed")))
    return both.select(F.lit(entity).alias("entity"), "ingestion_date", F.col(key).alias("id"),
                       change.alias("change")).where(F.col("change").isNotNull())


def product_price_history(products: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("ingestion_date")
    priced = products.where(F.col("price").isNotNull()).select(
        "product_id", "price", F.lag("price").over(w).alias("_prev"))
    changes = priced.groupBy("product_id").agg(
        F.count_if(F.col("_prev").isNotNull() & (F.col("price") != F.col("_prev"))).alias("price_changes"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    listed = products.groupBy("product_id").agg(
        F.min("ingestion_date").alias("first_date"), F.max("ingestion_date").alias("last_date"),
        F.count_distinct("ingestion_date").alias("snapshots"),
        F.max_by("price", "ingestion_date").alias("last_price"))
    return listed.join(changes, "product_id", "left").select(
        "product_id", "first_date", "last_date", "snapshots",
        F.coalesce(F.col("price_changes"), F.lit(0)).cast("long").alias("price_changes"),
        "min_price", "max_price", "last_price")


def normalise_label(c: Column) -> Column:
    """Trim white space at both ends and lower-case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def product_category_changes(products: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("ingestion_date")
    listed = products.select("product_id", "ingestion_date", normalise_label(F.col("category")).alias("new_category"))
    listed = listed.select("*", F.lag("new_category").over(w).alias("old_category"),
                           F.row_number().over(w).alias("_n"))
    return listed.where((F.col("_n") > 1) & ~F.col("old_category").eqNullSafe(F.col("new_category"))).select(
        "product_id", "ingestion_date", "old_category", "new_category")


def cart_repeat_across_dates(carts: DataFrame) -> DataFrame:
    per_cart = carts.groupBy("cart_id").agg(F.count_distinct("ingestion_date").cast("int").alias("dates_listed"))
    return per_cart.groupBy("dates_listed").agg(F.count(F.lit(1)).alias("carts"))


REVIEW_SCHEMA = "struct<reviews: array<struct<rating: string>>>"


def review_summary(winners: DataFrame) -> DataFrame:
    """Per product: reviews, numeric ratings, their mean and ratings of 2 or less.

    ``winners`` holds product_id and the winning record text.
    """
    reviews = F.from_json(F.col("record"), REVIEW_SCHEMA).getField("reviews")
    ratings = F.transform(F.coalesce(reviews, F.array().cast("array<struct<rating: string>>")),
                          lambda r: r.getField("rating").try_cast("double"))
    numeric = F.filter(ratings, lambda x: x.isNotNull())
    n = F.size(numeric)
    total = F.aggregate(numeric, F.lit(0.0), lambda acc, x: acc + x)
    return winners.select(
        "product_id",
        F.coalesce(F.size(reviews), F.lit(0)).cast("long").alias("reviews"),
        n.cast("long").alias("rated"),
        F.when(n > 0, total / n).alias("avg_rating"),
        F.size(F.filter(numeric, lambda x: x <= 2)).cast("long").alias("low_reviews"),
    ).withColumn("reviews", F.greatest(F.col("reviews"), F.lit(0)).cast("long"))


def null_rates(snap: DataFrame, entity: str) -> DataFrame:
    """NULL and empty-text counts per column (except ingested_at) in one pass."""
    cols = [(c, t) for c, t in snap.dtypes if c not in ("ingested_at", "ingestion_date")]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, t) in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(F.col(c) == "") if t == "string" else F.lit(0).cast("long")).alias(f"e{i}"))
    counts = snap.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"e{i}").cast("long").alias("empties"))
        for i, (c, _) in enumerate(cols)]))
    return counts.select(F.col("_rows").alias("rows"), stacked.alias("s")).select(
        F.lit(entity).alias("entity"), "s.column_name", "rows", "s.nulls", "s.empties")


def cart_total_mismatch(carts: DataFrame, items: DataFrame) -> DataFrame:
    lines = items.groupBy("ingestion_date", "cart_id").agg(
        F.sum(money(F.col("total"))).alias("lines_total"), F.count(F.lit(1)).alias("_lines"))
    head = carts.where(F.col("total").isNotNull()).select("ingestion_date", "cart_id", money(F.col("total")).alias("header_total"))
    j = head.join(lines, ["ingestion_date", "cart_id"])
    return j.where(F.col("header_total") != F.col("lines_total")).select(
        "ingestion_date", "cart_id", "header_total", F.col("lines_total").cast("decimal(28,2)"),
        (F.col("header_total") - F.col("lines_total")).cast("decimal(29,2)").alias("difference"))


def line_price_drift(items: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select("ingestion_date", "product_id", money(F.col("price")).alias("product_price"))
    lines = items.select("ingestion_date", "cart_id", "product_id", money(F.col("price")).alias("line_price"))
    j = lines.join(p, ["ingestion_date", "product_id"])
    return j.where(F.col("line_price") != F.col("product_price")).select(
        "ingestion_date", "cart_id", "product_id", "line_price", "product_price")


def segment_mix(users: DataFrame) -> DataFrame:
    per = users.groupBy("ingestion_date", age_segment(F.col("age")).alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("users"))
    totals = users.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("_all"))
    return per.join(totals, "ingestion_date").select(
        "ingestion_date", "customer_segment", "users", (F.col("users") / F.col("_all")).alias("share"))


def tracked_values(users: DataFrame) -> DataFrame:
    return users.select(
        "ingestion_date", "user_id", F.col("user_id").cast("string").alias("customer_id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "email", "city", "state", "country", age_segment(F.col("age")).alias("customer_segment"))


def history_from_snapshots(users: DataFrame) -> DataFrame:
    """A type 2 history rebuilt from every snapshot: a version starts at a user's first
    listing and at each listing whose tracked values differ (NULL equal to '')."""
    v = tracked_values(users)
    w = Window.partitionBy("customer_id").orderBy("ingestion_date")
    norm = F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TRACKED])
    starts = v.select("*", norm.alias("_n"), F.lag(norm).over(w).alias("_p")).where(
        F.col("_p").isNull() | (F.col("_n") != F.col("_p")))
    w2 = Window.partitionBy("customer_id").orderBy("ingestion_date")
    vf = F.col("ingestion_date").cast("timestamp_ntz")
    out = starts.select("customer_id", vf.alias("valid_from"), F.lead(vf).over(w2).alias("valid_to"), *TRACKED)
    return out.select("customer_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *TRACKED)


def key_skew(carts: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    parts = []
    for kind, df, key in (("user", carts, "user_id"), ("product", items, "product_id")):
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("key_rows")).checkpoint()
        total = counts.agg(F.sum("key_rows")).first()[0] or 0
        top = counts.orderBy(F.desc("key_rows"), F.asc_nulls_last(key)).limit(k)
        parts.append(top.select(
            F.lit(kind).alias("kind"), F.col(key).cast("string").alias("key_value"), "key_rows",
            (F.col("key_rows") / F.lit(max(total, 1))).alias("share")))
    return parts[0].unionByName(parts[1])


def identity_clusters(users: DataFrame) -> DataFrame:
    """User ids linked through a shared email (trimmed, lower-cased) or phone (digits, at
    least 7), transitively; only clusters of two or more ids."""
    email = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    phone = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    tokens = users.select("user_id", F.when(F.length(email) > 0, F.concat(F.lit("e:"), email)).alias("t")).unionByName(
        users.select("user_id", F.when(F.length(phone) >= 7, F.concat(F.lit("p:"), phone)).alias("t"))).where(
        F.col("t").isNotNull())
    comps = connected_components(tokens, "user_id", "t")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes.where(F.col("cluster_size") >= 2), "component").select(
        "user_id", F.col("component").alias("cluster_id"), "cluster_size")


def absent_still_current(customers: DataFrame, users: DataFrame) -> DataFrame:
    cur = customers.where(F.col("is_current")).groupBy("customer_id").agg(
        F.max_by("customer_key", F.struct("valid_from", "customer_key")).alias("customer_key"))
    latest = users.agg(F.max("ingestion_date")).first()[0]
    seen = users.groupBy(F.col("user_id").cast("string").alias("customer_id")).agg(
        F.max("ingestion_date").alias("last_seen_date"))
    out = cur.join(seen, "customer_id", "left")
    return out.where(F.col("last_seen_date").isNull() | (F.col("last_seen_date") < F.lit(latest))).select(
        "customer_id", "customer_key", "last_seen_date")
