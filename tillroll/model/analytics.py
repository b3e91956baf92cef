"""Approximate aggregates, market-basket pairs, clustering, classification and forecasting
over the warehouse and the snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import date_of_key
from tillroll.model.reports import order_values
from tillroll.operators.sketches import frequent_items


def approx_distinct_buyers(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customer_key per date and over all dates."""
    total = facts.agg(F.approx_count_distinct("customer_key", rsd)).first()[0]
    per = facts.groupBy("order_date_key").agg(F.approx_count_distinct("customer_key", rsd).alias("buyers_approx"))
    return per.select(date_of_key(F.col("order_date_key")).alias("full_date"),
                      F.col("buyers_approx").cast("long"), F.lit(total).cast("long").alias("buyers_total_approx"))


QUANTILES = [0.5, 0.9, 0.99]


def approx_order_value_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Order-value quantiles from Spark's percentile sketch; rank error about 1/accuracy."""
    values = order_values(facts).select(F.col("order_value").cast("double").alias("v"))
    q = values.agg(F.percentile_approx("v", QUANTILES, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "order_value")).select(
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("quantile"), "order_value")


def approx_heavy_products(facts: DataFrame, share: float = 0.01, slack: float = 0.0005) -> DataFrame:
    """Products in at least ``share`` of fact lines, from one bounded-memory pass.

    With k counters the undercount is below N / (k + 1) <= slack * N, so reporting
    estimates of at least (share - slack) * N finds every heavy product and none below
    (share - 2 * slack) * N; the reported count adds half the bound back.
    """
    k = int(1 / slack)
    summary, n, err = frequent_items(facts, "order_item_id", k)
    return summary.where(F.col("cnt") >= (share - slack) * n).select(
        F.col("item").alias("order_item_id"), F.round(F.col("cnt") + F.lit(err / 2)).cast("long").alias("lines_approx"))


def basket_pairs(facts: DataFrame, top: int = 20, probe_items: int = 50) -> DataFrame:
    """The ``top`` product pairs sharing the most orders, exactly, without pairing every
    product of every order.

    A pair's count never exceeds either product's order count. The pairs among the most
    frequent products (``probe_items``, more while they share too few orders) give a threshold T,
    the top-th largest count found; only products in at least T orders can belong to a pair reaching
    T, so pairs are formed among those products alone and every pair at or above T is counted exactly.
    """
    baskets = facts.select("order_id", "order_date_key", F.col("order_item_id").alias("item")).distinct().checkpoint()
    item_orders = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("orders")).checkpoint()

    def pair_counts(items: DataFrame) -> DataFrame:
        b = baskets.join(items.select("item"), "item", "left_semi")
        a = b.select("order_id", "order_date_key", F.col("item").alias("product_a"))
        c = b.select("order_id", "order_date_key", F.col("item").alias("product_b"))
        pairs = a.join(c, ["order_id", "order_date_key"]).where(F.col("product_a") < F.col("product_b"))
        return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))

    items = item_orders.count()
    while True:
        probe = item_orders.orderBy(F.desc("orders"), F.asc("item")).limit(probe_items)
        found = pair_counts(probe).orderBy(F.desc("orders_both")).limit(top).collect()
        if len(found) == top or probe_items >= items:
            break
        probe_items *= 4
    threshold = found[-1]["orders_both"] if len(found) == top else 1
    eligible = item_orders.where(F.col("orders") >= threshold)
    counts = pair_counts(eligible).where(F.col("orders_both") >= threshold)
    ranked = counts.orderBy(F.desc("orders_both"), F.asc("product_a"), F.asc("product_b")).limit(top)
    return ranked.join(item_orders.select(F.col("item").alias("product_a"), F.col("orders").alias("orders_a")),
                       "product_a").select(
        "product_a", "product_b", "orders_both", "orders_a",
        (F.col("orders_both") / F.col("orders_a")).alias("confidence"),
    ).orderBy(F.desc("orders_both"), "product_a", "product_b")


def standardise(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each column to mean 0 and population standard deviation 1 (0 when it is constant)."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m, s = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        out = out.withColumn(c, F.lit(0.0) if s == 0 else (F.col(c) - F.lit(m)) / F.lit(s))
    return out


def _nearest(cols: list[str], centers: list[list[float]], current: str | None) -> F.Column:
    """Index of the nearest center; ties keep the current cluster, else the lowest index."""
    dist = [sum((F.col(c) - F.lit(float(m[i]))) ** 2 for i, c in enumerate(cols)) for m in centers]
    best = F.lit(0)
    best_d = dist[0]
    for j in range(1, len(centers)):
        better = dist[j] < best_d
        best = F.when(better, F.lit(j)).otherwise(best)
        best_d = F.when(better, dist[j]).otherwise(best_d)
    if current is None:
        return best
    cur_d = F.element_at(F.array(*dist), F.col(current) + 1)
    return F.when(cur_d <= best_d + F.lit(1e-12), F.col(current)).otherwise(best)


def kmeans_stable(points: DataFrame, cols: list[str], k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters that form a stable point: every point is nearest to its own
    cluster's mean. Spark ML's k-means gives the start; Lloyd rounds over the data (k means
    broadcast as literals) then run until no assignment changes."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster", maxIter=50).fit(vec)
    assigned = model.transform(vec).drop("_features").checkpoint()
    while True:
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        order = sorted(means, key=lambda r: r["cluster"])
        centers = [[r[c] for c in cols] for r in order]
        ids = [r["cluster"] for r in order]
        if empty := [c for c in range(k) if c not in ids]:
            # an empty cluster starts again at the point farthest from every mean, if any is apart
            gap = F.least(*[sum((F.col(c) - F.lit(x)) ** 2 for c, x in zip(cols, m)) for m in [*centers, centers[0]]])
            far = assigned.select(*cols, gap.alias("_gap")).where("_gap > 0").orderBy(F.desc("_gap"), *cols).first()
            if far:
                centers, ids = [*centers, [far[c] for c in cols]], [*ids, empty[0]]
        relabel = F.element_at(F.array(*[F.lit(i) for i in ids]), _nearest(cols, centers, "_pos") + 1)
        pos_of = F.array_position(F.array(*[F.lit(i) for i in ids]), F.col("cluster")).cast("int") - 1
        nxt = assigned.withColumn("_pos", pos_of).withColumn("_new", relabel).checkpoint()
        moved = nxt.where(F.col("_new") != F.col("cluster")).count()
        assigned = nxt.select(*[c for c in assigned.columns if c != "cluster"], F.col("_new").alias("cluster"))
        if moved == 0:
            return assigned


def forecast_next_units(history: DataFrame, dates: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Units per product for the next snapshot date, by exponential smoothing over all
    history dates (a date without sales counts as zero).

    ``history`` holds (product_id, full_date, units); ``dates`` every history date. Date
    weights alpha * (1 - alpha) ** age come from the small table of dates, so missing dates
    weigh in as zeros without pairing products with dates.
    """
    w = Window.orderBy(F.desc("full_date"))
    aged = dates.select("full_date").distinct().withColumn("age", F.row_number().over(w) - 1).withColumn(
        "weight", F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("age")))
    norm = aged.agg(F.sum("weight")).first()[0] or 1.0
    recent = aged.orderBy("age").limit(2).collect()
    step = (recent[0]["full_date"] - recent[1]["full_date"]) if len(recent) == 2 else dt.timedelta(days=28)
    next_date = recent[0]["full_date"] + step if recent else None
    weighted = history.join(aged, "full_date").groupBy("product_id").agg(
        (F.sum(F.col("units") * F.col("weight")) / F.lit(norm)).alias("units_forecast"),
        F.count_distinct("full_date").alias("dates_with_sales"),
        F.max("full_date").alias("last_sale_date"))
    return weighted.select("product_id", F.lit(next_date).alias("forecast_date"), "units_forecast",
                           "dates_with_sales", "last_sale_date")


def predict_category(products: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Learn the normalised category from the words of title and tags, then predict it for
    every product.

    The model is a word list learnt with two aggregations: for each word, how many training
    products carry it and its most common category. A product takes the category of its
    purest word: the largest share of one category among the word's products, counted as if one
    more product had none, so that rare words weigh less; then support, then the word itself. A
    product without a known word takes the most common category. Products whose id is a multiple of
    ``holdout_every`` and products without a label are never trained on.
    """
    label = F.lower(F.regexp_replace(F.col("category"), r"^\s+|\s+$", ""))
    text = F.lower(F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")),
                               F.regexp_replace(F.coalesce(F.col("tags"), F.lit("")), ",", " ")))
    words = F.array_distinct(F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0))
    data = products.select("product_id", F.when(label != "", label).alias("label"), words.alias("words"))
    train = data.where(F.col("label").isNotNull() & (F.col("product_id") % holdout_every != 0))
    per_label = train.select("label", F.explode("words").alias("word")).groupBy("word", "label").agg(
        F.count(F.lit(1)).alias("n"))
    per_word = per_label.groupBy("word").agg(
        F.sum("n").alias("support"), F.max_by("label", F.struct("n", "label")).alias("top"),
        F.max("n").alias("top_n"))
    rules = per_word.select("word", "top", "support", (F.col("top_n") / (F.col("support") + 1)).alias("purity"))
    fallback = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "label").first()
    default = fallback["label"] if fallback else None
    hits = data.select("product_id", F.explode("words").alias("word")).join(rules, "word")
    best = hits.groupBy("product_id").agg(
        F.max_by("top", F.struct("purity", "support", F.col("word"))).alias("predicted"))
    return data.join(best, "product_id", "left").select(
        "product_id", F.coalesce(F.col("predicted"), F.lit(default)).alias("predicted_category"), "label")
