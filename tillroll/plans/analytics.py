"""Approximate, market-basket, clustering, classification and forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_of_key
from tillroll.model import analytics, refine
from tillroll.model.customers import rfm_features
from tillroll.plans.common import latest_date, start
from tillroll.session import stored
from tillroll.sources import tables
from tillroll.sources.feeds import latest_landing


def approx_distinct_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct buyers per loaded date and overall (about 1% relative error)."""
    start(spark)
    return analytics.approx_distinct_buyers(tables.facts(spark, sf_dir))


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value."""
    start(spark)
    return analytics.approx_order_value_quantiles(tables.facts(spark, sf_dir))


def approx_heavy_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products in at least one percent of fact lines, with approximate line counts."""
    start(spark)
    return analytics.approx_heavy_products(tables.facts(spark, sf_dir))


def basket_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty product pairs sharing the most orders, with support and confidence."""
    start(spark)
    return analytics.basket_pairs(tables.facts(spark, sf_dir))


def customer_rfm_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buying customers in four k-means clusters of standardised recency, frequency, monetary."""
    start(spark)
    feats = rfm_features(tables.facts(spark, sf_dir), tables.customers(spark, sf_dir)).select(
        "customer_id", F.col("recency_days").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"), F.col("monetary").cast("double").alias("monetary"))
    cols = ["recency_days", "frequency", "monetary"]
    clustered = analytics.kmeans_stable(analytics.standardise(feats, cols), cols)
    return clustered.select("customer_id", F.col("cluster").cast("int"))


def category_from_title(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted category of every product of the latest snapshot, learnt from title and tags."""
    start(spark)
    feed = tables.feed(spark, sf_dir, "products")
    d = latest_date(feed)
    products = refine.products(latest_landing(feed, [d]))
    return analytics.predict_category(products)


def demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units forecast for the next snapshot date, for every product in the latest snapshot.

    History is the units sold per product and date: from the facts where a date was loaded, else from the
    refined cart lines of its snapshot. Dates are weighted by exponential smoothing. Products never sold get 0.
    """
    start(spark)
    sold = tables.facts(spark, sf_dir).select(
        F.col("order_item_id").try_cast("long").alias("product_id"),
        date_of_key(F.col("order_date_key")).alias("full_date"), "quantity").where("product_id IS NOT NULL AND full_date IS NOT NULL")
    lines = refine.cart_items(latest_landing(tables.feed(spark, sf_dir, "carts"))).select(
        "product_id", F.col("ingestion_date").alias("full_date"), "quantity")
    history = sold.unionByName(lines.join(sold.select("full_date").distinct(), "full_date", "left_anti")).groupBy(
        "product_id", "full_date").agg(F.sum("quantity").cast("double").alias("units"))
    history = stored(history, "units_sold")  # read several times below, and each time would parse all carts again
    forecast = analytics.forecast_next_units(history, history.select("full_date"))
    feed = tables.feed(spark, sf_dir, "products")
    listed = refine.products(latest_landing(feed, [latest_date(feed)])).select("product_id")
    next_date = forecast.select("forecast_date").first()
    return listed.join(forecast, "product_id", "left").select(
        "product_id", F.lit(next_date and next_date[0]).cast("date").alias("forecast_date"),
        F.coalesce("units_forecast", F.lit(0.0)).alias("units_forecast"),
        F.coalesce("dates_with_sales", F.lit(0)).alias("dates_with_sales"), "last_sale_date")
