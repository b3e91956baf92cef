"""Jobs over the history of snapshots: each refines every landed date of the feeds it
needs (latest landing per date) and analyses the typed snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.model import refine
from tillroll.model import snapshots as snap
from tillroll.operators.dedupe import keep_last
from tillroll.plans.common import latest_date, start
from tillroll.sources import records, tables
from tillroll.sources.feeds import latest_landing


def _landed(spark, sf_dir, entity, dates=None):
    start(spark)
    return latest_landing(tables.feed(spark, sf_dir, entity), dates)


def stock_status_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per snapshot date and availability status: products, total stock, zero-stock products."""
    return snap.stock_status_by_date(refine.products(_landed(spark, sf_dir, "products")))


def snapshot_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users and products added, removed or changed between consecutive snapshot dates."""
    lu, lp = _landed(spark, sf_dir, "users"), _landed(spark, sf_dir, "products")
    return snap.snapshot_changes(refine.users(lu), "users", "user_id", lu).unionByName(
        snap.snapshot_changes(refine.products(lp), "products", "product_id", lp))


def product_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product across snapshots: dates seen, price changes, range and latest price."""
    return snap.product_price_history(refine.products(_landed(spark, sf_dir, "products")))


def product_category_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Real recategorisations between snapshots, ignoring case and surrounding white space."""
    return snap.product_category_changes(refine.products(_landed(spark, sf_dir, "products")))


def cart_repeat_across_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many cart ids are listed on one, two, three... snapshot dates."""
    return snap.cart_repeat_across_dates(refine.carts(_landed(spark, sf_dir, "carts")))


def product_review_summary(spark: SparkSession, sf_dir: str, date: dt.date | None = None) -> DataFrame:
    """Review counts and average rating per product from the nested reviews of date D."""
    start(spark)
    feed = tables.feed(spark, sf_dir, "products")
    d = date or latest_date(feed)
    good = refine.accepted(records.PRODUCT, latest_landing(feed, [d]))
    winners = keep_last(good, ["ingestion_date", "product_id"], ["pos"]).select("product_id", "record")
    return snap.review_summary(winners)


def field_null_rates(spark: SparkSession, sf_dir: str, date: dt.date | None = None) -> DataFrame:
    """NULL and empty-text counts per column of date D's silver users and products."""
    start(spark)
    ufeed = tables.feed(spark, sf_dir, "users")
    d = date or latest_date(ufeed)
    users = refine.users(latest_landing(ufeed, [d]))
    products = refine.products(_landed(spark, sf_dir, "products", [d]))
    return snap.null_rates(users, "users").unionByName(snap.null_rates(products, "products"))


def cart_total_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Carts whose header total differs from the sum of their refined lines, per date."""
    return snap.cart_total_mismatch(*refine.carts_and_items(_landed(spark, sf_dir, "carts")))


def line_price_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cart lines whose price differs from the product's listed price on the same date."""
    items = refine.cart_items(_landed(spark, sf_dir, "carts"))
    return snap.line_price_drift(items, refine.products(_landed(spark, sf_dir, "products")))


def segment_mix_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users per age segment in each snapshot and their share."""
    return snap.segment_mix(refine.users(_landed(spark, sf_dir, "users")))


def customer_history_from_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The customer version history rebuilt from every user snapshot at once."""
    return snap.history_from_snapshots(refine.users(_landed(spark, sf_dir, "users")))


def key_skew_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The heaviest cart owners and line products by share of rows."""
    return snap.key_skew(*refine.carts_and_items(_landed(spark, sf_dir, "carts")))


def customer_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User ids sharing an email or phone, transitively, across all snapshots."""
    return snap.identity_clusters(refine.users(_landed(spark, sf_dir, "users")))


def absent_users_still_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current customers missing from the latest user snapshot, with their last sighting."""
    users = refine.users(_landed(spark, sf_dir, "users"))
    return snap.absent_still_current(tables.customers(spark, sf_dir), users)
