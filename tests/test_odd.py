"""Queries over the small tables with nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.plans import refine, reports, snapshots, warehouse

KEYED = [
    (refine.refine_products, ["product_id"]),
    (refine.refine_users, ["user_id"]),
    (refine.refine_carts, ["cart_id"]),
    (refine.refine_cart_items, ["cart_id", "product_id"]),
    (refine.duplicate_counts, ["entity", "ingestion_date"]),
    (reports.revenue_by_category, ["category"]),
    (reports.current_customers, ["customer_id"]),
    (reports.customer_lifetime_value, ["customer_id"]),
    (reports.rfm_scores, ["customer_id"]),
    (reports.run_history, ["run_id"]),
    (snapshots.snapshot_changes, ["entity", "ingestion_date", "id"]),
    (snapshots.product_price_history, ["product_id"]),
    (snapshots.customer_history_from_snapshots, ["customer_id", "valid_from"]),
    (warehouse.assign_surrogate_keys, ["customer_id"]),
    (warehouse.load_dim_customer, ["customer_key"]),
    (warehouse.load_dim_product, ["product_key"]),
    (warehouse.load_fact_orders, ["order_id", "order_item_id", "order_date_key"]),
]


@pytest.mark.parametrize("job,key", KEYED, ids=[j.__name__ for j, _ in KEYED])
def test_keys_are_unique_on_odd_tables(spark, odd, job, key):
    df = job(spark, odd)
    assert df.count() == df.select(*key).distinct().count()


def test_rebuilt_history_laws(spark, odd):
    h = snapshots.customer_history_from_snapshots(spark, odd)
    per = h.groupBy("customer_id").agg(F.count_if("is_current").alias("c"))
    assert per.where("c != 1").count() == 0
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    gaps = h.withColumn("nxt", F.lead("valid_from").over(w)).where(
        F.col("nxt").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("nxt")))
    assert gaps.count() == 0


def test_rfm_scores_in_range(spark, odd):
    s = reports.rfm_scores(spark, odd)
    for c in ("r_score", "f_score", "m_score"):
        assert s.where((F.col(c) < 1) | (F.col(c) > 5)).count() == 0
