"""Approximate and model-based queries against exact brute-force answers."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tillroll.model import analytics
from tillroll.model.reports import order_values
from tillroll.plans import analytics as jobs
from tillroll.sources import tables


def test_basket_pairs_equal_brute_force(spark, sf01):
    facts = tables.facts(spark, sf01)
    got = [(r["product_a"], r["product_b"], r["orders_both"], r["orders_a"]) for r in analytics.basket_pairs(facts).collect()]
    baskets = {}
    for r in facts.select("order_id", "order_date_key", "order_item_id").collect():
        baskets.setdefault((r[0], r[1]), set()).add(r[2])
    pairs, singles = Counter(), Counter()
    for items in baskets.values():
        singles.update(items)
        pairs.update(combinations(sorted(items), 2))
    top = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:20]
    assert got == [(a, b, n, singles[a]) for (a, b), n in top]


def test_heavy_products_within_bounds(spark, sf01):
    facts = tables.facts(spark, sf01)
    counts = Counter(r[0] for r in facts.select("order_item_id").collect())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in analytics.approx_heavy_products(facts).collect()}
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.009 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.001 * n


def test_quantiles_within_rank_error(spark, sf01):
    facts = tables.facts(spark, sf01)
    values = sorted(float(r[0]) for r in order_values(facts).select("order_value").collect())
    n = len(values)
    for r in analytics.approx_order_value_quantiles(facts).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r["order_value"]]
        assert ranks and min(abs(k - r["quantile"] * n) for k in ranks) <= 0.01 * n


def test_distinct_buyers_within_error(spark, sf01):
    facts = tables.facts(spark, sf01)
    exact = {r[0]: r[1] for r in facts.groupBy("order_date_key").agg(F.count_distinct("customer_key")).collect()}
    for r in jobs.approx_distinct_buyers(spark, sf01).collect():
        e = exact[int(r["full_date"].strftime("%Y%m%d"))]
        assert abs(r["buyers_approx"] - e) <= max(0.05 * e, 2 if e < 40 else 0)


def test_kmeans_is_a_stable_point(spark, sf01):
    from tillroll.model.customers import rfm_features

    feats = rfm_features(tables.facts(spark, sf01), tables.customers(spark, sf01)).select(
        "customer_id", *[F.col(c).cast("double").alias(c) for c in ("recency_days", "frequency", "monetary")])
    cols = ["recency_days", "frequency", "monetary"]
    pts = analytics.kmeans_stable(analytics.standardise(feats, cols), cols).collect()
    clusters = {}
    for p in pts:
        clusters.setdefault(p["cluster"], []).append([p[c] for c in cols])
    assert len(clusters) == 4
    means = {k: [sum(v[i] for v in vs) / len(vs) for i in range(3)] for k, vs in clusters.items()}
    for p in pts:
        x = [p[c] for c in cols]
        d = {k: sum((a - b) ** 2 for a, b in zip(x, m)) for k, m in means.items()}
        assert d[p["cluster"]] <= min(d.values()) + 1e-9


def test_category_model_beats_threshold_on_held_out(spark, data_dir):
    import os

    out = jobs.category_from_title(spark, os.path.join(data_dir, "sf0.1")).collect()
    held = [r for r in out if r["product_id"] % 5 == 0 and r["label"] is not None]
    assert len(held) >= 50
    assert sum(r["predicted_category"] == r["label"] for r in held) / len(held) >= 0.7


def test_forecast_reads_stored_history(spark, sf001, monkeypatch):
    seen, forecast = [], analytics.forecast_next_units
    monkeypatch.setattr(analytics, "forecast_next_units", lambda history, *a: seen.append(history) or forecast(history, *a))
    assert jobs.demand_forecast(spark, sf001).count() > 0
    assert "from_json" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()
