"""Reports compared with the SQL statements of their results, run in DuckDB on the same tables."""

import glob
import os
from decimal import Decimal

import duckdb
import pytest

from tillroll.plans import reports

CASES = [
    ("revenue_overview", reports.REVENUE_OVERVIEW_SQL),
    ("revenue_by_category", reports.REVENUE_BY_CATEGORY_SQL),
    ("top_products", reports.TOP_PRODUCTS_SQL),
    ("customer_segments", reports.CUSTOMER_SEGMENTS_SQL),
    ("revenue_by_state", reports.REVENUE_BY_STATE_SQL),
    ("revenue_by_country", reports.REVENUE_BY_COUNTRY_SQL),
    ("revenue_by_brand", reports.REVENUE_BY_BRAND_SQL),
    ("day_over_day_change", reports.DAY_OVER_DAY_CHANGE_SQL),
    ("revenue_category_date_rollup", reports.REVENUE_CATEGORY_DATE_ROLLUP_SQL),
    ("revenue_geo_rollup", reports.REVENUE_GEO_ROLLUP_SQL),
    ("revenue_by_state_as_of", reports.REVENUE_BY_STATE_AS_OF_SQL),
    ("key_violations", reports.KEY_VIOLATIONS_SQL),
    ("scd2_integrity", reports.SCD2_INTEGRITY_SQL),
    ("product_version_restatement", reports.PRODUCT_VERSION_RESTATEMENT_SQL),
    ("revenue_trend", reports.REVENUE_TREND_SQL),
    ("loaded_dates", reports.LOADED_DATES_SQL),
    ("current_customers", reports.CURRENT_CUSTOMERS_SQL),
    ("discount_by_category", reports.DISCOUNT_BY_CATEGORY_SQL),
    ("brand_share_in_category", reports.BRAND_SHARE_IN_CATEGORY_SQL),
    ("top_products_per_category", reports.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("order_value_histogram", reports.ORDER_VALUE_HISTOGRAM_SQL),
    ("daily_revenue_running", reports.DAILY_REVENUE_RUNNING_SQL),
    ("customer_lifetime_value", reports.CUSTOMER_LIFETIME_VALUE_SQL),
    ("rfm_scores", reports.RFM_SCORES_SQL),
    ("cohort_retention", reports.COHORT_RETENTION_SQL),
    ("new_vs_returning_customers", reports.NEW_VS_RETURNING_CUSTOMERS_SQL),
    ("top_customers", reports.TOP_CUSTOMERS_SQL),
    ("customer_moves", reports.CUSTOMER_MOVES_SQL),
    ("customer_version_coverage", reports.CUSTOMER_VERSION_COVERAGE_SQL),
    ("run_history", reports.RUN_HISTORY_SQL),
    ("orphan_facts", reports.ORPHAN_FACTS_SQL),
    ("fact_amount_consistency", reports.FACT_AMOUNT_CONSISTENCY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def con01(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf01, con01, name, sql):
    got = _rows(getattr(reports, name)(spark, sf01).collect())
    expected = _rows(con01.sql(sql).fetchall())
    assert got == expected


def test_ordered_reports_keep_their_order(spark, sf01, con01):
    got = [tuple(r) for r in reports.revenue_by_category(spark, sf01).collect()]
    assert got == [tuple(r) for r in con01.sql(reports.REVENUE_BY_CATEGORY_SQL).fetchall()]


def test_overview_of_no_facts(spark, sf01):
    from tillroll.model import reports as model
    from tillroll.sources import tables

    empty = tables.facts(spark, sf01).limit(0)
    row = model.revenue_overview(empty).first()
    assert (row["total_orders"], row["total_order_lines"], row["total_customers"]) == (0, 0, 0)
    assert row["total_net_revenue"] is None and row["avg_order_value"] is None


def test_decimal_types(spark, sf01):
    df = reports.revenue_overview(spark, sf01)
    types = dict(df.dtypes)
    assert types["total_net_revenue"] == "decimal(28,2)" and types["avg_order_value"] == "decimal(38,2)"
    assert isinstance(df.first()["avg_order_value"], Decimal)
