"""Report jobs over the warehouse tables (facts, customer and product dimensions, run log).

Each function reads the tables from a folder and returns the report DataFrame. The SQL
constants beside them state the same results in portable SQL over tables registered under
their own names; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.model import customers as cust
from tillroll.model import quality, reports, runs
from tillroll.plans.common import start
from tillroll.sources import tables

# Date named by an order_date_key, in the SQL below.
_DAY = "CAST(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE)"


def _ft(spark, sf_dir):
    start(spark)
    return tables.facts(spark, sf_dir)


REVENUE_OVERVIEW_SQL = """
WITH t AS (
  SELECT COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS total_order_lines,
         COUNT(DISTINCT customer_key) AS total_customers, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_units_sold,
         CAST(SUM(net_amount) AS DECIMAL(28,2)) AS total_net_revenue,
         CAST(SUM(discount_amount) AS DECIMAL(28,2)) AS total_discount_given,
         CAST(SUM(net_amount) * 100 AS HUGEINT) AS cents
  FROM order_line_facts)
SELECT total_orders, total_order_lines, total_customers, total_units_sold, total_net_revenue, total_discount_given,
       CASE WHEN total_orders > 0 THEN
         CAST(sign(cents) * ((2 * abs(cents) + total_orders) // (2 * total_orders)) AS DECIMAL(38,0)) * 0.01
       END :: DECIMAL(38,2) AS avg_order_value
FROM t
"""


def revenue_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders, lines, customers, units, net revenue, discount and average order value."""
    return reports.revenue_overview(_ft(spark, sf_dir))


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(f.quantity) AS BIGINT) AS units_sold, CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue
FROM order_line_facts f JOIN product_dimension p ON f.product_key = p.product_key
GROUP BY p.category ORDER BY net_revenue DESC, p.category ASC NULLS LAST
"""


def revenue_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units and net revenue per product category, highest revenue first."""
    return reports.revenue_by_category(_ft(spark, sf_dir), tables.products(spark, sf_dir))


TOP_PRODUCTS_SQL = """
SELECT p.product_name, p.category, p.brand, CAST(SUM(f.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue
FROM order_line_facts f JOIN product_dimension p ON f.product_key = p.product_key
GROUP BY p.product_name, p.category, p.brand
ORDER BY net_revenue DESC, p.product_name NULLS LAST, p.category NULLS LAST, p.brand NULLS LAST
LIMIT 10
"""


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten product labels with the highest net revenue."""
    return reports.top_products(_ft(spark, sf_dir), tables.products(spark, sf_dir))


CUSTOMER_SEGMENTS_SQL = """
WITH g AS (
  SELECT c.customer_segment, COUNT(DISTINCT f.customer_key) AS customers,
         CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue, CAST(SUM(f.net_amount) * 100 AS HUGEINT) AS cents
  FROM order_line_facts f JOIN customer_dimension c ON f.customer_key = c.customer_key
  GROUP BY c.customer_segment)
SELECT customer_segment, customers, net_revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + customers) // (2 * customers)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
         AS revenue_per_customer
FROM g ORDER BY net_revenue DESC, customer_segment NULLS LAST
"""


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buyers, net revenue and revenue per buyer per customer age segment."""
    return reports.customer_segments(_ft(spark, sf_dir), tables.customers(spark, sf_dir))


REVENUE_BY_STATE_SQL = """
SELECT c.state, COUNT(DISTINCT f.customer_key) AS customers, CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue
FROM order_line_facts f JOIN customer_dimension c ON f.customer_key = c.customer_key
GROUP BY c.state ORDER BY net_revenue DESC, c.state NULLS LAST LIMIT 10
"""


def revenue_by_state(spark: SparkSession, sf_dir: str, column: str = "state") -> DataFrame:
    """The ten states (or countries or cities) with the highest net revenue and their buyers."""
    return reports.revenue_by_geography(_ft(spark, sf_dir), tables.customers(spark, sf_dir), column)


REVENUE_BY_COUNTRY_SQL = """
SELECT c.country, COUNT(DISTINCT f.customer_key) AS customers, CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue
FROM order_line_facts f JOIN customer_dimension c ON f.customer_key = c.customer_key
GROUP BY c.country ORDER BY net_revenue DESC, c.country NULLS LAST LIMIT 10
"""


def revenue_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten buyer countries with the highest net revenue and their buyers."""
    return reports.revenue_by_geography(_ft(spark, sf_dir), tables.customers(spark, sf_dir), "country")


REVENUE_BY_BRAND_SQL = """
SELECT p.brand, CAST(SUM(f.quantity) AS BIGINT) AS units_sold, CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue,
       COUNT(DISTINCT f.customer_key) AS customers
FROM order_line_facts f JOIN product_dimension p ON f.product_key = p.product_key
GROUP BY p.brand ORDER BY net_revenue DESC, p.brand NULLS LAST
"""


def revenue_by_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units, net revenue and buyers per product brand, highest revenue first."""
    return reports.revenue_by_brand(_ft(spark, sf_dir), tables.products(spark, sf_dir))


REVENUE_TREND_SQL = f"""
SELECT {_DAY} AS full_date, CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_revenue, COUNT(DISTINCT order_id) AS orders
FROM order_line_facts GROUP BY order_date_key ORDER BY full_date
"""


def revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net revenue and order count per loaded date, oldest first."""
    return reports.revenue_trend(_ft(spark, sf_dir))


LOADED_DATES_SQL = f"""
SELECT {_DAY} AS full_date, COUNT(*) AS fact_rows FROM order_line_facts GROUP BY order_date_key ORDER BY full_date
"""


def loaded_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dates present in the facts with their fact counts."""
    return reports.loaded_dates(_ft(spark, sf_dir))


CURRENT_CUSTOMERS_SQL = """
SELECT customer_id, customer_key, customer_name, email, city, state, country, customer_segment, valid_from
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, customer_key DESC) AS rn
      FROM customer_dimension WHERE is_current) WHERE rn = 1
"""


def current_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The live version of every customer."""
    start(spark)
    return reports.current_customers(tables.customers(spark, sf_dir))


PRODUCT_VERSION_RESTATEMENT_SQL = """
WITH f AS (SELECT f.net_amount, e.category AS at_load, p.category AS now
           FROM order_line_facts f JOIN product_dimension p ON f.product_key = p.product_key
           JOIN product_dimension_exports e ON e.product_key = f.product_key AND e.date_key = f.order_date_key),
u AS (SELECT at_load AS category, net_amount AS load, 0 AS cur FROM f UNION ALL SELECT now, 0, net_amount FROM f)
SELECT category, CAST(SUM(load) AS DECIMAL(28,2)) AS revenue_at_load, CAST(SUM(cur) AS DECIMAL(28,2)) AS revenue_current,
       CAST(SUM(cur) - SUM(load) AS DECIMAL(29,2)) AS restatement
FROM u GROUP BY category
"""


def product_version_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net revenue per category under the product labels at load time and under the current ones."""
    return reports.product_version_restatement(
        _ft(spark, sf_dir), tables.products(spark, sf_dir), tables.read_table(spark, sf_dir, "product_dimension_exports"))


DISCOUNT_BY_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(f.gross_amount) AS DECIMAL(28,2)) AS gross, CAST(SUM(f.discount_amount) AS DECIMAL(28,2)) AS discount,
       CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net,
       CASE WHEN SUM(f.gross_amount) <> 0 THEN CAST(SUM(f.discount_amount) AS DOUBLE) / CAST(SUM(f.gross_amount) AS DOUBLE) END
         AS discount_rate
FROM order_line_facts f JOIN product_dimension p ON f.product_key = p.product_key GROUP BY p.category
"""


def discount_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gross, discount and net amounts and the discount rate per category."""
    return reports.discount_by_category(_ft(spark, sf_dir), tables.products(spark, sf_dir))


BRAND_SHARE_IN_CATEGORY_SQL = """
WITH b AS (
  SELECT p.category, p.brand, SUM(f.net_amount) AS net_revenue
  FROM order_line_facts f JOIN product_dimension p ON f.product_key = p.product_key GROUP BY p.category, p.brand)
SELECT category, brand, CAST(net_revenue AS DECIMAL(28,2)) AS net_revenue,
       CAST(SUM(net_revenue) OVER (PARTITION BY category) AS DECIMAL(28,2)) AS category_revenue,
       CASE WHEN SUM(net_revenue) OVER (PARTITION BY category) <> 0
            THEN CAST(net_revenue AS DOUBLE) / CAST(SUM(net_revenue) OVER (PARTITION BY category) AS DOUBLE) END AS share
FROM b
"""


def brand_share_in_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each brand's share of net revenue within its category."""
    return reports.brand_share_in_category(_ft(spark, sf_dir), tables.products(spark, sf_dir))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH p AS (
  SELECT d.category, d.product_key, d.product_name, CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue
  FROM (SELECT product_key, SUM(net_amount) AS net_amount FROM order_line_facts GROUP BY product_key) f
  JOIN product_dimension d ON f.product_key = d.product_key
  GROUP BY d.category, d.product_key, d.product_name)
SELECT category, CAST(product_rank AS INTEGER) AS product_rank, product_key, product_name, net_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY net_revenue DESC, product_key) AS product_rank FROM p)
WHERE product_rank <= 3
"""


def top_products_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three best-selling products by net revenue within each category."""
    return reports.top_products_per_category(_ft(spark, sf_dir), tables.products(spark, sf_dir))


ORDER_VALUE_HISTOGRAM_SQL = """
WITH o AS (SELECT order_id, order_date_key, SUM(net_amount) AS v FROM order_line_facts GROUP BY order_id, order_date_key)
SELECT CAST(CASE WHEN v >= 2500 THEN 2500 WHEN v >= 1000 THEN 1000 WHEN v >= 500 THEN 500 WHEN v >= 250 THEN 250
                 WHEN v >= 100 THEN 100 WHEN v >= 50 THEN 50 WHEN v >= 25 THEN 25 WHEN v >= 10 THEN 10
                 WHEN v >= 0 THEN 0 END AS DECIMAL(10,2)) AS bucket_low,
       COUNT(*) AS orders, CAST(SUM(v) AS DECIMAL(28,2)) AS net_revenue
FROM o GROUP BY 1
"""


def order_value_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders and revenue per fixed bucket of order value."""
    return reports.order_value_histogram(_ft(spark, sf_dir))


DAILY_REVENUE_RUNNING_SQL = f"""
WITH d AS (SELECT {_DAY} AS full_date, SUM(net_amount) AS net_revenue FROM order_line_facts GROUP BY order_date_key),
w AS (SELECT full_date, net_revenue,
             SUM(net_revenue) OVER (ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             CAST(SUM(net_revenue) OVER (ORDER BY full_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS c3,
             COUNT(*) OVER (ORDER BY full_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3
      FROM d)
SELECT full_date, CAST(net_revenue AS DECIMAL(28,2)) AS net_revenue, CAST(running AS DECIMAL(38,2)) AS running_net_revenue,
       CAST(CAST(sign(c3) * ((2 * abs(c3) + n3) // (2 * n3)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS moving_avg_3
FROM w ORDER BY full_date
"""


def daily_revenue_running(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily net revenue with running total and three-date moving average."""
    return reports.daily_revenue_running(_ft(spark, sf_dir))


DAY_OVER_DAY_CHANGE_SQL = f"""
WITH d AS (SELECT {_DAY} AS full_date, SUM(net_amount) AS net_revenue, COUNT(DISTINCT order_id) AS orders
           FROM order_line_facts GROUP BY order_date_key),
w AS (SELECT *, lag(full_date) OVER (ORDER BY full_date) AS previous_date,
             lag(net_revenue) OVER (ORDER BY full_date) AS pr, lag(orders) OVER (ORDER BY full_date) AS po FROM d),
c AS (SELECT *, CAST((net_revenue - pr) * 100 AS HUGEINT) AS dc, CAST(pr * 100 AS HUGEINT) AS pc FROM w)
SELECT full_date, CAST(net_revenue AS DECIMAL(28,2)) AS net_revenue, orders, previous_date,
       CAST(net_revenue - pr AS DECIMAL(29,2)) AS revenue_change,
       CASE WHEN pc <> 0 THEN CAST(CAST(sign(dc) * sign(pc) * ((2 * abs(dc) * 10000 + abs(pc)) // (2 * abs(pc)))
                                        AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS revenue_change_pct,
       orders - po AS orders_change
FROM c ORDER BY full_date
"""


def day_over_day_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change in revenue and orders from each loaded date to the previous one."""
    return reports.day_over_day_change(_ft(spark, sf_dir))


REVENUE_CATEGORY_DATE_ROLLUP_SQL = f"""
WITH j AS (SELECT p.category, {_DAY} AS full_date, f.quantity, f.net_amount
           FROM order_line_facts f JOIN product_dimension p ON f.product_key = p.product_key)
SELECT CASE GROUPING(category, full_date) WHEN 0 THEN 'category_date' WHEN 1 THEN 'category' WHEN 2 THEN 'date'
            ELSE 'total' END AS level,
       category, full_date, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_revenue
FROM j GROUP BY CUBE (category, full_date)
"""


def revenue_category_date_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units and revenue by category and date with subtotals and a grand total."""
    return reports.revenue_category_date_rollup(_ft(spark, sf_dir), tables.products(spark, sf_dir))


REVENUE_GEO_ROLLUP_SQL = """
WITH j AS (SELECT c.country, c.state, c.city, f.customer_key, f.net_amount
           FROM order_line_facts f JOIN customer_dimension c ON f.customer_key = c.customer_key)
SELECT CASE GROUPING(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country'
            ELSE 'total' END AS level,
       country, state, city, COUNT(DISTINCT customer_key) AS customers, CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_revenue
FROM j GROUP BY ROLLUP (country, state, city)
"""


def revenue_geo_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and buyers rolled up country, state, city."""
    return reports.revenue_geo_rollup(_ft(spark, sf_dir), tables.customers(spark, sf_dir))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT c.customer_id, COUNT(DISTINCT f.order_id) AS orders, COUNT(DISTINCT f.order_date_key) AS order_dates,
       CAST(SUM(f.quantity) AS BIGINT) AS units, CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue,
       MIN({_DAY}) AS first_date, MAX({_DAY}) AS last_date
FROM order_line_facts f JOIN customer_dimension c ON f.customer_key = c.customer_key GROUP BY c.customer_id
"""


def customer_lifetime_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer across versions and dates: orders, units, revenue, first and last dates."""
    return cust.lifetime_value(_ft(spark, sf_dir), tables.customers(spark, sf_dir))


RFM_SCORES_SQL = f"""
WITH l AS (
  SELECT c.customer_id, COUNT(DISTINCT f.order_id) AS frequency, CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS monetary,
         MAX({_DAY}) AS last_date
  FROM order_line_facts f JOIN customer_dimension c ON f.customer_key = c.customer_key GROUP BY c.customer_id),
r AS (SELECT *, CAST((SELECT MAX(last_date) FROM l) + INTERVAL 1 DAY AS DATE) - last_date AS recency_days,
             COUNT(*) OVER () AS n FROM l)
SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM r
"""


def rfm_scores(spark: SparkSession, sf_dir: str, reference_date: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per buying customer."""
    return cust.rfm_scores(_ft(spark, sf_dir), tables.customers(spark, sf_dir), reference_date)


COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT c.customer_id, {_DAY} AS d
           FROM order_line_facts f JOIN customer_dimension c ON f.customer_key = c.customer_key),
fst AS (SELECT customer_id, MIN(d) AS cohort_date FROM a GROUP BY customer_id),
sz AS (SELECT cohort_date, COUNT(*) AS cohort_size FROM fst GROUP BY cohort_date)
SELECT fst.cohort_date, a.d AS activity_date, sz.cohort_size, COUNT(*) AS active,
       CAST(COUNT(*) AS DOUBLE) / sz.cohort_size AS retention
FROM a JOIN fst USING (customer_id) JOIN sz USING (cohort_date)
GROUP BY fst.cohort_date, a.d, sz.cohort_size
"""


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per first-purchase cohort, members buying again on each later loaded date."""
    return cust.cohort_retention(_ft(spark, sf_dir), tables.customers(spark, sf_dir))


NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH a AS (SELECT DISTINCT c.customer_id, {_DAY} AS d
           FROM order_line_facts f JOIN customer_dimension c ON f.customer_key = c.customer_key),
fst AS (SELECT customer_id, MIN(d) AS first_date FROM a GROUP BY customer_id)
SELECT a.d AS full_date, COUNT(*) AS buyers, CAST(SUM(CASE WHEN a.d = fst.first_date THEN 1 ELSE 0 END) AS BIGINT) AS new_buyers,
       COUNT(*) - CAST(SUM(CASE WHEN a.d = fst.first_date THEN 1 ELSE 0 END) AS BIGINT) AS returning_buyers
FROM a JOIN fst USING (customer_id) GROUP BY a.d ORDER BY full_date
"""


def new_vs_returning_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per loaded date, new and returning buyers."""
    return cust.new_vs_returning(_ft(spark, sf_dir), tables.customers(spark, sf_dir))


TOP_CUSTOMERS_SQL = """
WITH l AS (
  SELECT c.customer_id, CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue, COUNT(DISTINCT f.order_id) AS orders
  FROM order_line_facts f JOIN customer_dimension c ON f.customer_key = c.customer_key GROUP BY c.customer_id),
n AS (SELECT customer_id, arg_max(customer_name, (valid_from, customer_key)) AS customer_name
      FROM customer_dimension GROUP BY customer_id)
SELECT l.customer_id, n.customer_name, l.net_revenue, l.orders
FROM l LEFT JOIN n USING (customer_id) ORDER BY l.net_revenue DESC, l.customer_id LIMIT 10
"""


def top_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten customers with the highest net revenue across versions and dates."""
    return cust.top_customers(_ft(spark, sf_dir), tables.customers(spark, sf_dir))


REVENUE_BY_STATE_AS_OF_SQL = f"""
WITH pf AS (SELECT c.customer_id, {_DAY} AS d, f.net_amount
            FROM order_line_facts f JOIN customer_dimension c ON f.customer_key = c.customer_key),
cand AS (SELECT k.customer_id, k.d, v.state,
                row_number() OVER (PARTITION BY k.customer_id, k.d ORDER BY v.valid_from DESC) AS rn
         FROM (SELECT DISTINCT customer_id, d FROM pf) k JOIN customer_dimension v
           ON v.customer_id = k.customer_id AND v.valid_from <= CAST(k.d AS TIMESTAMP)
          AND (v.valid_to IS NULL OR v.valid_to > CAST(k.d AS TIMESTAMP))),
s AS (SELECT customer_id, d, state FROM cand WHERE rn = 1)
SELECT s.state, COUNT(DISTINCT pf.customer_id) AS customers, CAST(SUM(pf.net_amount) AS DECIMAL(28,2)) AS net_revenue
FROM pf LEFT JOIN s ON pf.customer_id = s.customer_id AND pf.d = s.d GROUP BY s.state
"""


CUSTOMER_VERSION_COVERAGE_SQL = """
SELECT coalesce(CASE WHEN c.is_current THEN 'current' WHEN c.customer_key IS NOT NULL THEN 'closed' END, 'missing')
         AS version_state,
       COUNT(*) AS fact_rows, COUNT(DISTINCT f.customer_key) AS customer_keys,
       CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue
FROM order_line_facts f LEFT JOIN customer_dimension c ON f.customer_key = c.customer_key
GROUP BY 1
"""


def customer_version_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many facts and how much revenue are bound to current, closed or missing versions."""
    return cust.version_coverage(_ft(spark, sf_dir), tables.customers(spark, sf_dir))


def revenue_by_state_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net revenue by the buyer's state on the order date, from version validity."""
    return cust.revenue_by_state_as_of(_ft(spark, sf_dir), tables.customers(spark, sf_dir))


CUSTOMER_MOVES_SQL = """
WITH v AS (SELECT customer_id, state AS to_state,
                  lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key) AS from_state,
                  row_number() OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key) AS n
           FROM customer_dimension)
SELECT from_state, to_state, COUNT(*) AS moves, COUNT(DISTINCT customer_id) AS customers
FROM v WHERE n > 1 AND from_state IS DISTINCT FROM to_state GROUP BY from_state, to_state
"""


def customer_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State-to-state migration matrix over consecutive customer versions."""
    start(spark)
    return cust.customer_moves(tables.customers(spark, sf_dir))


RUN_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_log),
fin AS (SELECT * FROM e WHERE status IN ('success', 'failed')),
lastfin AS (SELECT run_id, arg_max(extracted_rows, event_at) AS extracted_rows, arg_max(inserted_rows, event_at) AS inserted_rows,
                   arg_max(updated_rows, event_at) AS updated_rows, arg_max(rejected_rows, event_at) AS rejected_rows,
                   arg_max(error_message, event_at) AS error_message, MAX(event_at) AS finished_at
            FROM fin GROUP BY run_id),
lat AS (SELECT run_id,
               arg_max(pipeline_name, (event_at, CASE WHEN status IN ('success','failed') THEN 1 ELSE 0 END))
                 FILTER (WHERE pipeline_name IS NOT NULL) AS pipeline_name,
               arg_max(source_name, (event_at, CASE WHEN status IN ('success','failed') THEN 1 ELSE 0 END))
                 FILTER (WHERE source_name IS NOT NULL) AS source_name,
               arg_max(ingestion_date, (event_at, CASE WHEN status IN ('success','failed') THEN 1 ELSE 0 END))
                 FILTER (WHERE ingestion_date IS NOT NULL) AS ingestion_date,
               arg_max(status, (event_at, CASE WHEN status IN ('success','failed') THEN 1 ELSE 0 END)) AS status,
               MIN(CASE WHEN status = 'running' THEN event_at END) AS started_at
        FROM e GROUP BY run_id)
SELECT lat.run_id, pipeline_name, source_name, ingestion_date, status, started_at, finished_at,
       extracted_rows, inserted_rows, updated_rows, rejected_rows, error_message
FROM lat LEFT JOIN lastfin USING (run_id)
"""


def run_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest state of every pipeline run from the run event log."""
    start(spark)
    return runs.run_history(tables.run_log(spark, sf_dir))


_WAREHOUSE = ("customer_dimension", "product_dimension", "order_line_facts")


def row_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Required-column and text-length violations per rule of the warehouse tables."""
    start(spark)
    parts = [quality.row_violations(n, tables.read_table(spark, sf_dir, n)) for n in _WAREHOUSE]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


KEY_VIOLATIONS_SQL = """
SELECT 'customer_dimension' AS table_name, 'customer_key' AS key_name, CAST(customer_key AS VARCHAR) AS key_value,
       COUNT(*) AS occurrences
FROM customer_dimension WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING COUNT(*) > 1
UNION ALL
SELECT 'customer_dimension', 'customer_id,valid_from', customer_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), COUNT(*)
FROM customer_dimension WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL GROUP BY customer_id, valid_from HAVING COUNT(*) > 1
UNION ALL
SELECT 'product_dimension', 'product_key', CAST(product_key AS VARCHAR), COUNT(*)
FROM product_dimension WHERE product_key IS NOT NULL GROUP BY product_key HAVING COUNT(*) > 1
UNION ALL
SELECT 'product_dimension', 'product_id', product_id, COUNT(*)
FROM product_dimension WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_line_facts', 'order_key', CAST(order_key AS VARCHAR), COUNT(*)
FROM order_line_facts WHERE order_key IS NOT NULL GROUP BY order_key HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_line_facts', 'order_id,order_item_id,order_date_key', order_id || '|' || order_item_id || '|' || CAST(order_date_key AS VARCHAR), COUNT(*)
FROM order_line_facts WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND order_date_key IS NOT NULL
GROUP BY order_id, order_item_id, order_date_key HAVING COUNT(*) > 1
"""


def key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated primary and unique key values in the warehouse tables."""
    start(spark)
    parts = [quality.key_violations(n, tables.read_table(spark, sf_dir, n)) for n in _WAREHOUSE]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ORPHAN_FACTS_SQL = """
SELECT order_key, 'customer' AS missing FROM order_line_facts f
WHERE NOT EXISTS (SELECT 1 FROM customer_dimension c WHERE c.customer_key = f.customer_key)
UNION ALL
SELECT order_key, 'product' FROM order_line_facts f
WHERE NOT EXISTS (SELECT 1 FROM product_dimension p WHERE p.product_key = f.product_key)
UNION ALL
SELECT order_key, 'date' FROM order_line_facts WHERE try_strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') IS NULL
  OR order_date_key < 10000101
"""


def orphan_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facts whose customer version, product or date does not exist."""
    start(spark)
    return quality.orphan_facts(tables.facts(spark, sf_dir), tables.customers(spark, sf_dir), tables.products(spark, sf_dir))


SCD2_INTEGRITY_SQL = """
WITH v AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key) AS nxt
           FROM customer_dimension),
g AS (SELECT customer_id, COUNT(*) AS versions, COUNT(*) FILTER (WHERE is_current) AS cur,
             COUNT(*) FILTER (WHERE is_current AND valid_to IS NOT NULL) AS closed_current,
             COUNT(*) FILTER (WHERE valid_to IS NULL AND NOT coalesce(is_current, false)) AS open_not_current,
             COUNT(*) FILTER (WHERE nxt IS NOT NULL AND valid_to IS DISTINCT FROM nxt) AS gap,
             COUNT(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) AS bad
      FROM v GROUP BY customer_id)
SELECT customer_id, 'several_current' AS problem, versions FROM g WHERE cur > 1
UNION ALL SELECT customer_id, 'no_current', versions FROM g WHERE cur = 0
UNION ALL SELECT customer_id, 'closed_current', versions FROM g WHERE closed_current > 0
UNION ALL SELECT customer_id, 'open_not_current', versions FROM g WHERE open_not_current > 0
UNION ALL SELECT customer_id, 'gap_or_overlap', versions FROM g WHERE gap > 0
UNION ALL SELECT customer_id, 'bad_interval', versions FROM g WHERE bad > 0
"""


def scd2_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers whose version history is broken, one row per problem."""
    start(spark)
    return quality.scd2_integrity(tables.customers(spark, sf_dir))


FACT_AMOUNT_CONSISTENCY_SQL = """
SELECT order_key, rule FROM (
  SELECT order_key, 'gross_split' AS rule, gross_amount <> net_amount + discount_amount AS bad FROM order_line_facts
  UNION ALL SELECT order_key, 'negative_amount', unit_price < 0 OR gross_amount < 0 OR net_amount < 0 OR discount_amount < 0 FROM order_line_facts
  UNION ALL SELECT order_key, 'net_above_gross', net_amount > gross_amount FROM order_line_facts
  UNION ALL SELECT order_key, 'bad_quantity', quantity < 1 FROM order_line_facts
  UNION ALL SELECT order_key, 'unit_price_mismatch', gross_amount <> unit_price * quantity FROM order_line_facts)
WHERE bad
"""


def fact_amount_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facts breaking the amount arithmetic, one row per broken rule."""
    return quality.fact_amount_consistency(_ft(spark, sf_dir))
