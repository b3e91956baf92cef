"""Refine jobs: typed, deduplicated silver snapshots of one date, and feed profiling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import refine, stages
from tillroll.operators.dedupe import duplicate_summary
from tillroll.plans.common import latest_date, small_frame, start
from tillroll.session import new_workspace
from tillroll.sources import records, tables
from tillroll.sources.feeds import landings, latest_landing
from tillroll.sources.lake import Lake


def _one_date(spark, sf_dir, entity, date):
    feed = tables.feed(spark, sf_dir, entity)
    d = date or latest_date(feed)
    return d, latest_landing(feed, [d])


def _refine_table(spark: SparkSession, sf_dir: str, table: str, date, run_ts) -> DataFrame:
    """Refine one silver table for date D (default: the latest snapshot) and write it.

    The silver partition of D and the quarantine of D are replaced; the written partition is
    read back, so the result reflects exactly what was stored.
    """
    start(spark)
    entity = refine.ENTITY_OF_TABLE[table]
    d, landed = _one_date(spark, sf_dir, entity, date)
    lake = Lake(spark, new_workspace(spark, "lake"))
    lake.write_silver(table, d, refine.SILVER_BUILDERS[table](landed, run_ts))
    if table == "cart_items":
        rejects = refine.line_quarantine(landed)
    else:
        rejects = refine.quarantine(records.SPECS[entity], landed)
    lake.write_quarantine(table, d, rejects)
    return lake.read_silver(table, [d]).drop("ingestion_date")


def refine_products(spark: SparkSession, sf_dir: str, date: dt.date | None = None,
                    run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver products of one date: 22 typed columns, one row per product id."""
    return _refine_table(spark, sf_dir, "products", date, run_ts)


def refine_users(spark: SparkSession, sf_dir: str, date: dt.date | None = None,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver users of one date: 21 allow-listed columns, no sensitive fields."""
    return _refine_table(spark, sf_dir, "users", date, run_ts)


def refine_carts(spark: SparkSession, sf_dir: str, date: dt.date | None = None,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver cart headers of one date, totals copied as delivered."""
    return _refine_table(spark, sf_dir, "carts", date, run_ts)


def refine_cart_items(spark: SparkSession, sf_dir: str, date: dt.date | None = None,
                      run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver cart lines of one date, the last line per cart and product."""
    return _refine_table(spark, sf_dir, "cart_items", date, run_ts)


def quarantine_bad_records(spark: SparkSession, sf_dir: str, date: dt.date | None = None) -> DataFrame:
    """Every record or cart line of date D (default: the latest of any feed) that the refine rules reject, with the reason."""
    start(spark)
    feeds = {e: tables.feed(spark, sf_dir, e) for e in records.SPECS}
    d = date or max(filter(None, map(latest_date, feeds.values())), default=None)
    parts = []
    for entity, spec in records.SPECS.items():
        landed = latest_landing(feeds[entity], [d])
        parts.append(refine.quarantine(spec, landed))
        if entity == "carts":
            parts.append(refine.line_quarantine(landed))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*refine.QUARANTINE_COLUMNS)


def duplicate_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per entity and date (latest landing): accepted rows in, distinct keys out, repeats.

    Each record is read and parsed once. A cart gives one key for its header and one for each line.
    """
    start(spark)
    keys = None
    for entity, spec in records.SPECS.items():
        good = refine.accepted(spec, latest_landing(tables.feed(spark, sf_dir, entity)))
        found = [refine.counted_key(entity, F.col(spec.key.name))]
        if spec.lines_path:
            found = F.concat(F.array(*found), F.coalesce(refine.line_keys("cart_items"), F.array()))
        else:
            found = F.array(*found)
        own = good.select("ingestion_date", F.explode(found).alias("k")).select("ingestion_date", "k.*")
        keys = own if keys is None else keys.unionByName(own)
    return duplicate_summary(keys, ["entity", "ingestion_date"], ["id", "line_id"]).select(
        "entity", "ingestion_date", "rows_in", "rows_out", "duplicates")


SCHEMA_DRIFT_REPORT_SQL = """
WITH feeds AS (
  SELECT 'products' AS entity, * FROM product_feed
  UNION ALL SELECT 'users', * FROM user_feed
  UNION ALL SELECT 'carts', * FROM cart_feed),
att AS (SELECT entity, ingestion_date, landing_id, MAX(landed_at) AS landed_at FROM feeds GROUP BY ALL),
pick AS (SELECT entity, ingestion_date, arg_max(landing_id, (landed_at, landing_id)) AS landing_id FROM att GROUP BY ALL),
k AS (SELECT f.entity, f.ingestion_date, list_distinct(json_keys(f.record)) AS keys
      FROM feeds f JOIN pick USING (entity, ingestion_date, landing_id)
      WHERE json_valid(f.record) AND json_type(f.record) = 'OBJECT'),
expected AS (
  SELECT 'products' AS entity, ['id', 'title', 'description', 'category', 'price', 'discountPercentage', 'rating', 'stock', 'tags', 'brand', 'sku', 'weight', 'dimensions', 'warrantyInformation', 'shippingInformation', 'availabilityStatus', 'reviews', 'returnPolicy', 'minimumOrderQuantity', 'meta', 'images'] AS fields
  UNION ALL SELECT 'users', ['id', 'firstName', 'lastName', 'maidenName', 'age', 'gender', 'email', 'phone', 'username', 'password', 'birthDate', 'image', 'bloodGroup', 'height', 'weight', 'eyeColor', 'hair', 'ip', 'address', 'macAddress', 'university', 'bank', 'company', 'ein', 'ssn', 'userAgent', 'crypto', 'role']
  UNION ALL SELECT 'carts', ['id', 'products', 'total', 'discountedTotal', 'userId', 'totalProducts', 'totalQuantity']),
u AS (SELECT k.entity, k.ingestion_date, unnest(list_filter(k.keys, lambda x: NOT list_contains(e.fields, x))) AS field,
             'unknown' AS kind FROM k JOIN expected e USING (entity)),
m AS (SELECT k.entity, k.ingestion_date, unnest(list_filter(e.fields, lambda x: NOT list_contains(k.keys, x))) AS field,
             'missing' AS kind FROM k JOIN expected e USING (entity))
SELECT entity, ingestion_date, field, kind, COUNT(*) AS records FROM (SELECT * FROM u UNION ALL SELECT * FROM m)
GROUP BY entity, ingestion_date, field, kind
"""


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per entity, date and top-level field: records with an unknown field, or missing an
    expected one (a field present with a null value is not missing)."""
    start(spark)
    parts = []
    for entity, spec in (("products", records.PRODUCT), ("users", records.USER), ("carts", records.CART)):
        landed = latest_landing(tables.feed(spark, sf_dir, entity))
        keyed = landed.select("ingestion_date", F.json_object_keys("record").alias("keys")).where(
            F.col("keys").isNotNull())
        expected = F.array(*[F.lit(f) for f in spec.expected_fields])
        unknown = keyed.select("ingestion_date", F.explode(F.array_distinct(F.array_except("keys", expected))).alias("field"),
                               F.lit("unknown").alias("kind"))
        missing = keyed.select("ingestion_date", F.explode(F.array_except(expected, "keys")).alias("field"),
                               F.lit("missing").alias("kind"))
        counted = unknown.unionByName(missing).groupBy("ingestion_date", "field", "kind").agg(
            F.count(F.lit(1)).alias("records"))
        parts.append(counted.withColumn("entity", F.lit(entity)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("entity", "ingestion_date", "field", "kind", "records")


SENSITIVE_FIELD_SCAN_SQL = """
WITH att AS (SELECT ingestion_date, landing_id, MAX(landed_at) AS landed_at FROM user_feed GROUP BY ingestion_date, landing_id),
pick AS (SELECT ingestion_date, arg_max(landing_id, (landed_at, landing_id)) AS landing_id FROM att GROUP BY ingestion_date),
recs AS (SELECT u.ingestion_date, u.record FROM user_feed u JOIN pick USING (ingestion_date, landing_id)
         WHERE json_valid(u.record) AND json_type(u.record) = 'OBJECT'),
fields AS (SELECT unnest(['password', 'ssn', 'ein', 'ip', 'macAddress', 'bank', 'crypto']) AS field)
SELECT r.ingestion_date, f.field,
       COUNT(*) FILTER (WHERE coalesce(json_type(r.record, '$.' || f.field), 'NULL') <> 'NULL') AS records_with_field,
       COUNT(*) AS records_total
FROM recs r, fields f GROUP BY r.ingestion_date, f.field
"""


def sensitive_field_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per date and sensitive field: landed user records carrying it (present, not null)."""
    start(spark)
    landed = latest_landing(tables.feed(spark, sf_dir, "users"))
    ok = landed.where(F.json_object_keys("record").isNotNull())
    present = {
        f: F.sum(F.when(F.get_json_object("record", f"$.{f}").isNotNull(), 1).otherwise(0)).alias(f)
        for f in records.SENSITIVE_USER_FIELDS
    }
    per_date = ok.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("records_total"), *present.values())
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("long").alias("records_with_field"))
        for f in records.SENSITIVE_USER_FIELDS
    ]))
    return per_date.select("ingestion_date", "records_total", stacked.alias("s")).select(
        "ingestion_date", "s.field", "s.records_with_field", "records_total")


LATE_LANDINGS_SQL = """
WITH a AS (
  SELECT 'products' AS entity, ingestion_date, landing_id, MAX(landed_at) AS landed_at, COUNT(*) AS records
  FROM product_feed GROUP BY ingestion_date, landing_id
  UNION ALL SELECT 'users', ingestion_date, landing_id, MAX(landed_at), COUNT(*) FROM user_feed GROUP BY ingestion_date, landing_id
  UNION ALL SELECT 'carts', ingestion_date, landing_id, MAX(landed_at), COUNT(*) FROM cart_feed GROUP BY ingestion_date, landing_id)
SELECT entity, landing_id, ingestion_date, landed_at, CAST(CAST(landed_at AS DATE) - ingestion_date AS INTEGER) AS lateness_days,
       records,
       EXISTS (SELECT 1 FROM a b WHERE b.entity = a.entity AND b.ingestion_date = a.ingestion_date
               AND (b.landed_at > a.landed_at OR (b.landed_at = a.landed_at AND b.landing_id > a.landing_id))) AS superseded
FROM a
"""


def late_landings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landing attempt per entity: lateness in days, size and whether it was replaced."""
    start(spark)
    parts = []
    for entity in ("products", "users", "carts"):
        parts.append(landings(tables.feed(spark, sf_dir, entity)).withColumn("entity", F.lit(entity)))
    att = parts[0].unionByName(parts[1]).unionByName(parts[2])
    latest = att.groupBy("entity", "ingestion_date").agg(
        F.max(F.struct("landed_at", "landing_id")).alias("_latest"))
    return att.join(latest, ["entity", "ingestion_date"]).select(
        "entity", "landing_id", "ingestion_date", "landed_at",
        F.datediff(F.to_date("landed_at"), F.col("ingestion_date")).cast("int").alias("lateness_days"),
        "records",
        (F.struct("landed_at", "landing_id") < F.col("_latest")).alias("superseded"),
    )


def land_bronze_snapshot(spark: SparkSession, sf_dir: str, date: dt.date | None = None) -> DataFrame:
    """Land one date (default: the latest) of all three entities as dated bronze partitions."""
    start(spark)
    feeds = {e: tables.feed(spark, sf_dir, e) for e in stages.ENTITIES}
    d = date or latest_date(feeds["carts"])
    lake = Lake(spark, new_workspace(spark, "lake"))
    rows = stages.land(lake, feeds, d)
    return small_frame(spark, rows, "entity string, ingestion_date date, landing_id long, records long")


def bronze_to_silver(spark: SparkSession, sf_dir: str, date: dt.date | None = None,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Land date D, then refine its three bronze entities into the four silver tables."""
    start(spark)
    feeds = {e: tables.feed(spark, sf_dir, e) for e in stages.ENTITIES}
    d = date or latest_date(feeds["carts"])
    lake = Lake(spark, new_workspace(spark, "lake"))
    stages.land(lake, feeds, d)
    rows = stages.refine_date(lake, d, run_ts)
    return small_frame(spark, rows, "table_name string, ingestion_date date, rows_in long, rows_out long, rejected long")
