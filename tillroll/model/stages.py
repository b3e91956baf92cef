"""Land and refine stages for one snapshot date, writing the dated lake.

Row counts are observed while each table is written, so a stage runs one job per table.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.model import refine
from tillroll.session import side_by_side
from tillroll.sources import records
from tillroll.sources.feeds import latest_landing
from tillroll.sources.lake import Lake
from tillroll.sources.observe import written

ENTITIES = ("products", "users", "carts")
SILVER_TABLES = ("products", "users", "carts", "cart_items")
SPEC_OF = {"products": records.PRODUCT, "users": records.USER, "carts": records.CART}


def land(lake: Lake, feeds: dict[str, DataFrame], d: dt.date, entities: tuple[str, ...] = ENTITIES) -> list[dict]:
    """Land date d of every entity named as its bronze partition, replacing what d held before.

    The landing of d with the latest landed_at (ties: greatest landing_id) is written with
    pos and record text unchanged; earlier attempts are ignored. A date without a landing
    writes an empty partition. Returns one count per entity.
    """
    def land_entity(entity: str) -> dict:
        m = lake.write_bronze(entity, d, latest_landing(feeds[entity], [d]), F.count(F.lit(1)).alias("records"),
                              F.max("landing_id").alias("landing_id"))
        return {"entity": entity, "ingestion_date": d, "landing_id": m["landing_id"], "records": m["records"]}

    return side_by_side(lake.spark, *[functools.partial(land_entity, e) for e in entities])


def refine_date(lake: Lake, d: dt.date, run_ts: dt.datetime | None, entities: tuple[str, ...] = ENTITIES) -> list[dict]:
    """Refine bronze of date d into the silver tables of the entities and the quarantine.

    Each silver partition of d is replaced, empty ones included. Returns per table the
    bronze records read (lines of accepted carts for cart_items), rows written and rejected.
    """
    parts = side_by_side(lake.spark, *[functools.partial(_refine_entity, lake, e, d, run_ts) for e in entities])
    return [counts for part in parts for counts in part]


def _refine_entity(lake: Lake, entity: str, d: dt.date, run_ts: dt.datetime | None) -> list[dict]:
    """The silver tables and quarantine of one entity, from records that are parsed once."""
    spec = SPEC_OF[entity]
    n_in = F.count(F.lit(1)).alias("rows_in")
    source = refine.parsed_once(spec, lake.read_bronze(entity, [d])).persist()

    def heads() -> dict:
        kept = refine.keep_last(source.where(F.col("reason").isNull()), ["ingestion_date", spec.key.name], ["pos"])
        s = lake.write_silver(entity, d, kept.select(
            "ingestion_date", *spec.columns, refine.run_time(run_ts).alias("ingested_at")))
        return {"table_name": entity, "ingestion_date": d, "rows_in": q["rows_in"], "rows_out": s["rows"],
                "rejected": q["rejected"]}

    def cart_lines() -> dict:
        lines = refine.typed_lines(refine.exploded_lines(source.where(F.col("reason").isNull()))).persist()
        try:
            q = written(lines, lambda df: lake.write_quarantine("cart_items", d, df.where(
                F.col("product_id").isNull()).select(
                "pos", F.col("line_index").cast("int").alias("line_index"),
                F.lit(records.MISSING_ID).alias("reason"), "record")),
                n_in, F.count_if(F.col("product_id").isNull()).alias("rejected"))
            kept = refine.keep_last(lines.where(F.col("product_id").isNotNull()),
                                    ["ingestion_date", "cart_id", "product_id"], ["pos", "line_index"])
            s = lake.write_silver("cart_items", d, kept.select(
                "ingestion_date", "cart_id", "product_id", *[f.name for f in records.CART.line_fields],
                refine.run_time(run_ts).alias("ingested_at")))
            return {"table_name": "cart_items", "ingestion_date": d, "rows_in": q["rows_in"],
                    "rows_out": s["rows"], "rejected": q["rejected"]}
        finally:
            lines.unpersist()

    try:
        q = written(source, lambda df: lake.write_quarantine(entity, d, df.where(F.col("reason").isNotNull()).select(
            "pos", F.lit(None).cast("int").alias("line_index"), "reason", "record")),
            n_in, F.count_if(F.col("reason").isNotNull()).alias("rejected"))
        return side_by_side(lake.spark, heads, *([cart_lines] if entity == "carts" else []))
    finally:
        source.unpersist()


def land_dates(lake: Lake, feeds: dict[str, DataFrame], dates: list[dt.date]) -> None:
    """Land several dates at once: the latest landing of each date, one job per entity."""
    side_by_side(lake.spark, *[functools.partial(lake.write_bronze_dates, e, latest_landing(feeds[e], dates)) for e in ENTITIES])


def refine_dates(lake: Lake, dates: list[dt.date]) -> None:
    """Refine several landed dates in one plan per table (ingested_at: midnight of each
    date); every key is qualified by the date, so the result equals refining them one by one."""
    side_by_side(lake.spark, *[functools.partial(refine_landed, lake, e, lake.read_bronze(e, dates), dates) for e in ENTITIES])


def refine_landed(lake: Lake, entity: str, landed: DataFrame, dates: list[dt.date]) -> None:
    """Refine the landed records of several dates, parsed once, into the silver tables of an entity and the quarantine."""
    spec = SPEC_OF[entity]
    source = refine.parsed_once(spec, landed).persist()

    def heads() -> None:
        kept = refine.keep_last(source.where(F.col("reason").isNull()), ["ingestion_date", spec.key.name], ["pos"])
        lake.write_silver_dates(entity, kept.select("ingestion_date", *spec.columns,
                                                    refine.run_time(None).alias("ingested_at")), dates)

    def cart_lines() -> None:
        lines = refine.typed_lines(refine.exploded_lines(source.where(F.col("reason").isNull())))
        lake.write_quarantine_dates("cart_items", lines.where(F.col("product_id").isNull()).select(
            "ingestion_date", "pos", F.col("line_index").cast("int").alias("line_index"),
            F.lit(records.MISSING_ID).alias("reason"), "record"), dates)
        kept = refine.keep_last(lines.where(F.col("product_id").isNotNull()),
                                ["ingestion_date", "cart_id", "product_id"], ["pos", "line_index"])
        lake.write_silver_dates("cart_items", kept.select(
            "ingestion_date", "cart_id", "product_id", *[f.name for f in records.CART.line_fields],
            refine.run_time(None).alias("ingested_at")), dates)

    try:
        lake.write_quarantine_dates(entity, source.where(F.col("reason").isNotNull()).select(
            "ingestion_date", "pos", F.lit(None).cast("int").alias("line_index"), "reason", "record"), dates)
        side_by_side(lake.spark, heads, *([cart_lines] if entity == "carts" else []))
    finally:
        source.unpersist()
