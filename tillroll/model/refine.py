"""Refine landed records into typed, deduplicated silver snapshots.

Works on any number of snapshot dates at once: every key is qualified by ingestion_date, so
one plan refines a single date or the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedupe import keep_last
from tillroll.sources import records
from tillroll.sources.records import CART, PRODUCT, USER, RecordSpec

QUARANTINE_COLUMNS = ["entity", "ingestion_date", "pos", "line_index", "reason", "record"]


def run_time(run_ts: dt.datetime | None) -> Column:
    """The ingested_at stamp: the given run time, else midnight of the snapshot date."""
    if run_ts is None:
        return F.col("ingestion_date").cast("timestamp_ntz")
    return F.lit(run_ts).cast("timestamp_ntz")


def parsed(spec: RecordSpec, landed: DataFrame) -> DataFrame:
    return records.parse(spec, landed)


def parsed_once(spec: RecordSpec, landed: DataFrame) -> DataFrame:
    """Parsed records to persist and read several times. The text stays only with records that a quarantine shows."""
    shown = F.col("reason").isNotNull()
    if spec.lines_path:
        shown = shown | F.exists("_lines", lambda line: records.typed(line.getField(spec.line_key.path), "long").isNull())
    return parsed(spec, landed).withColumn("record", F.when(shown, F.col("record")))


def accepted(spec: RecordSpec, landed: DataFrame) -> DataFrame:
    return parsed(spec, landed).where(F.col("reason").isNull())


def silver(spec: RecordSpec, landed: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per (ingestion_date, id): the accepted record with the greatest pos wins whole."""
    rows = accepted(spec, landed)
    last = keep_last(rows, ["ingestion_date", spec.key.name], ["pos"])
    return last.select("ingestion_date", *spec.columns, run_time(run_ts).alias("ingested_at"))


def products(landed: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return silver(PRODUCT, landed, run_ts)


def users(landed: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver users: an allow-list select, so no sensitive or new field can pass through."""
    return silver(USER, landed, run_ts)


def carts(landed: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return silver(CART, landed, run_ts)


def with_text_fields(spec: RecordSpec, landed: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Silver rows with further top-level fields of their records (field: column), NULL unless the record has a text there."""
    rows = keep_last(accepted(spec, landed), ["ingestion_date", spec.key.name], ["pos"])
    value = lambda f: F.variant_get("_record", f"$['{f}']", "variant")
    text = lambda f: F.when(F.schema_of_variant(value(f)) == "STRING", F.try_variant_get("_record", f"$['{f}']", "string"))
    return rows.withColumn("_record", F.try_parse_json("record")).select(
        "ingestion_date", *spec.columns, run_time(None).alias("ingested_at"), *[text(f).alias(c) for f, c in fields.items()])


def exploded_lines(cart_rows: DataFrame) -> DataFrame:
    """Every line of every accepted cart delivery with its array index (inner explode)."""
    return cart_rows.select(
        "ingestion_date", "pos", "record", F.col(CART.key.name).alias("cart_id"),
        F.posexplode("_lines").alias("line_index", "_line"),
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    cols = [records.typed(F.col("_line").getField(CART.line_key.path), "long").alias("product_id")]
    cols += [records.typed(F.col("_line").getField(f.path), f.kind).alias(f.name) for f in CART.line_fields]
    return lines.select("ingestion_date", "pos", "record", "cart_id", "line_index", *cols)


def counted_key(entity: str, key: Column, line_key: Column | None = None) -> Column:
    """A key as one record of a table shared by all entities."""
    return F.struct(F.lit(entity).alias("entity"), key.alias("id"), (F.lit(None).cast("long") if line_key is None else line_key).alias("line_id"))


def line_keys(entity: str) -> Column:
    """The keys of a cart's lines that have an id."""
    ids = F.transform("_lines", lambda line: records.typed(line.getField(CART.line_key.path), "long"))
    return F.transform(F.filter(ids, lambda i: i.isNotNull()), lambda i: counted_key(entity, F.col(CART.key.name), i))


def cart_items_with_rejects(landed: DataFrame) -> DataFrame:
    """All lines of accepted carts, typed; lines without id keep a NULL product_id."""
    return typed_lines(exploded_lines(accepted(CART, landed)))


def cart_items(landed: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per (ingestion_date, cart_id, product_id), the line with the greatest
    (record pos, index in array) winning whole; quantities are not added."""
    lines = cart_items_with_rejects(landed).where(F.col("product_id").isNotNull())
    last = keep_last(lines, ["ingestion_date", "cart_id", "product_id"], ["pos", "line_index"])
    names = [f.name for f in CART.line_fields]
    return last.select("ingestion_date", "cart_id", "product_id", *names, run_time(run_ts).alias("ingested_at"))


def carts_and_items(landed: DataFrame, run_ts: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Silver cart headers and cart lines from one parse of the cart records.

    The accepted records are checkpointed once, so both outputs (and any count over them)
    read the parsed rows instead of parsing the JSON again.
    """
    rows = accepted(CART, landed).select(
        "ingestion_date", "pos", "record", *CART.columns, "_lines").checkpoint()
    return heads_and_lines(rows, run_ts)


def heads_and_lines(rows: DataFrame, run_ts: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Silver cart headers and cart lines of accepted cart records."""
    heads = keep_last(rows, ["ingestion_date", CART.key.name], ["pos"]).select(
        "ingestion_date", *CART.columns, run_time(run_ts).alias("ingested_at"))
    lines = typed_lines(exploded_lines(rows)).where(F.col("product_id").isNotNull())
    last = keep_last(lines, ["ingestion_date", "cart_id", "product_id"], ["pos", "line_index"])
    items = last.select("ingestion_date", "cart_id", "product_id", *[f.name for f in CART.line_fields],
                        run_time(run_ts).alias("ingested_at"))
    return heads, items


def quarantine(spec: RecordSpec, landed: DataFrame) -> DataFrame:
    """Rejected records of one entity with their first failing rule."""
    return parsed(spec, landed).where(F.col("reason").isNotNull()).select(
        F.lit(spec.entity).alias("entity"), "ingestion_date", "pos",
        F.lit(None).cast("int").alias("line_index"), "reason", "record",
    )


def line_quarantine(landed: DataFrame) -> DataFrame:
    """Lines of accepted carts dropped for lacking an id."""
    return cart_items_with_rejects(landed).where(F.col("product_id").isNull()).select(
        F.lit("cart_items").alias("entity"), "ingestion_date", "pos",
        F.col("line_index").cast("int").alias("line_index"),
        F.lit(records.MISSING_ID).alias("reason"), "record",
    )


SILVER_BUILDERS = {"products": products, "users": users, "carts": carts, "cart_items": cart_items}
ENTITY_OF_TABLE = {"products": "products", "users": "users", "carts": "carts", "cart_items": "carts"}
