"""The star schema: raw snapshot tables, dimensions, facts and the run log, and the loads
that move one refined snapshot date into them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_columns, date_key
from tillroll.functions.numbers import to_decimal
from tillroll.functions.segments import age_segment
from tillroll.functions.text import full_name
from tillroll.operators.dedupe import keep_first, keep_last
from tillroll.operators.keys import assign_keys, max_key
from tillroll.operators.merge import changed, insert_missing, scd1_merge, scd2_merge
from tillroll.sources.stored_tables import TableDef, Warehouse

# Raw snapshot columns: (name, warehouse type, maximum text length, required).
RAW_COLUMNS = {
    "products": [
        ("product_id", "int", None, True), ("title", "string", 255, False), ("category", "string", 100, False),
        ("brand", "string", 100, False), ("sku", "string", 100, False), ("price", "decimal(18,2)", None, False),
        ("discount_percentage", "decimal(5,2)", None, False), ("rating", "decimal(3,2)", None, False),
        ("stock", "int", None, False), ("weight", "decimal(10,2)", None, False),
        ("width", "decimal(10,2)", None, False), ("height", "decimal(10,2)", None, False),
        ("depth", "decimal(10,2)", None, False), ("tags", "string", 500, False),
        ("warranty_information", "string", 255, False), ("shipping_information", "string", 255, False),
        ("availability_status", "string", 50, False), ("return_policy", "string", 255, False),
        ("minimum_order_quantity", "int", None, False), ("created_at_source", "timestamp_ntz", None, False),
        ("updated_at_source", "timestamp_ntz", None, False), ("ingested_at", "timestamp_ntz", None, True),
    ],
    "users": [
        ("user_id", "int", None, True), ("first_name", "string", 100, False), ("last_name", "string", 100, False),
        ("email", "string", 255, False), ("phone", "string", 50, False), ("username", "string", 100, False),
        ("age", "int", None, False), ("gender", "string", 20, False), ("birth_date", "date", None, False),
        ("role", "string", 50, False), ("university", "string", 255, False), ("company_name", "string", 255, False),
        ("company_department", "string", 100, False), ("company_title", "string", 100, False),
        ("address", "string", 255, False), ("city", "string", 100, False), ("state", "string", 100, False),
        ("state_code", "string", 10, False), ("postal_code", "string", 20, False), ("country", "string", 100, False),
        ("ingested_at", "timestamp_ntz", None, True),
    ],
    "carts": [
        ("cart_id", "int", None, True), ("user_id", "int", None, False), ("total", "decimal(18,2)", None, False),
        ("discounted_total", "decimal(18,2)", None, False), ("total_products", "int", None, False),
        ("total_quantity", "int", None, False), ("ingested_at", "timestamp_ntz", None, True),
    ],
    "cart_items": [
        ("cart_id", "int", None, True), ("product_id", "int", None, True), ("title", "string", 255, False),
        ("price", "decimal(18,2)", None, False), ("quantity", "int", None, False), ("total", "decimal(18,2)", None, False),
        ("discount_percentage", "decimal(5,2)", None, False), ("discounted_total", "decimal(18,2)", None, False),
        ("ingested_at", "timestamp_ntz", None, True),
    ],
}


def _ddl(cols) -> str:
    return ", ".join(f"{n} {t}" for n, t, *_ in cols)


DIM_CUSTOMER_DDL = (
    "customer_key long, customer_id string, customer_name string, email string, city string, state string, "
    "country string, customer_segment string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "is_current boolean, created_at timestamp_ntz"
)
DIM_PRODUCT_DDL = (
    "product_key long, product_id string, product_name string, category string, subcategory string, "
    "brand string, created_at timestamp_ntz"
)
DIM_DATE_DDL = (
    "date_key int, full_date date, day_number int, day_name string, week_number int, month_number int, "
    "month_name string, quarter_number int, year_number int, is_weekend boolean"
)
FACT_DDL = (
    "order_key long, order_id string, order_item_id string, customer_key long, product_key long, "
    "order_date_key int, quantity int, unit_price decimal(18,2), discount_amount decimal(18,2), "
    "gross_amount decimal(18,2), net_amount decimal(18,2), order_status string, source_system string, "
    "loaded_at timestamp_ntz"
)
RUNS_DDL = (
    "pipeline_run_id long, pipeline_name string, source_name string, status string, started_at timestamp_ntz, "
    "finished_at timestamp_ntz, extracted_rows long, inserted_rows long, updated_rows long, rejected_rows long, "
    "error_message string"
)

TABLES = {t.name: t for t in (
    TableDef("raw_products", _ddl(RAW_COLUMNS["products"]), key=("product_id",)),
    TableDef("raw_users", _ddl(RAW_COLUMNS["users"]), key=("user_id",)),
    TableDef("raw_carts", _ddl(RAW_COLUMNS["carts"]), key=("cart_id",)),
    TableDef("raw_cart_items", _ddl(RAW_COLUMNS["cart_items"]), key=("cart_id", "product_id")),
    TableDef("dim_customer", DIM_CUSTOMER_DDL, open="is_current", key=("customer_id", "valid_from"), surrogate="customer_key"),
    TableDef("dim_product", DIM_PRODUCT_DDL, key=("product_id",), surrogate="product_key"),
    TableDef("dim_date", DIM_DATE_DDL, key=("date_key",)),
    TableDef("pipeline_runs", RUNS_DDL, key=("pipeline_run_id",)),
    TableDef("fact_orders", FACT_DDL, partition="order_date_key", key=("order_id", "order_item_id", "order_date_key"), surrogate="order_key"),
)}

# Where the exported warehouse tables seed the star schema.
SEED_TABLES = {"dim_customer": "customer_dimension", "dim_product": "product_dimension",
               "fact_orders": "order_line_facts"}


def open_warehouse(spark, root: str, tables_folder: str | None) -> Warehouse:
    """The warehouse under ``root``. Tables never written start from the exported ones of ``tables_folder``, if given."""
    exports = {} if tables_folder is None else {
        name: f"{tables_folder.rstrip('/')}/{src}.parquet" for name, src in SEED_TABLES.items()}
    return Warehouse(spark, root, TABLES, exports)


# conformance ------------------------------------------------------------------------------
def conform(table: str, silver: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Cast a silver table to its raw warehouse types and flag the first failing column.

    Decimals round half away from zero at the value's shortest text; a value that does not
    fit its type (rating 10.00 in decimal(3,2), an integer beyond 32 bits), a text longer
    than its column, or a NULL required column sets ``reject_reason`` to
    '<column>:<rule>'. Accepted rows have a NULL reason. Columns in ``also`` are kept as they are.
    """
    cols, reasons = [], []
    for name, typ, length, required in RAW_COLUMNS[table]:
        src = F.col(name)
        if typ.startswith("decimal"):
            p, s = (int(x) for x in typ[8:-1].split(","))
            val = to_decimal(src, p, s)
            reasons.append(F.when(src.isNotNull() & val.isNull(), F.lit(f"{name}:does_not_fit")))
        elif typ == "int":
            val = src.try_cast("int")
            reasons.append(F.when(src.isNotNull() & val.isNull(), F.lit(f"{name}:does_not_fit")))
        else:
            val = src.cast(typ)
        if length is not None:
            reasons.append(F.when(F.char_length(src) > length, F.lit(f"{name}:too_long")))
        if required:
            reasons.append(F.when(src.isNull(), F.lit(f"{name}:required")))
        cols.append(val.alias(name))
    return silver.select(*also, *cols, F.coalesce(*reasons).alias("reject_reason"))


def conform_product_types(silver_products: DataFrame) -> DataFrame:
    """Products cast to warehouse types with the first column that does not fit named in
    ``error`` (that column then NULL)."""
    spec = [("product_id", "int"), ("price", "decimal(18,2)"), ("discount_percentage", "decimal(5,2)"),
            ("rating", "decimal(3,2)"), ("weight", "decimal(10,2)"), ("stock", "int")]
    cols, errors = [], []
    for name, typ in spec:
        src = F.col(name)
        if typ.startswith("decimal"):
            p, s = (int(x) for x in typ[8:-1].split(","))
            val = to_decimal(src, p, s)
        else:
            val = src.try_cast("int")
        cols.append(val.alias(name))
        errors.append(F.when(src.isNotNull() & val.isNull(), F.lit(name)))
    return silver_products.select(*cols, F.coalesce(*errors).alias("error"))


# dimensions -------------------------------------------------------------------------------
def calendar(dates: DataFrame) -> DataFrame:
    """Date-dimension rows for the distinct non-null dates of column ``full_date``."""
    return dates.select("full_date").where(F.col("full_date").isNotNull()).distinct().select(
        *calendar_columns(F.col("full_date")))


def load_dim_date(dim_date: DataFrame, offered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert the offered dates not yet present; returns (new dimension, inserted rows)."""
    return insert_missing(dim_date, calendar(offered), ["date_key"])


def product_source(raw_products: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    return raw_products.select(
        *also,
        F.col("product_id").cast("string").alias("product_id"), F.col("title").alias("product_name"),
        "category", "brand", F.col("product_id").alias("_id"))


def load_dim_product(dim: DataFrame, raw_products: DataFrame, run_ts: dt.datetime, after_key: int) -> tuple[DataFrame, DataFrame, int]:
    """Type 1 merge of raw products: returns (new dimension, inserted rows, matched products)."""
    src = product_source(raw_products)
    merged, inserted = scd1_merge(
        dim, src, "product_id", ["product_name", "category", "brand"], "product_key", after_key,
        {"subcategory": F.lit(None).cast("string"), "created_at": F.lit(run_ts).cast("timestamp_ntz")},
        ["_id"])
    matched = src.join(dim.select("product_id").distinct(), "product_id", "left_semi").count()
    return merged, inserted, matched


CUSTOMER_TRACKED = ["customer_name", "email", "city", "state", "country", "customer_segment"]


def customer_source(raw_users: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Tracked customer values from raw users, one row per user."""
    return raw_users.select(
        *also,
        F.col("user_id").cast("string").alias("customer_id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "email", "city", "state", "country", age_segment(F.col("age")).alias("customer_segment"),
        F.col("user_id").alias("_id"),
    )


def load_dim_customer(current: DataFrame, raw_users: DataFrame, run_ts: dt.datetime, after_key: int) -> tuple[DataFrame, DataFrame]:
    """Type 2 merge of raw users with the current versions: returns (these and the new ones, opened versions)."""
    return scd2_merge(current, customer_source(raw_users), "customer_id", CUSTOMER_TRACKED, "customer_key", after_key, run_ts, ["_id"])


def new_customer_keys(dim: DataFrame, users: DataFrame) -> DataFrame:
    """Keys for users whose id is no customer_id yet, continuing after the largest key."""
    new = users.select(F.col("user_id").cast("string").alias("customer_id"), F.col("user_id").alias("_id")).join(
        dim.select("customer_id"), "customer_id", "left_anti").distinct()
    return assign_keys(new, ["_id"], "customer_key", max_key(dim, "customer_key")).select("customer_id", "customer_key")


def change_preview(dim: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Source users that a type 2 merge would give a new version, and what changed."""
    src = customer_source(raw_users)
    cur = dim.where(F.col("is_current")).select("customer_id", "valid_from", "customer_key",
                                                *[F.col(c).alias(f"_cur_{c}") for c in CUSTOMER_TRACKED])
    j = src.join(cur, "customer_id", "left")
    diff = changed({c: F.col(f"_cur_{c}") for c in CUSTOMER_TRACKED}, {c: F.col(c) for c in CUSTOMER_TRACKED})
    per = j.groupBy("customer_id").agg(
        F.count("valid_from").alias("_current"),
        F.count_if(diff & F.col("valid_from").isNotNull()).alias("_changed"),
        F.max_by(F.struct(*[(F.coalesce(F.col(f"_cur_{c}"), F.lit("")) != F.coalesce(F.col(c), F.lit(""))).alias(c)
                            for c in CUSTOMER_TRACKED]),
                 F.struct("valid_from", "customer_key")).alias("_d"),
    )
    names = F.concat_ws(",", *[F.when(F.col(f"_d.{c}"), F.lit(c)) for c in CUSTOMER_TRACKED])
    return per.where((F.col("_current") == 0) | (F.col("_changed") == F.col("_current"))).select(
        "customer_id", F.when(F.col("_current") == 0, F.lit("new")).otherwise(names).alias("changed_columns"))


# facts ------------------------------------------------------------------------------------
REJECT_REASONS = ("no_cart", "no_customer", "no_product")


def bind_lines(raw_carts: DataFrame, raw_items: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Cart lines with their customer version and product, or the first reason they fail.

    The lookups are reduced first to one row per natural key (latest current version per
    customer, smallest product key per product), so the joins never multiply lines; a hot
    customer only skews the line side, which adaptive execution splits.
    """
    current = keep_last(dim_customer.where(F.col("is_current")), ["customer_id"], ["valid_from", "customer_key"]).select(
        F.col("customer_id").alias("_cid"), "customer_key")
    prod = keep_first(dim_product, ["product_id"], ["product_key"]).select(F.col("product_id").alias("_pid"), "product_key")
    carts = raw_carts.select("cart_id", "user_id", F.lit(True).alias("_has_cart"))
    lines = raw_items.join(carts, "cart_id", "left")
    lines = lines.join(current, lines["user_id"].cast("string") == current["_cid"], "left")
    lines = lines.join(prod, lines["product_id"].cast("string") == prod["_pid"], "left")
    reason = (F.when(F.col("_has_cart").isNull(), F.lit("no_cart"))
              .when(F.col("customer_key").isNull(), F.lit("no_customer"))
              .when(F.col("product_key").isNull(), F.lit("no_product")))
    return lines.withColumn("reason", reason)


def fact_values(bound: DataFrame, day: Column, run_ts: Column, source: str) -> DataFrame:
    """Facts of lines that have their customer and product."""
    gross = F.col("total")
    net = F.col("discounted_total")
    return bound.select(
        F.col("cart_id").cast("string").alias("order_id"), F.col("product_id").cast("string").alias("order_item_id"),
        "customer_key", "product_key", date_key(day).alias("order_date_key"),
        F.col("quantity").cast("int").alias("quantity"), F.col("price").alias("unit_price"),
        (gross - net).cast("decimal(18,2)").alias("discount_amount"), gross.alias("gross_amount"),
        net.alias("net_amount"), F.lit("completed").alias("order_status"), F.lit(source).alias("source_system"),
        run_ts.cast("timestamp_ntz").alias("loaded_at"), F.col("cart_id").alias("_cart"),
        F.col("product_id").alias("_prod"),
    )


FACT_KEY = ["order_id", "order_item_id", "order_date_key"]
FACT_UPDATES = ["quantity", "unit_price", "discount_amount", "gross_amount", "net_amount", "order_status", "loaded_at"]


def merge_facts(existing_of_date: DataFrame, incoming: DataFrame, after_key: int) -> DataFrame:
    """Upsert the facts of one or more dates on (order_id, order_item_id, order_date_key).

    A match updates quantity, the four amounts, status and loaded_at, keeping its keys and
    source_system; other incoming lines are inserted with new order keys above
    ``after_key``. Lines gone from the source stay. Returns the dates' facts with flags
    ``_matched`` (updated) and ``_new`` (inserted).
    """
    src = incoming.select(*FACT_KEY, *[F.col(c).alias(f"_src_{c}") for c in FACT_UPDATES], F.lit(True).alias("_present"))
    joined = existing_of_date.join(src, FACT_KEY, "left")
    cols = [F.when(F.col("_present"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) if c in FACT_UPDATES else F.col(c)
            for c in existing_of_date.columns]
    merged = joined.select(*cols, F.coalesce(F.col("_present"), F.lit(False)).alias("_matched"),
                           F.lit(False).alias("_new"))
    new = incoming.join(existing_of_date.select(*FACT_KEY), FACT_KEY, "left_anti")
    keyed = assign_keys(new, ["order_date_key", "_cart", "_prod"], "order_key", after_key)
    inserted = keyed.select(*existing_of_date.columns, F.lit(False).alias("_matched"), F.lit(True).alias("_new"))
    return merged.unionByName(inserted)
