"""Load jobs: raw snapshot, dimensions and facts for one date, a whole snapshot run with its
run events, and replays of every landed date.

Every table changes by one write that counts only once it is finished, and dimensions are
written before facts, so a run stopped at any point leaves complete tables and a rerun of
the same date repairs the rest.
"""

from __future__ import annotations

import datetime as dt
import functools
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import stages, warehouse as wm
from tillroll.operators.checks import require
from tillroll.session import side_by_side
from tillroll.sources.lake import Lake
from tillroll.sources.observe import written
from tillroll.sources.tables import few_rows, read_or_empty
from tillroll.sources.stored_tables import Warehouse

SOURCE_SYSTEM = "store_api"
# Fact columns that may not be NULL.
REQUIRED_FACT_COLUMNS = ("order_key", "order_id", "order_item_id", "customer_key", "product_key", "order_date_key",
                         "quantity", "unit_price", "discount_amount", "gross_amount", "net_amount", "loaded_at")
RAW_TABLES = ("products", "users", "carts", "cart_items")
RUN_EVENTS_DDL = (
    "run_id long, pipeline_name string, source_name string, status string, event_at timestamp_ntz, "
    "ingestion_date date, extracted_rows long, inserted_rows long, updated_rows long, rejected_rows long, "
    "error_message string"
)


class RunStopped(BaseException):
    """Raised by an interrupt hook to imitate a process that dies mid-run (nothing recorded)."""


def date_key_of(d: dt.date) -> int:
    return int(d.strftime("%Y%m%d"))


def load_raw_snapshot(lake: Lake, wh: Warehouse, d: dt.date, on_empty: str = "keep",
                      names: tuple[str, ...] = RAW_TABLES) -> list[dict]:
    """Replace each raw table named with date d's silver rows conformed to warehouse types.

    Rows that do not fit their types, exceed a text length or lack a required value are
    quarantined under ``raw_<table>``. An empty silver snapshot leaves the table unchanged
    (``on_empty='keep'``), empties it (``'replace'``) or fails the load (``'fail'``). Rows that
    share a key fail the load before anything is written. The tables are checked side by side, then loaded
    side by side.
    """
    if on_empty not in ("keep", "replace", "fail"):
        raise ValueError(f"on_empty must be keep, replace or fail, not {on_empty!r}")
    bad = F.col("reject_reason").isNotNull()

    fitted = {table: wm.conform(table, lake.read_silver(table, [d])) for table in names}

    def has_rows(table: str) -> bool:
        """Whether the table is to be replaced, once its rows are known to have different keys."""
        if on_empty != "replace" and lake.read_silver(table, [d]).isEmpty():
            if on_empty == "fail":
                raise ValueError(f"silver {table} of {d} is empty")
            return False
        wh.check_key(f"raw_{table}", fitted[table].where(~bad))
        return True

    def load(table: str, replaced: bool) -> dict:
        conformed = fitted[table]
        if not replaced:
            return {"table_name": table, "rows_loaded": 0, "rows_rejected": 0, "replaced": False}
        rejected = written(conformed.where(bad), lambda df: lake.write_quarantine(f"raw_{table}", d, df.select(
            F.lit(None).cast("long").alias("pos"), F.lit(None).cast("int").alias("line_index"),
            F.col("reject_reason").alias("reason"),
            F.to_json(F.struct(*[c for c in conformed.columns if c != "reject_reason"])).alias("record"))))
        loaded = wh.replace(f"raw_{table}", conformed.where(~bad), F.count(F.lit(1)).alias("rows"))
        return {"table_name": table, "rows_loaded": loaded["rows"], "rows_rejected": rejected["rows"], "replaced": True}

    replaced = side_by_side(wh.spark, *[functools.partial(has_rows, t) for t in names])
    return side_by_side(wh.spark, *[functools.partial(load, t, r) for t, r in zip(names, replaced)])


def load_dates(wh: Warehouse, offered: DataFrame) -> int:
    """Insert offered dates (column full_date) missing from dim_date; returns how many."""
    current = wh.read("dim_date")
    new = wm.calendar(offered).join(current.select("date_key"), "date_key", "left_anti")
    inserted = new.count()
    if inserted:
        wh.replace("dim_date", current.unionByName(new))
    return inserted


def load_products(wh: Warehouse, run_ts: dt.datetime) -> tuple[int, int]:
    """Type 1 merge of the raw products; returns (inserted, matched source products)."""
    merged, inserted, matched = wm.load_dim_product(wh.read("dim_product"), wh.read("raw_products"), run_ts, wh.highest_key("dim_product"))
    n_inserted = inserted.count()
    wh.reserve_keys("dim_product", n_inserted)
    wh.replace("dim_product", merged)
    return n_inserted, matched


def load_customers(wh: Warehouse, run_ts: dt.datetime) -> tuple[int, int]:
    """Type 2 merge of the raw users; returns (versions opened, versions closed).

    Only current versions are read and written anew. Versions closed before stay in their files.
    """
    current = wh.read_open("dim_customer")
    latest = current.agg(F.max("valid_from")).first()[0]
    if latest is not None and run_ts <= latest:
        raise ValueError(f"run time {run_ts} is not later than the latest valid_from {latest}")
    merged, opened = wm.load_dim_customer(current, wh.read("raw_users"), run_ts, wh.highest_key("dim_customer"))
    n_opened = opened.count()
    wh.reserve_keys("dim_customer", n_opened)
    m = wh.replace("dim_customer", merged, F.count_if(F.col("valid_to") == F.lit(run_ts).cast("timestamp_ntz")).alias("closed"))
    return n_opened, m["closed"]


def rejected_lines(wh: Warehouse) -> DataFrame:
    bound = wm.bind_lines(wh.read("raw_carts"), wh.read("raw_cart_items"), wh.read("dim_customer"), wh.read("dim_product"))
    return bound.where(F.col("reason").isNotNull()).select(
        F.col("cart_id").cast("long").alias("cart_id"), F.col("product_id").cast("long").alias("product_id"), "reason")


def load_facts(wh: Warehouse, d: dt.date, run_ts: dt.datetime, source: str = SOURCE_SYSTEM) -> tuple[int, int, int]:
    """Upsert date d's cart lines into the facts, overwriting only partition d.

    Returns (inserted, updated, rejected lines). Every fact of d is checked while it is written:
    one that lacks its customer version, product or date, or a required value, fails the load and
    leaves the date as it was.
    """
    key = date_key_of(d)
    bound = wm.bind_lines(wh.read("raw_carts"), wh.read("raw_cart_items"), wh.read_open("dim_customer"),
                          wh.read("dim_product")).checkpoint()
    n_rejected = bound.where(F.col("reason").isNotNull()).count()
    incoming = wm.fact_values(bound.where(F.col("reason").isNull()), F.lit(d), F.lit(run_ts), source)
    merged = wm.merge_facts(wh.read("fact_orders").where(F.col("order_date_key") == key), incoming, wh.highest_key("fact_orders"))
    return *store_facts(wh, merged), n_rejected


def store_facts(wh: Warehouse, merged: DataFrame) -> tuple[int, int]:
    """Overwrite the dates of merged facts, checking each fact; returns (inserted, updated)."""
    wh.reserve_keys("fact_orders", merged.where("_new").count())
    found = merged
    for table, key, column in (("dim_customer", "customer_key", "customer_key"), ("dim_product", "product_key", "product_key"),
                               ("dim_date", "date_key", "order_date_key")):
        known = wh.read(table).select(F.col(key).alias(column)).distinct().withColumn(f"_{table}", F.lit(True))
        found = found.join(known, column, "left")
    name = F.concat(F.lit("fact of order "), F.coalesce("order_id", F.lit("NULL")), F.lit(" and item "), F.coalesce("order_item_id", F.lit("NULL")))
    complete = F.lit(True)
    for c in REQUIRED_FACT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    bound = F.col("_dim_customer").isNotNull() & F.col("_dim_product").isNotNull() & F.col("_dim_date").isNotNull()
    checked = require(require(found, complete, F.concat(name, F.lit(" has a NULL required value"))),
                      bound, F.concat(name, F.lit(" lacks its customer, product or date")))
    m = wh.replace("fact_orders", checked, F.count_if("_new").alias("inserted"), F.count_if("_matched").alias("updated"))
    return m["inserted"], m["updated"]


def silver_to_warehouse(lake: Lake, wh: Warehouse, d: dt.date, run_ts: dt.datetime,
                        interrupt: Callable[[str], None] | None = None) -> list[dict]:
    """Load refined date d: raw tables, dim_date, dim_product, dim_customer, then facts."""
    hook = interrupt or (lambda stage: None)
    raw = load_raw_snapshot(lake, wh, d)
    hook("raw")
    new_dates = load_dates(wh, few_rows(wh.spark, [(d,)], "full_date date"))
    hook("dim_date")
    p_ins, p_upd = load_products(wh, run_ts)
    hook("dim_product")
    c_ins, c_upd = load_customers(wh, run_ts)
    hook("dim_customer")
    f_ins, f_upd, f_rej = load_facts(wh, d, run_ts)
    hook("fact_orders")
    rows = [{"table_name": f"raw_{r['table_name']}", "inserted": r["rows_loaded"], "updated": 0,
             "rejected": r["rows_rejected"]} for r in raw]
    rows += [
        {"table_name": "dim_date", "inserted": new_dates, "updated": 0, "rejected": 0},
        {"table_name": "dim_product", "inserted": p_ins, "updated": p_upd, "rejected": 0},
        {"table_name": "dim_customer", "inserted": c_ins, "updated": c_upd, "rejected": 0},
        {"table_name": "fact_orders", "inserted": f_ins, "updated": f_upd, "rejected": f_rej},
    ]
    return rows


class RunLog:
    """Append-only run events (one file per event), read back as the latest state per run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, event: dict) -> None:
        names = [c.split(" ")[0] for c in RUN_EVENTS_DDL.split(", ")]
        row = tuple(event.get(n) for n in names)
        few_rows(self.spark, [row], RUN_EVENTS_DDL).write.mode("append").parquet(self.path)

    def events(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, RUN_EVENTS_DDL)


def snapshot_run(lake: Lake, wh: Warehouse, runs: RunLog, feeds: dict[str, DataFrame], d: dt.date,
                 run_ts: dt.datetime, pipeline_name: str = "retail_snapshot", source_name: str | None = SOURCE_SYSTEM,
                 interrupt: Callable[[str], None] | None = None) -> dict:
    """Land, refine and load date d, recording a 'running' event first and then 'success' or
    'failed' (with the error, re-raised) and the run's row counters."""
    run_id = time.time_ns() // 1000
    base = {"run_id": run_id, "pipeline_name": pipeline_name, "source_name": source_name, "ingestion_date": d}
    runs.append({**base, "status": "running", "event_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)})
    hook = interrupt or (lambda stage: None)
    try:
        landed = stages.land(lake, feeds, d)
        hook("land")
        refined = stages.refine_date(lake, d, run_ts)
        hook("refine")
        loaded = silver_to_warehouse(lake, wh, d, run_ts, hook)
    except RunStopped:
        raise
    except Exception as exc:
        runs.append({**base, "status": "failed", "event_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                     "error_message": f"{type(exc).__name__}: {exc}"})
        raise
    by_table = {r["table_name"]: r for r in loaded}
    raw_loaded = sum(by_table[f"raw_{t}"]["inserted"] for t in RAW_TABLES)
    facts = by_table["fact_orders"]
    final = {
        **base, "status": "success", "event_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        "extracted_rows": sum(r["records"] for r in landed),
        "inserted_rows": raw_loaded + facts["inserted"] + facts["updated"],
        "updated_rows": facts["updated"],
        "rejected_rows": sum(r["rejected"] for r in refined) + sum(by_table[f"raw_{t}"]["rejected"] for t in RAW_TABLES)
        + facts["rejected"],
        "error_message": None,
    }
    runs.append(final)
    return final


def fact_summary(facts: DataFrame) -> DataFrame:
    """Per order_date_key: fact rows, units, net revenue and distinct customer versions."""
    return facts.groupBy("order_date_key").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("quantity").cast("long").alias("units"),
        F.sum("net_amount").alias("net_revenue"), F.count_distinct("customer_key").alias("customers"))
