"""The dated lake: bronze landings, silver snapshots and quarantine, one folder per date.

Each date lives in its own directory, and writing a date overwrites that directory only, so
a rerun replaces the date (even with no rows) and leaves every other date untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.observe import dates_written, written
from tillroll.sources.tables import folders

BRONZE_SCHEMA = "landing_id long, pos long, record string"
QUARANTINE_SCHEMA = "pos long, line_index int, reason string, record string"
# A gzip file is read by one task, so landings are cut into files of at most so many records.
RECORDS_PER_FILE = 100_000
SILVER_SCHEMAS = {
    "products": (
        "product_id long, title string, category string, brand string, sku string, price double, "
        "discount_percentage double, rating double, stock long, weight double, width double, "
        "height double, depth double, tags string, warranty_information string, "
        "shipping_information string, availability_status string, return_policy string, "
        "minimum_order_quantity long, created_at_source timestamp_ntz, "
        "updated_at_source timestamp_ntz, ingested_at timestamp_ntz"
    ),
    "users": (
        "user_id long, first_name string, last_name string, email string, phone string, "
        "username string, age long, gender string, birth_date date, role string, "
        "university string, company_name string, company_department string, "
        "company_title string, address string, city string, state string, state_code string, "
        "postal_code string, country string, ingested_at timestamp_ntz"
    ),
    "carts": (
        "cart_id long, user_id long, total double, discounted_total double, "
        "total_products long, total_quantity long, ingested_at timestamp_ntz"
    ),
    "cart_items": (
        "cart_id long, product_id long, title string, price double, quantity long, "
        "total double, discount_percentage double, discounted_total double, "
        "ingested_at timestamp_ntz"
    ),
}


def _day(d: dt.date) -> str:
    return d.isoformat()


class Lake:
    """Bronze, silver and quarantine areas under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, area: str, table: str, d: dt.date | None = None) -> str:
        base = f"{self.root}/{area}/{table}".rstrip("/")
        return base if d is None else f"{base}/ingestion_date={_day(d)}"

    # bronze -------------------------------------------------------------------------------
    def write_bronze(self, entity: str, d: dt.date, rows: DataFrame, *metrics: Column) -> dict:
        """Store a landing's rows (landing_id, pos, record) as gzip JSON Lines, replacing date d.
        Returns ``metrics`` (default: rows written) observed during the write."""
        path = self._dir("bronze", entity, d)
        return written(rows, lambda df: df.select("landing_id", "pos", "record").write.mode("overwrite")
                       .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).json(path), *metrics)

    def write_bronze_dates(self, entity: str, rows: DataFrame) -> None:
        """Store the landings of several dates in one job, replacing exactly those dates."""
        (rows.select("landing_id", "pos", "record", "ingestion_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("compression", "gzip")
         .option("maxRecordsPerFile", RECORDS_PER_FILE).partitionBy("ingestion_date")
         .json(self._dir("bronze", entity)))

    def read_bronze(self, entity: str, dates: list[dt.date] | None = None) -> DataFrame:
        """Landed rows with ingestion_date from the folder name; a date filter prunes folders."""
        df = (
            self.spark.read.schema(f"{BRONZE_SCHEMA}, ingestion_date date")
            .option("basePath", self._dir("bronze", entity))
            .json(self._dir("bronze", entity))
        )
        return df if dates is None else df.where(F.col("ingestion_date").isin(dates))

    # silver -------------------------------------------------------------------------------
    def write_silver(self, table: str, d: dt.date, rows: DataFrame, *metrics: Column) -> dict:
        """Replace silver ``table`` for date d; an empty input leaves an empty typed partition.
        Returns ``metrics`` (default: rows written) observed during the write."""
        cols = [c.split(" ")[0] for c in SILVER_SCHEMAS[table].split(", ")]
        path = self._dir("silver", table, d)
        return written(rows, lambda df: df.select(*cols).write.mode("overwrite").parquet(path), *metrics)

    def write_silver_dates(self, table: str, rows: DataFrame, dates: list[dt.date]) -> None:
        """Write silver ``table`` for several dates in one job, replacing exactly ``dates``; a
        date without rows is left empty."""
        cols = [c.split(" ")[0] for c in SILVER_SCHEMAS[table].split(", ")]
        self.write_dates("silver", table, rows.select(*cols, "ingestion_date"), dates)

    def write_dates(self, area: str, table: str, rows: DataFrame, dates: list[dt.date]) -> None:
        """Replace ``dates`` in one job. Only dates that had rows before and have none now take a write of their own."""
        base = self._dir(area, table)
        before = {f.rsplit("=", 1)[1] for f in folders(self.spark, f"{base}/ingestion_date=*")}
        present = dates_written(rows, lambda df: df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                                .partitionBy("ingestion_date").parquet(base))
        emptied = [d for d in dates if _day(d) in before and d not in present]
        if not before and not folders(self.spark, f"{base}/ingestion_date=*"):
            emptied = dates[-1:]  # so that the table can be read
        for d in emptied:
            rows.limit(0).drop("ingestion_date").write.mode("overwrite").parquet(self._dir(area, table, d))

    def write_quarantine_dates(self, entity: str, rows: DataFrame, dates: list[dt.date]) -> None:
        """Write the quarantine of several dates in one job, replacing exactly ``dates``."""
        self.write_dates("quarantine", entity, rows.select("pos", "line_index", "reason", "record", "ingestion_date"), dates)

    def read_silver(self, table: str, dates: list[dt.date] | None = None) -> DataFrame:
        df = (
            self.spark.read.schema(f"{SILVER_SCHEMAS[table]}, ingestion_date date")
            .option("basePath", self._dir("silver", table))
            .parquet(self._dir("silver", table))
        )
        return df if dates is None else df.where(F.col("ingestion_date").isin(dates))

    # quarantine ---------------------------------------------------------------------------
    def write_quarantine(self, entity: str, d: dt.date, rows: DataFrame, *metrics: Column) -> dict:
        """Replace the quarantine of an entity for date d; returns the observed metrics."""
        path = self._dir("quarantine", entity, d)
        return written(rows, lambda df: df.select("pos", "line_index", "reason", "record").write.mode("overwrite")
                       .parquet(path), *metrics)

    def read_quarantine(self, entity: str, dates: list[dt.date] | None = None) -> DataFrame:
        df = (
            self.spark.read.schema(f"{QUARANTINE_SCHEMA}, ingestion_date date")
            .option("basePath", self._dir("quarantine", entity))
            .parquet(self._dir("quarantine", entity))
            .withColumn("entity", F.lit(entity))
        )
        return df if dates is None else df.where(F.col("ingestion_date").isin(dates))
