"""Named tables of a lake folder, one Parquet dataset per table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FEEDS = {"products": "product_feed", "users": "user_feed", "carts": "cart_feed"}
CUSTOMER_DIMENSION = "customer_dimension"
PRODUCT_DIMENSION = "product_dimension"
ORDER_LINE_FACTS = "order_line_facts"
RUN_LOG = "run_log"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in any file system that Spark reads."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files, or no rows if nothing was ever written there. Any failure to read is raised."""
    if not folders(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def few_rows(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A DataFrame of a few rows that stand in the plan itself, so that no Python worker is started to read them."""
    if not rows:
        return spark.createDataFrame([], ddl)
    plain = lambda v: v.isoformat() if isinstance(v, dt.date) else v
    fields = StructType.fromDDL(ddl).fields
    structs = [F.struct(*[F.lit(plain(v)).cast(f.dataType).alias(f.name) for v, f in zip(row, fields, strict=True)]) for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_LINE_FACTS)


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CUSTOMER_DIMENSION)


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_DIMENSION)


def feed(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """The landed feed of 'products', 'users' or 'carts'."""
    return read_table(spark, folder, FEEDS[entity])


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUN_LOG)
