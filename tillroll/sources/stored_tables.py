"""Warehouse tables as Parquet under one folder, written by Spark and readable by name.

A table is stored in one of three ways:

- whole: each load writes a new folder ``version=<n>``, and the newest finished one counts;
- by partition (``partition``): a load overwrites only the partitions that its rows name;
- with history (``open``): rows that meet the condition are written anew by each load, in the same
  job as the rows that it closed. Closed rows stay in the folder of the load that closed them.

Spark marks a finished write with a _SUCCESS file, so a job stopped half-way leaves the table as it
was. One writer at a time is assumed. Surrogate keys are reserved before they are used: a stopped load
leaves a gap in the numbers, and no load scans a table for its largest key.

``declare`` puts the tables into the session's catalog, in a database of their own, where later
sessions find them by name.
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.observe import written
from tillroll.sources.tables import few_rows, folders, read_or_empty

WHOLE = ".whole"  # ends the folder of a write that replaced the history too
KEYS_DDL = "table_name string, highest long"


@dataclass(frozen=True)
class TableDef:
    """``key`` names columns that no two offered rows may share, ``surrogate`` the column numbered by the warehouse."""

    name: str
    ddl: str
    partition: str | None = None
    open: str | None = None
    key: tuple[str, ...] = ()
    surrogate: str | None = None


class RepeatedKey(ValueError):
    """Rows offered to a table share a key; the table is left as it was."""


class Warehouse:
    """Stored tables under one root folder. ``exports`` are Parquet tables that fill those never written."""

    def __init__(self, spark: SparkSession, root: str, defs: dict[str, TableDef], exports: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.defs = defs
        self.exports = dict(exports or {})
        self._highest: dict[str, int] | None = None

    # reads ------------------------------------------------------------------------------
    def _folders(self, pattern: str) -> list[str]:
        return [f.removesuffix("/_SUCCESS") for f in folders(self.spark, f"{self.root}/{pattern}")]

    def _paths(self, name: str) -> list[str]:
        """The folders whose files are the table's rows now, none if it was never written."""
        d = self.defs[name]
        if d.partition:
            return [f"{self.root}/{name}"] if self._folders(f"{name}/{d.partition}=*") else []
        finished = self._folders(f"{name}/version=*/_SUCCESS")
        if not finished or not d.open:
            return finished[-1:]
        finished = finished[max((i for i, p in enumerate(finished) if p.endswith(WHOLE)), default=0):]
        parts = self._folders(f"{name}/version=*/open=*")
        return [p for p in parts if p == f"{finished[-1]}/open=true" or p.endswith("/open=false") and p.rsplit("/", 1)[0] in finished]

    def exists(self, name: str) -> bool:
        """Whether the table was ever written."""
        return bool(self._paths(name))

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.defs[name].ddl)
        return self.spark.read.schema(self.defs[name].ddl).parquet(*paths)

    def read(self, name: str) -> DataFrame:
        """The current contents of a table (empty with its columns if it was never written)."""
        self._fill(name)
        return self._read(name, self._paths(name)).select(*self._columns(name))

    def read_open(self, name: str) -> DataFrame:
        """The rows of a table with history that are still open; files of closed rows are not touched."""
        self._fill(name)
        return self._read(name, [p for p in self._paths(name) if p.endswith("/open=true")])

    def _columns(self, name: str) -> list[str]:
        return StructType.fromDDL(self.defs[name].ddl).names

    def _fill(self, name: str) -> None:
        """Fill a table from its export, whose keys are taken as they are, unless that was done before."""
        if name not in self.exports or name in self._known_keys():
            return
        d = self.defs[name]
        fields = StructType.fromDDL(d.ddl).fields
        rows = self.spark.read.parquet(self.exports[name]).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
        highest = F.coalesce(F.max(d.surrogate), F.lit(0)).alias("highest")
        if d.partition or not self._paths(name):  # partitions may be there in part
            highest = self._write(name, rows, highest)["highest"]
        else:
            highest = self._read(name, self._paths(name)).agg(highest).first()[0]
        self._record_highest(name, highest)  # marks the export as taken

    # surrogate keys -----------------------------------------------------------------------
    def _known_keys(self) -> dict[str, int]:
        if self._highest is None:
            rows = read_or_empty(self.spark, f"{self.root}/surrogate_keys", KEYS_DDL).groupBy("table_name").agg(F.max("highest").alias("highest"))
            self._highest = {r["table_name"]: r["highest"] for r in rows.collect()}
        return self._highest

    def highest_key(self, name: str) -> int:
        """The largest surrogate key of the table ever given out."""
        self._fill(name)
        return self._known_keys().get(name, 0)

    def _record_highest(self, name: str, highest: int) -> None:
        few_rows(self.spark, [(name, int(highest))], KEYS_DDL).write.mode("append").parquet(f"{self.root}/surrogate_keys")
        self._known_keys()[name] = int(highest)

    def reserve_keys(self, name: str, count: int) -> None:
        """Mark the next ``count`` keys after the highest as given out, before rows with them are written."""
        if count:
            self._record_highest(name, self.highest_key(name) + count)

    # writes -----------------------------------------------------------------------------
    def _write(self, name: str, rows: DataFrame, *metrics: Column, whole: bool = False) -> dict:
        d, cols = self.defs[name], self._columns(name)
        if d.partition:
            return written(rows, lambda df: df.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
                           .partitionBy(d.partition).parquet(f"{self.root}/{name}"), *metrics)
        last = self._folders(f"{name}/version=*")[-1:]
        version = max([time.time_ns() // 1000, *(int(p.rsplit("=", 1)[1].removesuffix(WHOLE)) + 1 for p in last)])
        path = f"{self.root}/{name}/version={version}{WHOLE if whole else ''}"
        if d.open:
            split = F.coalesce(F.expr(d.open), F.lit(False))
            return written(rows, lambda df: df.select(*cols, split.alias("open")).write.partitionBy("open").parquet(path), *metrics)
        return written(rows, lambda df: df.select(*cols).write.parquet(path), *metrics)

    def check_key(self, name: str, rows: DataFrame) -> None:
        """Raise RepeatedKey if two of the rows share the table's key."""
        key = self.defs[name].key
        twice = rows.groupBy(*key).count().where("count > 1").first() if key else None
        if twice:
            raise RepeatedKey(f"{name}: {twice['count']} rows have {', '.join(f'{k} = {twice[k]}' for k in key)}")

    def replace(self, name: str, rows: DataFrame, *metrics: Column, whole: bool = False) -> dict:
        """Replace a table by ``rows``, or the partitions that they name, or its open rows; returns the metrics.

        whole: other partitions, and rows closed before, go too.

        ``metrics`` are aggregates over ``rows``, which may have further columns, taken while they are written.
        """
        self._fill(name)  # before its rows are replaced in part
        return self._write(name, rows, *metrics, whole=whole)

    def empty_partitions(self, name: str, values: list[int]) -> None:
        """Remove all rows of the given partitions; those not there are ignored."""
        d = self.defs[name]
        none = self.read(name).where("false").drop(d.partition).coalesce(1)
        for path in self._folders(f"{name}/{d.partition}=*"):
            if path.rsplit("=", 1)[1] in map(str, values):
                none.write.mode("overwrite").parquet(path)

    # names ------------------------------------------------------------------------------
    @property
    def database(self) -> str:
        """The catalog database of this folder, named after it."""
        return re.sub(r"\W+", "_", "_".join(self.root.rsplit("/", 2)[-2:])).strip("_").lower()

    def declare(self, names: list[str] | None = None) -> None:
        """Make tables readable as ``<database>.<name>`` in every session of the catalog.

        Data is never changed. Names are created if missing and otherwise follow the table to its newest files.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")
        for name in names or self.defs:
            self._fill(name)
            d, full = self.defs[name], f"{self.database}.{name}"
            if d.partition:
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({d.ddl}) USING parquet PARTITIONED BY ({d.partition}) "
                               f"LOCATION '{self.root}/{name}'")
                if self._paths(name):
                    self.spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
                continue
            # A view, as other sessions would go on reading a table's old folder.
            rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in StructType.fromDDL(d.ddl)) + " WHERE false"
            if paths := self._paths(name):
                folder = f"{paths[0].split(f'/{name}/version=', 1)[0]}/{name}"
                files = ",".join(p.removeprefix(f"{folder}/") for p in paths)
                rows = f"{', '.join(self._columns(name))} FROM parquet.`{folder}/{{{files}}}`"
            self.spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT {rows}")
