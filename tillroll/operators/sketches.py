"""Bounded-memory frequent items (Misra-Gries summaries merged across partitions).

Each task keeps at most ``k`` counters while it streams its Arrow batches; the partition
summaries are merged by adding counters and subtracting the (k+1)-th largest sum. Every
estimate is a lower bound of the true count, short by at most N / (k + 1) for N rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counters: dict, k: int) -> dict:
    if len(counters) <= k:
        return counters
    cut = sorted(counters.values(), reverse=True)[k]
    return {item: c - cut for item, c in counters.items() if c > cut}


def _summaries(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for item, c in pdf[column].value_counts(dropna=True).items():
                counters[item] = counters.get(item, 0) + int(c)
            counters = _reduce(counters, k)
        items = [str(i) for i in counters] + [None]
        counts = list(counters.values()) + [0]
        yield pd.DataFrame({"item": items, "cnt": counts, "rows": [0] * len(counters) + [rows]})

    return run


def frequent_items(df: DataFrame, column: str, k: int) -> tuple[DataFrame, int, float]:
    """Misra-Gries summary of ``column``: (item, lower-bound count) rows, N and the error bound."""
    parts = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summaries(column, k), "item string, cnt long, rows long").checkpoint()
    n = parts.agg(F.sum("rows")).first()[0] or 0
    merged = parts.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("cnt").alias("cnt"))
    top = merged.orderBy(F.desc("cnt")).limit(k + 1).collect()
    cut = top[k]["cnt"] if len(top) > k else 0
    summary = merged.select("item", (F.col("cnt") - F.lit(cut)).alias("cnt")).where(F.col("cnt") > 0)
    return summary, n, n / (k + 1)
