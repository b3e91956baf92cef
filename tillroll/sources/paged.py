"""A paged record listing (``{"<collection>": [...], "total": n}`` pages fetched by skip and
limit) read in parallel as a Spark data source.

The driver asks for the first page once to learn ``total`` and splits the listing into
ranges of whole pages; each task fetches its pages, retrying a page up to ``attempts``
times. A page that still fails, or a short page that is not the last, fails the job, so a
listing is either read whole or not at all. Rows carry their 0-based position in the
listing, so the result does not depend on how pages are spread over tasks or on retries.

The fetcher is any picklable callable ``fetch(skip, limit) -> dict``, such as HttpPages; it is
shipped to the executors with the source.
"""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

Fetcher = Callable[[int, int], dict]
SCHEMA = "pos long, record string"


class PageFailed(RuntimeError):
    """A page kept failing, or came back short before the end of the listing."""


@dataclass(frozen=True)
class HttpPages:
    """Pages of one listing over HTTP: a GET of ``url`` with limit and skip, answered in JSON.

    An error status, a lost connection or an answer later than ``timeout`` seconds raises, which
    makes the reader try again. ``opener`` takes (url, timeout=...) and returns a readable response.
    """

    url: str
    timeout: float = 10.0
    opener: Callable = urllib.request.urlopen

    def __call__(self, skip: int, limit: int) -> dict:
        query = urllib.parse.urlencode({"limit": limit, "skip": skip})
        with self.opener(f"{self.url}?{query}", timeout=self.timeout) as response:
            return json.load(response)


@dataclass
class PageRange(InputPartition):
    first_skip: int
    last_skip: int  # exclusive


def fetch_page(fetch: Fetcher, skip: int, limit: int, attempts: int, backoff: float) -> dict:
    """One page with retries and exponential backoff; raises PageFailed after the last try."""
    error: Exception | None = None
    for attempt in range(attempts):
        try:
            return fetch(skip, limit)
        except Exception as exc:
            error = exc
            if attempt + 1 < attempts and backoff > 0:
                time.sleep(min(backoff * (2 ** attempt), 10 * backoff))
    raise PageFailed(f"page at skip={skip} failed {attempts} times: {error}") from error


def plan_ranges(total: int, page_size: int, pages_per_task: int) -> list[PageRange]:
    step = page_size * pages_per_task
    return [PageRange(s, min(s + step, total)) for s in range(0, total, step)] or [PageRange(0, 0)]


def paged_source(fetch: Fetcher, collection: str, page_size: int = 100, attempts: int = 3,
                 pages_per_task: int = 10, backoff: float = 0.0) -> type[DataSource]:
    """A data source class bound to a fetcher; register it and read format ``paged_records``."""

    class PagedReader(DataSourceReader):
        def __init__(self):
            first = fetch_page(fetch, 0, page_size, attempts, backoff)
            self.total = int(first.get("total", 0))

        def partitions(self):
            return plan_ranges(self.total, page_size, pages_per_task)

        def read(self, partition: PageRange) -> Iterator[tuple]:
            for skip in range(partition.first_skip, partition.last_skip, page_size):
                page = fetch_page(fetch, skip, page_size, attempts, backoff)
                items = page.get(collection) or []
                expected = min(page_size, self.total - skip)
                if len(items) != expected:
                    kind = "short" if len(items) < expected else "overlong"
                    raise PageFailed(f"{kind} page at skip={skip}: {len(items)} of {expected} records")
                for i, item in enumerate(items):
                    yield (skip + i, json.dumps(item, ensure_ascii=False, separators=(",", ":")))

    class PagedRecords(DataSource):
        @classmethod
        def name(cls):
            return "paged_records"

        def schema(self):
            return SCHEMA

        def reader(self, schema):
            return PagedReader()

    return PagedRecords


def read_paged(spark: SparkSession, fetch: Fetcher, collection: str, **options) -> DataFrame:
    """Read a whole paged listing as (pos, record) rows."""
    from tillroll.session import configure

    configure(spark)
    spark.dataSource.register(paged_source(fetch, collection, **options))
    return spark.read.format("paged_records").load()


def read_entity(spark: SparkSession, base_url: str, entity: str, timeout: float = 10.0,
                opener: Callable = urllib.request.urlopen, **options) -> DataFrame:
    """Read all products, users or carts of a store API whose listings are at ``base_url``/<entity>.

    Failed requests wait 1, 2, 4 ... up to 10 seconds before the next attempt.
    """
    if entity not in ("products", "users", "carts"):
        raise ValueError(f"unknown entity: {entity}")
    pages = HttpPages(f"{base_url.rstrip('/')}/{entity}", timeout, opener)
    return read_paged(spark, pages, entity, **{"backoff": 1.0, **options})
