"""The paged source reads a whole flaky listing in order, or fails without output."""

import io
import json
import sys
import urllib.parse

import pytest
from pyspark import cloudpickle

from tillroll.sources.paged import read_entity, read_paged

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Listing:
    """A made-up listing of ``n`` records served in pages; some pages fail before succeeding."""

    def __init__(self, n, failures=None, short_at=None):
        self.n = n
        self.failures = failures or {}
        self.short_at = short_at
        self.calls = {}

    def __call__(self, skip, limit):
        self.calls[skip] = self.calls.get(skip, 0) + 1
        if self.calls[skip] <= self.failures.get(skip, 0):
            raise ConnectionError(f"made-up failure at {skip}")
        end = min(skip + limit, self.n)
        if skip == self.short_at:
            end -= 1
        return {"carts": [{"id": i, "n": f"r{i}"} for i in range(skip, end)], "total": self.n}


def test_reads_all_pages_in_order_with_retries(spark):
    df = read_paged(spark, Listing(250, failures={100: 2, 200: 1}), "carts", page_size=100, pages_per_task=1)
    rows = df.orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(250))
    assert rows[249]["record"] == '{"id":249,"n":"r249"}'


def test_third_failure_fails_the_job(spark):
    with pytest.raises(Exception, match="failed 3 times"):
        read_paged(spark, Listing(250, failures={100: 3}), "carts", page_size=100).collect()


def test_short_page_before_the_end_fails(spark):
    with pytest.raises(Exception, match="short page"):
        read_paged(spark, Listing(250, short_at=100), "carts", page_size=100).collect()


def test_spread_over_tasks_does_not_matter(spark):
    a = read_paged(spark, Listing(530), "carts", page_size=100, pages_per_task=1).collect()
    b = read_paged(spark, Listing(530), "carts", page_size=100, pages_per_task=4).collect()
    assert sorted(a) == sorted(b) and len(a) == 530


class Store:
    """A made-up store API that answers in place of the network and fails the first request of a page."""

    def __init__(self):
        self.seen = set()

    def __call__(self, url, timeout):
        parts = urllib.parse.urlsplit(url)
        asked = {k: int(v[0]) for k, v in urllib.parse.parse_qs(parts.query).items()}
        assert parts.path == "/api/users" and timeout == 5
        if url not in self.seen:
            self.seen.add(url)
            raise TimeoutError("made-up timeout")
        rows = [{"id": i} for i in range(asked["skip"], min(asked["skip"] + asked["limit"], 130))]
        return io.BytesIO(json.dumps({"users": rows, "total": 130}).encode())


def test_reads_an_entity_over_http(spark):
    df = read_entity(spark, "http://store.invalid/api/", "users", timeout=5, opener=Store(), page_size=50, backoff=0)
    assert [json.loads(r["record"])["id"] for r in df.orderBy("pos").collect()] == list(range(130))
    with pytest.raises(ValueError, match="unknown entity"):
        read_entity(spark, "http://store.invalid/api", "orders")
