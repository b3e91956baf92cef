"""Generic operators: ordinals, keys, merges, connected components, frequent items."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators.dedupe import duplicate_summary, keep_last
from tillroll.operators.graph import connected_components
from tillroll.operators.keys import assign_keys
from tillroll.operators.merge import scd1_merge, scd2_merge
from tillroll.operators.ordinals import count_strictly_before
from tillroll.operators.sketches import frequent_items

T0 = dt.datetime(2025, 1, 1)


def test_keys_are_consecutive_and_independent_of_partitioning(spark):
    ids = list(range(1, 500, 3))
    base = spark.createDataFrame([(i,) for i in reversed(ids)], "id long")
    results = []
    for parts in (1, 3, 11):
        keyed = assign_keys(base.repartition(parts), ["id"], "k", 100)
        results.append(sorted((r["id"], r["k"]) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]
    assert [k for _, k in results[0]] == list(range(101, 101 + len(ids)))


def test_count_strictly_before_gives_equal_counts_to_ties(spark):
    vals = [5, 1, 5, 3, 3, 3, 9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, v long")
    got = {r["i"]: r["s"] for r in count_strictly_before(df, "v", "s").collect()}
    assert got == {i: sum(1 for w in vals if w < v) for i, v in enumerate(vals)}
    desc = {r["i"]: r["s"] for r in count_strictly_before(df, "v", "s", descending=True).collect()}
    assert desc == {i: sum(1 for w in vals if w > v) for i, v in enumerate(vals)}


def test_keep_last_and_duplicate_summary(spark):
    df = spark.createDataFrame([(1, 0, "a"), (1, 2, None), (2, 1, "c"), (1, 1, "b")], "id long, pos long, v string")
    assert sorted((r["id"], r["v"]) for r in keep_last(df, ["id"], ["pos"]).collect()) == [(1, None), (2, "c")]
    s = duplicate_summary(df.withColumn("g", F.lit(1)), ["g"], ["id"]).first()
    assert (s["rows_in"], s["rows_out"], s["duplicates"]) == (4, 2, 2)


def test_scd1_overwrites_with_null_and_adds_keys(spark):
    target = spark.createDataFrame([(1, "10", "A", "x", None, "b", T0), (2, "11", "B", "y", None, "c", T0)],
                                   "product_key long, product_id string, product_name string, category string, "
                                   "subcategory string, brand string, created_at timestamp_ntz")
    source = spark.createDataFrame([("10", "A2", "x", None, 10), ("12", "C", "z", "d", 12)],
                                   "product_id string, product_name string, category string, brand string, _id long")
    merged, inserted = scd1_merge(target, source, "product_id", ["product_name", "category", "brand"], "product_key", 2,
                                  {"subcategory": F.lit(None).cast("string"), "created_at": F.lit(T0)}, ["_id"])
    rows = {r["product_id"]: r for r in merged.collect()}
    assert rows["10"]["product_key"] == 1 and rows["10"]["brand"] is None and rows["10"]["product_name"] == "A2"
    assert rows["11"]["brand"] == "c" and rows["12"]["product_key"] == 3


def _dim(spark, rows):
    return spark.createDataFrame(rows, "customer_key long, customer_id string, customer_name string, email string, "
                                       "city string, state string, country string, customer_segment string, "
                                       "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
                                       "created_at timestamp_ntz")


def test_scd2_closes_changed_and_opens_new_versions(spark):
    tracked = ["customer_name", "email", "city", "state", "country", "customer_segment"]
    dim = _dim(spark, [
        (1, "1", "Ana", None, "P", "AZ", "US", "Gen Z (<25)", T0, None, True, T0),
        (2, "2", "Bo", "b@x", "Q", "CA", "US", "Gen Z (<25)", T0, None, True, T0),
        (3, "3", "Cy", "c@x", "R", "NY", "US", "Gen Z (<25)", T0, None, True, T0),
    ])
    src = spark.createDataFrame([
        ("1", "Ana", "", "P", "AZ", "US", "Gen Z (<25)", 1),
        ("2", "Bo", "b@x", "Z", "CA", "US", "Gen Z (<25)", 2),
        ("4", "Di", None, None, None, None, "Unknown", 4),
    ], "customer_id string, customer_name string, email string, city string, state string, country string, "
       "customer_segment string, _id long")
    t1 = dt.datetime(2025, 2, 1)
    merged, opened = scd2_merge(dim, src, "customer_id", tracked, "customer_key", 3, t1, ["_id"])
    rows = sorted((r["customer_id"], r["customer_key"], r["is_current"], r["valid_to"]) for r in merged.collect())
    assert rows == [("1", 1, True, None), ("2", 2, False, t1), ("2", 4, True, None), ("3", 3, True, None),
                    ("4", 5, True, None)]
    again, opened2 = scd2_merge(merged.checkpoint(), src, "customer_id", tracked, "customer_key", 5, dt.datetime(2025, 3, 1), ["_id"])
    assert opened.count() == 2 and opened2.count() == 0 and again.exceptAll(merged).count() == 0


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(60), f"t{rnd.randrange(45)}") for _ in range(80)] + [(i, "hub") for i in range(100, 130)]
    comps = {r["item"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "item long, token string"), "item", "token").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for i, t in edges:
        by_token.setdefault(t, []).append(i)
    for items in by_token.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            parent[max(a, b)] = min(a, b)
    members = {}
    for i, _ in edges:
        members.setdefault(find(i), []).append(i)
    expected = {i: min(group) for group in members.values() for i in group}
    assert comps == expected


def test_frequent_items_bounds(spark):
    rnd = random.Random(5)
    values = [str(int(rnd.paretovariate(1.2))) for _ in range(20000)] + ["hot"] * 7000
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    summary, n, err = frequent_items(df, "v", 50)
    exact = Counter(values)
    got = {r["item"]: r["cnt"] for r in summary.collect()}
    assert n == len(values) and err == n / 51
    for item, c in exact.items():
        est = got.get(item, 0)
        assert c - err <= est <= c
