"""Snapshot jobs against the plain-Python statement of the refine rules (tests/brute.py)."""

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

import brute
from tillroll.model import refine
from tillroll.plans import refine as refine_jobs
from tillroll.plans import snapshots
from tillroll.sources import tables
from tillroll.sources.feeds import latest_landing

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _spark_silver(spark, folder, entity):
    landed = latest_landing(tables.feed(spark, folder, entity))
    build = {"products": refine.products, "users": refine.users, "carts": refine.carts}[entity]
    key = brute.KEYS[entity]
    return {(r["ingestion_date"], r[key]): r.asDict() for r in build(landed).collect()}


@pytest.mark.parametrize("entity", ["products", "users", "carts"])
def test_silver_equals_plain_python(spark, folder, entity):
    got = _spark_silver(spark, folder, entity)
    expected, _ = brute.silver(folder, entity)
    assert set(got) == set(expected)
    for k, row in expected.items():
        for name, value in row.items():
            if name.startswith("_"):
                continue
            assert brute.close(got[k][name], value), (k, name, got[k][name], value)


def test_cart_items_equal_plain_python(spark, folder):
    got = {(r["ingestion_date"], r["cart_id"], r["product_id"]): r.asDict()
           for r in refine.cart_items(latest_landing(tables.feed(spark, folder, "carts"))).collect()}
    expected = brute.cart_items(folder)
    assert set(got) == set(expected)
    for k, line in expected.items():
        for name, value in line.items():
            assert brute.close(got[k][name], value), (k, name)


def test_duplicate_counts_equal_plain_python(spark, folder):
    got = {(r["entity"], r["ingestion_date"]): (r["rows_in"], r["rows_out"], r["duplicates"])
           for r in refine_jobs.duplicate_counts(spark, folder).collect()}
    for entity in ("products", "users", "carts"):
        _, stats = brute.silver(folder, entity)
        for d, (accepted, distinct) in stats.items():
            assert got[(entity, d)] == (accepted, distinct, accepted - distinct)


def test_price_history_equals_plain_python(spark, folder):
    rows, _ = brute.silver(folder, "products")
    by_product = {}
    for (d, pid), row in rows.items():
        by_product.setdefault(pid, []).append((d, row["price"]))
    got = {r["product_id"]: r for r in snapshots.product_price_history(spark, folder).collect()}
    assert set(got) == set(by_product)
    for pid, listings in by_product.items():
        listings.sort()
        prices = [p for _, p in listings if p is not None]
        changes = sum(1 for a, b in zip(prices, prices[1:]) if a != b)
        r = got[pid]
        assert (r["first_date"], r["last_date"], r["snapshots"], r["price_changes"]) == (
            listings[0][0], listings[-1][0], len(listings), changes)
        assert r["last_price"] == listings[-1][1]
        assert r["min_price"] == (min(prices) if prices else None)


def test_snapshot_changes_equal_plain_python(spark, folder):
    got = {(r["entity"], r["ingestion_date"], r["id"]): r["change"]
           for r in snapshots.snapshot_changes(spark, folder).collect()}
    expected = {}
    for entity in ("users", "products"):
        rows, _ = brute.silver(folder, entity)
        dates = sorted(brute.latest_landings(folder, entity))
        for prev, cur in zip(dates, dates[1:]):
            a = {k: v for (d, k), v in rows.items() if d == prev}
            b = {k: v for (d, k), v in rows.items() if d == cur}
            for k in set(a) | set(b):
                if k not in a:
                    expected[(entity, cur, k)] = "added"
                elif k not in b:
                    expected[(entity, cur, k)] = "removed"
                elif a[k] != b[k]:
                    expected[(entity, cur, k)] = "changed"
    assert got == expected


def test_cart_repeats_and_key_skew_equal_plain_python(spark, folder):
    carts, _ = brute.silver(folder, "carts")
    per_cart = Counter(k for (_, k) in carts)
    expected = Counter(per_cart.values())
    got = {r["dates_listed"]: r["carts"] for r in snapshots.cart_repeat_across_dates(spark, folder).collect()}
    assert got == dict(expected)
    owners = Counter(row["user_id"] for row in carts.values())
    top = sorted(owners.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or 0))[:10]
    skew = [(r["key_value"], r["key_rows"]) for r in snapshots.key_skew_profile(spark, folder).collect()
            if r["kind"] == "user"]
    assert sorted(skew, key=str) == sorted([(None if k is None else str(k), n) for k, n in top], key=str)


def _money(x):
    return Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_cart_total_mismatch_equals_plain_python(spark, folder):
    carts, _ = brute.silver(folder, "carts")
    items = brute.cart_items(folder)
    sums = {}
    for (d, cart, _), line in items.items():
        if line["total"] is not None:
            sums[(d, cart)] = sums.get((d, cart), Decimal(0)) + _money(line["total"])
        else:
            sums.setdefault((d, cart), Decimal(0))
    expected = {}
    for (d, cart), row in carts.items():
        if row["total"] is None or (d, cart) not in sums:
            continue
        if _money(row["total"]) != sums[(d, cart)]:
            expected[(d, cart)] = _money(row["total"]) - sums[(d, cart)]
    got = {(r["ingestion_date"], r["cart_id"]): r["difference"]
           for r in snapshots.cart_total_mismatch(spark, folder).collect()}
    assert got == expected


def _norm_label(v):
    return None if v is None else re.sub(r"^\s+|\s+$", "", v).lower()


def test_category_changes_equal_plain_python(spark, folder):
    rows, _ = brute.silver(folder, "products")
    by_product = {}
    for (d, pid), row in rows.items():
        by_product.setdefault(pid, []).append((d, _norm_label(row["category"])))
    expected = {}
    for pid, listings in by_product.items():
        listings.sort()
        for (_, old), (d, new) in zip(listings, listings[1:]):
            if old != new:
                expected[(pid, d)] = (old, new)
    got = {(r["product_id"], r["ingestion_date"]): (r["old_category"], r["new_category"])
           for r in snapshots.product_category_changes(spark, folder).collect()}
    assert got == expected


def test_stock_status_equals_plain_python(spark, folder):
    rows, _ = brute.silver(folder, "products")
    expected = {}
    for (d, _), row in rows.items():
        k = (d, row["availability_status"])
        n, total, zero = expected.get(k, (0, None, 0))
        s = row["stock"]
        expected[k] = (n + 1, total if s is None else (total or 0) + s, zero + (s == 0))
    got = {(r["ingestion_date"], r["availability_status"]): (r["products"], r["total_stock"], r["zero_stock"])
           for r in snapshots.stock_status_by_date(spark, folder).collect()}
    assert got == expected


def _segment(age):
    if age is None:
        return "Unknown"
    return "Gen Z (<25)" if age < 25 else "Millennial (25-39)" if age < 40 else "Gen X (40-54)" if age < 55 else "Boomer+ (55+)"


def test_segment_mix_equals_plain_python(spark, folder):
    rows, _ = brute.silver(folder, "users")
    counts = Counter((d, _segment(row["age"])) for (d, _), row in rows.items())
    per_date = Counter(d for (d, _) in rows)
    got = {(r["ingestion_date"], r["customer_segment"]): (r["users"], r["share"])
           for r in snapshots.segment_mix_by_date(spark, folder).collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        assert got[k][0] == n and abs(got[k][1] - n / per_date[k[0]]) < 1e-12


def test_line_price_drift_equals_plain_python(spark, folder):
    products, _ = brute.silver(folder, "products")
    expected = {}
    for (d, cart, prod), line in brute.cart_items(folder).items():
        p = products.get((d, prod))
        if p is None or p["price"] is None or line["price"] is None:
            continue
        if _money(line["price"]) != _money(p["price"]):
            expected[(d, cart, prod)] = (_money(line["price"]), _money(p["price"]))
    got = {(r["ingestion_date"], r["cart_id"], r["product_id"]): (r["line_price"], r["product_price"])
           for r in snapshots.line_price_drift(spark, folder).collect()}
    assert got == expected


TRACKED = ("customer_name", "email", "city", "state", "country", "customer_segment")


def test_history_from_snapshots_equals_plain_python(spark, folder):
    rows, _ = brute.silver(folder, "users")
    by_user = {}
    for (d, uid), row in rows.items():
        name = None if row["first_name"] is None or row["last_name"] is None else f"{row['first_name']} {row['last_name']}"
        vals = (name, row["email"], row["city"], row["state"], row["country"], _segment(row["age"]))
        by_user.setdefault(str(uid), []).append((d, vals))
    expected = set()
    for cid, listings in by_user.items():
        listings.sort()
        starts = []
        for d, vals in listings:
            norm = tuple("" if v is None else v for v in vals)
            if not starts or norm != starts[-1][2]:
                starts.append((d, vals, norm))
        for i, (d, vals, _) in enumerate(starts):
            vf = dt.datetime(d.year, d.month, d.day)
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            vt = dt.datetime(nxt.year, nxt.month, nxt.day) if nxt else None
            expected.add((cid, vf, vt, nxt is None, *vals))
    got = {tuple(r) for r in snapshots.customer_history_from_snapshots(spark, folder).collect()}
    assert got == expected


def test_review_summary_equals_plain_python(spark, folder):
    import json

    landings = brute.latest_landings(folder, "products")
    last = max(landings)
    winners = {}
    for pos, text in landings[last]:
        reason, row = brute.parse("products", text)
        if reason is None and (row["product_id"] not in winners or pos >= winners[row["product_id"]][0]):
            winners[row["product_id"]] = (pos, json.loads(text))
    expected = {}
    for pid, (_, obj) in winners.items():
        reviews = obj.get("reviews") if isinstance(obj.get("reviews"), list) else []
        ratings = [brute.as_double(r.get("rating")) if isinstance(r, dict) else None for r in reviews]
        nums = [x for x in ratings if x is not None and x is not brute.BAD]
        expected[pid] = (len(reviews), len(nums), sum(nums) / len(nums) if nums else None, sum(1 for x in nums if x <= 2))
    got = {r["product_id"]: (r["reviews"], r["rated"], r["avg_rating"], r["low_reviews"])
           for r in snapshots.product_review_summary(spark, folder).collect()}
    assert set(got) == set(expected)
    for pid, e in expected.items():
        g = got[pid]
        assert g[:2] == e[:2] and g[3] == e[3]
        assert (g[2] is None and e[2] is None) or abs(g[2] - e[2]) < 1e-9


def test_quarantine_equals_plain_python(data_dir, spark):
    from tillroll.sources import records

    folder = f"{data_dir}/sf0.1"
    for entity, spec in (("products", records.PRODUCT), ("users", records.USER), ("carts", records.CART)):
        landed = latest_landing(tables.feed(spark, folder, entity))
        got = {(r["ingestion_date"], r["pos"]): r["reason"] for r in refine.quarantine(spec, landed).collect()}
        expected = {}
        lines = {}
        for d, recs in brute.latest_landings(folder, entity).items():
            for pos, text in recs:
                reason, row = brute.parse(entity, text)
                if reason:
                    expected[(d, pos)] = reason
                elif entity == "carts":
                    for i, line in enumerate(row["_lines"]):
                        if line["product_id"] is None:
                            lines[(d, pos, i)] = "missing_id"
        assert got == expected
        if entity == "carts":
            got_lines = {(r["ingestion_date"], r["pos"], r["line_index"]): r["reason"]
                         for r in refine.line_quarantine(landed).collect()}
            assert got_lines == lines


def test_land_bronze_is_an_exact_round_trip(spark, folder):
    from tillroll.model import stages
    from tillroll.session import new_workspace
    from tillroll.sources.lake import Lake

    lake = Lake(spark, new_workspace(spark, "lake-test"))
    feeds = {e: tables.feed(spark, folder, e) for e in stages.ENTITIES}
    landings = brute.latest_landings(folder, "carts")
    d = max(landings)
    for _ in range(2):
        counts = {r["entity"]: r["records"] for r in stages.land(lake, feeds, d)}
    for entity in stages.ENTITIES:
        expected = sorted(brute.latest_landings(folder, entity)[d])
        got = sorted((r["pos"], r["record"]) for r in lake.read_bronze(entity, [d]).collect())
        assert got == expected and counts[entity] == len(expected)


def test_field_null_rates_equal_plain_python(spark, folder):
    got = {(r["entity"], r["column_name"]): (r["rows"], r["nulls"], r["empties"])
           for r in snapshots.field_null_rates(spark, folder).collect()}
    for entity in ("users", "products"):
        rows, _ = brute.silver(folder, entity)
        last = max(d for d, _ in rows)
        snap = [r for (d, _), r in rows.items() if d == last]
        for col in {c for r in snap for c in r if not c.startswith("_")}:
            vals = [r[col] for r in snap]
            expected = (len(vals), sum(v is None for v in vals), sum(v == "" for v in vals))
            assert got[(entity, col)] == expected, (entity, col)


def test_identity_clusters_equal_union_find(spark, folder):
    rows, _ = brute.silver(folder, "users")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for (_, uid), r in rows.items():
        find(uid)
        email = (r["email"] or "").strip().lower()
        phone = re.sub(r"[^0-9]", "", r["phone"] or "")
        for token in ([f"e:{email}"] if email else []) + ([f"p:{phone}"] if len(phone) >= 7 else []):
            if token in owner:
                a, b = find(owner[token]), find(uid)
                parent[max(a, b)] = min(a, b)
            else:
                owner[token] = uid
    groups = {}
    for uid in parent:
        groups.setdefault(find(uid), []).append(uid)
    expected = {u: (min(g), len(g)) for g in groups.values() if len(g) > 1 for u in g}
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in snapshots.customer_identity_clusters(spark, folder).collect()}
    assert got == expected


def test_absent_users_equal_plain_python(spark, folder):
    rows, _ = brute.silver(folder, "users")
    last = max(d for d, _ in rows)
    seen = {}
    for (d, uid), _ in rows.items():
        seen[str(uid)] = max(seen.get(str(uid), d), d)
    dim = tables.customers(spark, folder).where("is_current").collect()
    best = {}
    for r in dim:
        k = (r["valid_from"], r["customer_key"])
        if r["customer_id"] not in best or k > best[r["customer_id"]][0]:
            best[r["customer_id"]] = (k, r["customer_key"])
    expected = {cid: (key, seen.get(cid)) for cid, (_, key) in best.items() if seen.get(cid) != last}
    got = {r["customer_id"]: (r["customer_key"], r["last_seen_date"])
           for r in snapshots.absent_users_still_current(spark, folder).collect()}
    assert got == expected


def test_demand_forecast_equals_plain_python(spark, folder):
    from tillroll.plans import analytics

    units = {}
    for r in brute.pq.read_table(f"{folder}/order_line_facts.parquet").to_pylist():
        k = r["order_date_key"]
        day = dt.date(k // 10000, k // 100 % 100, k % 100)
        key = (int(r["order_item_id"]), day)
        units[key] = units.get(key, 0) + r["quantity"]
    loaded = {d for _, d in units}
    for (d, _, pid), line in brute.cart_items(folder).items():
        if line["quantity"] is not None and d not in loaded:
            units[(pid, d)] = units.get((pid, d), 0) + line["quantity"]
    dates = sorted({d for _, d in units}, reverse=True)
    weight = {d: 0.5 * 0.5 ** i for i, d in enumerate(dates)}
    norm = sum(weight.values())
    expected = {}
    for (pid, d), u in units.items():
        expected[pid] = expected.get(pid, 0.0) + u * weight[d] / norm
    nxt = dates[0] + (dates[0] - dates[1])
    got = {r["product_id"]: r for r in analytics.demand_forecast(spark, folder).collect()}
    products, _ = brute.silver(folder, "products")
    last = max(d for d, _ in products)
    assert set(got) == {pid for d, pid in products if d == last}
    for pid, r in got.items():
        assert abs(r["units_forecast"] - expected.get(pid, 0)) < 1e-9 and r["forecast_date"] == nxt
