"""Jobs on kept tables against plain statements of their results."""

import collections
import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

import brute
from test_reports_sql import _rows, duck
from tillroll.model import quality
from tillroll.plans import kept, reports
from tillroll.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_repaired_facts_equal_their_sql_and_break_no_rule(spark, folder):
    facts = kept.repair_warehouse(spark, folder)
    expected = duck(folder).execute(kept.REPAIR_WAREHOUSE_SQL)
    names = [c[0] for c in expected.description]
    assert _rows(map(tuple, facts.select(names).collect())) == _rows(expected.fetchall())
    fixed = kept._exported(spark, folder)
    assert quality.orphan_facts(fixed.facts, fixed.customers, fixed.products).count() == 0
    again = kept.repair.repair(fixed.facts, fixed.customers, fixed.products)
    assert again.facts.exceptAll(fixed.facts).count() == again.removed.count() == 0


def test_restored_tables_refuse_broken_rows(spark, folder):
    found = {(r["attempt"], r["table_name"]): tuple(r)[2:] for r in kept.restore_warehouse(spark, folder).collect()}
    facts, customers, products = (brute.pq.read_table(f"{folder}/{t}.parquet").to_pylist()
                                  for t in ("order_line_facts", "customer_dimension", "product_dimension"))

    def repeated(rows, *keys):
        counts = [collections.Counter(tuple(r[c] for c in k) for r in rows) for k in keys]
        return [any(n[tuple(r[c] for c in k)] > 1 for k, n in zip(keys, counts)) for r in rows]

    known = {r["customer_key"] for r in customers}, {r["product_key"] for r in products}
    bad = repeated(facts, ("order_key",), ("order_id", "order_item_id", "order_date_key"))
    bad = [b or r["customer_key"] not in known[0] or r["product_key"] not in known[1] for b, r in zip(bad, facts)]
    refused = {"fact_orders": sum(bad), "dim_product": sum(repeated(products, ("product_key",), ("product_id",))),
               "dim_customer": sum(repeated(customers, ("customer_key",), ("customer_id", "valid_from"))), "dim_date": 0}
    for table, n in refused.items():
        assert found["exported", table][1] == n
        offered, none, stored = found["repaired", table]
        assert none == 0 and stored == offered > 0
        assert found["exported", table][2] == (0 if any(refused.values()) else found["exported", table][0])


def test_accumulated_orders_equal_plain_python(spark, folder):
    carts, _ = brute.silver(folder, "carts")
    money = lambda v: Decimal(0) if v is None else Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    lines = collections.defaultdict(list)
    for (d, cart, _), line in brute.cart_items(folder).items():
        lines[cart, d].append(line)
    listed = collections.defaultdict(dict)
    for (d, cart), head in carts.items():
        listed[cart][d] = head["user_id"]
    expected = set()
    for cart, users in listed.items():
        last = max(users)
        revenue = {d: sum((money(x["discounted_total"]) for x in lines[cart, d]), Decimal(0)) for d in users}
        expected.add((cart, users[last], min(users), last, len(users), len(lines[cart, last]),
                      sum(x["quantity"] or 0 for x in lines[cart, last]), revenue[last], sum(revenue.values()) - revenue[last]))
    assert {tuple(r) for r in kept.accumulate_orders(spark, folder).collect()} == expected


def test_orders_do_not_depend_on_the_order_of_loading(spark, sf001):
    from tillroll.session import new_workspace

    dates = sorted(r[0] for r in tables.feed(spark, sf001, "carts").select("ingestion_date").distinct().collect())
    root = new_workspace(spark, "orders")
    for part in (dates[4:], dates[:5], dates[2:3]):
        found = kept.accumulate_orders(spark, sf001, part, root)
    assert found.exceptAll(kept.accumulate_orders(spark, sf001)).count() == 0


def test_new_fields_cover_every_snapshot_row(spark, folder):
    found = kept.add_source_fields(spark, folder).collect()
    for table in ("products", "users", "carts"):
        rows, _ = brute.silver(folder, table)
        per_date = collections.Counter(d for d, _ in rows)
        summed = collections.Counter()
        for r in found:
            if r["table_name"] == table:
                summed[r["ingestion_date"]] += r["rows"]
        assert summed == per_date
    assert any(r["value"] for r in found)
    with pytest.raises(ValueError, match="sensitive"):
        kept.add_source_fields(spark, folder, {"users": {"ssn": "ssn"}})


def test_runs_share_only_their_folder(spark, sf001):
    found = {r["full_date"]: r for r in kept.warehouse_across_runs(spark, sf001).collect()}
    assert len(found) == 9 and all(r["order_lines"] > 0 for r in found.values())
    late = dt.date(2025, 2, 17)
    assert found[late]["versions_opened"] > 0 and sum(r["versions_opened"] for r in found.values()) >= 12


def test_a_late_snapshot_takes_its_place(spark, folder):
    from pyspark.sql import functions as F

    from tillroll.functions.dates import date_of_key
    from tillroll.model import backfill, late, refine, stages
    from tillroll.model.snapshots import history_from_snapshots
    from tillroll.plans.warehouse import Workspace
    from tillroll.sources.feeds import latest_landing

    ws = Workspace(spark, folder, from_exports=False)
    dates, day = [dt.date(2025, 1, 6), dt.date(2025, 3, 3), dt.date(2025, 8, 4)], dt.date(2025, 2, 17)
    for part in (dates, [day]):
        stages.land_dates(ws.lake, ws.feeds, part)
        stages.refine_dates(ws.lake, part)
        if part == dates:
            backfill.load_dates(ws.lake, ws.wh, dates)
            late.rebuild_customers(ws.lake, ws.wh)
            amounts = dict(map(tuple, ws.wh.read("fact_orders").groupBy("order_key").agg(F.sum("net_amount")).collect()))
    found = {tuple(r) for r in late.load_date(ws.lake, ws.wh, day).collect()}

    def history(days):
        rows = history_from_snapshots(refine.users(latest_landing(ws.feeds["users"], days))).collect()
        return {(r["customer_id"], r["valid_from"]): (r["valid_to"], r["state"]) for r in rows}

    before, after = history(dates), history([*dates, day])
    expected = {(*k, "opened", *after[k]) for k in after.keys() - before.keys()}
    expected |= {(*k, "removed", None, None) for k in before.keys() - after.keys()}
    expected |= {(*k, "moved", *after[k]) for k in after.keys() & before.keys() if after[k][0] != before[k][0]}
    assert found == expected and found
    facts = ws.wh.read("fact_orders")
    assert amounts.items() <= dict(map(tuple, facts.groupBy("order_key").agg(F.sum("net_amount")).collect())).items()
    assert facts.where("order_date_key = 20250217").count() > 0
    on = date_of_key(F.col("order_date_key")).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (on < F.col("valid_to")))
    assert facts.join(ws.wh.read("dim_customer"), "customer_key").where(valid).count() == facts.count()
    assert late.load_date(ws.lake, ws.wh, day).count() == 0
