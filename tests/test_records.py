"""Refine rules on small made-up records, including odd ones."""

import datetime as dt

from helpers import landed
from tillroll.model import refine
from tillroll.sources import records


def by_id(df, key):
    return {r[key]: r for r in df.collect()}


def test_integer_fields_take_whole_values(spark):
    recs = [{"id": 1, "stock": 4}, {"id": 2, "stock": 4.0}, {"id": 3, "stock": "4"}, {"id": 4, "stock": 4.7},
            {"id": 5, "stock": "four"}, {"id": "6.0", "price": "12.50"}]
    parsed = by_id(refine.parsed(records.PRODUCT, landed(spark, recs)), "product_id")
    assert [parsed[i]["stock"] for i in (1, 2, 3)] == [4, 4, 4]
    assert parsed[4]["reason"] == "bad_number" and parsed[5]["reason"] == "bad_number"
    assert parsed[6]["reason"] is None and parsed[6]["price"] == 12.5


def test_rejection_reasons_in_order(spark):
    # Made-up records: truncated text, non-objects, missing and fractional ids.
    recs = ['{"id": 5, "title": "cut', "[1, 2]", '"text"', "", {"title": "no id"}, {"id": None},
            {"id": 2.5}, {"id": "x"}, {"id": 9, "price": "n/a"}, {"id": 10, "price": 1}]
    rows = refine.parsed(records.PRODUCT, landed(spark, recs)).orderBy("pos").select("reason").collect()
    assert [r[0] for r in rows] == ["unparseable"] * 4 + ["missing_id"] * 4 + ["bad_number", None]


def test_product_flatten_and_last_delivery_wins(spark):
    first = {"id": 1, "title": "Mascara", "brand": "Acme", "tags": ["beauty", None, "mascara"],
             "dimensions": {"width": 15.14, "height": 13.08, "depth": 22.99}, "reviews": [{"rating": 5}],
             "meta": {"createdAt": "2025-04-30T09:41:02.053+02:00", "updatedAt": "junk"}, "badge": "new"}
    second = {"id": 1, "title": "Mascara", "brand": None, "tags": ["beauty", "mascara"]}
    silver = refine.products(landed(spark, [first, second]))
    row = silver.collect()
    assert len(row) == 1 and row[0]["brand"] is None and row[0]["width"] is None
    one = refine.products(landed(spark, [first])).collect()[0]
    assert one["tags"] == "beauty,mascara"
    assert (one["width"], one["height"], one["depth"]) == (15.14, 13.08, 22.99)
    assert one["created_at_source"] == dt.datetime(2025, 4, 30, 7, 41, 2, 53000)
    assert one["updated_at_source"] is None
    assert "reviews" not in silver.columns and "badge" not in silver.columns
    assert len(silver.columns) == 1 + 22


def test_missing_tags_give_empty_text(spark):
    row = refine.products(landed(spark, [{"id": 3}])).collect()[0]
    assert row["tags"] == "" and row["width"] is None and row["created_at_source"] is None


def test_users_allow_list_and_dates(spark):
    # Made-up user with placeholder sensitive values.
    user = {"id": 1, "firstName": "Ana", "lastName": "Lee", "birthDate": "1996-5-30", "age": "31.0",
            "address": {"address": "1 Main St", "city": "Phoenix", "state": "Arizona"},
            "company": {"name": "Acme", "title": "Engineer"}, "password": "pw-0", "ssn": "000-00-0000",
            "ein": "00-0000000", "ip": "192.0.2.1", "macAddress": "00:00:00:00:00:00",
            "bank": {"cardNumber": "0000"}, "crypto": {"wallet": "0x0"}, "loyaltyTier": "gold"}
    bad_date = {"id": 2, "birthDate": "1996-2-30"}
    silver = refine.users(landed(spark, [user, bad_date]))
    rows = by_id(silver, "user_id")
    assert rows[1]["city"] == "Phoenix" and rows[1]["company_name"] == "Acme" and rows[1]["address"] == "1 Main St"
    assert rows[1]["birth_date"] == dt.date(1996, 5, 30) and rows[1]["age"] == 31
    assert rows[2]["birth_date"] is None
    for field in records.SENSITIVE_USER_FIELDS + ("loyaltyTier", "bank", "crypto"):
        assert field not in silver.columns
    assert len(silver.columns) == 1 + 21


def test_cart_lines_survive_from_earlier_delivery(spark):
    a = {"id": 7, "title": "A", "price": 1, "quantity": 1, "total": 1, "discountedTotal": 1}
    b1 = {"id": 8, "title": "B", "price": 2, "quantity": 1, "total": 2, "discountedTotal": 2}
    b2 = {"id": 8, "title": "B", "price": 2, "quantity": 3, "total": 6, "discountedTotal": 6}
    c = {"id": 9, "title": "C", "price": 3, "quantity": 1, "total": 3, "discountedTotal": 3}
    feed = landed(spark, [{"id": 1, "userId": 1, "products": [a, b1]}, {"id": 1, "userId": 1, "products": [b2, c]}])
    items = by_id(refine.cart_items(feed), "product_id")
    assert sorted(items) == [7, 8, 9] and items[8]["quantity"] == 3
    assert refine.carts(feed).count() == 1


def test_repeated_product_keeps_later_line_and_empty_carts_keep_headers(spark):
    l1 = {"id": 5, "quantity": 1, "total": 1}
    l2 = {"id": 5, "quantity": 2, "total": 2}
    feed = landed(spark, [{"id": 1, "products": [l1, l2]}, {"id": 2}, {"id": 3, "products": None},
                          {"id": 4, "products": []}])
    items = refine.cart_items(feed).collect()
    assert [(r["cart_id"], r["quantity"]) for r in items] == [(1, 2)]
    assert refine.carts(feed).count() == 4


def test_bad_line_number_rejects_cart_and_line_without_id_is_quarantined(spark):
    feed = landed(spark, [{"id": 1, "products": [{"id": 3, "quantity": 3.5}]},
                          {"id": 2, "products": [{"title": "no id", "quantity": 1}, {"id": 4, "quantity": "3.0"}]}])
    assert [r["cart_id"] for r in refine.carts(feed).collect()] == [2]
    q = refine.quarantine(records.CART, feed).collect()
    assert [(r["pos"], r["reason"], r["line_index"]) for r in q] == [(0, "bad_number", None)]
    lq = refine.line_quarantine(feed).collect()
    assert [(r["pos"], r["reason"], r["line_index"]) for r in lq] == [(1, "missing_id", 0)]
    assert [(r["product_id"], r["quantity"]) for r in refine.cart_items(feed).collect()] == [(4, 3)]


def test_empty_input_gives_empty_typed_output(spark):
    empty = landed(spark, [])
    for build in (refine.products, refine.users, refine.carts, refine.cart_items):
        assert build(empty).count() == 0


def test_refine_is_per_date(spark):
    d2 = dt.date(2025, 2, 3)
    feed = landed(spark, [{"id": 1, "title": "x"}]).unionByName(landed(spark, [{"id": 1, "title": "y"}], date=d2))
    rows = refine.products(feed).orderBy("ingestion_date").collect()
    assert [(r["ingestion_date"], r["title"]) for r in rows] == [(dt.date(2025, 1, 6), "x"), (d2, "y")]
    assert rows[0]["ingested_at"] == dt.datetime(2025, 1, 6)


def test_expressions_of_a_record_are_built_once(spark):
    landed = spark.createDataFrame([(1, '{"id": 1}')], "pos long, record string")
    first = records.parse(records.CART, landed).collect()
    built = records._checked_columns.cache_info().misses
    assert records.parse(records.CART, landed).collect() == first
    assert records._checked_columns.cache_info().misses == built
