"""Warehouse jobs against plain-Python statements of their merges, on small tables."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

import brute
from tillroll.model.warehouse import RAW_COLUMNS
from tillroll.plans import warehouse as jobs

FOLDERS = ["sf0.001", "odd"]
TRACKED = ("customer_name", "email", "city", "state", "country", "customer_segment")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _segment(age):
    if age is None:
        return "Unknown"
    return "Gen Z (<25)" if age < 25 else "Millennial (25-39)" if age < 40 else "Gen X (40-54)" if age < 55 else "Boomer+ (55+)"


def _fits_raw(entity, row):
    for name, typ, length, required in RAW_COLUMNS[entity]:
        v = row.get(name)
        if required and v is None and name != "ingested_at":
            return False
        if length is not None and v is not None and len(v) > length:
            return False
        if typ == "int" and v is not None and not -(2 ** 31) <= v < 2 ** 31:
            return False
        if typ.startswith("decimal") and v is not None:
            p, s = (int(x) for x in typ[8:-1].split(","))
            q = Decimal(repr(v)).quantize(Decimal(1).scaleb(-s), ROUND_HALF_UP)
            if len(q.as_tuple().digits) > p and q != 0:
                return False
    return True


def _raw(folder, entity, d):
    rows, _ = brute.silver(folder, entity)
    return {k: r for (day, k), r in rows.items() if day == d and _fits_raw(entity, r)}


def _last_date(folder):
    return max(brute.latest_landings(folder, "carts"))


def _merged_customers(folder, d, t):
    src = {}
    for uid, r in _raw(folder, "users", d).items():
        name = None if r["first_name"] is None or r["last_name"] is None else f"{r['first_name']} {r['last_name']}"
        src[str(uid)] = (name, r["email"], r["city"], r["state"], r["country"], _segment(r["age"]))
    dim = pq.read_table(f"{folder}/customer_dimension.parquet").to_pylist()
    norm = lambda vals: tuple("" if v is None else v for v in vals)
    out = []
    for r in dim:
        r = dict(r)
        if r["is_current"] and r["customer_id"] in src and norm(r[c] for c in TRACKED) != norm(src[r["customer_id"]]):
            r["valid_to"], r["is_current"] = t, False
        out.append(r)
    current = {r["customer_id"] for r in out if r["is_current"]}
    key = max(r["customer_key"] for r in dim)
    for cid in sorted((c for c in src if c not in current), key=int):
        key += 1
        out.append(dict(zip(("customer_key", "customer_id") + TRACKED, (key, cid) + src[cid]),
                        valid_from=t, valid_to=None, is_current=True, created_at=t))
    return out


def test_customer_type2_merge_equals_plain_python(spark, folder):
    d = _last_date(folder)
    out = _merged_customers(folder, d, dt.datetime(d.year, d.month, d.day))
    cols = ["customer_key", "customer_id", *TRACKED, "valid_from", "valid_to", "is_current", "created_at"]
    expected = sorted(tuple(r[c] for c in cols) for r in out)
    got = sorted(tuple(r[c] for c in cols) for r in jobs.load_dim_customer(spark, folder).collect())
    assert got == expected


def _merged_products(folder, d, t):
    src = {str(pid): (r["title"], r["category"], r["brand"]) for pid, r in _raw(folder, "products", d).items()}
    dim = pq.read_table(f"{folder}/product_dimension.parquet").to_pylist()
    out = []
    for r in dim:
        r = dict(r)
        if r["product_id"] in src:
            r["product_name"], r["category"], r["brand"] = src[r["product_id"]]
        out.append(r)
    known = {r["product_id"] for r in dim}
    key = max(r["product_key"] for r in dim)
    for pid in sorted((p for p in src if p not in known), key=int):
        key += 1
        name, cat, brand = src[pid]
        out.append({"product_key": key, "product_id": pid, "product_name": name, "category": cat,
                    "subcategory": None, "brand": brand, "created_at": t})
    return out


def test_product_type1_merge_equals_plain_python(spark, folder):
    d = _last_date(folder)
    out = _merged_products(folder, d, dt.datetime(d.year, d.month, d.day))
    cols = ["product_key", "product_id", "product_name", "category", "subcategory", "brand", "created_at"]
    assert sorted(tuple(r[c] for c in cols) for r in jobs.load_dim_product(spark, folder).collect()) == \
        sorted(tuple(r[c] for c in cols) for r in out)


def test_surrogate_keys_equal_plain_python(spark, folder):
    d = max(brute.latest_landings(folder, "users"))
    rows, _ = brute.silver(folder, "users")
    known = {r["customer_id"] for r in pq.read_table(f"{folder}/customer_dimension.parquet").to_pylist()}
    top = max(r["customer_key"] for r in pq.read_table(f"{folder}/customer_dimension.parquet").to_pylist())
    new = sorted(uid for (day, uid) in rows if day == d and str(uid) not in known)
    expected = {str(uid): top + i + 1 for i, uid in enumerate(new)}
    assert {r["customer_id"]: r["customer_key"] for r in jobs.assign_surrogate_keys(spark, folder).collect()} == expected


def test_conform_types_equal_plain_python(spark, folder):
    rows, _ = brute.silver(folder, "products")
    d = max(day for day, _ in rows)
    spec = [("product_id", None), ("price", (18, 2)), ("discount_percentage", (5, 2)), ("rating", (3, 2)),
            ("weight", (10, 2)), ("stock", None)]
    expected = {}
    for (day, pid), r in rows.items():
        if day != d:
            continue
        vals, error = [], None
        for name, dec in spec:
            v = r[name]
            if v is not None and dec:
                q = Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)
                v = q if len(q.as_tuple().digits) <= dec[0] or q == 0 else None
            elif v is not None and not -(2 ** 31) <= v < 2 ** 31:
                v = None
            if v is None and r[name] is not None and error is None:
                error = name
            vals.append(v)
        expected[pid] = (*vals, error)
    got = {r["product_id"]: tuple(r) for r in jobs.conform_types(spark, folder).collect()}
    assert got == expected


def test_date_dimension_equals_python_calendar(spark, folder):
    import calendar

    rows = jobs.load_dim_date(spark, folder).collect()
    for r in rows:
        d = r["full_date"]
        assert r["date_key"] == int(d.strftime("%Y%m%d"))
        assert (r["day_name"], r["month_name"]) == (calendar.day_name[d.weekday()], calendar.month_name[d.month])
        assert r["week_number"] == int(d.strftime("%W")) and r["quarter_number"] == (d.month - 1) // 3 + 1
        assert r["is_weekend"] == (d.weekday() >= 5)
    facts = {r["order_date_key"] for r in pq.read_table(f"{folder}/order_line_facts.parquet").to_pylist()}
    feed_dates = set(brute.latest_landings(folder, "carts"))
    assert {r["date_key"] for r in rows} >= {int(d.strftime("%Y%m%d")) for d in feed_dates} | facts


def _money(v):
    return None if v is None else Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _bound_lines(folder, d, t):
    carts = _raw(folder, "carts", d)
    items = {k[1:]: line for k, line in brute.cart_items(folder).items()
             if k[0] == d and _fits_raw("cart_items", {"cart_id": k[1], **line})}
    current = {}
    for r in _merged_customers(folder, d, t):
        if r["is_current"]:
            k = (r["valid_from"], r["customer_key"])
            if r["customer_id"] not in current or k > current[r["customer_id"]][0]:
                current[r["customer_id"]] = (k, r["customer_key"])
    products = {}
    for r in _merged_products(folder, d, t):
        products[r["product_id"]] = min(products.get(r["product_id"], r["product_key"]), r["product_key"])
    bound, rejected = {}, {}
    for (cart, pid), line in items.items():
        if cart not in carts:
            rejected[(cart, pid)] = "no_cart"
        elif carts[cart]["user_id"] is None or str(carts[cart]["user_id"]) not in current:
            rejected[(cart, pid)] = "no_customer"
        elif str(pid) not in products:
            rejected[(cart, pid)] = "no_product"
        else:
            bound[(cart, pid)] = (current[str(carts[cart]["user_id"])][1], products[str(pid)], line)
    return bound, rejected


def test_fact_load_equals_plain_python(spark, folder):
    d = _last_date(folder)
    t = dt.datetime(d.year, d.month, d.day)
    bound, rejected = _bound_lines(folder, d, t)
    top = max(r["order_key"] for r in pq.read_table(f"{folder}/order_line_facts.parquet").to_pylist())
    expected = set()
    for i, (cart, pid) in enumerate(sorted(bound)):
        ck, pk, line = bound[(cart, pid)]
        gross, net = _money(line["total"]), _money(line["discounted_total"])
        expected.add((top + i + 1, str(cart), str(pid), ck, pk, int(d.strftime("%Y%m%d")), line["quantity"],
                      _money(line["price"]), gross - net, gross, net, "completed", "store_api", t))
    got = {tuple(r) for r in jobs.load_fact_orders(spark, folder).collect()}
    assert got == expected
    got_rejected = {(r["cart_id"], r["product_id"]): r["reason"] for r in jobs.rejected_fact_lines(spark, folder).collect()}
    assert got_rejected == rejected


def test_row_violations_equal_plain_python(spark, folder):
    from tillroll.model.quality import MAX_LENGTH, REQUIRED
    from tillroll.plans import reports

    expected = {}
    for table in ("customer_dimension", "product_dimension", "order_line_facts"):
        rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for col in REQUIRED[table]:
            expected[(table, col, "not_null")] = sum(r[col] is None for r in rows)
        for col, n in MAX_LENGTH[table].items():
            expected[(table, col, "max_length")] = sum(r[col] is not None and len(r[col]) > n for r in rows)
    got = {(r["table_name"], r["column_name"], r["rule"]): r["violations"]
           for r in reports.row_violations(spark, folder).collect()}
    assert got == expected
