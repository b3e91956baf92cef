"""A plain-Python statement of the refine rules, used as a brute-force check of the Spark jobs
on small tables: json.loads per record, dictionaries and sorting, no Spark."""

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

PRODUCT_FIELDS = [
    ("title", "title", "text"), ("category", "category", "text"), ("brand", "brand", "text"), ("sku", "sku", "text"),
    ("price", "price", "double"), ("discountPercentage", "discount_percentage", "double"),
    ("rating", "rating", "double"), ("stock", "stock", "long"), ("weight", "weight", "double"),
    ("dimensions.width", "width", "double"), ("dimensions.height", "height", "double"),
    ("dimensions.depth", "depth", "double"), ("tags", "tags", "tags"),
    ("warrantyInformation", "warranty_information", "text"), ("shippingInformation", "shipping_information", "text"),
    ("availabilityStatus", "availability_status", "text"), ("returnPolicy", "return_policy", "text"),
    ("minimumOrderQuantity", "minimum_order_quantity", "long"),
]
USER_FIELDS = [
    ("firstName", "first_name", "text"), ("lastName", "last_name", "text"), ("email", "email", "text"),
    ("phone", "phone", "text"), ("username", "username", "text"), ("age", "age", "long"), ("gender", "gender", "text"),
    ("role", "role", "text"), ("university", "university", "text"), ("company.name", "company_name", "text"),
    ("company.department", "company_department", "text"), ("company.title", "company_title", "text"),
    ("address.address", "address", "text"), ("address.city", "city", "text"), ("address.state", "state", "text"),
    ("address.stateCode", "state_code", "text"), ("address.postalCode", "postal_code", "text"),
    ("address.country", "country", "text"),
]
CART_FIELDS = [
    ("userId", "user_id", "long"), ("total", "total", "double"), ("discountedTotal", "discounted_total", "double"),
    ("totalProducts", "total_products", "long"), ("totalQuantity", "total_quantity", "long"),
]
LINE_FIELDS = [
    ("title", "title", "text"), ("price", "price", "double"), ("quantity", "quantity", "long"),
    ("total", "total", "double"), ("discountPercentage", "discount_percentage", "double"),
    ("discountedTotal", "discounted_total", "double"),
]
FIELDS = {"products": PRODUCT_FIELDS, "users": USER_FIELDS, "carts": CART_FIELDS}
KEYS = {"products": "product_id", "users": "user_id", "carts": "cart_id"}
FEEDS = {"products": "product_feed", "users": "user_feed", "carts": "cart_feed"}

BAD = object()


def _get(obj, path):
    for p in path.split("."):
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _number(v):
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return BAD
    try:
        return Decimal(str(v).strip())
    except InvalidOperation:
        return BAD


def as_double(v):
    d = _number(v)
    if d is None or d is BAD:
        return d
    return float(d)


def as_long(v):
    d = _number(v)
    if d is None or d is BAD:
        return d
    if not d.is_finite() or d != d.to_integral_value() or abs(d) >= 2 ** 63:
        return BAD
    return int(d)


def _convert(v, kind):
    if kind == "double":
        return as_double(v)
    if kind == "long":
        return as_long(v)
    if kind == "tags":
        return ",".join(x for x in v if isinstance(x, str)) if isinstance(v, list) else ""
    return _text(v)


def parse(entity, text):
    """(reason, row) for one record text; row holds the silver columns except ingested_at."""
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return "unparseable", None
    if not isinstance(obj, dict):
        return "unparseable", None
    key = as_long(obj.get("id"))
    if key is None or key is BAD:
        return "missing_id", None
    row = {KEYS[entity]: key}
    bad = False
    for path, name, kind in FIELDS[entity]:
        val = _convert(_get(obj, path), kind)
        if val is BAD:
            bad = True
            val = None
        row[name] = val
    if entity == "carts":
        lines = obj.get("products")
        row["_lines"] = []
        for item in lines if isinstance(lines, list) else []:
            item = item if isinstance(item, dict) else {}
            line_id = as_long(item.get("id"))
            if line_id is BAD:
                bad = True
            line = {"product_id": None if line_id is BAD else line_id}
            for path, name, kind in LINE_FIELDS:
                val = _convert(item.get(path), kind)
                if val is BAD:
                    bad = True
                    val = None
                line[name] = val
            row["_lines"].append(line)
    if entity == "users":
        row["birth_date"] = _date(obj.get("birthDate"))
    if entity == "products":
        row["created_at_source"] = _timestamp(_get(obj, "meta.createdAt"))
        row["updated_at_source"] = _timestamp(_get(obj, "meta.updatedAt"))
    return ("bad_number" if bad else None), row


def _timestamp(v):
    """ISO text as UTC wall time; no zone means UTC; anything else None."""
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v.strip())
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _date(v):
    if not isinstance(v, str):
        return None
    m = re.fullmatch(r"\s*(\d{4})-(\d{1,2})-(\d{1,2})\s*", v)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def latest_landings(folder, entity):
    """{date: [(pos, record)]} of the latest landing of each date."""
    t = pq.read_table(f"{folder}/{FEEDS[entity]}.parquet").to_pylist()
    best = {}
    for r in t:
        k = (r["landed_at"], r["landing_id"])
        if r["ingestion_date"] not in best or k > best[r["ingestion_date"]]:
            best[r["ingestion_date"]] = k
    out = {}
    for r in t:
        if (r["landed_at"], r["landing_id"]) == best[r["ingestion_date"]]:
            out.setdefault(r["ingestion_date"], []).append((r["pos"], r["record"]))
    return out


def silver(folder, entity):
    """{(date, id): row} of silver rows (greatest accepted pos wins), plus per-date stats."""
    out, stats = {}, {}
    for d, recs in latest_landings(folder, entity).items():
        chosen = {}
        accepted = 0
        for pos, text in recs:
            reason, row = parse(entity, text)
            if reason is None:
                accepted += 1
                k = row[KEYS[entity]]
                if k not in chosen or pos >= chosen[k][0]:
                    chosen[k] = (pos, row)
        for k, (_, row) in chosen.items():
            out[(d, k)] = row
        stats[d] = (accepted, len(chosen))
    return out, stats


def cart_items(folder):
    """{(date, cart_id, product_id): line} from every accepted delivery, last line wins."""
    out = {}
    for d, recs in latest_landings(folder, "carts").items():
        best = {}
        for pos, text in recs:
            reason, row = parse("carts", text)
            if reason is not None:
                continue
            for i, line in enumerate(row["_lines"]):
                if line["product_id"] is None:
                    continue
                k = (row["cart_id"], line["product_id"])
                if k not in best or (pos, i) >= best[k][0]:
                    best[k] = ((pos, i), line)
        for (cart, prod), (_, line) in best.items():
            out[(d, cart, prod)] = line
    return out


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12)
    return a == b
