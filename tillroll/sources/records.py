"""Record specs and strict parsing of the API's JSON records.

Every leaf is read as text and then cast, so that a number may arrive as a JSON number or a
numeric string, integer fields accept whole values (4, 4.0, "4"), and a fractional or
non-numeric value is detected instead of silently truncated or nulled. Unknown fields are
ignored; missing ones are NULL.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_date, utc_wall_time
from tillroll.functions.numbers import breaks_double, breaks_long, strict_double, strict_long
from tillroll.functions.text import join_tags

UNPARSEABLE = "unparseable"
MISSING_ID = "missing_id"
BAD_NUMBER = "bad_number"
END_MARK = "_end of record"


@dataclass(frozen=True)
class Field:
    """One source field: JSON path, silver column name and kind of value."""

    path: str
    name: str
    kind: str = "text"  # text | double | long | date | timestamp | tags


@dataclass(frozen=True)
class RecordSpec:
    entity: str
    key: Field
    fields: tuple[Field, ...]
    lines_path: str | None = None
    line_key: Field | None = None
    line_fields: tuple[Field, ...] = ()
    # Top-level fields a record of this entity is expected to carry.
    expected_fields: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.key.name] + [f.name for f in self.fields]


PRODUCT = RecordSpec(
    entity="products",
    key=Field("id", "product_id", "long"),
    fields=(
        Field("title", "title"),
        Field("category", "category"),
        Field("brand", "brand"),
        Field("sku", "sku"),
        Field("price", "price", "double"),
        Field("discountPercentage", "discount_percentage", "double"),
        Field("rating", "rating", "double"),
        Field("stock", "stock", "long"),
        Field("weight", "weight", "double"),
        Field("dimensions.width", "width", "double"),
        Field("dimensions.height", "height", "double"),
        Field("dimensions.depth", "depth", "double"),
        Field("tags", "tags", "tags"),
        Field("warrantyInformation", "warranty_information"),
        Field("shippingInformation", "shipping_information"),
        Field("availabilityStatus", "availability_status"),
        Field("returnPolicy", "return_policy"),
        Field("minimumOrderQuantity", "minimum_order_quantity", "long"),
        Field("meta.createdAt", "created_at_source", "timestamp"),
        Field("meta.updatedAt", "updated_at_source", "timestamp"),
    ),
    # Top-level fields of a product record as the API documents them.
    expected_fields=(
        "id", "title", "description", "category", "price", "discountPercentage", "rating",
        "stock", "tags", "brand", "sku", "weight", "dimensions", "warrantyInformation",
        "shippingInformation", "availabilityStatus", "reviews", "returnPolicy",
        "minimumOrderQuantity", "meta", "images",
    ),
)

USER = RecordSpec(
    entity="users",
    key=Field("id", "user_id", "long"),
    fields=(
        Field("firstName", "first_name"),
        Field("lastName", "last_name"),
        Field("email", "email"),
        Field("phone", "phone"),
        Field("username", "username"),
        Field("age", "age", "long"),
        Field("gender", "gender"),
        Field("birthDate", "birth_date", "date"),
        Field("role", "role"),
        Field("university", "university"),
        Field("company.name", "company_name"),
        Field("company.department", "company_department"),
        Field("company.title", "company_title"),
        Field("address.address", "address"),
        Field("address.city", "city"),
        Field("address.state", "state"),
        Field("address.stateCode", "state_code"),
        Field("address.postalCode", "postal_code"),
        Field("address.country", "country"),
    ),
    # Top-level fields of a user record as the API documents them.
    expected_fields=(
        "id", "firstName", "lastName", "maidenName", "age", "gender", "email", "phone",
        "username", "password", "birthDate", "image", "bloodGroup", "height", "weight",
        "eyeColor", "hair", "ip", "address", "macAddress", "university", "bank", "company",
        "ein", "ssn", "userAgent", "crypto", "role",
    ),
)

CART = RecordSpec(
    entity="carts",
    key=Field("id", "cart_id", "long"),
    fields=(
        Field("userId", "user_id", "long"),
        Field("total", "total", "double"),
        Field("discountedTotal", "discounted_total", "double"),
        Field("totalProducts", "total_products", "long"),
        Field("totalQuantity", "total_quantity", "long"),
    ),
    lines_path="products",
    line_key=Field("id", "product_id", "long"),
    line_fields=(
        Field("title", "title"),
        Field("price", "price", "double"),
        Field("quantity", "quantity", "long"),
        Field("total", "total", "double"),
        Field("discountPercentage", "discount_percentage", "double"),
        Field("discountedTotal", "discounted_total", "double"),
    ),
    # Top-level fields of a cart record as the API documents them.
    expected_fields=(
        "id", "products", "total", "discountedTotal", "userId", "totalProducts", "totalQuantity",
    ),
)

SPECS = {spec.entity: spec for spec in (PRODUCT, USER, CART)}

# Top-level user fields that must never reach silver.
SENSITIVE_USER_FIELDS = ("password", "ssn", "ein", "ip", "macAddress", "bank", "crypto")


def _leaf_type(kind: str) -> str:
    return "array<string>" if kind == "tags" else "string"


def _struct_ddl(fields: list[Field]) -> str:
    """A DDL struct body for dotted paths, every leaf text (tags an array of text)."""
    tree: dict = {}
    for f in fields:
        parts = f.path.split(".")
        node = tree
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = _leaf_type(f.kind)

    def render(node: dict) -> str:
        items = []
        for name, sub in node.items():
            typ = f"struct<{render(sub)}>" if isinstance(sub, dict) else sub
            items.append(f"`{name}`: {typ}")
        return ", ".join(items)

    return render(tree)


def read_schema(spec: RecordSpec) -> str:
    """The from_json schema (DDL) of a record spec; only listed fields are read."""
    body = _struct_ddl([spec.key, *spec.fields])
    if spec.lines_path:
        line = _struct_ddl([spec.line_key, *spec.line_fields])
        body += f", `{spec.lines_path}`: array<struct<{line}>>"
    return f"struct<{body}>"


def _leaf(parent: Column, path: str) -> Column:
    c = parent
    for p in path.split("."):
        c = c.getField(p)
    return c


def typed(text: Column, kind: str) -> Column:
    if kind == "double":
        return strict_double(text)
    if kind == "long":
        return strict_long(text)
    if kind == "date":
        return calendar_date(text)
    if kind == "timestamp":
        return utc_wall_time(text)
    if kind == "tags":
        return join_tags(text)
    return text


def _breaks(text: Column, kind: str) -> Column:
    if kind == "double":
        return breaks_double(text)
    if kind == "long":
        return breaks_long(text)
    return F.lit(False)


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def line_breaks(spec: RecordSpec, line: Column) -> Column:
    """True when a line holds a bad number (a present but non-whole or non-numeric id too)."""
    conds = [_breaks(_leaf(line, f.path), f.kind) for f in spec.line_fields]
    conds.append(breaks_long(_leaf(line, spec.line_key.path)))
    return _any(conds)


@functools.lru_cache(maxsize=8)
def _checked_columns(spec: RecordSpec, context: SparkContext) -> list[Column]:
    """The rejection reason and the typed columns of a parsed record ``_j``.

    They consist of thousands of expressions, which take seconds to build, so they are built once for each context.
    """
    key_text = _leaf(F.col("_j"), spec.key.path)
    bad = [_breaks(_leaf(F.col("_j"), f.path), f.kind) for f in spec.fields]
    if spec.lines_path:
        lines = F.col("_j").getField(spec.lines_path)
        bad.append(F.coalesce(F.exists(lines, lambda l: line_breaks(spec, l)), F.lit(False)))
    reason = (
        F.when(F.col("_j").isNull(), F.lit(UNPARSEABLE))
        .when(strict_long(key_text).isNull(), F.lit(MISSING_ID))
        .when(_any(bad), F.lit(BAD_NUMBER))
    )
    cols = [reason.alias("reason"), typed(key_text, "long").alias(spec.key.name)]
    cols += [typed(_leaf(F.col("_j"), f.path), f.kind).alias(f.name) for f in spec.fields]
    if spec.lines_path:
        cols.append(F.col("_j").getField(spec.lines_path).alias("_lines"))
    return cols


def parse(spec: RecordSpec, landed: DataFrame) -> DataFrame:
    """Parse landed records; add the typed silver columns and a rejection ``reason``.

    ``landed`` holds at least ingestion_date, pos and record. The reason is the first rule
    that applies: 'unparseable' (not JSON, not an object, or followed by more text), 'missing_id' (id absent, null
    or not whole), 'bad_number' (a numeric field non-numeric or an integer field not whole,
    for carts also inside any line). Accepted records have a NULL reason. Carts keep their
    parsed lines, still as text, in ``_lines``.
    """
    # The record stands in an array before a marker, so that text after it shows in the same parse.
    marked = F.concat(F.lit("["), F.col("record"), F.lit(', {"%s": true}]' % END_MARK))
    found = F.from_json(marked, f"array<{read_schema(spec)[:-1]}, `{END_MARK}`: string>>")
    alone = (F.size(found) == 2) & (F.get(found, F.lit(1)).getField(END_MARK) == "true")
    parsed = landed.select("*", F.when(alone, F.get(found, F.lit(0))).alias("_j"))
    return parsed.select(*landed.columns, *_checked_columns(spec, landed.sparkSession.sparkContext))
