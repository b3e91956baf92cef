"""Credentials in texts: assigned secrets, access identifiers and hex keys, and parts that only count together.

Strong matches are always reported. Weak ones (short assigned values, account names,
endpoints) are common in harmless text, so they are reported only if a complementary part
stands nearby in the same document: a secret near the account or endpoint it opens, or the
reverse. That link is an interval join: the starts and ends of parts are put into cells as wide as
the allowed distance, each cell keeps the first and last of every role, and a weak part looks at
the cells around its own start and end.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import configure, stored

# Kinds in the order used for spans that start together: pattern, group that is measured,
# smallest length of that group, role, and whether the match counts without company.
ASSIGNED = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)" + ASSIGNED, 2, 12, "secret", True),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 18, "login", True),
    "hex": (r"([0-9a-f]{16,})", 1, 16, "secret", True),
    "short": (r"(?i)(password|passwd|secret|token|api_?key)" + ASSIGNED, 2, 4, "secret", False),
    "account": (r"(?i)\b(user_?name|user|login|account|client_?id)" + ASSIGNED, 2, 3, "login", False),
    "endpoint": (r"""(?i)\b(https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb)://([^\x00-\x20"'<>]+)""", 2, 4, "login", False),
}
SCOPE = 300


def _spans(text: Column, kind: str) -> Column:
    """Array of (start, kind, end) of one kind's matches, in code points, end exclusive."""
    pattern, group, least, _, _ = KINDS[kind]
    order = list(KINDS).index(kind)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.slice(F.split(text, pattern, -1), 1, F.size(hits)), F.char_length).alias("gap"),
        F.transform(hits, F.char_length).alias("hit"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length).alias("value"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:int>>")
    placed = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + p["hit"]).alias("at"),
            F.concat(acc["found"], F.array(F.struct(
                (acc["at"] + p["gap"]).alias("start"), F.lit(order).alias("kind"),
                (acc["at"] + p["gap"] + p["hit"]).alias("end"), p["value"].alias("value")))).alias("found")))["found"]
    fits = F.filter(placed, lambda s: (s["value"] >= least) & ((s["value"] < KINDS["assign"][2]) if kind == "short" else F.lit(True)))
    return F.when(text.rlike(pattern), fits).otherwise(empty)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Return one row per document: id, text_hash, strong and linked
    (arrays of start, kind, end, value), strong_list, all_list.

    strong holds the matches that count alone, linked the weak ones with a complementary part that
    begins or ends within ``scope`` characters of them. NULL and empty texts have none. Rows that repeat an id
    are judged each on its own text.
    """
    configure(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    alone = [k for k, v in KINDS.items() if v[4]]
    weak = [k for k, v in KINDS.items() if not v[4]]
    found = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text")).select(
        "id", "text_hash", F.concat(*[_spans(F.col("text"), k) for k in alone]).alias("strong"),
        F.concat(*[_spans(F.col("text"), k) for k in weak]).alias("weak")), "secrets")
    key = ["id", "text_hash"]
    roles = F.array(*[F.lit(v[3]) for v in KINDS.values()])
    parts = (found.where(F.size("weak") > 0).select(*key, F.explode(F.concat("strong", "weak")).alias("part")).distinct()
             .select(*key, "part", F.get(roles, F.col("part.kind")).alias("role")))
    point = lambda place, side: F.struct(place.alias("at"), F.floor(place / scope).alias("cell"), F.lit(side).alias("side"))
    start, end = F.col("part.start"), F.col("part.end")
    cells = (parts.select(*key, "role", F.explode(F.array(point(start, "start"), point(end, "end"))).alias("x"))
             .groupBy(*key, "role", "x.cell", "x.side").agg(F.min("x.at").alias("first"), F.max("x.at").alias("last"))
             .withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
             .withColumn("role", F.when(F.col("role") == "secret", "login").otherwise("secret")))
    # A part may begin near another's start, end near its start, or begin near its end.
    looks = parts.where(F.col("part.kind") >= len(alone)).select(
        *key, "part", "role", F.explode(F.array(point(start, "start"), point(end, "start"), point(start, "end"))).alias("x")).select("*", "x.*")
    near = (F.abs(F.col("first") - F.col("p.at")) <= scope) | (F.abs(F.col("last") - F.col("p.at")) <= scope)
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"c.{c}")) for c in (*key, "role", "cell", "side")]
    linked = (looks.alias("p").join(cells.alias("c"), functools.reduce(Column.__and__, same) & near, "left_semi")
              .groupBy(*key).agg(F.collect_set("part").alias("linked")))
    matched = found.alias("f").join(linked.alias("l"), F.col("f.id").eqNullSafe(F.col("l.id"))
                                    & (F.col("f.text_hash") == F.col("l.text_hash")), "left")
    extra = F.coalesce(F.col("linked"), F.expr("slice(strong, 1, 0)"))
    return matched.select("f.id", "f.text_hash", "strong", extra.alias("linked"), _listed(F.col("strong")).alias("strong_list"),
                          _listed(F.concat("strong", extra)).alias("all_list"))


def kind_count(spans: str, kind: str) -> Column:
    """How many spans of one kind an array column of find_secrets holds."""
    number = list(KINDS).index(kind)
    return F.size(F.filter(F.col(spans), lambda s: s["kind"] == number)).cast("long")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """Replace every match that find_secrets reports by ``mark``; other columns and texts stay as they are.

    Overlapping matches become one mark. A NULL text stays NULL.
    """
    found = find_secrets(docs, id_col, text_col)
    places = (found.select("id", "text_hash", F.array_sort(F.concat("strong", "linked")).alias("spans"))
              .where(F.size("spans") > 0).dropDuplicates(["id", "text_hash"]))
    text = F.col(f"d.{text_col}")
    joined = docs.alias("d").join(places.alias("s"), F.col(f"d.{id_col}").eqNullSafe(F.col("s.id"))
                                  & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("s.text_hash")), "left")
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = F.aggregate("s.spans", begin, lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(F.struct(
        F.when(s["start"] < acc["at"], acc["text"]).otherwise(
            F.concat(acc["text"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))).alias("text"),
        s["end"].alias("at"))), lambda acc: F.concat(acc["text"], F.substring(text, acc["at"] + 1, F.char_length(text))))
    clean = F.when(F.col("s.spans").isNull(), text).otherwise(cut)
    return joined.select(*[clean.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns])
