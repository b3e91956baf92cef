"""Mix sources to target weights: how often each document is taken so that every source meets its share.

A source that should give 1.3 times its words gives every document 1.3 times in expectation:
once, and once more for a random part of them. Which part is drawn by pivotal rounding: two
documents with fractional chances exchange words until one of them is decided, so the words
taken from a source stay on target through every exchange. Documents are settled in small
groups; each group hands one undecided document up to the next level of a reduction tree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordinals import assign_ordinals
from tillroll.session import configure, stored

WEIGHTS = (5, 2, 1)
FAN_IN = 64


def word_count(text: Column) -> Column:
    """Number of words (runs of characters other than ASCII white space); NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, source: str, size: str, weights: Sequence[int] = WEIGHTS,
                   total_share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """Return (source, rank, documents, source_size, target) with the words each source should give.

    Sources ordered by name, NULL last, take the ``weights`` in turn and share ``total_share`` of
    all words by them. No target exceeds ``most_copies`` times its source; what is cut off goes
    to the others by weight until none is above.
    """
    sources = assign_ordinals(
        sized.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("documents"), F.sum(size).alias("source_size")),
        [F.col("source").isNull(), "source"], "rank")
    weight = F.get(F.array(*[F.lit(w) for w in weights]), ((F.col("rank") - 1) % len(weights)).cast("int"))
    sources = stored(sources.withColumn("weight", weight), "sources")
    top = F.col("source_size") * most_copies
    words = Fraction(total_share) * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:
        capped = F.col("weight") * level > top if full is not None else F.lit(False)
        full_words, open_weight, found = sources.agg(
            F.sum(F.when(capped, top).otherwise(0)), F.sum(F.when(capped, 0).otherwise(F.col("weight"))),
            F.sum(capped.cast("int"))).first()
        if not open_weight or found == full:
            break
        level, full = float((words - full_words) / open_weight), found
    return sources.select("source", "rank", "documents", "source_size",
                          F.least(F.col("weight") * level, top.cast("double")).alias("target"))


def _settle(members: Column, seed: int) -> Column:
    """Fold a group of undecided documents into one undecided document and the decided rest.

    A member has id, size and chance. Words move from one to the other, in a direction drawn so
    that every chance keeps its expected value, until one chance is 0 or 1.
    """
    def duel(acc: Column, b: Column) -> Column:
        a = acc["open"]
        up = F.least(a["size"] * (1 - a["chance"]), b["size"] * b["chance"])  # words a can gain from b
        down = F.least(a["size"] * a["chance"], b["size"] * (1 - b["chance"]))
        draw = F.pmod(F.xxhash64(a["id"], b["id"], F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
        gain = draw * (up + down) < down
        a_done = F.when(gain, a["size"] * (1 - a["chance"]) <= b["size"] * b["chance"]).otherwise(
            a["size"] * a["chance"] <= b["size"] * (1 - b["chance"]))
        moved = F.when(gain, up).otherwise(-down)
        a_next = F.struct(a["id"].alias("id"), a["size"].alias("size"), (a["chance"] + moved / a["size"]).alias("chance"))
        b_next = F.struct(b["id"].alias("id"), b["size"].alias("size"), (b["chance"] - moved / b["size"]).alias("chance"))
        taken = lambda x, more: F.struct(x["id"].alias("id"), more.alias("more"))
        return F.struct(F.when(a_done, b_next).otherwise(a_next).alias("open"),
                        F.concat(acc["done"], F.array(F.when(a_done, taken(a, gain)).otherwise(taken(b, ~gain)))).alias("done"))

    first = F.struct(F.get(members, F.lit(0)).alias("open"), F.filter(
        F.transform(members, lambda m: F.struct(m["id"].alias("id"), F.lit(False).alias("more"))), lambda m: F.lit(False)).alias("done"))
    return F.aggregate(F.slice(members, F.lit(2), F.size(members)), first, duel)


def round_chances(units: DataFrame, seed: int = 0) -> DataFrame:
    """Return (part, id, more): whether each unit is taken once more.

    ``units`` has part, n (units in the part), id, size (above 0) and chance (between 0 and 1);
    ids are distinct within a part. The words taken in a part differ from their expected number by
    less than the size of one unit. The draws depend on ids and seed alone, so reruns agree.
    """
    level, decided, number = units, [], 0
    largest = units.agg(F.max("n")).first()[0] or 0
    while largest:
        groups = F.ceil(F.col("n") / FAN_IN)
        member = F.struct("id", F.col("size").cast("double").alias("size"), F.col("chance").cast("double").alias("chance"))
        settled = stored(level.withColumn("groups", groups)
                         .groupBy("part", "groups", F.pmod(F.xxhash64("id", F.lit(seed), F.lit(number)), "groups").alias("group"))
                         .agg(F.array_sort(F.collect_list(member)).alias("members"))
                         .select("part", F.col("groups").alias("n"), _settle(F.col("members"), seed + number).alias("s")), "rounding")
        decided.append(settled.select("part", F.explode("s.done").alias("d")).select("part", "d.id", "d.more"))
        level = settled.select("part", "n", "s.open.id", "s.open.size", "s.open.chance")
        number += 1
        if largest <= FAN_IN:
            break
        largest = math.ceil(largest / FAN_IN)
    last = level.select("part", "id", (F.col("chance") >= 0.5).alias("more"))
    for part in decided:
        last = last.union(part)
    return last


def mix(docs: DataFrame, source: str = "source", id_col: str = "doc_id", text_col: str = "text",
        weights: Sequence[int] = WEIGHTS, total_share: float = 1.5, most_copies: int = 2, seed: int = 0) -> DataFrame:
    """Return one row per document: id, source, size, source_size, target and copies.

    size counts words. copies (0 to ``most_copies``) says how often the mix takes the document.
    Documents without words, which cost nothing, and documents without an id are taken once. Rows
    that repeat an id within a source are taken or left together.
    """
    configure(docs.sparkSession)
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    targets = stored(source_targets(sized, "source", "size", weights, total_share, most_copies), "targets")
    rows = (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("d.*", "rank", "documents", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")))
    part = F.col("rate") - F.floor("rate")
    units = (rows.where((F.col("size") > 0) & (part > 0)).groupBy(F.col("rank").alias("part"), "id")
             .agg(F.sum("size").alias("size"), F.first(part).alias("chance"), F.first("documents").alias("n")))
    extra = round_chances(units.where("id IS NOT NULL"), seed)
    taken = rows.alias("r").join(extra.alias("e"), (F.col("r.rank") == F.col("e.part")) & (F.col("r.id") == F.col("e.id")), "left")
    copies = F.floor("rate") + F.coalesce(F.col("more"), F.lit(False)).cast("int")
    return taken.select("r.id", "r.source", "r.size", "source_size", "target",
                        F.when((F.col("r.size") == 0) | F.col("r.id").isNull(), 1).otherwise(copies).cast("int").alias("copies"))
