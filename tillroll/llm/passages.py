"""Remove passages that occur more than once in a corpus, in other documents or in the same one.

Strings of a fixed length are compared by names (64-bit hashes) of many neighbours at once. Each
string has an anchor, the place in it where a short part has the smallest hash, so equal strings have
their anchors at the same distance. Neighbours with one anchor form a run. An anchor found once
settles its run: nothing in it repeats. Runs with equal texts repeat whole. Where runs with equal anchors
have different texts, one run of each text is cut into pieces, and these are compared again in the
same way, down to single strings. The texts are stored once, in buckets, so that these findings move and the
texts do not.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import blocks, mixed, powers, prefix_sums, prepare, span_hashes, text_bytes
from tillroll.session import new_workspace, stored

ANCHOR_BYTES = 32
PIECES = (16, 1)  # strings compared at once where whole runs disagree
PLACE = "first int, last int, anchor int"


class Groups(NamedTuple):
    """Groups of neighbouring strings: where the first and the last start, and their anchor."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def _runs(edges: np.ndarray, sums: np.ndarray, length: int) -> Groups:
    """All strings of ``length`` bytes inside the texts, those with the same anchor together."""
    size = len(sums) - 1
    if size < length:
        return Groups(*np.zeros((3, 0), np.int64))
    hashes = mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * powers(len(sums), inverse=True)[:-ANCHOR_BYTES])
    # Hash above, place below: the minimum also tells where it stands, the leftmost of equal ones.
    low = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    step, reach = 1, length - ANCHOR_BYTES + 1
    while 2 * step <= reach:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    low = np.minimum(low[:len(low) - (reach - step)], low[reach - step:])
    ends = np.repeat(edges[1:], np.diff(edges))[:len(low)]
    starts = np.flatnonzero(np.arange(length, length + len(low)) <= ends)
    anchors = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchors, prepend=-1))
    return Groups(starts[new], starts[np.append(new[1:], len(starts))[:len(new)] - 1], anchors[new])


def _pieces(runs: Groups, width: int) -> tuple[Groups, np.ndarray]:
    """Cut groups every ``width`` strings, counted from the anchor. Also where each whole piece would end."""
    nearest = (runs.anchor - runs.last) // width
    count = (runs.anchor - runs.first) // width - nearest + 1
    owner = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(owner)) - (np.cumsum(count) - count - nearest)[owner]
    right = runs.anchor[owner] - number * width
    cut = Groups(np.maximum(right - width + 1, runs.first[owner]), np.minimum(right, runs.last[owner]), runs.anchor[owner])
    return cut, right


def _named(block: pa.RecordBatch, length: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, Groups]:
    """Key, name, text number and place of every group. Equal strings lie in groups with equal keys.

    width 0: runs of all strings. Otherwise pieces of the groups listed in the column ``open``.
    """
    data, edges = text_bytes(block.column("text"))
    sums = prefix_sums(data)
    if width:
        lists = block.column("open")
        base = np.repeat(edges[:-1], pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        flat = lists.flatten()
        groups, right = _pieces(Groups(*(base + flat.field(i).to_numpy() for i in range(3))), width)
        keys = span_hashes(sums, right, right - width + 1 + length)  # the bytes that all strings of a piece share
    else:
        groups = _runs(edges, sums, length)
        keys = span_hashes(sums, groups.anchor, groups.anchor + ANCHOR_BYTES)
    names = span_hashes(sums, groups.first, groups.last + length)
    text = np.searchsorted(edges, groups.first, "right") - 1
    return keys.view(np.int64), names.view(np.int64), text, Groups(*(x - edges[text] for x in groups))


def _repeated(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Groups whose key stands elsewhere too. Where the texts of such groups differ, ``name`` tells them apart."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keys, names, *_ = _named(block, length, width)
            if len(keys):
                order = np.argsort(keys)
                keys, names = keys[order], names[order]
                new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                columns = keys[new], np.minimum.reduceat(names, new), np.maximum.reduceat(names, new), np.diff(np.append(new, len(keys)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "low", "high", "times"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keys, names, text, groups = _named(block, length, width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(names), block.column("row").take(pa.array(text)), *(pa.array(x.astype(np.int32)) for x in groups)],
                ["key", "name", "row", *Groups._fields])

    # Stored, so that adaptive execution can split a key with many rows in the join.
    known = stored(texts.drop("row", "part").mapInArrow(count, "key long, low long, high long, times long").groupBy("key")
                   .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("times").alias("times"))
                   .where("times > 1").select("key", (F.col("low") != F.col("high")).alias("mixed")), "keys")
    return (texts.drop("part").mapInArrow(place, f"key long, name long, row long, {PLACE}").join(known, "key")
            .select(F.when(F.col("mixed"), F.col("name")).alias("name"), "row", *Groups._fields))


def _in_buckets(texts: DataFrame) -> DataFrame:
    """Store texts under the checkpoint root, each task's rows in one bucket, for joins that leave them in place."""
    spark = texts.sparkSession
    # Lets a join on (part, row) use buckets of part alone.
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    name = f"texts_{uuid.uuid4().hex[:12]}"
    (texts.withColumn("part", F.shiftright("row", 33)).write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "part")
     .option("path", new_workspace(spark, "texts")).option("compression", "zstd").saveAsTable(name))
    return spark.table(name)


def _with_groups(texts: DataFrame, groups: DataFrame, name: str, how: str) -> DataFrame:
    """Texts with the list of their groups."""
    listed = (groups.withColumn("part", F.shiftright("row", 33)).groupBy("part", "row")
              .agg(F.collect_list(F.struct(*Groups._fields)).alias(name)))
    return texts.join(listed.hint("shuffle_hash"), ["part", "row"], how)


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Return (id, n_bytes, n_removed, n_spans, kept) for every document, kept being the bytes left.

    A byte goes if it lies in a string of ``length`` bytes (at least 48) that also starts anywhere
    else; all strings are judged on the texts as given, and none crosses from one document to the
    next. NULL and empty texts, and texts shorter than ``length``, lose nothing. Rows that repeat an
    id and a text are copies of each other. The result reads a table texts_<number> of the session's catalog.
    """
    prepare(docs.sparkSession)
    texts = _in_buckets(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "row", F.monotonically_increasing_id()))
    settled, unsettled = [], texts.select("part", "row", "text")
    for width in (0, *PIECES):
        found = stored(_repeated(unsettled, length, width), "repeats")
        differing = found.where("name is not null")
        by_name = stored(differing.groupBy("name").agg(
            F.count("*").alias("times"), F.min(F.struct("row", *Groups._fields)).alias("one")), "names")
        settled += [found.where("name is null").drop("name"),
                    differing.join(by_name.where("times > 1").select("name"), "name", "left_semi").drop("name")]
        unsettled = _with_groups(texts.select("part", "row", "text"), by_name.select("one.*"), "open", "inner")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, edges = text_bytes(block.column("text"))
            rows = []
            for a, b, groups in zip(edges[:-1], edges[1:], block.column("groups")):
                change = np.zeros(b - a + 1, np.int64)
                if groups.is_valid:
                    np.add.at(change, groups.values.field("first").to_numpy(), 1)
                    np.add.at(change, groups.values.field("last").to_numpy() + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
                rows.append((int(b - a), int(gone.sum()), spans, data[a:b][~gone].tobytes()))
            sizes, removed, spans, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = _with_groups(texts, functools.reduce(DataFrame.union, settled), "groups", "left").select("id", "text", "groups")
    shape = joined.select("id", *[F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")], F.lit(b"").alias("kept"))
    return joined.mapInArrow(cut, shape.schema)
