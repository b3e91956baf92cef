"""Remove lines that many documents repeat, in a way that later additions and deletions can undo.

An index of a corpus has two parts. The references are exact: one row for every document and
distinct long line in it, and one with the opposite sign once the document is deleted; they add up to
the number of documents that hold a line now. Cuckoo filters, cut into shards by the line's hash,
remember in two bytes each which lines are repeated often enough to go. Unlike a Bloom filter they
can forget a line again when deletions make it rare.

Cleaning sends the filters to the references: only lines that pass are counted exactly, and all but
one of the documents that hold a repeated line lose it. Texts are kept as they came, so a line
comes back by itself when the documents that repeated it are gone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import LOWER, WHITE, blocks, mixed, prefix_sums, prepare, span_hashes, text_bytes
from tillroll.session import stored

NEWLINE = 10
BUCKETS, SLOTS = 1 << 13, 4
SHARD_KEYS = BUCKETS * SLOTS * 3 // 4  # lines in a shard before the filters are dealt anew over more shards
SENT_SHARDS = 1024  # filters sent to every task, 64 KB each; lines of other shards are all counted exactly


class LineIndex(NamedTuple):
    """references: (key, id, change). filters: (shard, slots, used). A line in ``least`` documents counts as repeated."""

    references: DataFrame
    filters: DataFrame
    shard_bits: int
    least: int
    shortest: int


class Lines(NamedTuple):
    """Lines of several texts: bytes with a newline after each text, line bounds, text number, key and whether it is long."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    keys: np.ndarray
    long: np.ndarray


def split_lines(column: pa.Array, shortest: int) -> Lines:
    """All lines of the texts. A key stands for the line without white space at its ends and with A-Z in lower case."""
    raw, edges = text_bytes(column)
    data = np.insert(raw, edges[1:], NEWLINE)
    ends = np.flatnonzero(data == NEWLINE)
    starts = np.append(0, ends[:-1] + 1)[:len(ends)]
    solid = np.flatnonzero(~WHITE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = first < last
    begin, end = starts.copy(), starts.copy()
    begin[full], end[full] = solid[first[full]], solid[last[full] - 1] + 1
    characters = np.append(0, np.cumsum(data >> 6 != 2))
    keys = span_hashes(prefix_sums(LOWER[data]), begin, end).view(np.int64)
    text = np.searchsorted(edges[:-1] + np.arange(len(edges) - 1), starts, "right") - 1
    return Lines(data, starts, ends, text, keys, characters[end] - characters[begin] >= shortest)


# Cuckoo filters: a line's mark of two bytes lies in one of two buckets, and each bucket follows from the other and the mark.
def _marks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    wide = mixed(keys.view(np.uint64))
    return np.maximum(wide >> np.uint64(48), 1).astype(np.uint16), (wide & np.uint64(BUCKETS - 1)).astype(np.int64)


def _other(bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
    return bucket ^ (mixed(mark.astype(np.uint64)) & np.uint64(BUCKETS - 1)).astype(np.int64)


def holds(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter. A key that was added always is."""
    mark, bucket = _marks(keys)
    return ((slots[bucket] == mark[:, None]) | (slots[_other(bucket, mark)] == mark[:, None])).any(axis=1)


def add(slots: np.ndarray, keys: np.ndarray) -> None:
    """Put distinct keys into a filter, moving marks of full buckets to their other bucket."""
    draw = np.random.default_rng(len(keys))
    mark, bucket = _marks(keys)
    for _ in range(10_000):
        if not len(mark):
            return
        turn = np.unique(bucket, return_index=True)[1]  # one mark a bucket at a time
        at, new = bucket[turn], mark[turn]
        free = slots[at] == 0
        slot = np.where(free.any(axis=1), free.argmax(axis=1), draw.integers(0, SLOTS, len(at)))
        moved = slots[at, slot]
        slots[at, slot] = new
        out = moved != 0
        mark = np.concatenate([np.delete(mark, turn), moved[out]])
        bucket = np.concatenate([np.delete(bucket, turn), _other(at[out], moved[out])])
    raise ValueError("a filter is too full")


def remove(slots: np.ndarray, keys: np.ndarray) -> None:
    """Take keys out that were added before."""
    mark, bucket = _marks(keys)
    for m, *homes in zip(mark, bucket, _other(bucket, mark)):
        for home in homes:
            here = np.flatnonzero(slots[home] == m)
            if len(here):
                slots[home, here[0]] = 0
                break


def _references(docs: DataFrame, id_col: str, text_col: str, shortest: int) -> DataFrame:
    """(key, id, change) with change 1 for every row and distinct long line in it."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            lines = split_lines(block.column("text"), shortest)
            text, keys = lines.text[lines.long], lines.keys[lines.long]
            once = np.unique(keys.view(np.uint64) ^ mixed(text.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[once]), block.column("id").take(pa.array(text[once])), pa.array(np.ones(len(once), np.int32))],
                ["key", "id", "change"])

    return rows.mapInArrow(find, rows.select(F.lit(0).cast("long").alias("key"), "id", F.lit(0).alias("change")).schema)


def _apply(index: LineIndex, changes: DataFrame) -> LineIndex:
    """Add stored changes to the references, and lines that became repeated, or no longer are, to the filters or out of them."""
    total = changes.groupBy("key").agg(F.sum("change").alias("now"))
    before = index.references.join(total, "key", "left_semi").groupBy("key").agg(F.sum("change").alias("before"))
    was = F.coalesce("before", F.lit(0))
    moved = stored(total.join(before, "key", "left").select(
        "key", (was >= index.least).alias("was"), (was + F.col("now") >= index.least).alias("repeated")).where("was != repeated"), "moved")
    grown = index._replace(references=index.references.unionByName(changes))
    held = index.filters.agg(F.coalesce(F.sum("used"), F.lit(0))).first()[0] + moved.where("repeated").count()
    if held > SHARD_KEYS << index.shard_bits:
        return _dealt_anew(grown, held)
    return grown._replace(filters=_updated(index.filters, moved, index.shard_bits))


def _dealt_anew(index: LineIndex, held: int) -> LineIndex:
    """The index with filters made from the references, in so many shards that they are half full."""
    bits = (2 * held // SHARD_KEYS).bit_length()
    repeated = index.references.groupBy("key").agg(F.sum("change").alias("n")).where(F.col("n") >= index.least)
    fresh = _updated(index.filters.limit(0), repeated.select("key", F.lit(True).alias("repeated")), bits)
    return index._replace(filters=fresh, shard_bits=bits)


def _updated(filters: DataFrame, moved: DataFrame, shard_bits: int) -> DataFrame:
    """Filters after lines were added (repeated) or removed, one task for each shard that changed."""
    shard = F.shiftrightunsigned("key", 64 - shard_bits).cast("int") if shard_bits else F.lit(0)

    def update(old: pa.Table, changes: pa.Table) -> pa.Table:
        slots = np.zeros((BUCKETS, SLOTS), np.uint16)
        if len(old):
            slots[:] = np.frombuffer(old.column("slots")[0].as_py(), np.uint16).reshape(BUCKETS, SLOTS)
        if len(changes):
            keys, repeated = changes.column("key").to_numpy(), changes.column("repeated").to_numpy()
            remove(slots, keys[~repeated])
            add(slots, keys[repeated])
        number = (old if len(old) else changes).column("shard")[:1].combine_chunks()
        return pa.table([number, pa.array([slots.tobytes()], pa.binary()), pa.array([int((slots > 0).sum())])], ["shard", "slots", "used"])

    changes = moved.select(shard.alias("shard"), "key", "repeated")
    return stored(filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(update, filters.schema), "filters")


def index_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 3, shortest: int = 20) -> LineIndex:
    """Index documents by their lines of ``shortest`` characters or more; those in ``least`` documents are repeated."""
    spark = prepare(docs.sparkSession)
    references = stored(_references(docs, id_col, text_col, shortest), "references")
    none = spark.createDataFrame([], "shard int, slots binary, used long")
    return _apply(LineIndex(references.limit(0), none, 0, least, shortest), references)


def insert(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index with more documents. A row counts as a document, also when its id or text is there already."""
    return _apply(index, stored(_references(docs, id_col, text_col, index.shortest), "references"))


def delete(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents listed in the first column of ``ids``. Unknown and NULL ids change nothing."""
    gone = ids.select(F.col(ids.columns[0]).alias("id")).distinct()
    back = index.references.join(gone, "id", "left_semi").groupBy("key", "id").agg((-F.sum("change")).cast("int").alias("change"))
    return _apply(index, stored(back.where("change != 0"), "references"))


def clean(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n_lines, n_dropped, kept) for each of ``docs``, which the index covers.

    A repeated line stays only in the largest id that holds it, wherever it stands there. The lines left
    are joined by newlines. A NULL or empty text is one empty line. Each row counts as a document;
    rows that share an id lose the same lines, and NULL is smaller than every id.
    """
    spark = prepare(docs.sparkSession)
    sent = {r["shard"]: r["slots"] for r in index.filters.where(F.col("shard") < SENT_SHARDS).collect()}
    shared, bits = spark.sparkContext.broadcast(sent), index.shard_bits

    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {k: np.frombuffer(v, np.uint16).reshape(BUCKETS, SLOTS) for k, v in shared.value.items()}
        for batch in batches:
            keys = batch.column("key").to_numpy()
            shard = (keys.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
            passed = shard >= SENT_SHARDS
            order = np.argsort(shard, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                if len(part) and shard[part[0]] in filters:
                    passed[part] = holds(filters[shard[part[0]]], keys[part])
            yield batch.filter(pa.array(passed))

    likely = index.references.mapInArrow(pass_on, index.references.schema)
    held = stored(likely.groupBy("key", "id").agg(F.sum("change").alias("n")).where("n > 0"), "held")
    repeated = held.groupBy("key").agg(F.sum("n").alias("docs"), F.max("id").alias("last")).where(F.col("docs") >= index.least)
    lost = (held.join(repeated, "key").where(~F.col("id").eqNullSafe(F.col("last")))
            .groupBy("id").agg(F.collect_list("key").alias("lost")).withColumnRenamed("id", "of"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined = rows.join(lost, F.col("id").eqNullSafe(F.col("of")), "left").select("id", "text", "lost")
    shortest = index.shortest

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield _without(block, shortest)

    shape = joined.select("id", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"), F.lit("").alias("kept"))
    return joined.mapInArrow(cut, shape.schema)


def _without(block: pa.RecordBatch, shortest: int) -> pa.RecordBatch:
    """Texts of a block without the lines whose keys their column ``lost`` lists."""
    lines, n = split_lines(block.column("text"), shortest), block.num_rows
    keep = np.ones(len(lines.keys), bool)
    edges = np.searchsorted(lines.text, np.arange(n + 1))
    for i in np.flatnonzero(block.column("lost").is_valid()):
        a, b = edges[i], edges[i + 1]
        keep[a:b] = ~(lines.long[a:b] & np.isin(lines.keys[a:b], block.column("lost")[i].values.to_numpy()))
    mask = np.repeat(keep, lines.ends - lines.starts + 1)
    final = np.flatnonzero(keep)  # the last line kept of each text has no newline
    final = final[np.append(lines.text[final][1:] != lines.text[final][:-1], True)[:len(final)]]
    mask[lines.ends[final]] = False
    sizes = np.add.reduceat(mask, lines.starts[edges[:-1]], dtype=np.int64)
    offsets = np.append(0, np.cumsum(sizes))
    kept = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(offsets), pa.py_buffer(lines.data[mask])])
    counts = [np.bincount(lines.text, minlength=n), np.bincount(lines.text, ~keep, n).astype(np.int64)]
    return pa.RecordBatch.from_arrays([block.column("id"), *map(pa.array, counts), kept.cast(pa.string())], ["id", "n_lines", "n_dropped", "kept"])
