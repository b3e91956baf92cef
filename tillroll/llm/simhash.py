"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint of 64 bits is cut into so few segments that two fingerprints within the allowed
distance have a segment that differs in one bit at most. Every fingerprint is indexed under
each of its segments with each single bit left out, so such a pair meets under an equal key;
the full distance then decides. Equal fingerprints are indexed once, and the members of one
key are joined by as many links as connect them, never by all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.texts import blocks, prepare, text_bytes
from tillroll.operators.graph import link_components
from tillroll.session import stored

HASH_SEED = 42


def _text_fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """SimHash of every text: a bit is set if it is set in over half of the shingle hashes."""
    hashes, counts = [], []
    for text in texts:
        words = text.lower().split()
        joined = b" ".join(words)
        if len(words) <= shingle:
            found = [xxh64_intdigest(joined, HASH_SEED)] if words else []
        else:
            blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
            starts = [0, *(blanks[:len(words) - shingle] + 1).tolist()]
            ends = [*blanks[shingle - 1:].tolist(), len(joined)]
            found = [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)]
        hashes += found
        counts.append(len(found))
    n = np.array(counts)
    set_bits = np.zeros((len(n), 64), dtype=np.int64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        begin = np.cumsum(n) - n
        set_bits[n > 0] = np.add.reduceat(bits, begin[n > 0], axis=0, dtype=np.int64)
    return np.packbits(set_bits * 2 > n[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Return (id, fingerprint) of every document, the fingerprint's 64 bits as a signed number.

    Words are split at ASCII white space with A-Z in lower case; ``shingle`` words in a row are
    hashed, repeats included. A text of fewer words is one shingle; one without words (or NULL)
    has fingerprint 0.
    """
    prepare(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, edges = text_bytes(block.column("text"))
            whole = data.tobytes()
            found = _text_fingerprints([whole[a:b] for a, b in zip(edges[:-1], edges[1:])], shingle)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, rows.select("id", F.lit(0).cast("long").alias("fingerprint")).schema)


def variant_keys(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Index keys of fingerprints: each segment with each of its bits left out in turn.

    ``max_bits`` differences over max_bits // 2 + 1 segments leave one with a single difference
    at most. Returns one row per fingerprint.
    """
    segments = max_bits // 2 + 1
    edges = np.linspace(0, 64, segments + 1).astype(int)
    keys = []
    for number, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        part = values >> np.uint64(low) & np.uint64((1 << int(high - low)) - 1 if high - low < 64 else (1 << 64) - 1)
        for bit in range(high - low):
            key = part & ~np.uint64(1 << bit)
            # the segment and the bit left out are part of the key, beside up to 32 bits of value
            keys.append(key ^ np.uint64((number * 64 + bit) << 48) if high - low <= 48 else key)
    return np.stack(keys, axis=1)


def links_within(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the members of one key exactly as all their close pairs would.

    Every member found from another is taken off the list, so a tight group costs one pass.
    """
    found, rest = [], members
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            x = front.pop()
            near = np.bitwise_count(rest ^ x) <= max_bits
            if near.any():
                front.extend(rest[near])
                found.extend((int(x), int(y)) for y in rest[near])
                rest = rest[~near]
    return found


def close_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Return (a, b) links between distinct fingerprints, enough to connect all within ``max_bits``."""
    prepare(prints.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            keys = variant_keys(values.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(values, keys.shape[1]))], ["key", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_keys, kept_values = np.zeros(0, np.int64), np.zeros(0, np.int64)  # the key that the next batch may go on with
        for batch in batches:
            keys = np.concatenate([kept_keys, batch.column(0).to_numpy(zero_copy_only=False)])
            values = np.concatenate([kept_values, batch.column(1).to_numpy(zero_copy_only=False)])
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            kept_keys, kept_values = keys[last:], values[last:]
            yield _links(keys[:last], values[:last], max_bits)
        yield _links(kept_keys, kept_values, max_bits)

    keyed = prints.select("fingerprint").where("fingerprint IS NOT NULL").distinct().mapInArrow(
        index, "key long, fingerprint long")
    return (keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct())


def _links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links among the rows of every key, the rows sorted by key."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(starts, append=len(keys))
    unsigned = values.view(np.uint64)
    two = starts[sizes == 2]
    two = two[np.bitwise_count(unsigned[two] ^ unsigned[two + 1]) <= max_bits]
    more = [x for s, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist())
            for x in links_within(unsigned[s:s + n], max_bits)]
    pairs = np.concatenate([np.stack([unsigned[two], unsigned[two + 1]], axis=1),
                            np.array(more, dtype=np.uint64).reshape(-1, 2)])
    pairs = np.unique(np.sort(pairs, axis=1), axis=0).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Return (id, fingerprint, component) for every document.

    component is the smallest id reachable through fingerprints that differ in ``max_bits`` bits
    or fewer, the document's own included. Texts without words share fingerprint 0 and are
    linked like any other; a repeated id keeps all its rows.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    comps = link_components(close_links(prints, max_bits), "a", "b")
    placed = stored(groups.join(comps.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("part")), "groups")
    smallest = placed.groupBy("part").agg(F.min("first").alias("component"))
    return prints.join(placed.join(smallest, "part").select("fingerprint", "component"), "fingerprint").select(
        "id", "fingerprint", "component")
