"""Columnar access to whole texts inside tasks: bytes, words and word hashes of many documents at once.

A word is a run of bytes other than the ASCII white space characters. All functions work on
the Arrow buffer of a text column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tillroll.session import configure

BATCH_ROWS = 500
BLOCK_BYTES = 4 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
# Every ASCII character but letters and digits: splits words from the signs attached to them.
SIGNS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# A random odd number for each byte value, so that hashes differ in all their bits.
BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class PowerTables(dict):
    """Tables of powers by name, made where they are used and left out of functions sent to tasks."""

    def __reduce__(self):
        return (type(self), ())


_powers = PowerTables()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings, with Arrow batches small enough for long texts."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about BLOCK_BYTES of the column, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:]):
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and where each text begins (and the last ends). NULL is empty."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


class Words(NamedTuple):
    """Words of several texts: the bytes, and each word's start, end and text number."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def split_words(column: pa.Array, lower: bool = True, breaks: np.ndarray = WHITE) -> Words:
    """Words of every text in order. lower: turn A-Z into a-z first. breaks: the bytes between words."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    white = breaks[data]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.ones(len(data), dtype=bool)
    before[1:] = white[:-1]
    before[cut] = True
    after = np.ones(len(data), dtype=bool)
    after[:-1] = white[1:]
    after[cut - 1] = True
    starts = np.flatnonzero(before & ~white)
    ends = np.flatnonzero(after & ~white) + 1
    return Words(data, starts, ends, np.searchsorted(offsets, starts, "right") - 1)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """MULTIPLIER (or its inverse modulo 2**64) to the powers 0 to n - 1."""
    name = "inverse" if inverse else "plain"
    if name not in _powers or len(_powers[name]) < n:
        base = pow(MULTIPLIER, -1, 1 << 64) if inverse else MULTIPLIER
        steps = np.full(max(n, BLOCK_BYTES + BLOCK_BYTES // 4), base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes, from which span_hashes takes any stretch."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each stretch of bytes, the same wherever the stretch stands."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """64-bit hash of every word."""
    return span_hashes(prefix_sums(words.data), words.starts, words.ends)
