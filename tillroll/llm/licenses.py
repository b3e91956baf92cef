"""License notices in texts, complete or slightly altered.

Notices are cut into runs of three words, short ones of two, of which winnowing keeps the smaller of each two; a small index tells
which notice and place each kept run belongs to. The same runs of a text look up candidates,
and an alignment within a narrow band around each candidate reports how much of the notice is
there and where. Words that tell licenses or versions apart must be among those that match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import license_notices
from tillroll.llm.texts import SIGNS, Words, blocks, mixed, prepare, split_words, text_bytes, word_hashes

RUNS = (2, 3)
SHORT = 4  # notices of up to so many words are found by their shorter runs
BAND = 3


def winnowed(hashes: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``length`` words kept by winnowing, and the word each begins at; runs stay within a text."""
    if len(hashes) < length:
        return hashes[:0], np.zeros(0, np.int64)
    runs = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        runs = mixed(runs + hashes[i:i + len(runs)])
    at = np.flatnonzero(text[length - 1:] == text[:len(runs)])
    runs, of = runs[at], text[at]
    together = of[1:] == of[:-1]  # windows of two runs
    keep = np.ones(len(runs) + 1, bool)  # a run without a neighbour in its text is kept
    keep[1:-1] = ~together
    first, last = keep[:-1], keep[1:]
    keep = first | last
    keep[:-1] |= together & (runs[:-1] <= runs[1:])
    keep[1:] |= together & (runs[1:] <= runs[:-1])
    return runs[keep], at[keep]


def align(notice: list[int], words: list[int], shift: int) -> tuple[tuple[int, int], ...]:
    """Most pairs of places, in the notice and in ``words``, with equal words in order, each within BAND of its place plus ``shift``."""
    above: dict[int, tuple[tuple[int, int], ...]] = {}
    for i, word in enumerate(notice):
        row: dict[int, tuple[tuple[int, int], ...]] = {}
        for j in range(max(0, i + shift - BAND), min(len(words), i + shift + BAND + 1)):
            options = [above.get(j, ()), row.get(j - 1, ())]
            if words[j] == word:
                options.append((*above.get(j - 1, ()), (i, j)))
            row[j] = max(options, key=len)
        above = row
    return max(above.values(), key=len, default=())


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 notices: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Return (id, license, coverage, start, end) for every notice found, start and end in characters.

    coverage is the share of the notice's words that are there in order, ``least`` or more; words that the
    notices (by default those of license_notices) have in braces must be among them. Of notices that overlap in a
    text the one with most words there is reported, then the best covered. NULL and empty texts hold none, and
    rows that repeat are searched each.
    """
    prepare(docs.sparkSession)
    notices = notices or license_notices.notices()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = split_words(pa.array([n for _, n in notices]), breaks=SIGNS)
        hashes = word_hashes(parts)
        templates = [hashes[parts.text == n].tolist() for n in range(len(notices))]
        braced = (parts.starts > 0) & (parts.data[np.maximum(parts.starts, 1) - 1] == ord("{"))
        needed = [set(np.flatnonzero(braced[parts.text == n]).tolist()) for n in range(len(notices))]
        index: dict[int, list[tuple[int, int]]] = {}  # run: the notices that hold it, and where
        for length in RUNS:
            for run, word in zip(*(x.tolist() for x in winnowed(hashes, parts.text, length))):
                n = int(parts.text[word])
                if length == RUNS[len(templates[n]) > SHORT]:
                    index.setdefault(run, []).append((n, word - int(np.searchsorted(parts.text, n))))
        known = np.array(list(index), dtype=np.uint64)
        for block in blocks(batches):
            words = split_words(block.column("text"), breaks=SIGNS)
            hashes = word_hashes(words)
            runs, at = map(np.concatenate, zip(*(winnowed(hashes, words.text, length) for length in RUNS)))
            hit = np.isin(runs, known)
            seeds = {(int(words.text[w]), w - place, n) for run, w in zip(runs[hit].tolist(), at[hit].tolist())
                     for n, place in index[run]}
            found = []
            for text, first, n in seeds:
                low, high = np.searchsorted(words.text, (text, text + 1)).tolist()
                low, high = max(low, first - BAND), min(high, first + len(templates[n]) + BAND)
                places = align(templates[n], hashes[low:high].tolist(), first - low)
                if places and len(places) >= least * len(templates[n]) and needed[n] <= {i for i, _ in places}:
                    found.append((text, -len(places), -len(places) / len(templates[n]), low + places[0][1], low + places[-1][1], n))
            yield _matches(block, words, sorted(found), notices)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shape = rows.select("id", F.lit("").alias("license"), F.lit(0.0).alias("coverage"), F.lit(0).alias("start"), F.lit(0).alias("end"))
    return rows.mapInArrow(scan, shape.schema)


def _matches(block: pa.RecordBatch, words: Words, found: list[tuple], notices: list[tuple[str, str]]) -> pa.RecordBatch:
    """Matches in order of preference as output rows, without those that overlap a better one."""
    _, edges = text_bytes(block.column("text"))
    character = lambda text, end: int((words.data[edges[text]:end] >> 6 != 2).sum())
    taken: dict[int, list[tuple[int, int]]] = {}
    rows = []
    for text, _, coverage, a, b, n in found:
        if all(b < x or a > y for x, y in taken.get(text, [])):
            taken.setdefault(text, []).append((a, b))
            rows.append((text, notices[n][0], -coverage, character(text, words.starts[a]), character(text, words.ends[b])))
    texts, names, covered, starts, ends = zip(*rows) if rows else [()] * 5
    return pa.RecordBatch.from_arrays(
        [block.column("id").take(pa.array(texts, pa.int64())), pa.array(names, pa.string()), pa.array(covered, pa.float64()),
         pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["id", "license", "coverage", "start", "end"])
