"""Probability of texts under a model of their bytes that mixes hashed-context bit predictors.

Every text is read bit by bit, in its order. A byte is told by a few yes-no questions, the fewer the likelier it is
after the byte before it. Predictors for several contexts (the last bytes, and all since the word before began) each
give a chance for the next answer from counts over the training texts; contexts reach across words. A logistic mixer
combines them with weights chosen by how sure the two longest contexts are, and is corrected where it is systematically off.

Training takes three passes over all training texts. The first counts pairs of bytes, the second answers by context.
The third counts how often each combination of evidence met each answer, every answer judged by the counts without
itself; the mixer is fitted to these sums. The table of evidence grows with the number of distinct words.

Smoothed word counts give a second, simpler probability to compare with. The most frequent words,
a bounded number, are looked up in every task, and the others by a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import WHITE, blocks, powers, prefix_sums, prepare, split_words, text_bytes, word_hashes
from tillroll.session import stored

LEAST_SLOT_BITS = 20
ORDERS = (2, 3, 5)  # bytes of context of the hashed predictors; one more sees all since the word before began
HASHED = len(ORDERS) + 1
HEAD_WORDS = 1 << 18
END_HASH = -1
END_BYTE = 255  # ends a text; no UTF-8 text holds it
CHUNK = 1 << 15
PARTS = 64
# A random odd factor for each hashed predictor.
FACTORS = np.random.default_rng(21).integers(0, 1 << 63, HASHED, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Evidence is the log odds of a one. It is told apart by levels: none, and seven for each side.
BOUNDS = np.array([0.1, 0.8, 1.7, 2.8, 3.4, 4.6, 6.4])
CENTRES = np.array([-7.5, -5.4, -3.9, -3.0, -2.2, -1.2, -0.4, 0, 0.4, 1.2, 2.2, 3.0, 3.9, 5.4, 7.5])
LEVELS = len(CENTRES)
CELLS = LEVELS ** (HASHED + 1)


def levels(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Level of the evidence that so many zeros and ones give."""
    odds = np.log((np.maximum(ones, 0) + np.float32(0.05)) / (np.maximum(zeros, 0) + np.float32(0.05)))
    return (len(BOUNDS) + np.sign(odds) * np.searchsorted(BOUNDS, np.abs(odds))).astype(np.uint8)


def evidence(counts: np.ndarray) -> np.ndarray:
    """For counts of zeros and ones in turn, the level of both, plus 16 times the level without one occurrence of the own answer."""
    zeros, ones = counts.reshape(-1, 2).T.astype(np.float32)
    others = np.stack([levels(zeros - 1, ones), levels(zeros, ones - 1)], axis=1)
    return (levels(zeros, ones)[:, None] + np.uint8(16) * others).ravel()


class Codes(NamedTuple):
    """How each byte is told by yes-no questions, given the byte before it.

    Row 256 * before + byte has ``length`` steps from ``first`` on. A step is twice the question's number plus the
    answer, and 512 times the evidence that the byte before gives.
    """

    first: np.ndarray
    length: np.ndarray
    steps: np.ndarray


def byte_codes(pairs: np.ndarray) -> Codes:
    """Huffman codes for the bytes after each byte, from how often each pair occurs."""
    table = pairs.reshape(256, 256).astype(np.float64)
    alone = table.sum(axis=0) + 1
    length, steps = [], []
    for row in table + alone / alone.sum():
        heap = [(weight, byte) for byte, weight in enumerate(row.tolist())]
        heapq.heapify(heap)
        joined = []
        for node in range(256, 511):
            zero, one = heapq.heappop(heap), heapq.heappop(heap)
            joined.append((zero[1], one[1]))
            heapq.heappush(heap, (zero[0] + one[0], node))
        paths = [()] * 511
        for question, answers in enumerate(reversed(joined)):  # from the first question down
            for answer, below in enumerate(answers):
                paths[below] = (*paths[510 - question], 2 * question + answer)
        for path in paths[:256]:
            length.append(len(path))
            steps += path
    length, steps = np.array(length), np.array(steps)
    place = np.repeat(np.arange(1 << 16) >> 8, length) * 512 + steps
    counts = np.bincount(place, np.repeat(pairs, length), 1 << 17)
    return Codes(np.cumsum(length) - length, length, (steps + 512 * evidence(counts)[place].astype(np.int32)).astype(np.int32))


class Running(NamedTuple):
    """The bytes of texts, each text with its end: the eight bytes before each (fewer at the start), text starts and lengths."""

    data: np.ndarray
    before: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray


def running(texts: pa.Array) -> Running:
    raw, edges = text_bytes(texts)
    data = np.insert(raw, edges[1:], END_BYTE)
    begins, sizes = edges[:-1] + np.arange(len(texts)), np.diff(edges) + 1
    before = np.ndarray(len(data), "<u8", np.concatenate([np.zeros(8, np.uint8), data]), strides=(1,)).copy()
    for k in range(8):  # nothing before the text itself
        at = begins[sizes > k] + k
        before[at] = before[at] >> np.uint64(64 - 8 * k) << np.uint64(64 - 8 * k) if k else 0
    return Running(data, before, begins, sizes)


def byte_pairs(run: Running) -> np.ndarray:
    """For each byte 256 times the byte before it (0 at the start of a text), plus the byte."""
    return (run.before >> np.uint64(56) << np.uint64(8)).view(np.int64) + run.data


def _since_word_before(run: Running) -> np.ndarray:
    """Hash of all from the start of the word before to each byte."""
    white = WHITE[run.data]
    opens = ~white
    opens[1:] &= white[:-1]
    opens[run.begins] = True
    starts = np.flatnonzero(opens)
    alone = np.zeros(len(white), bool)
    alone[run.begins] = True
    since = np.where(alone[starts], starts, np.append(starts[:1], starts[:-1]))
    word = np.cumsum(opens) - 1
    sums = prefix_sums(run.data)
    return (sums[:-1] - sums[since][word]) * powers(len(sums), inverse=True)[since][word]


def _answers(run: Running, codes: Codes, slot_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of the steps that tell the bytes: where each byte's steps begin, steps, places (a row per hashed predictor).

    A place is twice the slot, plus the answer. Slots of one context lie close together.
    """
    pairs, words = byte_pairs(run), _since_word_before(run)
    for a in range(0, len(pairs), CHUNK):
        own, before, word = pairs[a:a + CHUNK], run.before[a:a + CHUNK], words[a:a + CHUNK]
        length = codes.length[own]
        ends = np.cumsum(length)
        of = np.repeat(np.arange(len(own)), length)
        steps = codes.steps[(codes.first[own] - ends + length)[of] + np.arange(len(of))].astype(np.int64)
        question = steps & 511
        places = np.empty((HASHED, len(of)), np.int64)
        for k, context in enumerate([*(before >> np.uint64(64 - 8 * order) for order in ORDERS), word ^ word >> np.uint64(32)]):
            base = context * FACTORS[k] >> np.uint64(64 - slot_bits) << np.uint64(1)
            np.bitwise_xor(base.view(np.int64)[of], question, out=places[k])
        yield ends - length, steps, places


def _cells(steps: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Number of each combination of levels, times two, plus the answer. steps: with the level of the byte before only."""
    cell = (steps >> 9) * LEVELS ** 2
    cell += found[0] * np.uint8(LEVELS) + found[1]
    cell *= LEVELS ** 2
    cell += found[2] * np.uint8(LEVELS) + found[3]
    cell <<= 1
    cell += steps & 1
    return cell


def count_cells(known: np.ndarray, codes: Codes, texts: pa.Array, cells: np.ndarray) -> None:
    """Add to ``cells`` how often each combination of levels, without the answer itself, met each answer."""
    for _, steps, places in _answers(running(texts), codes, len(known).bit_length() - 2):
        np.add.at(cells, _cells(steps >> 13 << 9 | steps & 1, known[places] >> 4), 1)


def mixed_costs(cells: np.ndarray) -> np.ndarray:
    """Bits that each answer takes for each combination of levels.

    A logistic mixer is fitted to all answers, with weights for each pair of levels of the two longest contexts.
    Combinations seen often are corrected towards their own share of ones.
    """
    zeros, ones = cells.reshape(-1, 2).T.astype(np.float64)
    seen = np.flatnonzero(zeros + ones)
    x = lambda cell: np.stack([CENTRES[cell // LEVELS ** k % LEVELS] for k in range(HASHED + 1)], axis=1)
    sure = lambda cell: np.abs(cell % LEVELS - LEVELS // 2) * LEVELS + np.abs(cell // LEVELS % LEVELS - LEVELS // 2)
    own, gate, n, one = x(seen), sure(seen), (zeros + ones)[seen], ones[seen]
    weights = np.full((LEVELS ** 2, HASHED + 1), 0.3)
    for _ in range(8):
        p = 1 / (1 + np.exp(-np.clip((weights[gate] * own).sum(axis=1), -12, 12)))
        slope = np.stack([np.bincount(gate, (one - n * p) * v, LEVELS ** 2) for v in own.T], axis=1) - 20 * (weights - 0.3)
        bend = np.stack([np.bincount(gate, n * p * (1 - p) * v * w, LEVELS ** 2) for v in own.T for w in own.T], axis=1)
        step = np.linalg.solve(bend.reshape(-1, HASHED + 1, HASHED + 1) + 20 * np.eye(HASHED + 1), slope[:, :, None])[:, :, 0]
        weights += np.clip(step, -0.5, 0.5)
    every = np.arange(CELLS)
    p = 1 / (1 + np.exp(-np.clip((weights[sure(every)] * x(every)).sum(axis=1), -12, 12)))
    p = (ones + 8 * p) / (zeros + ones + 8)
    return -np.log2(np.stack([1 - p, p], axis=1)).ravel().astype(np.float32)


def text_bits(known: np.ndarray, costs: np.ndarray, codes: Codes, texts: pa.Array) -> np.ndarray:
    """Bits that each text and its end take, from the evidence by place and the cost of each combination."""
    run, out = running(texts), np.zeros(len(texts))
    for a, (first, steps, places) in zip(range(0, len(run.data), CHUNK), _answers(run, codes, len(known).bit_length() - 2)):
        text = np.arange(np.searchsorted(run.begins, a, "right") - 1, np.searchsorted(run.begins, a + len(first)))
        starts = first[np.maximum(run.begins[text] - a, 0)]
        out[text] += np.add.reduceat(costs[_cells(steps & 8191, known[places] & 15)], starts, dtype=np.float64)
    return out


class Model(NamedTuple):
    """What every task needs to score texts: evidence by place, codes of bytes, and bits by combination of evidence and answer."""

    evidence: Broadcast
    codes: Broadcast
    costs: Broadcast


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of a block with their occurrences in training texts."""
    for block in blocks(batches):
        words = split_words(block.column("text"))
        learnt = block.column("learnt").to_numpy(zero_copy_only=False).astype(np.float64)
        hashes, which = np.unique(word_hashes(words).view(np.int64), return_inverse=True)
        count = np.bincount(which, learnt[words.text], len(hashes)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(hashes, END_HASH)), pa.array(np.append(count, int(learnt.sum())))], ["hash", "count"])


def vocabulary(docs: DataFrame) -> DataFrame:
    """Return (hash, count) for every distinct word of ``docs`` (text, learnt) and the end of a text.

    count covers the texts where learnt is true.
    """
    return docs.mapInArrow(_count_words, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))


def _added(frame: DataFrame, size: int) -> np.ndarray:
    """Sums of value by place, as an array."""
    rows, out = frame.groupBy("place").agg(F.sum("value").alias("value")).toArrow(), np.zeros(size, np.int64)
    out[rows.column("place").to_numpy()] = rows.column("value").to_numpy()
    return out


def _nonzero(sums: np.ndarray) -> pa.RecordBatch:
    places = np.flatnonzero(sums)
    return pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums[places])], ["place", "value"])


def train(texts: DataFrame, distinct: int) -> Model:
    """Count all contexts of ``texts`` (text), then fit a mixer on all of them.

    The table has a slot for each of the ``distinct`` words at least.
    """
    slot_bits = max(LEAST_SLOT_BITS, int(distinct).bit_length())
    share = (2 << slot_bits) // PARTS
    context = texts.sparkSession.sparkContext

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << 16, np.int64)
        for block in blocks(batches):
            sums += np.bincount(byte_pairs(running(block.column("text"))), minlength=1 << 16)
        yield _nonzero(sums)

    codes = byte_codes(_added(texts.mapInArrow(count_pairs, "place long, value long"), 1 << 16))
    shared_codes = context.broadcast(tuple(codes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, codes = np.zeros(2 << slot_bits, np.uint32), Codes(*shared_codes.value)
        for block in blocks(batches):
            for _, _, places in _answers(running(block.column("text")), codes, slot_bits):
                np.add.at(counts, places.ravel(), np.uint32(1))
        for part, own in enumerate(counts.reshape(PARTS, share)):
            if own.any():  # bytes of equal rank stand together, as most of the high ones are zero
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array(
                    [own.view(np.uint8).reshape(-1, 4).T.tobytes()], pa.binary())], ["part", "counts"])

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(share, np.int64), None
        for table in tables:
            part = table.column("part")[:1]
            for own in table.column("counts"):
                total += np.ascontiguousarray(np.frombuffer(own.as_py(), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
        yield pa.RecordBatch.from_arrays([part, pa.array([evidence(total).tobytes()], pa.binary())], ["part", "evidence"])

    added = texts.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, evidence binary")
    known = np.tile(evidence(np.zeros(2)), share * PARTS // 2).reshape(PARTS, share)
    for row in added.toLocalIterator():
        known[row["part"]] = np.frombuffer(row["evidence"], np.uint8)
    known = known.ravel()
    shared = context.broadcast(known)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, codes = np.zeros(2 * CELLS, np.int64), Codes(*shared_codes.value)
        for block in blocks(batches):
            count_cells(shared.value, codes, block.column("text"), cells)
        yield _nonzero(cells)

    return Model(shared, shared_codes, context.broadcast(mixed_costs(_added(texts.mapInArrow(fit, "place long, value long"), 2 * CELLS))))


def score(docs: DataFrame, learnt: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return one row per document: id, learnt, n_tokens, n_known, train_tokens, base_score, score, n_bytes, bits and bits_per_byte.

    Documents where ``learnt`` holds train the model; all are scored. bits is what the text and its
    end take under the mixing model, score the same as log10 probability, and bits_per_byte is
    NULL for a text without bytes. base_score is the log10 probability from smoothed counts of
    tokens: the words with A-Z in lower case and one end. A NULL or empty text is an end alone.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learnt, F.lit(False)).alias("learnt"), F.col(text_col).alias("text"))
    words = stored(vocabulary(rows.select("text", "learnt")), "vocabulary")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    model = train(rows.where("learnt").select("text"), distinct)
    sizes = words.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count"))
    least, held = (1 << 62), 0
    for row in sizes.toLocalIterator():
        held += row["n"]
        if held > HEAD_WORDS:
            break
        least = row["count"]
    head = words.where(F.col("count") >= least).toArrow().sort_by("hash")
    known, times = (head.column(c).to_numpy() for c in ("hash", "count"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.stack([np.log10(times + 0.5), times > 0])
        evidence_by_place, codes, costs = model.evidence.value, Codes(*model.codes.value), model.costs.value
        for block in blocks(batches):
            found = split_words(block.column("text"))
            n = block.num_rows
            hashes = np.append(word_hashes(found).view(np.int64), np.full(n, END_HASH))
            text = np.append(found.text, np.arange(n))
            distinct_hashes, which = np.unique(hashes, return_inverse=True)
            at = np.minimum(np.searchsorted(known, distinct_hashes), max(len(known) - 1, 0))
            here = known[at] == distinct_hashes if len(known) else np.zeros(len(distinct_hashes), bool)
            at, here = at[which], here[which]
            sums = [np.bincount(text[here], v[at[here]], n) for v in values]
            order = np.argsort(text[~here], kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(text[~here], minlength=n))).astype(np.int32)
            rest = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[~here][order]))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("learnt"), pa.array(np.bincount(text, minlength=n)), *map(pa.array, sums),
                 pa.array(np.diff(text_bytes(block.column("text"))[1])), pa.array(text_bits(evidence_by_place, costs, codes, block.column("text"))), rest],
                ["id", "learnt", "n_tokens", "base", "known", "n_bytes", "bits", "rest"])

    shape = rows.select("id", "learnt", *[F.lit(0).cast(t).alias(c) for c, t in (
        ("n_tokens", "long"), ("base", "double"), ("known", "double"), ("n_bytes", "long"), ("bits", "double"))], F.array(F.lit(0).cast("long")).alias("rest"))
    texts = stored(rows.mapInArrow(add_up, shape.schema).withColumn("row", F.monotonically_increasing_id()), "texts")
    others = (texts.select("row", F.explode("rest").alias("hash")).join(words.where(F.col("count") < least), "hash")
              .groupBy("row").agg(F.sum(F.log10(F.col("count") + 0.5)).alias("more_base"),
                                  F.count(F.when(F.col("count") > 0, 1)).alias("more_known")))
    more = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return texts.drop("rest").join(others, "row", "left").select(
        "id", "learnt", "n_tokens", more("known", "more_known").cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (more("base", "more_base") - F.col("n_tokens") * F.log10(F.lit(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("bits") * -float(np.log10(2))).alias("score"), "n_bytes", "bits",
        F.when(F.col("n_bytes") > 0, F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"))
