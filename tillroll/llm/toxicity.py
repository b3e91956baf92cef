"""Toxicity scores from logistic regression over hashed word n-grams, trained with FTRL-proximal.

Words, adjacent pairs and pairs that skip one word are hashed into a fixed number of features.
Training keeps a learning rate per feature and an L1 penalty, which leaves most weights at
exactly zero: the surviving ones are few and travel to the scoring tasks as one small array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import SIGNS, blocks, prepare, split_words, word_hashes

FEATURE_BITS = 20
TRAINING_ROWS = 12_000
EPOCHS = 6
ALPHA, BETA, L1, L2 = 2.0, 1.0, 8.0, 0.1
PAIR, SKIP = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every text and the text each belongs to, repeats included."""
    words = split_words(column, breaks=SIGNS)
    h, text = word_hashes(words), words.text
    one, two = text[1:] == text[:-1], text[2:] == text[:-2]
    shift = np.uint64(64 - FEATURE_BITS)
    found = [h * PAIR, (h[:-1] * PAIR + h[1:] * SKIP)[one], ((h[:-2] ^ SKIP) * SKIP + h[2:] * PAIR)[two]]
    return (np.concatenate(found) >> shift).astype(np.int64), np.concatenate([text, text[1:][one], text[2:][two]])


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        index, text = features(block.column("text"))
        both = np.unique(text << FEATURE_BITS | index)
        cuts = np.searchsorted(both >> FEATURE_BITS, np.arange(1, block.num_rows))
        lists = np.split((both & (1 << FEATURE_BITS) - 1).astype(np.int32), cuts)
        yield pa.RecordBatch.from_arrays(
            [block.column("rank"), block.column("label"), pa.array([x.tobytes() for x in lists], pa.binary())],
            ["rank", "label", "features"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over the whole sample, in one order whatever order the rows arrive in."""
    rows = sorted((r, y, x) for b in batches for r, y, x in zip(*(c.to_pylist() for c in b.columns)))
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    examples = [(y, np.append(np.frombuffer(x, np.int32), size)) for _, y, x in rows]  # the last is the intercept

    def weights(i):
        zi = z[i]
        return np.where(np.abs(zi) <= L1, 0.0, (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for y, i in examples:
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    w = weights(np.arange(size + 1))
    kept = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(w[kept])], ["feature", "weight"])


def train(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text_col: str = "text",
          max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from ``labels`` (id_col, label 0 or 1), one per feature and the intercept last.

    At most about ``max_rows`` labelled documents are used, spread evenly by a hash of the id;
    labels that are NULL or not 0 or 1, and labels without a document, are left out. An id
    labelled several times takes its largest label. Without usable labels all weights are 0.
    """
    prepare(docs.sparkSession)
    known = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("id"))
             .agg(F.max(label).cast("int").alias("label")).where("id IS NOT NULL"))
    share = max_rows / max(known.count(), max_rows)
    chosen = known.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30)))
    # max_rows bounds the sample, so it can go to every task instead of moving the texts
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    lists = (rows.select(F.xxhash64("id", "text").alias("rank"), "label", "text")
             .mapInArrow(_feature_lists, "rank long, label int, features binary"))
    found = lists.repartition(1).mapInArrow(_train, "feature long, weight double").collect()
    weights = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.float32)
    for r in found:
        weights[r["feature"]] = r["weight"]
    return weights


def scores(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher is likelier toxic) to every document.

    A feature counts once per text. A NULL or empty text gets the score of the intercept.
    Columns of ``docs`` stay as they are; an existing ``toxicity`` column is replaced.
    """
    prepare(docs.sparkSession)
    kept = np.flatnonzero(weights)
    values = weights[kept]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.float32)
        table[kept] = values
        for block in blocks(batches, text_col):
            index, text = features(block.column(text_col))
            used = table[index] != 0
            both = np.unique(text[used] << FEATURE_BITS | index[used])
            total = np.bincount(both >> FEATURE_BITS, table[both & (1 << FEATURE_BITS) - 1], block.num_rows)
            odds = 1 / (1 + np.exp(-np.clip(total + table[-1], -500, 500)))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(odds)], [*block.schema.names, "toxicity"])

    rest = docs.drop("toxicity")
    return rest.mapInArrow(score, rest.select("*", F.lit(0.0).alias("toxicity")).schema)
