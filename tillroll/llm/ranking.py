"""Ranked search for the documents that best match the words of given texts.

Documents are indexed in shards of some megabytes, each with its own inverted lists. For a set of
queries, a shard is prepared once: the lists of the queries' terms with the score that each document
takes from each term, and for terms that stand side by side in a query the list of documents
that hold both, with the highest score the two reach together.

A query then reads its lists from the highest bound down. Once the bounds of the lists left do not
add up to the lowest score among the best so far, only documents found before can still win, and
the others are skipped. A pair of terms is bounded by its joint highest score, or by its better
term where a document is not in the pair's list; both are tighter than the sum of the terms' bounds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import SIGNS, blocks, prepare, split_words, word_hashes
from tillroll.session import stored

SHARD_BYTES = 32 << 20
QUERY_ROWS, QUERY_BYTES = 2000, 4 << 20  # queries answered in one pass over the index


def _postings(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Term, document number and occurrences, by term, and the number of terms of each document."""
    words = split_words(block.column("text"), breaks=SIGNS)
    hashes = word_hashes(words)
    order = np.argsort(hashes, kind="stable")  # documents stay in order within a term
    terms, docs = hashes[order], words.text[order]
    new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1]))[:len(terms)])
    return terms[new], docs[new], np.diff(np.append(new, len(terms))), np.bincount(words.text, minlength=block.num_rows)


def _shard(ids: list[pa.Array], found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row with the inverted lists of several blocks, documents numbered in the order of their ids."""
    names = pa.concat_arrays(ids)
    by_id = pc.sort_indices(names, null_placement="at_start").to_numpy()
    number = np.empty(len(by_id), np.int64)
    number[by_id] = np.arange(len(by_id))
    begins = np.cumsum([0, *map(len, ids)])
    terms, counts = (np.concatenate([f[i] for f in found]) for i in (0, 2))
    docs = number[np.concatenate([f[1] + b for f, b in zip(found, begins)])]
    lengths = np.concatenate([f[3] for f in found])[by_id]
    order = np.lexsort((docs, terms))
    terms = terms[order]
    new = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[:len(terms)])
    columns = terms[new], np.append(new, len(terms)), docs[order].astype(np.int32), counts[order].astype(np.int32), lengths
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names.take(pa.array(by_id))),
         pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
        ["ids", "n_docs", "n_terms", *_LISTS])


_LISTS = ("terms", "offsets", "docs", "counts", "lengths")


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Inverted lists of all documents, one row for each shard, stored under the checkpoint folder.

    Terms are the runs of letters, digits and characters beyond ASCII, with A-Z in lower case. NULL and
    empty texts have none. Each row is a document of its own, also when its id is NULL or repeated.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, held = [], [], 0
        for block in blocks(batches):
            ids.append(block.column("id"))
            found.append(_postings(block))
            held += block.column("text").nbytes
            if held >= SHARD_BYTES:
                yield _shard(ids, found)
                ids, found, held = [], [], 0
        if ids:
            yield _shard(ids, found)

    shape = rows.select(F.array("id").alias("ids"), F.lit(0).cast("long").alias("n_docs"), F.lit(0).cast("long").alias("n_terms"),
                        *[F.lit(b"").alias(c) for c in _LISTS])
    return stored(rows.mapInArrow(build, shape.schema), "inverted_lists")


class Queries(NamedTuple):
    """Queries of one pass: their distinct terms, pairs of them side by side, and per query its terms (with repeats) and pairs."""

    ids: pa.Array
    terms: np.ndarray
    pairs: np.ndarray
    query_terms: list[dict[int, int]]
    query_pairs: list[list[int]]


def _queries(ids: pa.Array, texts: pa.Array) -> Queries:
    words = split_words(texts, breaks=SIGNS)
    terms, which = np.unique(word_hashes(words), return_inverse=True)
    own = [which[words.text == q].tolist() for q in range(len(texts))]
    times = [dict(Counter(ts)) for ts in own]
    # a joint score counts both terms once, so a term that the query repeats stands alone
    sides = [[(min(a, b), max(a, b)) for a, b in zip(ts, ts[1:]) if a != b and n[a] == n[b] == 1] for ts, n in zip(own, times)]
    pairs = {p: i for i, p in enumerate(sorted({p for s in sides for p in s}))}
    return Queries(ids, terms, np.array(list(pairs), np.int64).reshape(-1, 2), times, [[pairs[p] for p in s] for s in sides])


def _document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the terms stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, offsets in zip(batch.column("terms"), batch.column("offsets")):
                at, here = _find(np.frombuffer(known.as_py(), np.uint64), terms)
                total[here] += np.diff(np.frombuffer(offsets.as_py(), np.int64))[at[here]]
        here = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(here), pa.array(total[here])], ["term", "docs"])

    found = np.zeros(len(terms), np.int64)
    sums = index.select("terms", "offsets").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    for row in sums.toLocalIterator():
        found[row["term"]] = row["docs"]
    return found


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value would stand among sorted known ones, and whether it does."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


class Prepared(NamedTuple):
    """A shard for one set of queries: per term, and per pair of terms, its documents and their scores from it."""

    size: int
    docs: list[np.ndarray]
    scores: list[np.ndarray]
    pair_docs: list[np.ndarray]
    pair_highest: np.ndarray


def _scored_lists(row: dict, queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int) -> tuple[np.ndarray, ...]:
    """Documents and scores of each query term, then documents of each pair and its highest joint score."""
    known, offsets, docs, counts, lengths = (np.frombuffer(row[c], t) for c, t in zip(_LISTS, (np.uint64, np.int64, np.int32, np.int32, np.int64)))
    m = 75 + 25 * lengths * n_docs // max(n_terms, 1)
    at, here = _find(known, queries.terms)
    none = np.zeros(0, np.int64)
    own_docs, own_scores = [], []
    for i, found, w in zip(at, here, weights):
        part = slice(offsets[i], offsets[i + 1]) if found else slice(0, 0)
        tf = counts[part].astype(np.int64)
        own_docs.append(docs[part])
        own_scores.append(w * (1_000_000_000 * tf // (1000 * tf + 12 * m[docs[part]])) if found else none)
    both, highest = [], []
    for a, b in queries.pairs:
        if len(own_docs[a]) > len(own_docs[b]):
            a, b = b, a
        place, shared = _find(own_docs[b], own_docs[a])
        both.append(own_docs[a][shared])
        highest.append(int((own_scores[a][shared] + own_scores[b][place[shared]]).max(initial=0)))
    sizes = lambda lists: np.cumsum([0, *map(len, lists)])
    flat = lambda lists, kind: np.concatenate([np.zeros(0, kind), *lists]).astype(kind)
    return (sizes(own_docs), flat(own_docs, np.int32), flat(own_scores, np.int64), sizes(both), flat(both, np.int32), np.array(highest, np.int64))


_SCORED = {"term_offsets": np.int64, "term_docs": np.int32, "term_scores": np.int64, "pair_offsets": np.int64, "pair_docs": np.int32, "pair_highest": np.int64}


def _prepared(row: dict) -> Prepared:
    to, docs, scores, po, both, highest = (np.frombuffer(row[c], t) for c, t in _SCORED.items())
    cut = lambda values, offsets: np.split(values, offsets[1:-1]) if len(offsets) > 1 else []
    return Prepared(row["size"], cut(docs, to), cut(scores, to), cut(both, po), highest)


def best(shard: Prepared, terms: dict[int, int], pairs: list[int], ends: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the k best documents of a shard, those below ``least`` left out.

    terms: how often the query has each term. pairs: numbers of its term pairs, whose terms are ``ends``.
    """
    high = {t: n * int(shard.scores[t].max(initial=0)) for t, n in terms.items()}
    joint = {p: max(int(shard.pair_highest[p]), high[ends[p][0]], high[ends[p][1]]) for p in set(pairs)}
    # Pairs share no term; those that lower the sum of the bounds most come first.
    units, single = [], dict(high)
    for p in sorted(joint, key=lambda p: (joint[p] - high[ends[p][0]] - high[ends[p][1]], p)):
        a, b = ends[p]
        if a in single and b in single and joint[p] < high[a] + high[b]:
            units.append((joint[p], (a, b), p))
            del single[a], single[b]
    units = sorted(units + [(bound, (t,), -1) for t, bound in single.items() if bound], key=lambda u: -u[0])
    rest = np.append(np.cumsum([u[0] for u in units][::-1])[::-1], 0).astype(np.int64)
    total, done = np.zeros(shard.size, np.int64), 0
    least = max(least, 1)
    while done < len(units) and rest[done] >= least:  # a document in none of the lists read could still win
        for t in units[done][1]:
            total[shard.docs[t]] += terms[t] * shard.scores[t]
        done += 1
        if shard.size > k:
            least = max(least, int(np.partition(total, -k)[-k]))
    left = np.flatnonzero(total + rest[done] >= least)
    for (_, own, p), after in zip(units[done:], rest[done + 1:]):
        if p >= 0:  # without both terms a document gets no more than the better one gives
            limit = np.where(_find(shard.pair_docs[p], left)[1], joint[p], max(high[t] for t in own))
            left = left[total[left] + limit + after >= least]
        for t in own:
            at, here = _find(shard.docs[t], left)
            total[left[here]] += terms[t] * shard.scores[t][at[here]]
        left = left[total[left] + after >= least]
    left = left[np.lexsort((left, -total[left]))][:k]
    return left, total[left]


def _answers(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The k best documents for each query: (query, item, rank, id, score)."""
    spark = index.sparkSession
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = _document_counts(index, queries.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((*queries, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *asked, weights = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in _LISTS}
                lists = _scored_lists(row, Queries(*asked), weights, n_docs, n_terms)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i:i + 1], pa.array([len(row["lengths"]) // 8]), *(pa.array([x.tobytes()], pa.binary()) for x in lists)],
                    ["ids", "size", *_SCORED])

    shape = index.select("ids", F.lit(0).cast("long").alias("size"), *[F.lit(b"").alias(c) for c in _SCORED])
    prepared = stored(index.select("ids", *_LISTS).mapInArrow(score, shape.schema), "scored_lists")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = Queries(*shared.value[:-1])
        least = [1] * len(asked.query_terms)  # what a document must reach, from the shards before
        ends = asked.pairs.tolist()
        for batch in batches:
            for i in range(batch.num_rows):
                shard = _prepared({c: batch.column(c)[i].as_py() for c in ("size", *_SCORED)})
                query, found, scores = ([np.zeros(0, np.int64)] for _ in range(3))
                for q, (terms, pairs) in enumerate(zip(asked.query_terms, asked.query_pairs)):
                    docs, reached = best(shard, terms, pairs, ends, k, least[q])
                    if len(docs) == k:
                        least[q] = max(least[q], int(reached[-1]))
                    query.append(np.full(len(docs), q))
                    found.append(docs)
                    scores.append(reached)
                numbers = pa.array(np.concatenate(query))
                yield pa.RecordBatch.from_arrays(
                    [numbers, asked.ids.take(numbers), batch.column("ids")[i].values.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(scores))],
                    ["query", "item", "id", "score"])

    item = pa.schema([("item", queries.ids.type)])
    typed = spark.createDataFrame(pa.table([pa.array([], queries.ids.type)], schema=item))
    shape = index.select(F.lit(0).cast("long").alias("query"), F.lit(None).cast(typed.schema["item"].dataType).alias("item"),
                         F.col("ids")[0].alias("id"), F.lit(0).cast("long").alias("score"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id")))
    return prepared.mapInArrow(answer, shape.schema).withColumn("rank", place).where(F.col("rank") <= k).select("item", "rank", "id", "score")


def search(index: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Return (item, rank, id, score) with the k documents that score highest for each query, ties by smaller id.

    Documents without any term of the query are left out. A NULL or empty query finds nothing, and a
    repeated one is answered each time. Queries are read in blocks of bounded size, and each block is answered by all shards.
    """
    rows = queries.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found, ids, texts, held = [], [], [], 0
    kind = rows.limit(0).toArrow().schema.field("id").type

    def ask() -> None:
        found.append(_answers(index, _queries(pa.array(ids, kind), pa.array(texts, pa.string())), k))

    for row in rows.toLocalIterator():
        ids.append(row["id"])
        texts.append(row["text"])
        held += len(row["text"] or "")
        if len(ids) == QUERY_ROWS or held > QUERY_BYTES:
            ask()
            ids, texts, held = [], [], 0
    if ids or not found:
        ask()
    answers = found[0]
    for more in found[1:]:
        answers = answers.unionByName(more)
    return answers
