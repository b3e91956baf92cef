"""Approximate nearest neighbours by cosine, from balanced posting lists of clustered vectors.

A bounded sample is clustered into lists of about equal size. Every vector goes to its nearest
lists: one, or several where it lies near a boundary. The lists' centres form a graph that is
small enough for every task and is searched greedily. A query reads the lists whose centre is
not much farther than the nearest one, and gets its neighbours by their exact cosine.

Equal vectors are handled as one: of any number of copies only the smallest ids can be among
the nearest, so a vector that makes up a third of a table fills no list.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.texts import prepare
from tillroll.session import stored

SAMPLE_ROWS = 20_000
LIST_ROWS = 400
MOST_LISTS = 1_024
SHARD_ROWS = 20_000
LINKS = 24
COPIES, COPY_RATIO = 4, 1.15
BEAM, READ_LEAST, READ_RATIO = 48, 12, 1.35


class Centres(NamedTuple):
    """List centres, the numbers of each one's nearest centres, and where searches start."""

    points: np.ndarray
    near: np.ndarray
    entries: np.ndarray


def _balanced(points: np.ndarray, most: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Centres from splitting in two at the median along the main direction until a part is small."""
    if len(points) <= most:
        return [points.mean(axis=0)]
    a, b = points[rng.choice(len(points), 2, replace=False)]
    for _ in range(6):
        side = points @ (a - b)
        upper = side > np.median(side)
        if not upper.any():  # all points alike
            return [points.mean(axis=0)]
        a, b = points[upper].mean(axis=0), points[~upper].mean(axis=0)
    return _balanced(points[upper], most, rng) + _balanced(points[~upper], most, rng)


def build_centres(sample: np.ndarray, lists: int) -> Centres:
    """Cluster unit vectors into about ``lists`` lists and link the centres to their nearest ones."""
    rng = np.random.default_rng(0)
    points = np.array(_balanced(sample, max(1, -(-len(sample) // lists)), rng))
    for _ in range(4):  # settle the centres where the sample is dense
        owner = np.concatenate([np.argmax(part @ points.T - (points ** 2).sum(1) / 2, axis=1)
                                for part in np.array_split(sample, max(1, len(sample) // 2000))])
        sums = np.zeros_like(points)
        np.add.at(sums, owner, sample)
        counts = np.bincount(owner, minlength=len(points))
        points[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    gaps = ((points[:, None] - points[None]) ** 2).sum(2) if len(points) <= 64 else (
        (points ** 2).sum(1)[:, None] + (points ** 2).sum(1)[None] - 2 * points @ points.T)
    near = np.argsort(gaps, axis=1, kind="stable")[:, 1:LINKS + 1]
    return Centres(points, near, rng.choice(len(points), min(len(points), 8), replace=False))


def search(centres: Centres, vectors: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the centres nearest to each vector and their squared distances, nearest first.

    Best-first search through the graph: the nearest centre not yet left is left next, until the
    ``beam`` best ones have all been left. Missing places hold an infinite distance.
    """
    points, rows = centres.points, np.arange(len(vectors))
    distance = lambda at: ((points[at] - vectors[:, None]) ** 2).sum(2)
    best = np.broadcast_to(centres.entries, (len(vectors), len(centres.entries)))
    far = distance(best)
    seen = np.zeros((len(vectors), len(points)), dtype=bool)
    seen[:, centres.entries] = True
    left = np.zeros(best.shape, dtype=bool)
    while True:
        open_far = np.where(left, np.inf, far)
        nearest = open_far.argmin(axis=1)
        live = np.isfinite(open_far[rows, nearest])
        if not live.any() or not centres.near.shape[1]:
            break
        left[rows[live], nearest[live]] = True
        more = centres.near[best[rows, nearest]]
        new = ~seen[rows[:, None], more] & live[:, None]
        seen[rows[:, None], more] |= live[:, None]
        best = np.concatenate([best, more], axis=1)
        far = np.concatenate([far, np.where(new, distance(more), np.inf)], axis=1)
        left = np.concatenate([left, ~new], axis=1)
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        best, far, left = (np.take_along_axis(x, order, axis=1) for x in (best, far, left))
    return best, far


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of a list column as vectors of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _to_lists(centres: Centres, least: int, most: int, ratio: float):
    """A function for mapInArrow that repeats each row for the lists it belongs to or reads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at, far = search(centres, _unit(batch.column("vector")))
            keep = np.isfinite(far[:, :most]) & (
                (far[:, :most] <= ratio ** 2 * far[:, :1]) | (np.arange(min(most, far.shape[1])) < least))
            row, place = np.nonzero(keep)
            out = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(at[row, place].astype(np.int32))],
                                             ["id", "vector", "list"])
    return run


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return (query, rank, id, score): the ``k`` nearest other rows found for every row where ``is_query`` holds.

    score is the cosine of the original vectors in double precision; ties go to the smaller id.
    NULL, zero and non-finite vectors, vectors of another length than most, and rows without an
    id take no part. A repeated row is a copy under the same id and is found once.
    """
    spark = prepare(vectors.sparkSession)
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query long, rank int, id long, score double")
    rows = rows.where(F.size("vector") == length["n"])
    copies = Window.partitionBy("vector").orderBy("id")
    kept = stored(rows.select("id", "vector").distinct().withColumn("copy", F.row_number().over(copies))
                  .where(F.col("copy") <= k + 1), "vectors")
    firsts = kept.where("copy = 1").select("id", "vector")
    total = firsts.count()
    share = min(1.0, SAMPLE_ROWS / total)
    sample = firsts.where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) <= int(share * (1 << 30))).select("vector").toArrow()
    centres = build_centres(_unit(sample.column(0).combine_chunks()), min(MOST_LISTS, -(-total // LIST_ROWS)))

    listed = "id {0}, vector array<{1}>, list int".format(*(
        rows.schema[0].dataType.simpleString(), rows.schema["vector"].dataType.elementType.simpleString()))
    posted = stored(firsts.mapInArrow(_to_lists(centres, 1, COPIES, COPY_RATIO), listed), "postings")
    asking = rows.where("asks").groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")
    reads = asking.mapInArrow(_to_lists(centres, READ_LEAST, BEAM, READ_RATIO), listed)
    # long lists are dealt over several tasks, each of which sees all queries of the list
    shards = posted.groupBy("list").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    posted = posted.join(shards, "list").select("list", F.pmod(F.xxhash64("id"), "shards").cast("int").alias("shard"), "id", "vector")
    reads = reads.join(shards, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "id", "vector")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        asks, ids, found = left.column("id").to_numpy(), right.column("id").to_numpy(), []
        if len(asks) and len(ids):
            q, v = (_unit(t.column("vector").combine_chunks()) for t in (left, right))
            for a in range(0, len(q), 256):
                scores = q[a:a + 256] @ v.T
                top = min(k + 1, len(ids))
                bound = -np.partition(-scores, top - 1, axis=1)[:, top - 1:top]
                i, j = np.nonzero(scores >= bound - 1e-9)
                found.append((asks[a + i], ids[j]))
        names = ["asks", "first"]
        if not found:
            return pa.table([pa.array([], left.schema.field("id").type)] * 2, names=names)
        return pa.table([np.concatenate(x) for x in zip(*found)], names=names)

    kind = rows.schema[0].dataType.simpleString()
    pairs = reads.groupBy("list", "shard").cogroup(posted.groupBy("list", "shard")).applyInArrow(
        compare, f"asks {kind}, first {kind}").distinct()
    return _ranked(pairs, kept, asking, rows, k)


def _cosine(a: str, b: str) -> Column:
    """Cosine of two array columns in double precision, summed in the order of the components."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, p: s + p)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def _ranked(pairs: DataFrame, kept: DataFrame, asking: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Score the pairs of distinct vectors found, then give each query its own nearest rows."""
    firsts = kept.where("copy = 1").select(F.col("id").alias("first"), F.col("vector").alias("found"))
    scored = pairs.join(firsts, "first").join(asking.withColumnRenamed("id", "asks"), "asks").select(
        "asks", "found", _cosine("vector", "found").alias("score"))
    order = [F.desc("score"), F.asc("id")]
    members = scored.join(kept.select("id", F.col("vector").alias("found")), "found").select("asks", "id", "score")
    best = members.withColumn("place", F.row_number().over(Window.partitionBy("asks").orderBy(*order))).where(F.col("place") <= k + 1)
    queries = rows.where("asks").select(F.col("id").alias("query"), "vector").distinct()
    answered = (queries.join(asking.withColumnRenamed("id", "asks"), "vector").select("query", "asks")
                .join(best, "asks").where("query != id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return answered.select("query", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
