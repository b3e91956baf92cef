"""Align the tokens of two tokenizers on the same texts.

Both tokenizers cover the bytes of a text. Wherever a token of each ends at the same byte, a group
ends; a group's tokens are linked with each other. Links of equal token numbers are counted over the
corpus, so that each token of one vocabulary finds its usual counterparts in the other.

Neither tokenizer joins a blank to the visible character before it, so groups end there too. Most texts
are cut at all such places, and each distinct cut-out is tokenized and aligned once. A very long text
is cut at fixed distances instead, anywhere, and its ranges are spread over tasks. A range yields
the tokens before its first common end, the groups closed inside it, and the tokens after its last
common end. Two neighbouring results compose into one of the same form, in any grouping, so a tree of
aggregations puts the whole text together.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import Vocabulary
from tillroll.llm.texts import WHITE, blocks, prefix_sums, prepare, span_hashes, text_bytes
from tillroll.session import stored

RANGE_BYTES = 64 << 10  # longer texts are cut into ranges of this size
LONGEST_WORD = 32 << 10  # no cut falls into a longer run without blanks
FAN_IN = 16
WORDS_AT_ONCE = 1000
SENT_PAIRS = 1 << 21
GATHERED_PAIRS = 1 << 21
# White space beyond ASCII, as the last bytes of its UTF-8 form.
WIDE_WHITE = np.array([int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


class Tokenizers:
    """A byte-level BPE (first) and a SentencePiece model (second), made from the contents of their files."""

    def __init__(self, first: str, second: bytes):
        vocabulary = Vocabulary(first)
        self.first, self.first_sizes = vocabulary, vocabulary.lengths
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the second vocabulary has pieces that go on after a word")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.blank = [self.second.piece_to_id("▁")]
        self.second_sizes = np.array([len(b) for b in self.bytes])

    def encode(self, texts: list[bytes]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Tokens of texts that begin with a blank, and whether the second tokenizer's pieces give the text back."""
        a = [self.first.ids(t.decode(), special=False) for t in texts]
        b = [ids or self.blank for ids in self.second.encode([t[1:].decode() for t in texts], num_threads=1)]  # a blank alone is not encoded
        return a, b, [b"".join(map(self.bytes.__getitem__, ids)) == t for ids, t in zip(b, texts)]


class Groups(NamedTuple):
    """Token numbers of both tokenizers, and the group that each token is in."""

    a: np.ndarray
    b: np.ndarray
    of_a: np.ndarray
    of_b: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each pair of tokens in one group (first number in the high half), and its group."""
        n = 1 + max(self.of_a.max(initial=-1), self.of_b.max(initial=-1))
        per_group = np.bincount(self.of_b, minlength=n)
        begins = np.cumsum(per_group) - per_group
        times = per_group[self.of_a]
        partner = _runs(begins[self.of_a], times)
        return np.repeat(self.a, times) << 32 | self.b[partner], np.repeat(self.of_a, times)


def _runs(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """begin, begin + 1, ... for each run of the given size, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(itertools.chain.from_iterable(lists), np.int64)


def _common_ends(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where tokens of both end, and the ends of all tokens."""
    a, b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    return np.intersect1d(a, b, assume_unique=True), a, b


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for many integers sorting is faster than np.unique."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def _listed(a: list[int], b: list[int]) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}"


def _after_visible(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the character before each place (0 excepted) is no white space."""
    wide = np.flatnonzero(data[places - 1] > 127)
    before = [data[np.maximum(places[wide] - i, 0)].astype(np.int64) for i in (1, 2, 3)]
    last = before[1] << 8 | before[0]
    visible = ~WHITE[data[places - 1]]
    visible[wide[np.isin(last, WIDE_WHITE) | np.isin(before[2] << 16 | last, WIDE_WHITE)]] = False
    return visible


def word_starts(data: np.ndarray) -> np.ndarray:
    """Blanks after a visible character: both tokenizers begin a token there."""
    blanks = np.flatnonzero(data[1:] == 32) + 1
    return blanks[_after_visible(data, blanks)]


class Words(NamedTuple):
    """The words of a block of texts, each distinct one aligned once. valid: of texts, whether both tokenizers cover them."""

    text: np.ndarray
    which: np.ndarray
    groups: Groups
    word_of_group: np.ndarray
    valid: np.ndarray


def align_words(tokenizers: Tokenizers, column: pa.Array) -> Words:
    """Cut texts, each with a blank before it, into words and align the distinct ones."""
    raw, edges = text_bytes(column)
    full = np.diff(edges) > 0
    data = np.insert(raw, edges[:-1][full], 32)
    begins = (edges[:-1] + np.cumsum(full) - full)[full]
    starts = _distinct(np.concatenate([begins, word_starts(data)]))
    ends = np.append(starts[1:], len(data))[:len(starts)]
    text = np.flatnonzero(full)[np.searchsorted(begins, starts, "right") - 1] if len(starts) else starts
    _, first, which = np.unique(span_hashes(prefix_sums(data), starts, ends), return_index=True, return_inverse=True)
    # Words that end visibly are encoded many at a time, as each begins with a blank; the others come last, alone.
    alone = ~_after_visible(data, ends[first])
    order = np.argsort(alone, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    whole = data.tobytes()
    words = [whole[i:j] for i, j in zip(starts[first[order]].tolist(), ends[first[order]].tolist())]
    ids_a, ids_b, covered = _tokens_of_words(tokenizers, words, len(words) - int(alone.sum()))
    common, ends_a, ends_b = _common_ends(tokenizers.first_sizes[ids_a], tokenizers.second_sizes[ids_b])
    word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))[covered])
    valid, which = full.copy(), place[which]
    valid[text[~covered[which]]] = False
    return Words(text, which, Groups(ids_a, ids_b, np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)),
                 np.flatnonzero(covered)[np.searchsorted(word_ends, common)], valid)


def _tokens_of_words(tokenizers: Tokenizers, words: list[bytes], together: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of the words that the second tokenizer covers, and which these are. The first ``together`` may be joined."""
    spans = [*((i, min(i + WORDS_AT_ONCE, together)) for i in range(0, together, WORDS_AT_ONCE)), *((i, i + 1) for i in range(together, len(words)))]
    covered, ids = np.ones(len(words), bool), ([], [])
    for (i, j), a, b, whole in zip(spans, *tokenizers.encode([b"".join(words[i:j]) for i, j in spans])):
        if whole:
            parts = [(a, b)]
        else:
            each = tokenizers.encode(words[i:j])
            covered[i:j] = each[2]
            parts = [(a, b) for a, b, ok in zip(*each) if ok]
        for a, b in parts:
            ids[0].append(a)
            ids[1].append(b)
    return _flat(ids[0]), _flat(ids[1]), covered


# The digits of every number below 100,000 from the left, and how many there are.
DIGITS = np.array([str(i) for i in range(100_000)], "S5").view(np.uint8).reshape(-1, 5)


def _texts_of_words(words: Words) -> list[bytes]:
    """The groups of each distinct word, written out, each with a semicolon after it."""
    g, n = words.groups, len(words.word_of_group)
    per_a, per_b = np.bincount(g.of_a, minlength=n), np.bincount(g.of_b, minlength=n)
    # a group's tokens of the first tokenizer stand before those of the second
    at_a = np.arange(len(g.a)) + (np.cumsum(per_b) - per_b)[g.of_a]
    at_b = np.arange(len(g.b)) + np.cumsum(per_a)[g.of_b]
    out = np.empty((len(g.a) + len(g.b), 6), np.uint8)
    for at, ids, of, last in ((at_a, g.a, g.of_a, b"|"), (at_b, g.b, g.of_b, b";")):
        out[at, :5] = DIGITS[ids]
        out[at, 5] = np.where(np.append(of[1:] != of[:-1], True)[:len(of)], ord(last), ord(","))
    sizes = np.cumsum(np.append(0, (out > 0).sum(axis=1)))
    edges = np.searchsorted(words.word_of_group, np.arange(words.which.max(initial=-1) + 2))
    ends = sizes[np.append(0, np.cumsum(per_a + per_b))[edges]].tolist()
    whole = out[out > 0].tobytes()
    return [whole[i:j] for i, j in zip(ends, ends[1:])]


def _links_of_texts(words: Words, linked: np.ndarray, word: np.ndarray, once: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Text and value of each of ``linked`` in every text that has its word; ``word`` is sorted. once: from distinct words alone."""
    begins = np.searchsorted(word, np.arange(words.which.max(initial=-1) + 2))
    use = words.valid[words.text]
    text, which = words.text[use], words.which[use]
    if once:
        text, which = np.divmod(_distinct(text * len(begins) + which), len(begins))
    sizes = begins[which + 1] - begins[which]
    return np.repeat(text, sizes), linked[_runs(begins[which], sizes)]


def _documents_of_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every linked pair, and how many of the texts hold it."""
    links, group = words.groups.links()
    pairs, number = np.unique(links, return_inverse=True)
    held = _distinct(words.word_of_group[group] * max(len(pairs), 1) + number)
    word, number = np.divmod(held, max(len(pairs), 1))
    text, number = _links_of_texts(words, number, word, once=True)
    inside = _distinct(text * max(len(pairs), 1) + number) % max(len(pairs), 1)
    docs = np.bincount(inside, minlength=len(pairs))
    return pairs[docs > 0], docs[docs > 0]


class Fragment(NamedTuple):
    """A range of a text: tokens up to the first common end, groups closed after it, tokens after the last common end.

    Without a common end all tokens are in front. ``valid`` is false if a tokenizer does not cover the range.
    """

    front_a: list[int]
    front_b: list[int]
    closed: bool
    groups: str
    back_a: list[int]
    back_b: list[int]
    valid: bool


def compose(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges. Associative."""
    valid = x.valid and y.valid
    if not x.closed:
        return y._replace(front_a=[*x.front_a, *y.front_a], front_b=[*x.front_b, *y.front_b], valid=valid)
    a, b = [*x.back_a, *y.front_a], [*x.back_b, *y.front_b]
    if not y.closed:
        return x._replace(back_a=a, back_b=b, valid=valid)
    groups = ";".join(g for g in (x.groups, _listed(a, b), y.groups) if g)
    return Fragment(x.front_a, x.front_b, True, groups, y.back_a, y.back_b, valid)


def ranges(text: str) -> Iterator[tuple[str, int, int]]:
    """Cut a text, with a blank before it, every RANGE_BYTES. Yields each range with the whole words around it, and where it lies in them."""
    whole = (" " + text).encode()
    starts = np.append(0, np.append(word_starts(np.frombuffer(whole, np.uint8)), len(whole)))
    cuts = np.arange(RANGE_BYTES, len(whole), RANGE_BYTES)
    left, right = starts[np.searchsorted(starts, cuts, "right") - 1], starts[np.searchsorted(starts, cuts)]
    short = right - left <= LONGEST_WORD
    cuts = [0, *cuts[short].tolist(), len(whole)]
    left, right = [0, *left[short].tolist()], [*right[short].tolist(), len(whole)]
    for a, b, i, j in zip(cuts, cuts[1:], left, right):
        yield whole[i:j].decode(), a - i, b - i


def fragment(tokenizers: Tokenizers, text: str, begin: int, end: int) -> Fragment:
    """Align the tokens that end after byte ``begin`` and up to ``end`` of a text that begins with a blank."""
    (a,), (b,), covered = tokenizers.encode([text.encode()])
    if not covered[0]:
        return Fragment([], [], False, "", [], [], False)
    common, *ends = _common_ends(tokenizers.first_sizes[a], tokenizers.second_sizes[b])
    common = common[(common > begin) & (common <= end)]
    places = np.concatenate([[begin], common, [end]])
    cut = [np.searchsorted(e, places, "right").tolist() for e in ends]
    parts = [(a[i:j], b[k:m]) for i, j, k, m in zip(cut[0], cut[0][1:], cut[1], cut[1][1:])]
    if not len(common):
        return Fragment(*parts[0], False, "", [], [], True)
    return Fragment(*parts[0], True, ";".join(_listed(*p) for p in parts[1:-1]), *parts[-1], True)


_FRAGMENT = "front_a array<int>, front_b array<int>, closed boolean, groups string, back_a array<int>, back_b array<int>, valid boolean"


def _rows(fragments: list[Fragment]) -> list[pa.Array]:
    ints = pa.list_(pa.int32())
    kinds = (ints, ints, pa.bool_(), pa.string(), ints, ints, pa.bool_())
    return [pa.array(column, kind) for column, kind in zip(zip(*fragments), kinds)]


def _long_texts(rows: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """(id, groups) of texts beyond RANGE_BYTES, aligned range by range and composed in a tree. groups is NULL without tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for i in range(block.num_rows):
                parts, begins, ends = zip(*ranges(block.column("text")[i].as_py()))
                yield pa.RecordBatch.from_arrays(
                    [block.column(c).take(pa.array([i] * len(parts))) for c in ("id", "row")]
                    + [pa.array(range(len(parts))), pa.array(parts), pa.array(begins), pa.array(ends)], ["id", "row", "part", "text", "begin", "end"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*files)
        for block in blocks(batches):
            found = [fragment(tokenizers, r["text"], r["begin"], r["end"]) for r in block.select(["text", "begin", "end"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in ("id", "row", "part")), *_rows(found)],
                                             ["id", "row", "part", *Fragment._fields])

    def put_together(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        found = [Fragment(**r) for r in parts.select(Fragment._fields).to_pylist()]
        whole = found[0]
        for f in found[1:]:
            whole = compose(whole, f)
        first = parts.slice(0, 1)
        return pa.table([first.column("id"), first.column("row"), pa.array([first.column("part")[0].as_py() // FAN_IN]), *_rows([whole])],
                        ["id", "row", "part", *Fragment._fields])

    numbered = stored(rows.withColumn("row", F.monotonically_increasing_id()), "long_texts")
    pieces = numbered.mapInArrow(cut, numbered.select("id", "row", *[F.lit(v).cast(t).alias(c) for c, v, t in (
        ("part", 0, "long"), ("text", "", "string"), ("begin", 0, "long"), ("end", 0, "long"))]).schema)
    empty = rows.sparkSession.createDataFrame([], _FRAGMENT).schema
    shape = pieces.select("id", "row", "part").schema
    for field in empty:
        shape = shape.add(field)
    fragments = stored(pieces.repartition("row", "part").mapInArrow(align, shape), "fragments")
    while (fragments.agg(F.max("part")).first()[0] or 0) > 0:
        fragments = stored(fragments.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("group")).applyInArrow(put_together, shape), "fragments")
    listed = lambda c: F.array_join(F.col(c).cast("array<string>"), ",")
    front = F.concat(listed("front_a"), F.lit("|"), listed("front_b"))
    return fragments.select("id", F.when(F.col("valid"), F.concat_ws(";", front, F.when(F.col("groups") != "", F.col("groups")))).alias("groups"))


def read_groups(column: pa.Array) -> Words:
    """Texts given as their groups, each taken as one word."""
    sides, sizes = [], []
    for groups in column.to_pylist():
        own = [g.split("|") for g in groups.split(";")] if groups else []
        sides += own
        sizes.append(len(own))
    lists = [[list(map(int, s[i].split(","))) for s in sides] for i in (0, 1)]
    groups = Groups(*map(_flat, lists), *(np.repeat(np.arange(len(sides)), [len(x) for x in side]) for side in lists))
    own = np.arange(len(sizes))
    return Words(own, own, groups, np.repeat(own, sizes), np.array(sizes) > 0)


class Source(NamedTuple):
    """Texts (id, content) and what makes a reader of their content in a task."""

    rows: DataFrame
    reader: Callable[[], Callable[[pa.Array], Words]]


def _pair_counts(source: Source) -> DataFrame:
    """(pair, docs) of the texts, added up in each task as far as memory allows."""
    reader = source.reader

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, pairs, docs = reader(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        row = lambda: pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])
        for block in blocks(batches, "content"):
            more, times = _documents_of_pairs(read(block.column("content")))
            pairs, number = np.unique(np.concatenate([pairs, more]), return_inverse=True)
            docs = np.bincount(number, np.concatenate([docs, times]), len(pairs)).astype(np.int64)
            if len(pairs) > GATHERED_PAIRS:
                yield row()
                pairs, docs = pairs[:0], docs[:0]
        yield row()

    return source.rows.select("content").mapInArrow(count, "pair long, docs long")


def _look_up(pairs: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
    return at, known[at] == pairs if len(known) else np.zeros(len(pairs), bool)


def _rare_links(source: Source, sent: object, pairs: DataFrame) -> DataFrame:
    """(of, digest, more_sum, more_best): what links outside the table sent to tasks add to a text."""
    reader = source.reader

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, known = reader(), sent.value[0]
        for block in blocks(batches, "content"):
            words = read(block.column("content"))
            links, group = words.groups.links()
            rare = ~_look_up(links, known)[1]
            text, pair = _links_of_texts(words, links[rare], words.word_of_group[group[rare]])
            yield pa.RecordBatch.from_arrays([*(block.column(c).take(pa.array(text)) for c in ("id", "digest", "row")), pa.array(pair)],
                                             ["id", "digest", "row", "pair"])

    rows = source.rows.withColumns({"digest": F.xxhash64("content"), "row": F.monotonically_increasing_id()})
    found = rows.mapInArrow(find, rows.select("id", "digest", "row", F.col("row").alias("pair")).schema)
    sums = found.join(pairs, "pair").groupBy("id", "digest", "row").agg(F.sum("docs").alias("s"), F.count_if("best").alias("b"))
    # equal rows have equal sums
    return sums.groupBy(F.col("id").alias("of"), "digest").agg(F.max("s").alias("more_sum"), F.max("b").alias("more_best"))


_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _aligned(source: Source, sent: object) -> DataFrame:
    """(id, counts, groups) of the texts: links found in the table sent to tasks, and what ``rows`` says of the others."""
    reader = source.reader

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, (known, docs, best) = reader(), sent.value
        for block in blocks(batches, "content"):
            words = read(block.column("content"))
            g, of_word, n = words.groups, words.word_of_group, words.which.max(initial=-1) + 1
            links, group = g.links()
            at, here = _look_up(links, known)
            word = of_word[group]
            per_word = [np.bincount(of_word[g.of_a], minlength=n), np.bincount(of_word[g.of_b], minlength=n), np.bincount(of_word, minlength=n),
                        np.bincount(word, minlength=n), np.bincount(word[here], best[at[here]], n), np.bincount(word[here], docs[at[here]], n)]
            sums = [np.where(words.valid, np.bincount(words.text, x[words.which], block.num_rows), 0).astype(np.int64) for x in per_word]
            for i, rare in ((-2, "more_best"), (-1, "more_sum")):
                sums[i] += pc.fill_null(block.column(rare), 0).to_numpy()
            written = _texts_of_words(words)
            edges = np.searchsorted(words.text, np.arange(block.num_rows + 1)).tolist()
            which = words.which.tolist()
            groups = [b"".join(map(written.__getitem__, which[i:j]))[:-1].decode() if ok else None for i, j, ok in zip(edges, edges[1:], words.valid.tolist())]
            yield pa.RecordBatch.from_arrays([block.column("id"), *map(pa.array, sums), pa.array(groups, pa.string())], ["id", *_COUNTS, "groups"])

    shape = source.rows.select("id", *[F.lit(0).cast("long").alias(c) for c in _COUNTS], F.lit(None).cast("string").alias("groups"))
    return source.rows.mapInArrow(align, shape.schema)


def align(docs: DataFrame, first_file: str, second_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every document.

    The tokenizers encode the text with a blank before it, special tokens as plain text. ``groups`` lists each
    group's token numbers as ``a1,a2|b1;a3|b2,b3``. A pair's count is the number of documents that hold it
    linked; count_sum adds up the counts of a document's links, and n_best counts those links whose count is the
    highest that their first token has. Texts that are NULL or empty, or that the second tokenizer does not give back
    byte by byte, have no tokens: zeros, and NULL groups. Each row is a document, also when it repeats another.
    """
    spark = prepare(docs.sparkSession)
    files = Path(first_file).read_text(encoding="utf-8"), Path(second_file).read_bytes()  # of fixed size, sent with the functions
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.octet_length("text") > RANGE_BYTES
    far = stored(_long_texts(rows.where(is_long), files).withColumnRenamed("groups", "content"), "long_alignments")

    def reader() -> Callable[[pa.Array], Words]:
        tokenizers = Tokenizers(*files)
        return lambda column: align_words(tokenizers, column)

    sources = [Source(rows.where(~is_long).withColumnRenamed("text", "content"), reader), Source(far, lambda: read_groups)]
    counts = stored(_pair_counts(sources[0]).union(_pair_counts(sources[1])).groupBy("pair").agg(F.sum("docs").alias("docs")), "pair_counts")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("most"))
    pairs = stored(counts.join(highest, F.shiftright("pair", 32) == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "pairs")
    least, held = 0, 0
    for r in pairs.groupBy("docs").count().orderBy(F.desc("docs")).toLocalIterator():
        held += r["count"]
        if held > SENT_PAIRS:
            least = r["docs"] + 1
            break
    table = pairs.where(F.col("docs") >= least).toArrow().sort_by("pair")
    sent = spark.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "docs", "best")))
    found = []
    for source in sources:
        texts = source.rows.withColumns({c: F.lit(0).cast("long") for c in ("more_sum", "more_best")})
        if least:  # some pairs are too rare to be sent
            more = stored(_rare_links(source, sent, pairs), "rare_links")
            same = F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("content") == F.col("digest"))
            texts = source.rows.join(more, same, "left").select("id", "content", "more_sum", "more_best")
        found.append(_aligned(source._replace(rows=texts), sent))
    return found[0].unionByName(found[1])
