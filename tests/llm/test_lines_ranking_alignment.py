"""Repeated lines, ranked search and token alignment against plain statements of their results, on texts made up for the tests."""

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import alignment, lines, ranking
from tillroll.llm.bpe import byte_alphabet

SCHEMA = "doc_id long, text string, _hash string, id string, row long"
SYLLABLES = [a + b for a in ("ba", "Ko", "mi", "ru", "té") for b in ("n", "lo", "st", "ve", "", "rra")]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts():
    """Lines that repeat in two, three and many texts, with odd rows."""
    draw = random.Random(7)
    prose = lambda n: " ".join(draw.choice(SYLLABLES) for _ in range(n))
    common = [prose(8) for _ in range(6)]
    rows = ["\n".join(draw.choice([prose(6), draw.choice(common), draw.choice(common).upper() + " \t", "", "short"]) for _ in range(draw.randint(1, 9)))
            for _ in range(60)]
    return rows + [rows[0], rows[0], None, "", "\n\n", common[0], common[0] + "\n", "é" * 19, "é" * 20, "é" * 20, "é" * 20, "x" * 3000, prose(2000)]


def frame(spark, rows):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "h", "x", 1) for i, t in rows], SCHEMA).repartition(3)


def without_repeats(rows):
    key = lambda line: lowered(line.strip(" \t\n\v\f\r"))
    held = collections.defaultdict(list)
    for i, t in rows:
        for k in {key(line) for line in (t or "").split("\n")}:
            if len(k) >= 20:
                held[k].append(i)
    out = collections.Counter()
    for i, t in rows:
        own = (t or "").split("\n")
        kept = [x for x in own if len(held[key(x)]) < 3 or i == max(held[key(x)])]
        out[i, len(own), len(own) - len(kept), "\n".join(kept)] += 1
    return out


def cleaned(index, docs):
    return collections.Counter(tuple(r) for r in lines.clean(index, docs).collect())


def test_repeated_lines_stay_in_one_document(spark, texts):
    rows = [*enumerate(texts), (3, texts[3])]  # one row stands twice
    docs = frame(spark, rows)
    assert cleaned(lines.index_lines(docs), docs) == without_repeats(rows)


def test_lines_come_back_when_documents_go(spark, texts, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_KEYS", 3)  # so that the filters are dealt anew
    rows = list(enumerate(texts))
    first, second = frame(spark, rows[:40]), frame(spark, rows[40:])
    both = lines.insert(lines.index_lines(first), second)
    assert both.shard_bits > 0
    assert cleaned(both, frame(spark, rows)) == without_repeats(rows)
    left = lines.delete(both, second.select("doc_id"))
    assert cleaned(left, first) == without_repeats(rows[:40])
    assert left.filters.agg({"used": "sum"}).first()[0] == lines.index_lines(first).filters.agg({"used": "sum"}).first()[0]


def test_no_documents_have_no_lines(spark):
    none = frame(spark, [(1, "a")]).limit(0)
    assert lines.clean(lines.index_lines(none), none).count() == 0


def test_filters_hold_what_was_added_and_forget_what_was_removed():
    keys = np.random.default_rng(1).integers(-2**63, 2**63, 25_000)
    slots = np.zeros((lines.BUCKETS, lines.SLOTS), np.uint16)
    lines.add(slots, keys)
    assert lines.holds(slots, keys).all() and (slots > 0).sum() == len(keys)
    lines.remove(slots, keys[:20_000])
    assert lines.holds(slots, keys[20_000:]).all() and (slots > 0).sum() == 5000
    assert lines.holds(slots, keys[:20_000]).mean() < 0.01


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(rows, queries, k):
    found = [(i, collections.Counter(TERM.findall(lowered(t)))) for i, t in rows]
    n, total = sum(1 for _, c in found if c), sum(c.total() for _, c in found)
    held = collections.Counter(w for _, c in found for w in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in found:
            m = 75 + 25 * c.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                                for w in TERM.findall(lowered(text)) if c[w]), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes, k", [(32 << 20, 20), (2000, 3)])
def test_ranking_equals_scores_of_all_documents(spark, texts, monkeypatch, shard_bytes, k):
    monkeypatch.setattr(ranking, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranking, "QUERY_ROWS", 4)
    rows = list(enumerate(texts))
    asked = [(1, "ban banlo kove, té!"), (2, texts[5]), (3, texts[5]), (4, None), (5, "unknown"), (6, "mi mi mi ru"), (7, texts[-1])]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    found = ranking.search(ranking.index_documents(frame(spark, rows)), queries, k)
    assert sorted(map(tuple, found.collect())) == ranked(rows, asked, k)


def test_ranking_without_documents_or_queries(spark):
    docs = frame(spark, [(1, "ban")])
    queries = spark.createDataFrame([(1, "ban")], "item_id long, text string")
    assert ranking.search(ranking.index_documents(docs.limit(0)), queries).count() == 0
    assert ranking.search(ranking.index_documents(docs), queries.limit(0)).count() == 0


def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    files = vocabularies()
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    alphabet, counts, docs = byte_alphabet(), collections.Counter(), []
    for i, text in rows:
        groups = []
        if text:
            a = [(t, bytes(alphabet[c] for c in first.id_to_token(t))) for t in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(t, bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode())
                 for t in second.encode(text) for p in [second.id_to_piece(t)]]
            if b"".join(x for _, x in b) == (" " + text).encode():
                ends = [list(itertools.accumulate(len(x) for _, x in side)) for side in (a, b)]
                edges = [0, *sorted(set(ends[0]) & set(ends[1]))]
                groups = [tuple([t for (t, _), e in zip(side, end) if lo < e <= hi] for side, end in zip((a, b), ends)) for lo, hi in zip(edges, edges[1:])]
        docs.append((i, groups))
        counts.update({link for x, y in groups for link in itertools.product(x, y)})
    most = collections.Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    out = collections.Counter()
    for i, groups in docs:
        links = [link for x, y in groups for link in itertools.product(x, y)]
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups) or None
        out[i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(counts[k] == most[k[0]] for k in links), sum(counts[k] for k in links), listed] += 1
    return out


ODD = ["   word a　  b  é  c", " " * 300 + "a", "a▁b", "<s> </s> <|endoftext|> x", "😀" * 200, "日本語 " * 90 + "\n\n\t x", "word " * 400, None, "",
       " ", "\n", "don't  stop\r\n  now", "é" * 401, "é" * 401, "x" * 900]


@pytest.mark.parametrize("range_bytes, longest_word, sent", [(64 << 10, 32 << 10, 1 << 21), (300, 200, 1 << 21), (64 << 10, 32 << 10, 20)])
def test_alignment_equals_both_libraries(spark, texts, monkeypatch, range_bytes, longest_word, sent):
    monkeypatch.setattr(alignment, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(alignment, "LONGEST_WORD", longest_word)
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
    rows = [*enumerate([*ODD, *texts[:20]]), (3, ODD[3])]
    found = alignment.align(frame(spark, rows), *vocabularies())
    assert collections.Counter(map(tuple, found.collect())) == aligned(rows)


def test_very_long_white_space_is_aligned():
    tokenizers = alignment.Tokenizers(open(vocabularies()[0]).read(), open(vocabularies()[1], "rb").read())
    words = alignment.align_words(tokenizers, pa.array(["a" + " " * 1_100_000 + "b"]))
    assert words.valid.all() and alignment._texts_of_words(words)[-1].endswith(b";")


def test_fragments_compose_in_any_grouping():
    tokenizers = alignment.Tokenizers(open(vocabularies()[0]).read(), open(vocabularies()[1], "rb").read())
    text = " " + " ".join(random.Random(2).choice(SYLLABLES) for _ in range(40))
    cuts = [0, 3, 4, 50, 51, 90, len(text.encode())]
    parts = [alignment.fragment(tokenizers, text, a, b) for a, b in zip(cuts, cuts[1:])]
    left = parts[0]
    for part in parts[1:]:
        left = alignment.compose(left, part)
    right = parts[-1]
    for part in parts[-2::-1]:
        right = alignment.compose(part, right)
    assert left == right == alignment.fragment(tokenizers, text, 0, cuts[-1])
