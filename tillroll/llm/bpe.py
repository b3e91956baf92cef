"""Byte-level BPE encoding and decoding of whole texts, reusing the encodings of repeated stretches.

Texts are cut where a rolling hash of the last bytes hits a fixed pattern, so a passage that
several documents share falls into the same chunks in each of them. A task encodes each
distinct chunk once. Tokens next to a cut may differ from those of the uncut text, so every
join is encoded again over a window that is widened until both sides agree with it.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import blocks, prepare, text_bytes

# How the vocabulary splits text before merging: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space runs beyond this are encoded apart, as the pattern would need too much memory for them.
LONG_BLANK = 100_000
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_BLANK)
CHUNK_BITS = 11  # a cut every 2,048 bytes on average
KEPT_BYTES = 32 << 20
SOLID = np.zeros(256, dtype=bool)
SOLID[33:127] = True


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, and the byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from
    U+0100 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary with its encoder. Made from the text of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, alphabet = spec["model"], byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        made = [model["vocab"][m.replace(" ", "")] for m in merges]
        if any(a >= b for a, b in zip(made, made[1:])) or any(set(t) & set(" \t\r\n") for t in special):
            raise ValueError("token numbers must follow the order of merges, and special tokens hold no white space")
        self.encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.run_encoder = tiktoken.Encoding("run", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.tokens[i] = token
        self.lengths = np.array([len(t) for t in self.tokens])
        self.kept: dict[bytes, np.ndarray] = {}
        self.kept_bytes = 0

    def ids(self, text: str, special: bool = True) -> list[int]:
        """Encode a text. special: special tokens written out in it become their number."""
        encode = functools.partial(self.encoder.encode, allowed_special="all") if special else self.encoder.encode_ordinary
        out, done = [], 0
        for run in LONG_BLANKS.finditer(text) if len(text) > LONG_BLANK else ():
            # the last white space character before a word goes with what follows
            end = run.end() - (run.end() < len(text))
            out += encode(text[done:run.start()])
            out += self.run_encoder.encode_ordinary(text[run.start():end])
            done = end
        return out + encode(text[done:])

    def plain(self, text: bytes) -> np.ndarray:
        """Encode without any reuse."""
        return np.array(self.ids(text.decode()), dtype=np.int32)

    def chunk(self, text: bytes) -> np.ndarray:
        """Encode a chunk, or take its encoding from an earlier document of the task."""
        found = self.kept.get(text)
        if found is None:
            if self.kept_bytes > KEPT_BYTES:
                self.kept, self.kept_bytes = {}, 0
            found = self.kept[text] = self.plain(text)
            self.kept_bytes += 3 * len(text)
        return found

    def encode(self, text: bytes, cuts: list[int], blanks: np.ndarray) -> np.ndarray:
        """Encode a text cut at ``cuts``; ``blanks`` are the places where every encoding has a token edge."""
        edges, out, done = [0, *cuts, len(text)], [], 0
        for a, b in zip(edges[:-1], edges[1:]):
            # the chunk's tokens hold between its first and last blank; before and after lie the joins
            first, last = np.searchsorted(blanks, (a, b))
            start = 0 if a == 0 else blanks[first] if first < last else None
            end = len(text) if b == len(text) else blanks[last - 1] if first < last else None
            if start is None or end is None:
                continue
            ids = self.chunk(text[a:b])
            ends = np.cumsum(self.lengths[ids])
            i = 0 if start == a else int(np.searchsorted(ends, start - a)) + 1
            j = len(ids) if end == b else int(np.searchsorted(ends, end - a)) + 1
            agreed = (start == a or ends[i - 1] == start - a) and (end == b or ends[j - 1] == end - a)
            if not agreed or start >= end:
                continue  # the next chunk's window then reaches back over this one
            if done < start:
                out.append(self.plain(text[done:start]))
            out.append(ids[i:j])
            done = end
        if done < len(text):
            out.append(self.plain(text[done:]))
        return np.concatenate(out) if out else np.zeros(0, np.int32)


def _places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts by the hash of the eight bytes before them, and single blanks between visible ASCII characters."""
    if len(data) < 9:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    window = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    hit = window * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CHUNK_BITS) == 0
    cuts = np.flatnonzero(hit) + 8
    cuts = cuts[(cuts < len(data)) & (data[np.minimum(cuts, len(data) - 1)] >> 6 != 2)]  # never inside a character
    solid = SOLID[data]
    blank = (data[1:-1] == 32) & solid[:-2] & solid[2:]
    return cuts, np.flatnonzero(blank) + 1


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """Add ``out``, the token numbers of every whole text, as the tokenizer file's own library gives them.

    A NULL or empty text has no tokens. Special tokens written out in a text become their number.
    An existing column ``out`` is replaced.
    """
    prepare(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")  # of fixed size, and sent with the function

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(definition)
        for block in blocks(batches, text_col):
            data, edges = text_bytes(block.column(text_col))
            whole, (cuts, blanks) = data.tobytes(), _places(data)
            rows = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                c0, c1 = np.searchsorted(cuts, (a + 8, b))
                b0, b1 = np.searchsorted(blanks, (a + 1, b - 1))
                rows.append(vocabulary.encode(whole[a:b], (cuts[c0:c1] - a).tolist(), blanks[b0:b1] - a))
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([*block.columns, tokens], [*block.schema.names, out])

    rest = docs.drop(out)
    return rest.mapInArrow(run, rest.select("*", F.array(F.lit(0)).alias(out)).schema)


def decode(docs: DataFrame, tokenizer_file: str, tokens_col: str = "tokens", out: str = "decoded") -> DataFrame:
    """Add ``out``, the text of the token numbers, special tokens written out. NULL tokens give an empty text."""
    prepare(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Vocabulary(definition).tokens.__getitem__
        for batch in batches:
            texts = [b"".join(map(of, ids.values.tolist() if ids.is_valid else ())).decode("utf-8", "replace")
                     for ids in batch.column(tokens_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, out])

    rest = docs.drop(out)
    return rest.mapInArrow(run, rest.select("*", F.lit("").alias(out)).schema)
