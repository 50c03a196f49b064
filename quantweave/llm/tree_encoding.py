"""Byte-pair encoding of whole texts, long ones in parallel pieces that are joined as a tree."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantweave.llm import words as W
from quantweave.llm.tables import read
from quantweave.llm.tokens import WordEncoder

#: Characters of a piece.  Texts of more bytes than this are cut into pieces.
PIECE = 1 << 16
SLICE_BYTES = 2 << 20
#: Tokens on each side of a join that are encoded again at first.
WINDOW = 8
WORD_END = "</w>"
#: Vowels and final consonants that normalisation joins with a syllable's beginning.
HANGUL_PARTS = frozenset(map(chr, range(0x1161, 0x1200)))
#: How a piece meets the one before it.
APART, WITHIN_WORD = 0, 1


def meeting(text: str, i: int, special: tuple[str, ...]) -> int | None:
    """How the parts of `text` before and after position i meet, or None if it can't be cut there.

    The tokenizer never merges across white space or digits: APART.  Between two letters or two
    signs it may: WITHIN_WORD, unless they are changed together by normalisation, belong to a
    contraction such as 's or 're, or stand in a special token.
    """
    a, b = text[i - 1], text[i]
    if a in " \t\n\r":
        return APART
    if any(text.find(t, max(0, i - len(t) + 1), i + len(t) - 1) >= 0 for t in special):
        return None
    kinds = unicodedata.category(a)[0], unicodedata.category(b)[0]
    if kinds == ("N", "N") and (a + b).isascii():
        return APART
    if not unicodedata.is_normalized("NFC", a + b) or b in HANGUL_PARTS:
        return None
    if kinds == ("L", "L"):
        return WITHIN_WORD if (a + b).lower().isalpha() and "'" not in text[max(0, i - 3) : i] else None
    return WITHIN_WORD if kinds[0] in "PS" and kinds[1] in "PS" and b != "'" else None


def cut(text: str, size: int, special: tuple[str, ...]) -> list[tuple[int, str]]:
    """Pieces of about `size` characters, each with how it meets the one before.

    A cut is made after white space if there is any in the second half of a piece, else at
    the last place that allows one, else at the first place behind it.
    """
    pieces, start, met = [], 0, APART
    while len(text) - start > size:
        low, high = start + max(size // 2, 1), start + size
        at = max(text.rfind(c, low, high) for c in " \t\n\r") + 1
        if not at:
            behind = range(high + 1, len(text))
            at = next((i for part in (range(high, low, -1), behind) for i in part if meeting(text, i, special) is not None), len(text))
        if at == len(text):
            break
        pieces.append((met, text[start:at]))
        start, met = at, meeting(text, at, special)
    return [*pieces, (met, text[start:])]


class Joiner:
    """Joins the ids of neighbouring pieces to those of their whole text."""

    def __init__(self, encoder: WordEncoder):
        vocabulary = encoder.tokenizer.get_vocab()
        self.model = encoder.model
        self.tokens = [""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = token
        self.ends = np.array([t.endswith(WORD_END) or t.startswith("<|") for t in self.tokens])

    def spell(self, ids: np.ndarray) -> str:
        return "".join([self.tokens[i].removesuffix(WORD_END) for i in ids.tolist()])

    def spans(self, ids: np.ndarray, end: int) -> dict[int, tuple[int, int]]:
        """By the distance of a token's end from that of the text: its place and id."""
        out = {}
        for place in range(len(ids) - 1, -1, -1):
            out[end] = (place, int(ids[place]))
            end += len(self.tokens[ids[place]].removesuffix(WORD_END))
        return out

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of a text that was cut within a word, from those of its two parts.

        Byte-pair encoding is right if every two neighbouring tokens are what their own text
        gives.  A window around the cut is encoded again, and grows until it begins with the
        token that the left part has there and shares a token with the right part, or until it
        reaches the ends of the word.
        """
        ends = np.flatnonzero(self.ends[left[:-1]])
        word = int(ends[-1]) + 1 if len(ends) else 0
        after = int(np.argmax(self.ends[right])) + 1
        size = WINDOW
        while True:
            a, b = max(word, len(left) - size), min(after, size)
            new = np.array([t.id for t in self.model.tokenize(self.spell(left[a:]) + self.spell(right[:b]))], left.dtype)
            if a == word or (new[0] == left[a] and len(new) > 1):
                if b == after:
                    return np.concatenate([left[:a], new, right[b:]])
                theirs = self.spans(right[:b], 0)
                for end, (place, token) in self.spans(new, 0).items():
                    if end and end in theirs and theirs[end][1] == token:
                        return np.concatenate([left[:a], new[: place + 1], right[theirs[end][0] + 1 :]])
            size *= 2

    def tree(self, pieces: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Ids of a text from its pieces, joined by twos, then by fours and so on."""
        while len(pieces) > 1:
            odd = pieces[len(pieces) & ~1 :]
            pieces = [(m, np.concatenate([a, b]) if apart == APART or not len(a) or not len(b) else self.join(a, b)) for (m, a), (apart, b) in zip(pieces[::2], pieces[1::2], strict=False)] + odd
        return pieces[0][1]


class Writer:
    """Writes ids as text, and decodes them as the tokenizer does: it puts a space between tokens."""

    def __init__(self, tokens: list[str]):
        self.tokens, self.numbers = tokens, [str(i) for i in range(len(tokens))]

    def write(self, ids: np.ndarray) -> tuple[int, str, str]:
        ids = ids.tolist()
        return len(ids), " ".join([self.numbers[i] for i in ids]), " ".join([self.tokens[i] for i in ids])


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None, key: str = "doc_id", text: str = "text", piece: int = PIECE) -> DataFrame:
    """Encode whole texts with a lower-casing byte-level tokenizer, and decode them again.

    `tokenizer_file` is by default word_bpe_49k.json in the folder TOKENIZER_DIR.  A text of
    more than `piece` bytes is cut into pieces, which tasks encode in parallel; their ids are then
    joined as a tree, equal to those of the whole text.  Others are encoded where they are read.

    Returns one row per input row: `key`, n_tokens, ids (decimal, with spaces between them) and
    decoded.  A null or empty text has no tokens and two empty strings.  Rows that repeat give
    a row each; other columns are not read.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = docs.sparkSession.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    docs = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    results = ["n_tokens", "ids", "decoded"]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(definition.value)
        writer = Writer(Joiner(encoder).tokens)
        for batch in batches:
            for a, b, ids, bounds in encoded(encoder, batch.column(1)):
                rows = [writer.write(ids[i : j - 1]) for i, j in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *(pa.array(c) for c in zip(*rows, strict=True))], ["key", *results])

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = tuple(t.content for t in WordEncoder.shared(definition.value).tokenizer.get_added_tokens_decoder().values())
        for batch in batches:
            for row in range(len(batch)):
                parts = cut(batch.column(2)[row].as_py(), piece, special)
                same = [pa.array([batch.column(i)[row].as_py()] * len(parts), batch.column(i).type) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(range(len(parts)), pa.int32()), pa.array([m for m, _ in parts], pa.int32()), pa.array([t for _, t in parts])], ["key", "print", "number", "met", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(definition.value)
        for batch in batches:
            for a, b, ids, bounds in encoded(encoder, batch.column(4)):
                own = pa.array([ids[i : j - 1].astype("<u4").tobytes() for i, j in zip(bounds, bounds[1:], strict=False)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(a, b - a) for i in range(4)), own], ["key", "print", "number", "met", "ids"])

    def join(group: pa.Table) -> pa.Table:
        joiner = Joiner(WordEncoder.shared(definition.value))
        group = group.sort_by("number")
        numbers = group["number"].to_numpy()
        first = np.flatnonzero(np.diff(numbers, prepend=-1))
        parts = [(group["met"][i].as_py(), np.frombuffer(group["ids"][i].as_buffer(), "<u4")) for i in first.tolist()]
        rows = [Writer(joiner.tokens).write(joiner.tree(parts))] * int((numbers == 0).sum())
        return pa.table([pa.array(group["key"].to_pylist()[:1] * len(rows), group["key"].type), *(pa.array(c) for c in zip(*rows, strict=True))], ["key", *results])

    out = f"key {kind}, n_tokens long, ids string, decoded string"
    size = F.octet_length("text")
    short = docs.where(size <= piece).mapInArrow(whole, out)
    # The hash of the text keeps different texts with one key apart.
    pieces = docs.where(size > piece).select("key", F.xxhash64("text").alias("print"), "text").mapInArrow(cut_up, f"key {kind}, print long, number int, met int, text string")
    long = pieces.repartition("print", "number").mapInArrow(encode, f"key {kind}, print long, number int, met int, ids binary")
    return short.union(long.groupBy("key", "print").applyInArrow(join, out)).withColumnRenamed("key", key)


def encoded(encoder: WordEncoder, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs (first, after last) of texts with their ids, one more after each text, and each text's bounds."""
    _, offsets = W.text_bytes(texts)
    for a, b in W.slices(offsets, SLICE_BYTES):
        yield a, b, *encoder.encode(texts.slice(a, b - a), 0)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    rows = encode_texts(read(spark, folder, "documents", "doc_id", "text"))
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
