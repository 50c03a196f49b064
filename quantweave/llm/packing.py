"""Packing of tokenized documents into training sequences by minimum bin slack."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quantweave.llm import words as W
from quantweave.llm.tables import read
from quantweave.llm.tokens import WordEncoder

CAPACITY = 4096
END_OF_DOCUMENT = 2
SLICE_BYTES = 4 << 20
#: Documents that wait, at least, while more are to come: so many lengths nearly always fill a sequence exactly.
WAITING = 256
PIECES = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def best_fill(counts: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """(length, times) of the multiset out of `counts` whose sum comes closest to `capacity`.

    Bit s of `reach` tells whether some choice of the lengths so far sums to s.  Long
    ones come first; equal ones in groups of 1, 2, 4, ..., so that any number of them is
    a sum of groups.  Walking the steps back from the best sum gives the choice.
    """
    reach, full, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left:
            group = min(group, left)
            steps.append((length, group, reach))
            reach |= (reach << (length * group)) & full
            left, group = left - group, group * 2
        if reach >> capacity & 1:
            break
    best, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, group, before in reversed(steps):
        if not before >> best & 1:
            best -= length * group
            chosen[length] += group
    return list(chosen.items())


class Packer:
    """Fills sequences from the documents given so far; `done` has the finished pieces."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list] = defaultdict(list)  # by length: (document, start, ids, its tokens)
        self.tokens = self.items = 0
        self.done: list[tuple] = []

    def add(self, document, ids: np.ndarray) -> None:
        full = len(ids) // self.capacity * self.capacity
        for start in range(0, full, self.capacity):
            self.close([(document, start, ids[start : start + self.capacity], len(ids))])
        if full < len(ids):
            self.wait((document, full, ids[full:], len(ids)))

    def wait(self, piece: tuple) -> None:
        self.waiting[len(piece[2])].append(piece)
        self.tokens, self.items = self.tokens + len(piece[2]), self.items + 1

    def take(self, length: int) -> tuple:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.tokens, self.items = self.tokens - length, self.items - 1
        return piece

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for document, start, ids, total in pieces:
            self.done.append((document, start, len(ids), ids.astype("<u4").tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def fill(self) -> None:
        """Close one full sequence; a document is cut only if no choice of whole ones fills it."""
        chosen = best_fill({length: len(x) for length, x in self.waiting.items()}, self.capacity)
        pieces = [self.take(length) for length, times in chosen for _ in range(times)]
        slack = self.capacity - sum(len(p[2]) for p in pieces)
        if slack:
            document, start, ids, total = self.take(max(self.waiting))
            pieces.append((document, start, ids[:slack], total))
            self.wait((document, start + slack, ids[slack:], total))
        self.close(pieces)

    def pack(self, last: bool) -> None:
        while self.tokens >= self.capacity and (last or self.items > WAITING):
            self.fill()
        while last and self.tokens:  # the rest goes into sequences of 2^k tokens, which need no padding
            room, pieces = 1 << (self.tokens.bit_length() - 1), []
            while room:
                document, start, ids, total = self.take(max(self.waiting))
                pieces.append((document, start, ids[:room], total))
                if len(ids) > room:
                    self.wait((document, start + room, ids[room:], total))
                room -= len(pieces[-1][2])
            self.close(pieces)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of `capacity` tokens.

    A document is its token ids followed by `end`; a null or empty text is `end` alone.
    `tokenizer_file` is a lower-casing byte-level tokenizer definition, by default
    word_bpe_49k.json in the folder TOKENIZER_DIR.  Every task packs the documents of its
    own partition, so nothing is shuffled, and all its sequences are full but for at most
    log2(capacity) last ones, whose lengths are powers of two.

    Returns one row per piece of a document: `key`, start (ids of the document before the
    piece), length, tokens (little-endian 32-bit ids), doc_tokens (ids of the document),
    sequence_id and offset in the sequence.  Pieces of a sequence follow one another from
    offset 0.  Rows that repeat are packed each for itself; other columns are not read.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = docs.sparkSession.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    docs = docs.select(F.col(key), F.col(text).alias("text"))
    schema = f"`{key}` {docs.schema[0].dataType.simpleString()}, {PIECES}"
    kind = [to_arrow_type(docs.schema[0].dataType), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(definition.value)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            _, offsets = W.text_bytes(batch.column(1))
            for a, b in W.slices(offsets, SLICE_BYTES):
                ids, bounds = encoder.encode(batch.column(1).slice(a, b - a), end)
                for document, i, j in zip(batch.column(0).slice(a, b - a).to_pylist(), bounds, bounds[1:], strict=False):
                    packer.add(document, ids[i:j])
                packer.pack(last=False)
                yield table(packer)
        packer.pack(last=True)
        yield table(packer)

    def table(packer: Packer) -> pa.RecordBatch:
        columns = list(zip(*packer.done, strict=True)) or [[]] * len(kind)
        packer.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kind, strict=True)], [key, *(x.split()[0] for x in PIECES.split(", "))])

    return docs.mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the packed documents, with a CRC-32 of its token ids in their place."""
    pieces = pack_documents(read(spark, folder, "documents", "doc_id", "text"))
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
