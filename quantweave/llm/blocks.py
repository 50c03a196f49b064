"""Corpus-wide counts of hashed word sequences, asked for and answered in blocks.

Documents are dealt into blocks of a few megabytes.  Each block sorts its own hashes
once, leaves out its repeats and sends every range of the hash space ("bucket") one
packed array.  A bucket counts what all blocks sent and answers each block about its
own hashes only.  A hash that fills a third of the corpus therefore costs one entry a
block, and no task holds more than one block or one bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
MESSAGE = "block long, bucket long, keys binary, counts binary, fresh long"


@dataclass
class Blocks:
    """`frame` has a column `block` and the whole input row as struct `row`."""

    frame: DataFrame
    buckets: int


def deal(docs: DataFrame, text: str) -> Blocks:
    """Deal rows into blocks by a hash of the whole text and its first column.

    The number of blocks and buckets follows the bytes of text, so their size does not.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks, buckets = size // BLOCK_BYTES + 1, size // BUCKET_BYTES + 1
    key = F.pmod(F.xxhash64(docs.columns[0], text), F.lit(blocks))
    return Blocks(docs.select(key.alias("block"), F.struct(*docs.columns).alias("row")), buckets)


def column(table: pa.Table, name: str) -> pa.Array:
    """One field of the rows of a block."""
    rows = table["row"].combine_chunks()
    rows = pa.concat_arrays(rows.chunks) if isinstance(rows, pa.ChunkedArray) else rows
    return rows.field(rows.type.get_field_index(name))


def pack(values: np.ndarray, width: int) -> bytes:
    """The lowest `width` bytes of each 64-bit value."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return values[first], np.diff(np.append(first, len(values)))


def found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Position of each value in the sorted array `among`, or -1."""
    at = np.full(len(values), -1)
    if len(among):
        seen = np.zeros(1 << 22, bool)
        low = np.uint64(len(seen) - 1)
        seen[among & low] = True
        maybe = np.flatnonzero(seen[values & low])
        place = np.minimum(np.searchsorted(among, values[maybe]), len(among) - 1)
        same = among[place] == values[maybe]
        at[maybe[same]] = place[same]
    return at


def shared_counts(blocks: Blocks, count: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], bits: int = 64, least: int = 2) -> DataFrame:
    """For every block, those of its hashes that occur at least `least` times in the corpus.

    `count` returns a block's sorted distinct values below 2^bits and how often each is
    to be counted.  The result has the columns of MESSAGE: `keys` are sorted within a
    row, `counts` are corpus totals, and `fresh` tells how many of the keys no block with
    a smaller number has, so that it sums to the number of distinct keys.
    """
    buckets, width = blocks.buckets, bits // 8

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        values, counts = count(table)
        edges = np.array([(i << bits) // buckets for i in range(buckets)], np.uint64)
        cuts = np.append(np.searchsorted(values, edges), len(values))
        return message([(key[0].as_py(), i, pack(values[cuts[i] : cuts[i + 1]], width), pack(counts[cuts[i] : cuts[i + 1]], 4), 0) for i in np.flatnonzero(np.diff(cuts))])

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        asked = [unpack(x.as_buffer(), width) for x in table["keys"]]
        values, counts = totals(np.concatenate(asked), np.concatenate([unpack(x.as_buffer(), 4) for x in table["counts"]]))
        values, counts = values[counts >= least], np.minimum(counts[counts >= least], 2**32 - 1)
        rows, new = [], np.ones(len(values), bool)
        for block, keys in zip(table["block"].to_pylist(), asked, strict=True):
            at = found(keys, values)
            at = at[at >= 0]
            if len(at):
                rows.append((block, key[0].as_py(), pack(values[at], width), pack(counts[at], 4), int(new[at].sum())))
                new[at] = False
        return message(rows)

    asked = blocks.frame.groupBy("block").applyInArrow(ask, MESSAGE)
    return asked.groupBy("bucket").applyInArrow(answer, MESSAGE)


def totals(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and the sum of each one's counts."""
    order = np.argsort(values)
    values, counts = values[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def message(rows: list[tuple]) -> pa.Table:
    kinds = [("block", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()), ("fresh", pa.int64())]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])


def received(table: pa.Table, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """All answers to one block as sorted hashes and their corpus counts."""
    table = table.sort_by("bucket")
    return unpack(b"".join(table["keys"].to_pylist()), bits // 8), unpack(b"".join(table["counts"].to_pylist()), 4)
