"""Vectorised word segmentation and Rabin-Karp hashing of Arrow text columns.

Texts stay in the byte buffer Arrow delivers them in.  Words are maximal runs of
bytes that are not white space (0x20, 0x09-0x0D), so no Python string is made per
word, and every hash is a difference of prefix sums modulo 2^64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 18
MASK = (1 << 64) - 1
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F


def _white_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def _not_letters() -> np.ndarray:
    """Every ASCII byte but letters; bytes of other characters count as letters."""
    table = np.ones(256, bool)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = table[128:] = False
    return table


def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


WHITE_SPACE, NOT_LETTERS, LOWER = _white_space(), _not_letters(), _lower()


@dataclass
class Words:
    """Words of a run of texts: byte spans in `data`, and `bounds[i]:bounds[i + 1]` are text i's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, BYTE_BASE)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, breaks: np.ndarray = WHITE_SPACE) -> Words:
    """Cut texts into words; `breaks` marks the bytes between words, `lower` folds A-Z."""
    if lower:
        data = LOWER[data]
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def _powers(base: int) -> np.ndarray:
    out = np.full(CHUNK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Rabin-Karp hash of `codes[starts[i]:ends[i]]` for ascending spans, in bounded memory.

    With S(p) the sum of (code + 1) * base^position before p, a span's hash is
    (S(end) - S(start)) / base^start modulo 2^64; base is odd, so it has an inverse.
    """
    up, down, inverse = _powers(base), _powers(pow(base, -1, 1 << 64)), pow(base, -1, 1 << 64)
    at_start, at_end = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
    scale = np.zeros(len(starts), np.uint64)
    total = np.zeros(1, np.uint64)
    for begin in range(0, max(len(codes), 1), CHUNK):
        part = codes[begin : begin + CHUNK].astype(np.uint64) + np.uint64(1)
        shift = np.uint64(pow(base, begin, 1 << 64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)])]) * shift + total
        stop = begin + len(part)
        a, b = np.searchsorted(starts, begin), np.searchsorted(starts, stop, "right")
        at_start[a:b] = sums[starts[a:b] - begin]
        scale[a:b] = down[starts[a:b] - begin] * np.uint64(pow(inverse, begin, 1 << 64))
        a, b = np.searchsorted(ends, begin), np.searchsorted(ends, stop, "right")
        at_end[a:b] = sums[ends[a:b] - begin]
        total = sums[-1:]
    return mix((at_end - at_start) * scale)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """First word of every window of `width` consecutive words that lies within one text."""
    inside = np.zeros(int(bounds[-1]) + 1, np.int32)
    has = np.flatnonzero(np.diff(bounds) >= width)
    np.add.at(inside, bounds[has], 1)
    np.add.at(inside, bounds[has + 1] - width + 1, -1)
    return np.flatnonzero(np.cumsum(inside[:-1]))


def slices(offsets: np.ndarray, limit: int):
    """Runs (first, after last) of texts holding about `limit` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        after = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        after = min(max(after, first + 1), n)
        yield first, after
        first = after
