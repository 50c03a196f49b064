"""Removal of word passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantweave.llm import blocks as B
from quantweave.llm import words as W
from quantweave.llm.tables import read

WINDOW = 35
REMOVED = "array<struct<first: bigint, after: bigint>>"


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a window of `window` words occurring more than once.

    Rabin-Karp hashes of all windows of all texts are counted over the corpus; the
    repeated windows of a text merge into maximal intervals, which are cut out.  All
    copies of a passage go, the first one too, and windows are judged on the input.

    Returns every input row with its columns, `text` without the intervals, and
    - n_words, n_removed: words before, and words cut;
    - removed: the intervals as word positions, `after` exclusive.
    These three replace input columns of the same names.  A null text stays null and
    has no words; a text shorter than the window is kept whole; rows that repeat count
    as texts of their own.  The hashes have 64 bits: n windows hold about n^2 / 2^65
    pairs that only seem equal.
    """
    kept = docs.drop("n_words", "n_removed", "removed")
    blocks = B.deal(kept, text)
    schema = T.StructType([*kept.schema.fields, *T._parse_datatype_string(f"n_words bigint, n_removed bigint, removed {REMOVED}").fields])
    names = kept.columns

    def windows(table: pa.Table) -> tuple[W.Words, np.ndarray, np.ndarray]:
        words = W.split_words(*W.text_bytes(B.column(table, text)))
        starts = W.window_starts(words.bounds, window)
        return words, starts, W.span_hashes(words.hashes(), starts, starts + window, W.WORD_BASE)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        words, starts, hashes = windows(table)
        repeated = starts[B.found(hashes, B.received(answers)[0]) >= 0]
        depth = np.zeros(len(words) + 1, np.int32)
        np.add.at(depth, repeated, 1)
        np.add.at(depth, repeated + window, -1)
        gone = np.cumsum(depth[:-1]) > 0
        columns = [B.column(table, n) for n in names]
        columns[names.index(text)] = without(columns[names.index(text)], words, gone)
        sums = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
        return pa.table([*columns, np.diff(words.bounds), np.diff(sums), intervals(gone, words.bounds)], schema.names)

    answers = B.shared_counts(blocks, lambda table: B.distinct(windows(table)[2]))
    return blocks.frame.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema)


def intervals(gone: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Maximal runs of removed words, per text and counted from its first word."""
    edge = np.zeros(len(gone) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], gone[:-1]])
    first = np.flatnonzero(gone & (~before | edge[:-1]))
    after = np.flatnonzero(gone & (~np.append(gone[1:], False) | edge[1:])) + 1
    owner = np.searchsorted(bounds, first, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(first - bounds[owner]), pa.array(after - bounds[owner])], ["first", "after"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, bounds).astype(np.int32)), spans)


def without(texts: pa.Array, words: W.Words, gone: np.ndarray) -> pa.Array:
    """The texts less the removed words and the white space after them."""
    if not gone.any():
        return texts
    data, offsets = W.text_bytes(texts)
    stops = np.append(words.starts[1:], len(data))
    ends_text = words.bounds[1:][np.diff(words.bounds) > 0] - 1
    stops[ends_text] = offsets[1:][np.diff(words.bounds) > 0]
    depth = np.zeros(len(data) + 1, np.int8)
    np.add.at(depth, words.starts[gone], 1)
    np.add.at(depth, stops[gone], -1)
    stay = np.cumsum(depth[:-1], dtype=np.int8) == 0
    sizes = np.concatenate([[0], np.cumsum(stay)])[offsets]
    out = pa.StringArray.from_buffers(len(texts), pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(data[stay]))
    return pa.compute.if_else(texts.is_null(), pa.scalar(None, pa.string()), out) if texts.null_count else out


def passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """What substring deduplication keeps of every document, as counts and a SHA-256 of its kept words."""
    out = remove_repeated_passages(read(spark, folder, "documents", "doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "removed")
