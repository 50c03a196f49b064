"""Quality selection by importance resampling with hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantweave.llm import words as W
from quantweave.llm.tables import keep, read, sample

BUCKETS = 1 << 14
SHARE = 0.75
TARGETS = 20_000
SLICE_BYTES = 2 << 20


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and every pair of neighbouring words, and each text's bounds in them."""
    words = W.split_words(*W.text_bytes(texts))
    hashes = words.hashes()
    pairs = np.full(len(words), BUCKETS)
    starts = W.window_starts(words.bounds, 2)
    pairs[starts] = W.span_hashes(hashes, starts, starts + 2, W.WORD_BASE) % np.uint64(BUCKETS)
    return np.column_stack([(hashes % np.uint64(BUCKETS)).astype(np.int64), pairs]).ravel(), words.bounds * 2


def log_ratio(raw: DataFrame, target: DataFrame) -> np.ndarray:
    """Log of each bucket's probability in the target texts over that in the raw texts.

    Both take a DataFrame with a column `text` and count all its rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            _, offsets = W.text_bytes(batch.column(0))
            for a, b in W.slices(offsets, SLICE_BYTES):
                total += np.bincount(ngram_buckets(batch.column(0).slice(a, b - a))[0], minlength=BUCKETS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total[:-1])], ["bucket", "n"])

    logs = []
    for texts in (target, raw):
        counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
        n = np.ones(BUCKETS)
        n[counts["bucket"].to_numpy(int)] += counts["n"].to_numpy(float)
        logs.append(np.log(n / n.sum()))
    return logs[0] - logs[1]


def resample(docs: DataFrame, ratio: np.ndarray, share: float = SHARE, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Draw `share` of the rows without replacement, in proportion to their importance weights.

    A text's log weight is the sum of the log ratios of all its n-grams: how much likelier the
    target model is to write it than the raw one; 0 for an empty or null text.  The rows with the
    highest sums of log weight and Gumbel noise are such a draw.  The noise comes from a hash of
    `key`, so a repeated run draws the same rows; rows that repeat are drawn together.

    Returns `key`, log_weight, priority and selected for every row; other columns are not read.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.append(ratio, 0.0)
        for batch in batches:
            _, offsets = W.text_bytes(batch.column(1))
            for a, b in W.slices(offsets, SLICE_BYTES):
                buckets, bounds = ngram_buckets(batch.column(1).slice(a, b - a))
                sums = np.concatenate([[0.0], np.cumsum(padded[buckets])])[bounds]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(np.diff(sums))], ["id", "log_weight"])

    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = keep(docs.mapInArrow(weigh, f"id {docs.schema[0].dataType.simpleString()}, log_weight double").withColumn("priority", F.col("log_weight") - F.log(-F.log(uniform))))
    return weighed.withColumn("selected", F.col("priority") >= F.lit(_kth_highest(weighed, share))).withColumnRenamed("id", key)


def _kth_highest(rows: DataFrame, share: float) -> float:
    """The priority that exactly `share` of the rows reach, found by sorting a narrow band only."""
    total = rows.count()
    k = round(total * share)
    if not k:
        return float("inf")
    near = [min(max(1 - share + d, 0.0), 1.0) for d in (-0.001, 0.001)]
    low, high = rows.agg(F.percentile_approx("priority", near, 10_000)).first()[0]
    above = rows.where(F.col("priority") > high).count()
    if above >= k:
        low, high, above = high, float("inf"), 0
    band = rows.where((F.col("priority") <= high) & (F.col("priority") >= low)).select("priority")
    return band.orderBy(F.desc("priority")).limit(k - above).agg(F.min("priority")).first()[0]


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document for resembling good ones, and whether it is drawn.

    The target model counts about TARGETS documents that are labelled good, the raw one all.
    """
    docs = read(spark, folder, "documents", "doc_id", "text")
    good = sample(read(spark, folder, "labels").where("quality = 1").select("doc_id"), "doc_id", TARGETS)
    return resample(docs, log_ratio(docs, docs.join(F.broadcast(good), "doc_id", "left_semi")))
