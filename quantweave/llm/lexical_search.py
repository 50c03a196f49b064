"""Ranked lexical search: bit-sliced Bloom signatures bound every document's score from above."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantweave.llm import blocks as B
from quantweave.llm import words as W
from quantweave.llm.tables import keep, read

TOP = 10
#: A signature holds a term once for each of these numbers that its occurrences reach.
LEVELS = (1, 2, 4, 8)
HASHES = 3
#: Bits of a signature for each term it holds, at least.
BITS = 8
#: Documents whose signatures are sliced together, and the bits they may have in all.
BLOCK_DOCS, BLOCK_BITS = 1024, 1 << 25
SLICE_BYTES = 2 << 20
#: Items, and bytes of their texts, that are searched for in one pass over the documents.
ITEMS_AT_ONCE, ITEM_BYTES = 2000, 4 << 20
#: Bytes of document keys that every executor may hold.
MOST_KEYS = 32 << 20
INDEX = "width int, sizes array<long>, most array<long>, slices binary, seen array<long>"


def _no_terms() -> np.ndarray:
    """Every ASCII byte but letters and digits."""
    table = W.NOT_LETTERS.copy()
    table[ord("0") : ord("9") + 1] = False
    return table


NO_TERMS = _no_terms()


def text_terms(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct hashed terms, sorted, and how often it has them."""
    words = W.split_words(*W.text_bytes(texts), lower=True, breaks=NO_TERMS)
    hashes = words.hashes()
    return [B.distinct(hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:], strict=False)]


def places(terms: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """The slices that hold a term's bits for a level."""
    return [(W.mix(terms + np.uint64(level << 8 | i)) % np.uint64(width)).astype(np.int64) for i in range(HASHES)]


@dataclass
class Query:
    """Items as positions `own[cuts[i]:cuts[i + 1]]` in the sorted distinct `terms` of all of them."""

    ids: pa.Array
    terms: np.ndarray
    own: np.ndarray
    cuts: np.ndarray
    weights: np.ndarray | None = None
    total: tuple[int, int] = (0, 0)

    @classmethod
    def of(cls, items: pa.Table) -> Query:
        """A query for all items that have a term."""
        own = [terms for terms, _ in text_terms(items.column(1).combine_chunks())] if len(items) else []
        having = [i for i, terms in enumerate(own) if len(terms)]
        own = [own[i] for i in having]
        every = np.concatenate([np.zeros(0, np.uint64), *own])
        terms = np.unique(every)
        ids = items.column(0).combine_chunks()
        return cls(ids.take(pa.array(having, pa.int64())), terms, np.searchsorted(terms, every), np.cumsum([0, *map(len, own)]))

    def weigh(self, seen: dict[int, int]) -> None:
        """Take over the corpus counts: texts with terms, all their terms, and the texts that have each term."""
        self.total = seen.get(0, 0), seen.get(1, 0)
        having = [seen.get(i + 2, 0) for i in range(len(self.terms))]
        self.weights = np.array([math.floor(1000 * math.log((2 * self.total[0] + 2) / (2 * n + 1))) for n in having], np.int64)

    def damping(self, sizes: np.ndarray) -> np.ndarray:
        """How much a text's length, against the mean, damps its counts."""
        texts, terms = self.total
        return 10 + 90 * sizes * texts // max(terms, 1)

    def sums(self, parts: np.ndarray) -> np.ndarray:
        """Sum of `parts`, which has a value for each term, over each item's terms."""
        return np.add.reduceat(parts[self.own], self.cuts[:-1])

    def scores(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Exact score of one text for every item."""
        at = B.found(self.terms, terms)
        count = np.where(at >= 0, counts[at], 0) if len(terms) else np.zeros(len(self.terms), np.int64)
        return self.sums(self.weights * saturated(count, self.damping(np.array(counts.sum()))))

    def bounds(self, width: int, sizes: np.ndarray, most: np.ndarray, slices: bytes) -> np.ndarray:
        """A number no score of these texts exceeds, for every item and text.

        A term that reaches a level but not the next occurs less often than the next demands,
        and never more often than the text's most frequent term.  For each level the slices tell
        which texts seem to reach it; the weights of these terms add up to the text's sum, which
        counts as much as the level adds to a score.
        """
        slices = np.frombuffer(slices, np.uint8).reshape(width, -1)
        damping, below = self.damping(sizes), np.zeros(len(sizes), np.int64)
        out = np.zeros((len(self.ids), len(sizes)))
        for level, after in zip(LEVELS, [*LEVELS[1:], 0], strict=True):
            first, *more = places(self.terms, level, width)
            rows = slices[first]
            for place in more:
                rows &= slices[place]
            held = np.unpackbits(rows, axis=1, count=len(sizes))
            highest = saturated(np.minimum(after - 1, most) if after else most, damping)
            weights = self.weights.astype(float)
            for i, (a, b) in enumerate(zip(self.cuts, self.cuts[1:], strict=False)):
                out[i] += (weights[self.own[a:b]] @ held[self.own[a:b]]) * (highest - below)
            below = highest
        return out


def saturated(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What `count` occurrences of a term are worth: ever less for each one more."""
    return 1_000_000_000 * count // (1000 * count + 8 * damping)


class Best:
    """The TOP highest scores so far for every item; `floor` is what a new one must reach."""

    def __init__(self, floor: np.ndarray):
        self.floor, self.scores = floor.copy(), np.zeros((len(floor), TOP))

    def take(self, scores: np.ndarray) -> np.ndarray:
        """The items for which the text may be among the best."""
        hits = np.flatnonzero(scores >= self.floor)
        for i in hits:
            own = self.scores[i]
            own[own.argmin()] = max(scores[i], own.min())
            self.floor[i] = max(self.floor[i], own.min())
        return hits


def index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Signatures of all documents (key, text), sliced by bit, with corpus counts of `terms`.

    A row has up to BLOCK_DOCS documents of similar size; bit row r of `slices` tells which of
    them have bit r.  `seen`, in one row a task, has the texts with terms, all their terms, and
    the texts that have each of `terms`.
    """
    kind = docs.schema[0].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, seen = defaultdict(list), np.zeros(len(terms) + 2, np.int64)

        def block(width: int, counts: np.ndarray | None = None) -> pa.RecordBatch:
            own = waiting.pop(width, [])
            bits = np.zeros((width, len(own)), bool)
            for d, (_, _, _, keys) in enumerate(own):
                for level, reached in zip(LEVELS, keys, strict=True):
                    for place in places(reached, level, width):
                        bits[place, d] = True
            cells = [[k for k, *_ in own]], [width], [[n for _, n, _, _ in own]], [[m for _, _, m, _ in own]], [np.packbits(bits, axis=1).tobytes()], [counts]
            kinds = pa.list_(key_type), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cells, kinds, strict=True)], ["keys", *(c.split()[0] for c in INDEX.split(", "))])

        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            _, offsets = W.text_bytes(batch.column(1))
            for a, b in W.slices(offsets, SLICE_BYTES):
                for key, (found, counts) in zip(batch.column(0).slice(a, b - a).to_pylist(), text_terms(batch.column(1).slice(a, b - a)), strict=True):
                    if not len(found):
                        continue
                    seen[:2] += 1, counts.sum()
                    at = B.found(terms, found)
                    seen[2:] += at >= 0
                    keys = [found[counts >= level] for level in LEVELS]
                    width = 1 << max(6, (BITS * sum(map(len, keys)) - 1).bit_length())
                    waiting[width].append((key, int(counts.sum()), int(counts.max()), keys))
                    if len(waiting[width]) >= min(BLOCK_DOCS, max(8, BLOCK_BITS // width)):
                        yield block(width)
        for width in list(waiting):
            yield block(width)
        if key_type is not None:
            yield block(0, seen)

    return docs.mapInArrow(build, f"keys array<{kind}>, {INDEX}")


def rivals(signatures: DataFrame, query: Query, floor: np.ndarray, best: bool) -> DataFrame:
    """Documents that may reach `floor`; with `best` only those of the highest bounds, by item.

    Columns: item (position), key and bound; without `best` key alone.
    """
    kind = signatures.schema["keys"].dataType.elementType.simpleString()

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        highest = Best(floor)
        for batch in batches:
            for i in range(len(batch)):
                keys, width, sizes, most, slices = (batch.column(c)[i] for c in range(5))
                bounds = query.bounds(width.as_py(), sizes.values.to_numpy(), most.values.to_numpy(), slices.as_buffer())
                if best:
                    hits = [(j, d, bounds[j, d]) for d in range(bounds.shape[1]) for j in highest.take(bounds[:, d])]
                    items, docs, values = zip(*hits, strict=True) if hits else ((), (), ())
                    yield pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), keys.values.take(pa.array(docs, pa.int64())), pa.array(values, pa.float64())], ["item", "key", "bound"])
                else:
                    yield pa.RecordBatch.from_arrays([keys.values.filter(pa.array((bounds >= floor[:, None]).any(0)))], ["key"])

    rows = signatures.where("width > 0").select("keys", "width", "sizes", "most", "slices")
    return rows.mapInArrow(bound, f"item int, key {kind}, bound double" if best else f"key {kind}")


def rescore(docs: DataFrame, query: Query, floor: np.ndarray) -> DataFrame:
    """The exact highest scores of documents (key, text): item (position), key and score."""
    kind = docs.schema[0].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(floor)
        for batch in batches:
            _, offsets = W.text_bytes(batch.column(1))
            for a, b in W.slices(offsets, SLICE_BYTES):
                hits = []
                for d, (terms, counts) in enumerate(text_terms(batch.column(1).slice(a, b - a)), a):
                    scores = query.scores(terms, counts)
                    hits += [(i, d, scores[i]) for i in best.take(scores)]
                items, own, values = zip(*hits, strict=True) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), batch.column(0).take(pa.array(own, pa.int64())), pa.array(values, pa.int64())], ["item", "key", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    return docs.mapInArrow(score, f"item int, key {kind}, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)


def among(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents with these keys; the keys are broadcast only if they are few."""
    keys = keep(keys.distinct())
    size = keys.agg(F.sum(F.octet_length(F.col("key").cast("string")) + 16)).first()[0] or 0
    return docs.join(F.broadcast(keys) if size <= MOST_KEYS else keys, "key", "left_semi")


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """For each item (its id and text), the TOP documents by a length-damped sum of term weights.

    Terms are runs of letters, digits and other non-ASCII characters, with A-Z folded.  An item's
    terms count once; one that few documents have weighs more.  The documents with the highest
    bounds are scored first; their TOP-th exact score then excludes every document whose bound
    is lower, and all others are scored exactly.

    Returns the item's id, rank (from 1), `key` and score: highest first, ties by the smaller key,
    scores above 0 only.  Null and termless texts match nothing.  Repeated rows of items count
    once; repeated rows of documents are documents of their own.  Other columns are not read.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    items = items.select(F.col(item).alias("item"), F.col("text")).where("text is not null").distinct()
    count, size = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    turns = max(count // ITEMS_AT_ONCE, (size or 0) // ITEM_BYTES) + 1
    found = None
    for turn in range(turns):
        query = Query.of(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(turns)) == turn).toArrow())
        part = search_at_once(docs, query, items.schema["item"].dataType.simpleString())
        found = found.union(part) if found else part
    return found.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def search_at_once(docs: DataFrame, query: Query, kind: str) -> DataFrame:
    """`search` for items that fit into one pass."""
    signatures = keep(index(docs, query.terms))
    counts = signatures.where("seen is not null").select(F.posexplode("seen")).groupBy("pos").agg(F.sum("col"))
    query.weigh(dict(map(tuple, counts.collect())))
    lowest = np.ones(len(query.ids))
    highest = rivals(signatures, query, lowest, best=True)
    order = Window.partitionBy("item").orderBy(F.desc("bound"), "key")
    first = highest.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TOP)
    floor = lowest.copy()
    for row in rescore(among(docs, first.select("key")), query, lowest).where(F.col("rank") == TOP).collect():
        floor[row["item"]] = row["score"]
    best = rescore(among(docs, rivals(signatures, query, floor, best=False)), query, floor)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([query.ids.take(batch.column(0)), *batch.columns[1:]], ["item", "rank", "key", "score"])

    return best.select("item", "rank", "key", "score").mapInArrow(name, f"item {kind}, rank int, key {docs.schema[0].dataType.simpleString()}, score long")


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search(read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "benchmark", "item_id", "text"))
