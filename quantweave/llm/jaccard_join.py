"""Near-duplicate groups: documents linked by the Jaccard similarity of their word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantweave.llm import blocks as B
from quantweave.llm import words as W
from quantweave.llm.components import connected_components
from quantweave.llm.signature_tree import linked
from quantweave.llm.tables import keep, read

SHINGLE = 5
PERCENT = 75
CELL = 2048
#: Bits of a shingle's hash that are sent to be counted; a clash only adds a candidate.
COUNTED_BITS = 48


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The group of every document under links of Jaccard similarity >= `percent` / 100.

    A document's set holds its distinct shingles of `shingle` consecutive words, A-Z
    folded; with fewer words, the whole sequence as one.  The join is exact:

    1. Shingles are counted over the corpus.  In an order from rare to frequent, linked
       sets share one of their first n - ceil(percent * n / 100) + 1 shingles, so a
       document with that many shingles of its own has no partner and is done.
    2. Equal sets go on as one.  Documents that share such a shingle form candidate
       groups, which are dealt into cells of bounded size.
    3. In each cell a signature tree finds the links (`signature_tree.linked`).  A group
       of more than one cell is joined around a ring of cells first; then the documents
       outside its largest cluster meet every cell.

    Returns one row per input row: `key`, n_shingles (size of the set) and component_id,
    the smallest `key` reachable by links, itself included.  Null and wordless texts
    have an empty set and no links.  Rows with a null key are returned without a group.
    Rows that share a key count as linked.  Other columns are not read.
    """
    blocks = B.deal(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), "text")
    need = lambda n: -(-percent * n // 100)

    def sets(table: pa.Table) -> list[np.ndarray]:
        words = W.split_words(*W.text_bytes(B.column(table, "text")), lower=True)
        starts, ends = shingle_spans(words.bounds, shingle)
        hashes = W.span_hashes(words.hashes(), starts, ends, W.WORD_BASE)
        cuts = np.searchsorted(starts, words.bounds)
        return [_distinct(hashes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    def describe(_: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        own = sets(table)
        shared, counts = B.received(answers, COUNTED_BITS)
        all_hashes = np.concatenate(own)
        at = B.found(all_hashes >> np.uint64(64 - COUNTED_BITS), shared)
        often = np.where(at >= 0, counts[at], 1) if len(shared) else np.ones(len(all_hashes), np.uint64)
        rows, begin = [], 0
        for s in own:
            times = often[begin : begin + len(s)]
            begin += len(s)
            first = len(s) - need(len(s)) + 1 - int((times == 1).sum())
            if first > 0 and len(s):
                held = np.flatnonzero(times > 1)
                keys = s[held[np.lexsort((s[held], times[held]))[:first]]].view(np.int64)
                print_ = np.array([np.bitwise_xor.reduce(W.mix(s + np.uint64(len(s)))), W.mix(s).sum(dtype=np.uint64)]).view(np.int64)
                rows.append((keys, *print_.tolist(), s.tobytes()))
            else:
                rows.append((None, None, None, None))
        keys, high, low, data = zip(*rows, strict=True)
        return pa.table([B.column(table, "id"), pa.array([len(s) for s in own], pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(data, pa.binary())], ["id", "n", "keys", "high", "low", "shingles"])

    answers = B.shared_counts(blocks, lambda t: B.distinct(np.concatenate(sets(t)) >> np.uint64(64 - COUNTED_BITS)), COUNTED_BITS)
    described = keep(blocks.frame.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(describe, "id long, n long, keys array<long>, high long, low long, shingles binary"))

    alone = described.where("keys is null or id is null").select("id", "n", F.col("id").alias("component"))
    rest = described.where("keys is not null and id is not null")
    equal = rest.groupBy("high", "low").agg(F.min("id").alias("first"))
    firsts = rest.join(equal.select("high", "low", F.col("first").alias("id")), ["high", "low", "id"], "left_semi")
    groups = connected_components(_links(firsts, percent))
    found = rest.select("id", "n", "high", "low").join(equal, ["high", "low"]).join(groups.withColumnRenamed("id", "first"), "first", "left")
    # Rows with the same key but different texts may lie in several groups.
    same = found.select("id", "n", F.coalesce("component", "first").alias("component"))
    return alone.union(same).select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def shingle_spans(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Word spans of all shingles; a text with fewer than `width` words is one shingle."""
    starts = W.window_starts(bounds, width)
    n = np.diff(bounds)
    short = np.flatnonzero((n > 0) & (n < width))
    starts, ends = np.concatenate([starts, bounds[short]]), np.concatenate([starts + width, bounds[short + 1]])
    order = np.argsort(starts)
    return starts[order], ends[order]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _links(firsts: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect exactly the linked ones of the distinct sets in `firsts`."""
    keyed = firsts.select("id", F.explode("keys").alias("k"))
    ends = keyed.groupBy("k").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b != most").select("k", "b")
    groups = connected_components(keyed.join(ends, "k").where("id != b").select(F.col("id").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    cells = F.ceil(F.col("members") / CELL)
    members = keep(
        firsts.select("id", "shingles").join(groups.join(sizes, "component"), "id")
        .select("id", "shingles", F.col("component").alias("g"), cells.alias("cells"), F.pmod(F.xxhash64("id"), cells).alias("cell"))
    )
    total = members.count()
    if not total:
        return members.selectExpr("id as a", "id as b")

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        at = linked([np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]], table["label"].to_numpy(), percent)
        return pa.table([ids, ids[at]], ["a", "b"]).filter(pa.array(ids != ids[at]))

    # Small groups share a cell; the tree keeps them apart.  A large one meets its next cell, too.
    small = members.where("cells = 1").select(F.pmod(F.xxhash64("g"), F.lit(total // CELL + 1)).alias("x"), F.lit(0).cast("long").alias("y"), F.lit(0).cast("long").alias("z"), "id", "shingles", F.col("id").alias("label"))
    large = members.where("cells > 1")
    ring = large.select(F.col("g").alias("x"), F.explode(F.array(F.col("cell"), F.pmod(F.col("cell") + 1, "cells"))).alias("y"), F.lit(1).cast("long").alias("z"), "id", "shingles", F.col("id").alias("label"))
    edges = keep(small.union(ring).groupBy("x", "y", "z").applyInArrow(link, "a long, b long"))
    if large.isEmpty():
        return edges

    labels = connected_components(edges).withColumnRenamed("component", "label")
    large = keep(large.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")))
    top = large.groupBy("g", "label").agg(F.count("*").alias("n")).groupBy("g").agg(F.max_by("label", F.struct("n", "label")).alias("top"), F.sum("n").alias("all"), F.max("n").alias("most"))
    turns = F.ceil((F.col("all") - F.col("most")) / CELL)
    dealt = large.join(top.where("`all` > most"), "g").withColumn("turns", turns)
    resident = dealt.select(F.col("g").alias("x"), F.col("cell").alias("y"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("z"), "id", "shingles", "label")
    visiting = dealt.where("label != top").select(F.col("g").alias("x"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias("y"), F.pmod(F.xxhash64("id"), "turns").alias("z"), "id", "shingles", "label")
    return edges.union(resident.union(visiting).groupBy("x", "y", "z").applyInArrow(link, "a long, b long"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of shingles of every document."""
    return near_duplicate_groups(read(spark, folder, "documents", "doc_id", "text"))
