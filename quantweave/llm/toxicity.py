"""Toxicity scores from the nearest labelled documents by exact cosine over all weighted terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantweave.llm import blocks as B
from quantweave.llm import words as W
from quantweave.llm.tables import keep, read, sample

EXAMPLES = 20_000
NEIGHBOURS = 15
STEM_BYTES = (4, 6, 8)
#: Votes for the toxic share of the examples; about one neighbour at a cosine of 0.2, which is usual between whole texts.
PRIOR = 0.04
PRINTS = 8
#: Terms that more than this share of the examples have are compared as dense rows.
COMMON = 0.05
BATCH = 256
#: Parts in which the index comes to the driver, so that little of it is held twice.
PARTS = 8
#: Examples whose votes without their own label show how surely votes tell the labels apart.
TRIALS = 2000
SLICE_BYTES = 1 << 20
THRESHOLD = 0.7


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms, one row a word, and the bounds of each text's rows.

    Words are runs of letters, with A-Z and the accented capitals of Latin-1 folded.  A
    row has the word and its stems: its first bytes, so that inflected and joined forms agree.
    Where a stem would be the whole word, there is 0.
    """
    data, offsets = W.text_bytes(texts)
    data = data.copy()
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)) + 1
    data[accented] += 0x20
    words = W.split_words(data, offsets, lower=True, breaks=W.NOT_LETTERS)
    stems = [np.where(words.ends - words.starts > n, W.span_hashes(words.data, words.starts, np.minimum(words.ends, words.starts + n), W.WORD_BASE + 2 * n), np.uint64(0)) for n in STEM_BYTES]
    return np.column_stack([words.hashes(), *stems]), words.bounds


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text, how often it has them, and the bounds of each text's terms."""
    found, bounds = text_terms(texts)
    own = [B.distinct(found[a:b][found[a:b] != 0]) for a, b in zip(bounds, bounds[1:], strict=False)]
    cuts = np.concatenate([[0], np.cumsum([len(t) for t, _ in own])]).astype(int)
    return np.concatenate([t for t, _ in own]), np.concatenate([n for _, n in own]), cuts


def term_weights(texts: np.ndarray, toxic: np.ndarray, total: int, total_toxic: int) -> np.ndarray:
    """Weight of terms that `texts` of all examples have, `toxic` of them toxic.

    The inverse document frequency, times one plus the log odds ratio between the labels
    as far as it is certain (two standard errors off).  No term's weight is zero.
    """
    cells = [toxic, texts - toxic, total_toxic - toxic, total - total_toxic - texts + toxic]
    a, b, c, d = (np.asarray(x, float) + 0.5 for x in cells)
    certain = np.abs(np.log(a * d / (b * c))) - 2 * np.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    return (np.log((1 + total) / (1 + texts)) + 1) * (1 + np.maximum(certain, 0))


def vectors(texts: pa.Array, terms: np.ndarray, weights: np.ndarray, unknown: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vector of each text: positions in the sorted `terms`, weights, and each text's bounds in both.

    Terms that are not in `terms` have the weight `unknown`.  They count for the length, and are then left out.
    """
    found, counts, bounds = term_counts(texts)
    at = B.found(found, terms)
    weight = 1 + np.log(counts)
    weight *= np.where(at >= 0, weights[at], unknown) if len(terms) else unknown
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    weight /= np.sqrt(np.bincount(owner, weight**2, len(texts)))[owner]
    known = at >= 0
    return at[known].astype(np.int32), weight[known].astype(np.float32), np.concatenate([[0], np.cumsum(known)])[bounds]


class Examples:
    """Labelled documents as unit vectors over all their terms, by term."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, labels: np.ndarray, prints: np.ndarray, at: np.ndarray, weight: np.ndarray, sizes: np.ndarray, share: float, unknown: float):
        first = np.argsort(ids)
        self.terms, self.weights, self.share, self.unknown = terms, weights, share, unknown
        self.slope, self.level, self.sent = 1.0, 0.0, None
        self.ids, self.labels, self.prints = ids[first], labels[first], prints[first]
        self.cuts = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(terms)))])
        number = np.uint16 if len(ids) < 1 << 16 else np.uint32
        self.owner, self.weight = np.empty(len(at), number), np.empty(len(at), np.float32)
        owner = np.repeat(np.argsort(first).astype(number), sizes)
        # A range of terms at a time, so that the order of all entries is never held at once.
        for low in range(0, len(terms), len(terms) // 8 + 1):
            mine = np.flatnonzero((at >= low) & (at < low + len(terms) // 8 + 1))
            mine = mine[np.argsort(at[mine], kind="stable")]
            place = slice(self.cuts[low], self.cuts[low] + len(mine))
            self.owner[place], self.weight[place] = owner[mine], weight[mine]

    def shared(self, spark: SparkSession) -> Broadcast:
        """What `restored` makes examples of again, on all executors; sent once however many tables are scored."""
        if self.sent is None:
            self.sent = spark.sparkContext.broadcast({k: v for k, v in vars(self).items() if k != "sent"})
        return self.sent

    @classmethod
    def restored(cls, values: dict, slope: float, level: float) -> Examples:
        out = cls.__new__(cls)
        vars(out).update(values, slope=slope, level=level)
        return out

    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """Row of every term among the common ones, or -1, and these rows: weights by example."""
        often = np.flatnonzero(np.diff(self.cuts) > COMMON * len(self.ids))
        place, rows = np.full(len(self.terms), -1), np.zeros((len(often), len(self.ids)), np.float32)
        place[often] = np.arange(len(often))
        for row, term in zip(rows, often, strict=True):
            mine = slice(self.cuts[term], self.cuts[term + 1])
            row[self.owner[mine]] = self.weight[mine]
        return place, rows

    def cosines(self, at: np.ndarray, weight: np.ndarray, bounds: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Cosine of each text with every example; `bounds` are the texts' bounds in `at` and `weight`."""
        place, rows = common
        at, weight, bounds = at[bounds[0] : bounds[-1]], weight[bounds[0] : bounds[-1]], bounds - bounds[0]
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        often = place[at] >= 0
        dense = np.zeros((len(bounds) - 1, len(rows)), np.float32)
        dense[owner[often], place[at[often]]] = weight[often]
        out = dense @ rows
        for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            rare = at[a:b][~often[a:b]]
            first, size = self.cuts[rare], self.cuts[rare + 1] - self.cuts[rare]
            entries = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
            out[i] += np.bincount(self.owner[entries], self.weight[entries] * np.repeat(weight[a:b][~often[a:b]], size), len(self.ids))
        return out

    def score(self, cosines: np.ndarray, own) -> tuple[float, list]:
        """Calibrated toxic share of the votes, and the neighbours: the highest cosines above 0, ties to the first.

        The example that is the text itself, by its id `own`, has no vote, so no label scores itself.
        """
        at = np.searchsorted(self.ids, own) if isinstance(own, int) else len(self.ids)
        if at < len(self.ids) and self.ids[at] == own:
            cosines[at] = 0
        least = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else 0
        near = np.flatnonzero(cosines >= least if least > 0 else cosines > 0)
        near = near[np.argsort(-cosines[near], kind="stable")][:NEIGHBOURS]
        cosine = cosines[near].astype(float)
        alike = (self.prints[near][:, None] == self.prints[near]).sum(2) > PRINTS // 2
        power = np.where(np.tril(alike, -1).any(1), 0, cosine**2)
        evidence = [{"id": i, "cosine": c, "toxic": t} for i, c, t in zip(self.ids[near].tolist(), cosine.tolist(), self.labels[near].tolist(), strict=True)]
        votes = float((power @ self.labels[near] + PRIOR * self.share) / (power.sum() + PRIOR))
        return self.calibrated(votes) if len(near) else votes, evidence

    def calibrated(self, votes: float) -> float:
        """The probability of a toxic label behind a share of votes."""
        if not 0 < votes < 1:
            return votes
        return float(1 / (1 + (1 / votes - 1) ** self.slope * np.exp(-self.level)))

    def calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Fit the logistic curve from votes to labels, by Newton steps with a weak pull to leave votes as they are."""
        inside = (votes > 0) & (votes < 1)
        x = np.column_stack([np.log(votes[inside] / (1 - votes[inside])), np.ones(inside.sum())])
        line, start = np.array([1.0, 0.0]), np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
            line = line - np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2), x.T @ (p - labels[inside]) + line - start)
        self.slope, self.level = max(float(line[0]), 0.1), float(line[1])


def fingerprints(texts: pa.Array) -> list[list[int]]:
    """MinHash signature of each text's words; most values agree only between near copies."""
    found, bounds = text_terms(texts)
    turned = np.column_stack([W.mix(found[:, 0] + np.uint64(i)) for i in range(PRINTS)]).view(np.int64)
    return [turned[a:b].min(0).tolist() if b > a else [0] * PRINTS for a, b in zip(bounds, bounds[1:], strict=False)]


def gathered(rows: DataFrame) -> tuple[np.ndarray, ...]:
    """Ids, labels, fingerprints, all terms, their weights, and the number of terms of each example."""
    count, entries = rows.agg(F.count("*"), F.sum(F.octet_length("terms")) / 4).first()
    ids, labels, prints, sizes = np.zeros(count, np.int64), np.zeros(count, np.int32), np.zeros((count, PRINTS), np.int64), np.zeros(count, np.int64)
    at, weight, row, end = np.empty(int(entries or 0), np.int32), np.empty(int(entries or 0), np.float32), 0, 0
    for part in range(PARTS):
        for batch in rows.where(F.pmod(F.xxhash64("id"), F.lit(PARTS)) == part).toArrow().to_batches():
            for i, label, terms, weights, own in zip(*batch.columns, strict=True):
                size = len(terms.as_buffer()) // 4
                at[end : end + size], weight[end : end + size] = np.frombuffer(terms.as_buffer(), np.int32), np.frombuffer(weights.as_buffer(), np.float32)
                ids[row], labels[row], prints[row], sizes[row] = i.as_py(), label.as_py(), own.as_py(), size
                row, end = row + 1, end + size
    return ids, labels, prints, at, weight, sizes


def learn(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Examples:
    """Examples from documents (id long, text) and labels (id long, label 0 or 1); nulls are left out.

    Term weights and index come from a sample of about `examples` labels, chosen by a hash
    of the id; their texts are read whole, and all their terms are kept.
    """
    chosen = sample(labels.dropna(), "id", examples)
    # The sample's size is bounded, so the texts meet it where they are read.
    labelled = docs.dropna().join(F.broadcast(chosen), "id").select("id", "text", F.col("label").cast("int"))
    total, toxic = labelled.agg(F.count("*"), F.sum("label")).first()
    toxic = toxic or 0

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False).astype(int)
            _, offsets = W.text_bytes(batch.column(0))
            for a, b in W.slices(offsets, SLICE_BYTES):
                found, _, bounds = term_counts(batch.column(0).slice(a, b - a))
                # Both counts in one number, so that the terms are sorted once.
                values, counts = B.totals(found, np.repeat(1 + (label[a:b] << 32), np.diff(bounds)))
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts & 0xFFFFFFFF), pa.array(counts >> 32)], ["term", "texts", "toxic"])

    seen = labelled.select("text", "label").mapInArrow(frequencies, "term long, texts long, toxic long").groupBy("term").agg(F.sum("texts").alias("n"), F.sum("toxic").alias("t")).toArrow()
    terms = seen["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    terms = terms[order]
    weights = term_weights(seen["n"].to_numpy()[order], seen["t"].to_numpy()[order], total, toxic)
    unknown = float(np.log(1 + total) + 1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = W.text_bytes(batch.column(1))
            for a, b in W.slices(offsets, SLICE_BYTES):
                at, weight, bounds = vectors(batch.column(1).slice(a, b - a), terms, weights, unknown)
                own = [pa.array([x[i:j].tobytes() for i, j in zip(bounds, bounds[1:], strict=False)], pa.binary()) for x in (at, weight)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a), *own, pa.array(fingerprints(batch.column(1).slice(a, b - a)), pa.list_(pa.int64()))], ["id", "label", "terms", "weights", "prints"])

    del seen, order
    found = Examples(terms, weights, *gathered(keep(labelled.select("id", "text", "label").mapInArrow(describe, "id long, label int, terms binary, weights binary, prints array<long>"))), toxic / max(total, 1), unknown)
    trials = labelled.where(F.pmod(F.xxhash64("id", F.lit("trial")), F.lit(max(total, 1))) < TRIALS)
    votes = score_toxicity(trials, found, "id").select("id", "score").join(F.broadcast(chosen), "id").select("score", "label").toPandas().astype(float)
    found.calibrate(votes["score"].to_numpy(), votes["label"].to_numpy())
    return found


def score_toxicity(docs: DataFrame, examples: Examples, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole texts by the votes of their nearest labelled examples.

    The NEIGHBOURS examples of highest cosine over all terms vote with their squared cosine,
    near copies of one another once, beside PRIOR votes for the toxic share of the examples.
    A text that is an example itself, by its key, has no vote on itself.  The share of toxic votes
    becomes a probability by a curve fitted to examples that were scored in the same way.
    A text that has no term of any example, an empty and a null one included, gets that share.

    Returns one row per input row: `key`, score (0 to 1) and evidence, the neighbours with
    their cosines and labels.  Other columns are not read.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sent, curve = examples.shared(docs.sparkSession), (examples.slope, examples.level)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
        examples = Examples.restored(sent.value, *curve)
        common = examples.common()
        for batch in batches:
            _, offsets = W.text_bytes(batch.column(1))
            for a, b in W.slices(offsets, SLICE_BYTES):
                at, weight, bounds = vectors(batch.column(1).slice(a, b - a), examples.terms, examples.weights, examples.unknown)
                keys = batch.column(0).slice(a, b - a).to_pylist()
                cosines = (x for i in range(0, b - a, BATCH) for x in examples.cosines(at, weight, bounds[i : i + BATCH + 1], common))
                own = [examples.score(x, key) for x, key in zip(cosines, keys, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array([s for s, _ in own], pa.float64()), pa.array([e for _, e in own], kind)], ["id", "score", "evidence"])
        # The worker process outlives the task, and would hold the index while it works for other stages.
        vars(sent).pop("_value", None)

    out = docs.mapInArrow(score, f"id {docs.schema[0].dataType.simpleString()}, score double, evidence array<struct<id: bigint, cosine: double, toxic: int>>")
    return out.withColumnRenamed("id", key)


def learn_from_tables(docs: DataFrame, labels: DataFrame) -> Examples:
    """Examples from tables `documents` and `labels`, without the documents that are held out."""
    known = labels.where(~held_out(3)).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return learn(docs.select(F.col("doc_id").alias("id"), "text"), known)


def held_out(folds: int, fold: int = 1):
    """Whether a document belongs to the part that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, prediction and evidence of every document."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    examples = learn_from_tables(docs, read(spark, folder, "labels"))
    out = score_toxicity(docs, examples)
    return out.select("doc_id", held_out(3).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
