"""Language identification: first the family, then pairwise classifiers within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantweave.llm import words as W
from quantweave.llm.tables import read
from quantweave.llm.toxicity import held_out

#: Families of closely related languages by ISO 639-1 code; any other language is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "semitic": ("am", "ar", "he", "mt"),
}
FEATURES = 4096
PER_LANGUAGE = 1000
UNKNOWN = "und"
SLICE_BYTES = 1 << 20


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language.lower().split("-")[0] in codes), language)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigram at every byte of the texts, A-Z folded, and each text's offsets.

    The last two bytes of a text begin no trigram and get FEATURES instead.
    """
    data, offsets = W.text_bytes(texts)
    codes = np.concatenate([W.LOWER[data], np.zeros(2, np.uint8)]).astype(np.uint32)
    grams = ((codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(32 - 12)).astype(np.int32)
    for back in (1, 2):
        last = offsets[1:] - back
        grams[last[last >= offsets[:-1]]] = FEATURES
    return grams, offsets


def separate(x: np.ndarray, y: np.ndarray, cost: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine for labels +1 and -1, by dual coordinate descent."""
    rng, w, alpha = np.random.default_rng(0), np.zeros(x.shape[1]), np.zeros(len(x))
    squares = (x**2).sum(1) + 1e-12
    limit = cost * len(y) / 2 / np.where(y > 0, (y > 0).sum(), (y < 0).sum())
    for _ in range(rounds):
        for i in rng.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * (w @ x[i]) - 1) / squares[i], 0.0), limit[i])
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return w


class LanguageModel:
    """One-versus-one machines between families, and between the languages of each family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        """`x` has the trigram shares of each training text."""
        self.scale = 1 / np.sqrt(x.mean(0) + 1e-6) if len(x) else np.ones(FEATURES)
        x = x * self.scale
        norm = np.sqrt((x**2).sum(1)).mean() if len(x) else 1.0
        x = np.column_stack([x / norm, np.ones(len(x))])
        families = np.array([family(v) for v in languages])
        self.levels: dict[str, list[str]] = {"": sorted(set(families))}
        self.levels |= {f: sorted(set(languages[families == f])) for f in self.levels[""]}
        self.columns, weights = {}, []
        for level, names in self.levels.items():
            of = languages if level else families
            for a, b in combinations(names, 2):
                rows = (of == a) | (of == b)
                y = np.where(of[rows] == a, 1.0, -1.0)
                w = separate(x[rows], y)
                margin = y * (x[rows] @ w)
                self.columns[level, a, b] = len(weights)
                weights.append(w * 3 / max(np.median(margin), 1e-3))  # the median text gets a probability of 0.95
        weights = np.array(weights).reshape(-1, FEATURES + 1)
        self.bias = weights[:, -1]
        self.weights = np.vstack([(weights[:, :-1] * self.scale / norm).T, np.zeros(len(weights))]).astype(np.float32)

    def choose(self, level: str, margins: np.ndarray) -> tuple[str, float]:
        """The name with most pairwise wins, ties to the larger probability, and its least probability."""
        names = self.levels[level]
        sure = {n: [1.0] for n in names}
        for a, b in combinations(names, 2):
            p = 1 / (1 + np.exp(-np.clip(margins[self.columns[level, a, b]], -30, 30)))
            sure[a].append(p)
            sure[b].append(1 - p)
        best = max(names, key=lambda n: (sum(p >= 0.5 for p in sure[n]), min(sure[n])))
        return best, float(min(sure[best]))

    def predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        if not self.levels[""]:
            return [(UNKNOWN, 0.0)] * len(texts)
        grams, offsets = trigrams(texts)
        sums = np.zeros((len(texts), self.weights.shape[1]))
        full = np.flatnonzero(np.diff(offsets))
        if len(full) and self.weights.shape[1]:
            sums[full] = np.add.reduceat(self.weights[grams], offsets[full], 0, dtype=np.float64)
        sums = sums / np.maximum(np.diff(offsets) - 2, 1)[:, None] + self.bias
        out = []
        for margins in sums:
            group, p = self.choose("", margins)
            name, q = self.choose(group, margins)
            out.append((name, p * q))
        return out


def learn(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """A model from rows (id, text, lang), nulls left out: about `per_language` texts a language,
    chosen by a hash of the id, each whole."""
    labelled = labelled.dropna()
    counts = labelled.groupBy("lang").count()
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(counts) if counts.count() < 10_000 else counts, "lang").where(part * F.col("count") < per_language)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                grams, _ = trigrams(batch.column(1).slice(i, 1))
                count = np.bincount(grams, minlength=FEATURES + 1)[:FEATURES]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([(count / max(count.sum(), 1)).astype("<f4").tobytes()])], ["lang", "shares"])

    rows = chosen.select("lang", "text").mapInArrow(shares, "lang string, shares binary").toPandas().sort_values(["lang", "shares"])
    x = np.frombuffer(b"".join(rows["shares"]), "<f4").reshape(-1, FEATURES)
    return LanguageModel(x, rows["lang"].to_numpy(str))


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, lang_pred and score (0 to 1) of every row, from its whole text.

    A text that is null or has no letter gets UNKNOWN and 0.  Other columns are not read.
    """
    docs = docs.select(F.col(key).alias("id"), F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = W.text_bytes(batch.column(1))
            for a, b in W.slices(offsets, SLICE_BYTES):
                texts = batch.column(1).slice(a, b - a)
                own = [(UNKNOWN, 0.0) if null else x for null, x in zip(texts.is_null().to_pylist(), model.predict(texts), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array([n for n, _ in own], pa.string()), pa.array([p for _, p in own], pa.float64())], ["id", "lang_pred", "score"])

    return docs.mapInArrow(predict, f"id {docs.schema[0].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", key)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read(spark, folder, "documents", "doc_id", "text", "lang")
    model = learn(docs.where(~held_out(3)).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify(docs, model).select("doc_id", held_out(3).alias("held_out"), "lang_pred", "score")
