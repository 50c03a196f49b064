"""Search for benchmark items inside documents by the containment of their word shingles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantweave.llm.tables import keep, read

SHINGLE = 5
CONTAINMENT = 0.75
#: MinHash values per item: with 0.75 of its shingles in a document, all are missed once in 4 billion.
SKETCH = 16
#: Items whose sketches are looked for in one pass over the documents.
ITEMS_AT_ONCE = 2000
#: Characters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case; each character of a script without spaces is a word."""
    apart = F.regexp_replace(F.coalesce(text, F.lit("")), UNSPACED, " $0 ")
    return F.filter(F.split(F.lower(apart), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, widths: list[int], whole: bool = False) -> Column:
    """Hash of every run of so many words; with `whole`, a text with fewer words than that is one run."""

    def runs(w: Column, width: int) -> Column:
        last = F.size(w) - width
        # The words that a short text lacks are null, which a hash passes over.
        last = F.when(F.size(w) > 0, F.greatest(last, F.lit(0))) if whole else F.when(last >= 0, last)
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))))
        return F.coalesce(hashes, F.array().cast("array<bigint>"))

    return bind(words(text), lambda w: F.concat(*(runs(w, n) for n in widths)))


def sketch(items: Column) -> Column:
    """The shingles that a MinHash signature names: the least one under each of SKETCH hash functions.

    Items are partitioned by size: one of at most SKETCH shingles is named by all of them.
    """

    def least(k: int) -> Column:
        return F.array_min(F.transform(items, lambda s: F.struct(F.xxhash64(s, F.lit(k)).alias("h"), s.alias("s")))).getField("s")

    return F.when(F.size(items) <= SKETCH, items).otherwise(F.array_distinct(F.array(*map(least, range(SKETCH)))))


def _if_overlapping(own: Column, names: Column) -> Column:
    return bind(own, lambda s: F.when(F.arrays_overlap(s, names), F.array_distinct(s)))


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", width: int = SHINGLE, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item of which it has `containment` or more.

    Containment is the share of the item's distinct shingles that the document has, wherever
    they stand, so a short item is found in a document of any length.  A document that has
    no shingle of any item's MinHash sketch is left at the scan; the others are compared
    shingle by shingle.  Sketches of ITEMS_AT_ONCE items at most are held by a task.

    `docs` has `key` and text, `items` item_id and text; other columns are not read.
    An item of fewer than `width` words is one shingle of its own length, so it is found word for word.

    Returns `key`, item_id, n_shared, n_shingles (of the item) and containment.  Texts that are
    null or have no words match nothing; rows that repeat give one pair.
    """
    length = F.least(F.size(words(F.col("text"))), F.lit(width)).alias("length")
    known = keep(items.select("item_id", length, F.array_distinct(shingles(F.col("text"), [width], whole=True)).alias("shingles")).dropDuplicates())
    known = keep(known.where(F.size("shingles") > 0).withColumn("sketch", sketch(F.col("shingles"))))
    turns = known.count() // ITEMS_AT_ONCE + 1
    found = []
    for turn in range(turns):
        part = known.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(turns)) == turn)
        rows = part.select("sketch", "length").collect()
        named, widths = (sorted(set(x)) for x in ([s for row in rows for s in row[0]], [row[1] for row in rows]))
        names = F.from_json(F.lit(str(named)), "array<bigint>")
        wanted = part.select("item_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
        own = docs.select(F.col(key).alias("id"), F.explode(_if_overlapping(shingles(F.col("text"), widths or [width]), names)).alias("shingle"))
        found.append(own.join(F.broadcast(wanted) if len(named) <= ITEMS_AT_ONCE * SKETCH else wanted, "shingle").groupBy("id", "item_id", "n_shingles").agg(F.countDistinct("shingle").alias("n_shared")))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    share = F.col("n_shared") / F.col("n_shingles")
    return pairs.where(share >= containment).select(F.col("id").alias(key), "item_id", "n_shared", "n_shingles", share.alias("containment"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_items(read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "benchmark", "item_id", "text"))
