"""Phrases of frequent neighbouring words, mined level by level from occurrence relations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantweave.llm import blocks as B
from quantweave.llm import words as W
from quantweave.llm.tables import keep, read, written

LONGEST = 5
LEAST = 100
FIRST = 2000
SLICE_BYTES = 8 << 20
#: Text whose word groups one task counts.
BUCKET_BYTES = 16 << 20
#: Base-2 logarithms of the bits of a filter: at most (32 MB), and of one of its segments.
MOST_BITS, SEGMENT_BITS = 28, 16
RELATION = "codes binary, near binary, groups binary, named binary"
#: What is told of a group by the first row of a task that has it: a word's class and text, or the groups it joins.
WORDS, PARTS = "langs array<string>, words array<string>", "left binary, right binary"
#: Added to the hash of a text's class, this stands for all words of the class.
ALL_WORDS = np.uint64(0xA0761D6478BD642F)


def _marks(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


#: What ends a piece, and what stands between words.
STOPS = _marks(b".,;:!?\n\v\f\r")
BREAKS = STOPS | _marks(b" \t")


class Occurrences:
    """Occurrences of word groups in the order of the text.

    `group` has each one's hash; `near` tells whether the next one begins one word later in the
    same piece.
    """

    def __init__(self, group: np.ndarray, near: np.ndarray):
        self.group, self.near = group, near

    @classmethod
    def words(cls, texts: pa.Array, classes: np.ndarray) -> tuple[Occurrences, W.Words]:
        """All words; those of texts of different classes are different groups."""
        words = W.split_words(*W.text_bytes(texts), lower=True, breaks=BREAKS)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        stops = np.cumsum(STOPS[words.data], dtype=np.int32)[words.starts] if len(words) else np.zeros(0, int)
        near = np.append((owner[1:] == owner[:-1]) & (stops[1:] == stops[:-1]), False)[: len(words)]
        return cls(W.mix(words.hashes() + classes[owner]), near), words

    def longer(self) -> tuple[Occurrences, np.ndarray]:
        """Groups of one word more: each joined with the one that begins a word later.

        The second result has the place of each one's first part.
        """
        at = np.flatnonzero(self.near)
        group = W.mix(self.group[at] * np.uint64(W.BYTE_BASE) + W.mix(self.group[at + 1]))
        return Occurrences(group, np.append(np.diff(at) == 1, False)[: len(at)]), at

    def only(self, keep: np.ndarray) -> tuple[Occurrences, np.ndarray]:
        """The occurrences marked by `keep`, and their places."""
        at = np.flatnonzero(keep)
        return Occurrences(self.group[at], np.append(self.near[at[:-1]] & (np.diff(at) == 1), False)[: len(at)]), at

    def row(self, met: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """As a row of the relation: places in the sorted distinct groups, these groups, and the new ones.

        Occurrences without a neighbour can't grow, so only their group stays.  `met` are the sorted
        groups of earlier rows; the other results are `met` with the new groups, and the place of
        each new group's first occurrence.
        """
        groups, first, codes = np.unique(self.group, return_index=True, return_inverse=True)
        new = B.found(groups, met) < 0
        grows = self.near | np.append(False, self.near[:-1])[: len(self.near)]
        cells = [codes[grows].astype("<u4").tobytes(), np.packbits(self.near[grows]).tobytes(), groups.tobytes(), groups[new].tobytes()]
        return cells, np.sort(np.concatenate([met, groups[new]])), first[new]

    @classmethod
    def of(cls, batch: pa.RecordBatch, row: int) -> Occurrences:
        codes, near, groups = (np.frombuffer(batch.column(c)[row].as_buffer(), kind) for c, kind in (("codes", "<u4"), ("near", np.uint8), ("groups", "<u8")))
        return cls(groups[codes], np.unpackbits(near, count=len(codes)).astype(bool))


MESSAGE = "bucket long, width int, once binary, more binary, counts binary"


def message(values: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Counts of sorted groups, a row for each bucket.

    Groups go as differences from the one before, in as few bytes as they need.  Most groups
    occur once, so their count is left out.
    """
    rows = []
    for i, a, b in shares(values, buckets):
        own, n = values[a:b], counts[a:b]
        steps = [np.diff(x, prepend=np.uint64(0)) for x in (own[n == 1], own[n > 1])]
        # The first difference is the group itself, so it goes in full.
        width = (max(int(x[1:].max(initial=0)) for x in steps).bit_length() + 7) // 8 or 1
        once, more = (x[:1].tobytes() + B.pack(x[1:], width) for x in steps)
        rows.append((i, width, once, more, n[n > 1].astype("<u4").tobytes()))
    columns = zip(*rows, strict=True) if rows else [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.binary()] * 3), strict=True)], [c.split()[0] for c in MESSAGE.split(", ")])


def shares(values: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """Each bucket that has some of the sorted hashes, with the first and after the last of them."""
    cuts = np.append(np.searchsorted(values, np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)), len(values))
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        yield i, cuts[i], cuts[i + 1]


def counted(messages: DataFrame, least: int) -> DataFrame:
    """Groups (id long, n long) that occur `least` times or more in all messages."""

    def groups(cell: pa.Scalar, width: int) -> np.ndarray:
        data = cell.as_buffer().to_pybytes()
        return np.cumsum(np.concatenate([np.frombuffer(data[:8], "<u8"), B.unpack(data[8:], width)]), dtype=np.uint64)

    def total(key: tuple, table: pa.Table) -> pa.Table:
        widths = table["width"].to_pylist()
        once, more = (np.concatenate([groups(x, w) for x, w in zip(table[c], widths, strict=True)]) for c in ("once", "more"))
        counts = np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in table["counts"]])
        values, n = B.totals(np.concatenate([once, more]), np.concatenate([np.ones(len(once), np.int64), counts]))
        return pa.table([pa.array(values[n >= least].view(np.int64)), pa.array(n[n >= least])], ["id", "n"])

    return keep(messages.groupBy("bucket").applyInArrow(total, "id long, n long"))


def marks(groups: DataFrame) -> np.ndarray:
    """A bitmap for `passes`: it passes all of `groups` (id long), and few others.

    It is made in Spark by segments, and never has more than 2^MOST_BITS bits.
    """
    bits = min(MOST_BITS, max(SEGMENT_BITS, (64 * groups.count()).bit_length()))
    shift = np.uint64(64 - bits)

    def segment(key: tuple, table: pa.Table) -> pa.Table:
        own = np.zeros(1 << SEGMENT_BITS, bool)
        own[(table["id"].to_numpy().view(np.uint64) >> shift) & np.uint64(len(own) - 1)] = True
        return pa.table([pa.array([key[0].as_py()]), pa.array([np.packbits(own).tobytes()])], ["segment", "marks"])

    part = F.shiftrightunsigned("id", 64 - bits + SEGMENT_BITS) if bits > SEGMENT_BITS else F.lit(0).cast("long")
    out = np.zeros((1 << (bits - SEGMENT_BITS), 1 << (SEGMENT_BITS - 3)), np.uint8)
    for number, own in groups.groupBy(part.alias("segment")).applyInArrow(segment, "segment long, marks binary").collect():
        out[number] = np.frombuffer(own, np.uint8)
    return out.ravel()


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(65 - (8 * len(bitmap)).bit_length())
    return (bitmap[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Occurrences, W.Words, np.ndarray]]:
    """Runs of texts (text, lang, class) with all their words and each word's text."""
    _, offsets = W.text_bytes(batch.column(0))
    for a, b in W.slices(offsets, SLICE_BYTES):
        part = batch.slice(a, b - a)
        classes = part.column(2).to_numpy().view(np.uint64)
        yield part, *Occurrences.words(part.column(0), classes), classes


def count_words(docs: DataFrame, buckets: int) -> DataFrame:
    """Messages with the count of every word of each class, and of all its words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, words, classes in slices(batch):
                kinds, back = np.unique(classes, return_inverse=True)
                total = np.bincount(back, np.diff(words.bounds), len(kinds)).astype(np.int64)
                values, counts = B.distinct(found.group)
                yield message(*B.totals(np.append(values, W.mix(kinds + ALL_WORDS)), np.append(counts, total)), buckets)

    return docs.mapInArrow(count, MESSAGE)


def keep_words(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The relation of frequent words; each class as a whole is a word too, with a null text."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)
    texts = pa.list_(pa.string())

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(0, np.uint64)
        for batch in batches:
            for part, found, words, classes in slices(batch):
                found, at = found.only(passes(sent.value, found.group))
                cells, met, first = found.row(met)
                first, data = at[first], words.data.tobytes()
                own = [data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
                kinds, one = np.unique(classes, return_index=True)
                cells[3] += W.mix(kinds + ALL_WORDS).tobytes()
                owner = np.concatenate([np.searchsorted(words.bounds, first, "right") - 1, one])
                langs = part.column(1).take(pa.array(owner)).to_pylist()
                yield relation(cells, WORDS, pa.array([langs], texts), pa.array([own + [None] * len(one)], texts))

    return written(docs.mapInArrow(select, f"{RELATION}, {WORDS}"), "words")


def relation(cells: list[bytes], more: str, *columns: pa.Array) -> pa.RecordBatch:
    names = [c.split()[0] for c in f"{RELATION}, {more}".split(", ")]
    return pa.RecordBatch.from_arrays([*(pa.array([c], pa.binary()) for c in cells), *columns], names)


def told(rows: DataFrame, buckets: int, schema: str) -> DataFrame:
    """What a relation tells of its groups, once for each: `id` and the columns of `schema`."""
    columns = [c.split()[0] for c in schema.split(", ")][1:]

    def values(cell: pa.Scalar) -> pa.Array:
        return cell.values if isinstance(cell, pa.ListScalar) else pa.array(np.frombuffer(cell.as_buffer(), "<i8"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for named, *cells in zip(*batch.columns, strict=True):
                ids = np.frombuffer(named.as_buffer(), "<u8")
                order = np.argsort(ids)
                for i, a, b in shares(ids[order], buckets):
                    own = [pa.array(ids[order[a:b]].view(np.int64)), *(values(c).take(pa.array(order[a:b])) for c in cells)]
                    yield pa.RecordBatch.from_arrays([pa.array([i]), *(pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), x) for x in own)], ["bucket", "id", *columns])

    def once(key: tuple, table: pa.Table) -> pa.Table:
        flat = [pc.list_flatten(table[c]) for c in ("id", *columns)]
        first = pa.array(np.unique(flat[0].to_numpy(), return_index=True)[1])
        return pa.table([x.take(first) for x in flat], ["id", *columns])

    lists = ", ".join(f"{c.split()[0]} array<{c.split()[1]}>" for c in schema.split(", "))
    return rows.mapInArrow(deal, f"bucket long, {lists}").groupBy("bucket").applyInArrow(once, schema)


def count_longer(rows: DataFrame, buckets: int) -> DataFrame:
    """Messages with the count of every group that joins two neighbours of the relation."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield message(*B.distinct(Occurrences.of(batch, i).longer()[0].group), buckets)

    return rows.select("codes", "near", "groups").mapInArrow(count, MESSAGE)


def keep_longer(rows: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The relation of the frequent groups that join two neighbours of `rows`."""
    sent = rows.sparkSession.sparkContext.broadcast(frequent)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(0, np.uint64)
        for batch in batches:
            for i in range(len(batch)):
                shorter = Occurrences.of(batch, i)
                found, begin = shorter.longer()
                found, at = found.only(passes(sent.value, found.group))
                cells, met, first = found.row(met)
                left = begin[at[first]]
                yield relation(cells, PARTS, *(pa.array([shorter.group[x].tobytes()]) for x in (left, left + 1)))

    return written(rows.select("codes", "near", "groups").mapInArrow(select, f"{RELATION}, {PARTS}"), "groups")


def cut_score(words: int) -> Column:
    """The lowest score over all cuts of a phrase of so many words, with the counts of both parts.

    Products have up to 38 digits, so they are decimals.
    """

    def cut(k: int) -> Column:
        l, r = f"firsts[{k - 1}]", f"lasts[{words - k - 1}]"
        whole = lambda x, digits=18: f"cast({x} as decimal({digits}, 0))"
        score = F.expr(f"(1000 * ({whole('a')} * {whole('n', 19)})) div ({whole(l)} * {whole(r, 19)})")
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.expr(l).alias("l"), F.expr(r).alias("r"))

    return F.array_min(F.array(*map(cut, range(1, words)))) if words > 2 else cut(1)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST, first: int = FIRST) -> DataFrame:
    """Phrases of 2 to `longest` words that occur `least` times or more, and hold together best.

    Texts, with A-Z folded, are cut into pieces at . , ; : ! ? and line ends, and pieces into words
    at spaces and tabs.  Everything is counted for each language on its own (null: `und`).  Level by
    level, neighbouring occurrences of frequent groups are joined and counted; those of the frequent
    ones are kept for the next level.

    A phrase's score is the lowest, over all cuts into two parts, of 1000 times its count a times all
    words n, divided by the counts l and r of the parts, rounded down.  Phrases that only occur
    within a longer one are left out.  Returns the `first` of each language by score, count and
    phrase: lang, rank, phrase, a, l, r, n, score.

    Null and empty texts have no words; rows that repeat count each time; other columns are not
    read.  Groups are known by 64-bit hashes.
    """
    name = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    docs = docs.select(F.coalesce(text, F.lit("")).alias("text"), name.alias("lang"), F.xxhash64(name).alias("class"))
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    frequent = counted(count_words(docs, buckets), least)
    rows = keep_words(docs, marks(frequent))
    known = keep(frequent.join(told(rows.select("named", "langs", "words"), buckets, "id bigint, lang string, word string"), "id"))
    total = known.where("word is null").select("lang", F.col("n").alias("total"))
    level = known.where("word is not null").select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), F.array("n").alias("firsts"), F.array("n").alias("lasts"))
    levels = []
    for _ in range(2, longest + 1):
        frequent = counted(count_longer(rows, buckets), least)
        rows = keep_longer(rows, marks(frequent))
        left, right = (level.select(F.col("id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in cs)) for side, cs in (("left", ["lang", "phrase", "firsts"]), ("right", ["last", "lasts"])))
        links = told(rows.select("named", "left", "right"), buckets, "id bigint, left bigint, right bigint")
        joined = frequent.join(links, "id").join(left, "left").join(right, "right")
        level = keep(joined.select("id", "left", "right", F.col("left_lang").alias("lang"), F.concat_ws(" ", "left_phrase", "right_last").alias("phrase"), F.col("right_last").alias("last"), F.concat("left_firsts", F.array("n")).alias("firsts"), F.concat("right_lasts", F.array("n")).alias("lasts"), F.col("n").alias("a")))
        levels.append(level)
    found = None
    for words, (level, longer) in enumerate(zip(levels, [*levels[1:], None], strict=True), 2):
        if longer is not None:
            # A phrase lies in a longer one just as often only if it does so in one that has one word more.
            within = longer.select(F.explode(F.array("left", "right")).alias("id"), "a").distinct()
            level = level.join(within, ["id", "a"], "left_anti")
        part = level.join(total.withColumnRenamed("total", "n"), "lang").select("lang", "id", "phrase", "a", "n", cut_score(words).alias("cut"))
        found = found.union(part) if found is not None else part
    found = found.select("lang", "id", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of every share of a language come first, so that no task sorts all its phrases.
    shares = Window.partitionBy("lang", F.pmod("id", F.lit(64))).orderBy(*order)
    ranked = found.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= first)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= first)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that hold together best in each language of the documents."""
    return collocations(read(spark, folder, "documents", "text", "lang"))
