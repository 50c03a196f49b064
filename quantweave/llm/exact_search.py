"""Exact top-k inner-product search with a ball tree in every shard."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantweave.llm.tables import keep, read

TOP = 10
SHARD = 1 << 16
LEAF = 128
SCALE = 1024


class BallTree:
    """Integer vectors, split along their widest direction into balls of at most LEAF members.

    No member of a ball has an inner product with q above q . centre + |q| * radius.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.children: list[tuple[int, int] | np.ndarray] = []
        centres, radii = [], []
        todo = [(np.arange(len(ids)), -1, 0)] if len(ids) else []
        while todo:
            members, parent, side = todo.pop()
            own = vectors[members]
            centre = own.mean(0)
            away = ((own - centre) ** 2).sum(1)
            if parent >= 0:
                self.children[parent][side] = len(centres)
            centres.append(centre)
            radii.append(np.sqrt(away.max()))
            if len(members) <= LEAF or not away.max():
                self.children.append(members)
                continue
            far = own[away.argmax()]
            other = own[((own - far) ** 2).sum(1).argmax()]
            half = np.argpartition(own @ (far - other), len(members) // 2)
            self.children.append([-1, -1])
            todo += [(members[part], len(centres) - 1, i) for i, part in enumerate(np.split(half, [len(members) // 2]))]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of each query's k best members but itself; `floor` is a score that k others reach.

        Branch and bound: the ball with the highest bound comes next, and the search ends
        when that bound is below the kth score found so far, here or in another shard.
        """
        if not len(self.ids):
            return [(self.ids, np.zeros(0))] * len(queries)
        bounds = queries @ self.centres.T + np.sqrt((queries**2).sum(1))[:, None] * self.radii
        bounds += 1 + 1e-9 * np.abs(bounds)  # rounding must not hide a tie
        out = []
        for q, me, least, bound in zip(queries, own, floor, bounds, strict=True):
            best, scores, heap = self.ids[:0], np.zeros(0), [(-bound[0], 0)]
            while heap and -heap[0][0] >= least:
                node = self.children[heapq.heappop(heap)[1]]
                if isinstance(node, list):
                    for child in node:
                        heapq.heappush(heap, (-bound[child], child))
                    continue
                score = self.vectors[node] @ q
                good = (score >= least) & (self.ids[node] != me)
                best, scores = np.concatenate([best, self.ids[node][good]]), np.concatenate([scores, score[good]])
                top = np.lexsort((best, -scores))[:k]
                best, scores = best[top], scores[top]
                if len(scores) == k:
                    least = max(least, scores[-1])
            out.append((best, scores))
        return out


def whole_numbers(vectors: DataFrame, is_query, key: str, vector: str) -> DataFrame:
    """(id, vector, asks) with every component x as floor(SCALE * x); asks: whether it is a query.

    Rows whose vector is null, empty or holds a null or non-finite component are left out.
    """
    x = F.transform(F.col(vector), lambda v: F.floor(v.cast("double") * SCALE).cast("double"))
    finite = F.forall(F.col(vector), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(key).cast("long").alias("id"), x.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))


def search(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = TOP) -> DataFrame:
    """The k members of highest inner product for every row of `vectors` where `is_query` holds.

    Vectors are compared as whole numbers (`whole_numbers`), so scores are exact up to
    2^53; ties go to the smaller key.  A query is compared with every other row with as
    many components.  Fewer than k such rows are all returned; rows that repeat count as
    one.  Members lie in shards of at most about SHARD rows, queries in blocks of as many;
    each pair of them is one task's work.  The first shard is searched before the others,
    which start from its kth scores.

    Returns query_id, rank (from 1), `key` and score; other columns are not read.
    """
    rows = keep(whole_numbers(vectors, is_query, key, vector).dropDuplicates(["id"]))
    queries = rows.where("asks").select(F.col("id").alias("id"), F.col("vector").alias("vector"))
    total, asked = rows.count(), queries.count()
    shards = max(-(-total // SHARD), min(total // 1024, rows.sparkSession.sparkContext.defaultParallelism)) or 1
    blocks = asked // SHARD + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    members = rows.drop("asks").withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))

    def answer(members: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        sizes = [np.diff(t["vector"].combine_chunks().offsets.to_numpy()) if len(t) else np.zeros(0, int) for t in (members, queries)]
        for size in np.unique(sizes[1]):
            (ids, own), (asking, q) = (matrix(t, s == size) for t, s in zip((members, queries), sizes, strict=True))
            floor = queries["floor"].to_numpy()[sizes[1] == size]
            for i, (best, scores) in zip(asking, BallTree(ids, own).search(q, asking, floor, k), strict=True):
                found.append((np.full(len(best), i), best, scores))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * 3
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "id", "score"])

    def ask(queries: DataFrame, shard) -> DataFrame:
        mine = members.where(shard)
        return mine.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(answer, "query_id long, id long, score long")

    none = F.lit(float("-inf"))
    first = keep(ask(queries.withColumn("shard", F.lit(0)).withColumn("floor", none), F.col("shard") == 0))
    kth = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("kth"))
    others = queries.join(kth.withColumnRenamed("query_id", "id"), "id", "left").withColumn("floor", F.coalesce("kth", none)).drop("kth")
    rest = ask(others.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1)))), F.col("shard") > 0) if shards > 1 else first.limit(0)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return first.union(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def matrix(table: pa.Table, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and vectors of some rows that have equally many components."""
    table = table.filter(pa.array(rows))
    vectors = table["vector"].combine_chunks()
    vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    return table["id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(table), -1) if len(table) else np.zeros((0, 1))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return search(read(spark, folder, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 100 == 0)
