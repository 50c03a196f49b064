"""Ranked search against a plain scoring of all documents, on made-up rows with odd cases."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quantweave.llm import lexical_search as L

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranking(docs, items):
    """The rule in plain Python, over all pairs."""
    counts = {i: Counter(terms(t)) for i, t in docs}
    sizes = {i: c.total() for i, c in counts.items() if c}
    n, total, out = len(sizes), sum(sizes.values()), set()
    having = Counter(t for c in counts.values() for t in c)
    for item, text in set(items):
        scores = []
        for i, size in sizes.items():
            m = 10 + 90 * size * n // total
            tf = {t: counts[i][t] for t in set(terms(text))}
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * x // (1000 * x + 8 * m)) for t, x in tf.items() if x)
            scores += [(-score, i)] if score else []
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[: L.TOP], 1)}
    return out


@pytest.mark.parametrize("at_once", [2000, 3])
def test_search_equals_scoring_all_documents(spark, at_once, monkeypatch):
    monkeypatch.setattr(L, "ITEMS_AT_ONCE", at_once)
    monkeypatch.setattr(L, "BLOCK_DOCS", 16)
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeé12", k=rng.randint(1, 5))) for _ in range(400)]
    share = [1 / (i + 1) for i in range(400)]
    prose = lambda k: " ".join(rng.choices(words, share, k=k))
    docs = [(i, prose(rng.choice([1, 5, 40, 40, 40, 400]))) for i in range(300)]
    docs += [(300 + i, docs[7][1].upper()) for i in range(15)] + [(400, None), (401, ""), (402, " .,;-"), (403, prose(20_000))]
    items = [(i, prose(rng.randint(1, 30))) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, "--"), (23, "zzz"), (3, "Abc 1"), (20, docs[7][1])]
    got = L.search(spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, item string, score int"), spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == ranking(docs, [i for i in items if i[1] is not None])


def test_bounds_exclude_most_documents(spark):
    rng = random.Random(10)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=100))) for i in range(2000)], "key long, text string")
    query = L.Query.of(spark.createDataFrame([(1, " ".join(words[:8]))], "item long, text string").toArrow())
    signatures = L.index(docs, query.terms)
    query.weigh(dict(map(tuple, signatures.where("seen is not null").selectExpr("posexplode(seen)").groupBy("pos").sum("col").collect())))
    exact = [r.score for r in L.rescore(docs, query, np.ones(1)).collect()]
    left = L.rivals(signatures, query, np.array([float(min(exact))]), best=False).count()
    assert L.TOP <= left < 200


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for docs, items in [(none, some), (some, none), (none, none)]:
        assert not L.search(docs, items.withColumnRenamed("doc_id", "item_id")).count()
