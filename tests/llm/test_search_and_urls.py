"""Exact search against all pairs, and URL rules, on small made-up rows with odd cases."""

import numpy as np
from pyspark.sql import functions as F

from quantweave.llm import exact_search, url_filter


def test_search_equals_all_pairs(spark):
    x = np.random.default_rng(5).normal(size=(400, 8)).round(1)
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0, float("nan")]), (902, [1.0, None])]
    got = exact_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    whole, want = np.floor(x * 1024).astype(int), set()
    for q in range(0, 400, 100):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:10]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def test_longest_rule_wins(spark):
    urls = ["http://A.Example.org/es/1", "https://example.org/en/12?x", "http://b.org/", "http://b.org", "http://notexample.com/de/", None, "no scheme"]
    host, path = url_filter.host_and_path(F.col("url"))
    rule = url_filter.matching_rule(host, path, ["org/", "example.org/es/", "example.org/en/1", "example.com/de/"])
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(host, path, rule).collect()
    assert [r[2] for r in got] == ["example.org/es/", "example.org/en/1", "org/", None, None, None, None]
    assert tuple(got[0][:2]) == ("a.example.org", "/es/1") and tuple(got[5][:2]) == tuple(got[6][:2]) == ("", "")
