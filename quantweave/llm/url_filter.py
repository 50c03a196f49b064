"""URL filter: host and path rules first, a character n-gram classifier for the rest."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAMS = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z folded) and path of a URL; both empty if it is null or has no `://`."""
    pattern = "://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule `host/path` that fits, or null.

    A rule fits its host and all subdomains of it where the path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def ngrams(part: Column, mark: str) -> Column:
    """Character n-grams of the text between two edge marks, each labelled with `mark`."""
    text = F.concat(F.lit("^"), part, F.lit("$"))

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    return F.concat(*map(of_length, GRAMS))


def with_features(urls: DataFrame, url: Column) -> DataFrame:
    """`urls` with host, path and a column of hashed n-gram counts."""
    host, path = host_and_path(url)
    urls = urls.withColumns({"host": host, "path": path})
    urls = urls.withColumn("grams", F.concat(ngrams(F.col("host"), "h"), ngrams(F.col("path"), "p")))
    return HashingTF(numFeatures=FEATURES, inputCol="grams", outputCol="features").transform(urls).drop("grams")


def learn(labelled: DataFrame) -> LogisticRegressionModel:
    """Logistic regression on a small table of rows (url, label); label 1 is to be blocked."""
    rows = with_features(labelled.select("url", F.col("label").cast("double")).dropna(), F.col("url"))
    return LogisticRegression(regParam=0.01, maxIter=50).fit(rows.select("features", "label"))


def filter_urls(pages: DataFrame, model: LogisticRegressionModel, allow: Iterable[str], block: Iterable[str], key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL: by the longest rule that fits, else by the classifier.

    Returns `key`, host, path, rule (null where none fits), verdict (allow or block) and
    score, the classifier's probability of `block`.  A URL that is null or has no `://` has an
    empty host and path, fits no rule and is judged like any other by the classifier.  If a
    rule is in both lists, it blocks.  Other columns are not read.
    """
    block = list(block)
    pages = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"))
    judged = model.transform(with_features(pages, F.col("_url")))
    judged = judged.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), [*allow, *block]), "score": vector_to_array("probability")[1]})
    blocked = F.when(F.col("rule").isNull(), F.col("score") >= 0.5).otherwise(F.col("rule").isin(block))
    return judged.select(F.col("_key").alias(key), "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"), "score")
