"""Joins on keys of which a few hold many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it has more than this share of the rows, so there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.005
SALTS = 32


def salted_join(left: DataFrame, right: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner join on `key`, with the left rows of hot keys dealt over SALTS tasks by `spread_by`.

    The right rows of hot keys are copied to each of these tasks; all others are sent once.
    """
    total = left.agg(F.count(key).alias("_all"))
    sizes = left.groupBy(key).count().crossJoin(F.broadcast(total))  # a single row
    hot = [r[0] for r in sizes.where((F.col("count") > HOT_SHARE * F.col("_all")) & F.col(key).isNotNull()).select(key).collect()]
    if not hot:
        return left.join(right, key)
    is_hot = F.col(key).isin(hot)
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    own = F.when(is_hot, F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int")).otherwise(F.lit(0))
    return left.withColumn("_salt", own).join(right.withColumn("_salt", F.explode(salts)), [key, "_salt"]).drop("_salt")
