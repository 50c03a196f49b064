"""Attach one-row results (scalars computed by Spark) to every row of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row DataFrame to every row of `df`.

    The one-row side is broadcast and matched on a constant key, so this is a
    hash join against one build row: no shuffle, no driver round trip.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")
