"""Reading document tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantweave.session import checkpoint_dir


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns (all, if none is named) of one Parquet table of `folder`."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About `size` of the rows with distinct keys, chosen by a hash of the key.

    There are never more than twice as many, so that the sample may be broadcast.
    """
    rows = rows.dropDuplicates([key])
    part = int((1 << 20) * min(1.0, size / max(rows.count(), 1)))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < part).limit(2 * size)


def keep(df: DataFrame) -> DataFrame:
    """Write `df` to the checkpoint folder that all executors share, and go on from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a Parquet table of its own in the shared checkpoint folder and read it back."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
