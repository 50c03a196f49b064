"""Raw table schemas and readers.

Raw inputs are read with declared schemas so that a file with an unexpected
layout fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("note", T.StringType()),
])

SECURITIES_SCHEMA = T.StructType([
    T.StructField("security_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("shares_outstanding", T.DoubleType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_price", T.DoubleType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

PORTFOLIOS_SCHEMA = T.StructType([
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("benchmark", T.StringType()),
    T.StructField("risk_free_rate", T.DoubleType()),
    T.StructField("max_volatility", T.DoubleType()),
    T.StructField("min_weight", T.DoubleType()),
    T.StructField("max_weight", T.DoubleType()),
    T.StructField("slippage", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

HOLDINGS_SCHEMA = T.StructType([
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
])

REBALANCES_SCHEMA = T.StructType([
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("rebalance_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

ANALYST_VIEWS_SCHEMA = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("view", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("trend_up", T.BooleanType()),
    T.StructField("desk", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

FACTOR_DEFS_SCHEMA = T.StructType([
    T.StructField("factor", T.StringType()),
    T.StructField("long_ticker", T.StringType()),
    T.StructField("short_ticker", T.StringType()),
])

SCHEMAS = {
    "quotes": QUOTES_SCHEMA,
    "securities": SECURITIES_SCHEMA,
    "portfolios": PORTFOLIOS_SCHEMA,
    "holdings": HOLDINGS_SCHEMA,
    "rebalances": REBALANCES_SCHEMA,
    "analyst_views": ANALYST_VIEWS_SCHEMA,
    "factor_defs": FACTOR_DEFS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of one raw table inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table `name` from `folder` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the raw tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
