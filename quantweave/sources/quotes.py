"""Quote feed consolidation: one current, validated price per ticker and day.

The feed delivers several rows per bar (corrections, late re-sends and
intraday polls of the index fund).  A bar's current row is the valid row with
the latest `as_of`, ties going to the larger close and then the larger
adjusted close.  That choice is a `max` over a struct, which Spark aggregates
partially before the shuffle, so the heavily polled index fund is collapsed
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantweave.functions.columns import clean_ticker, nan_to_null, trimmed

PRICE_COLUMNS = ["ticker", "date", "price", "close", "adj_close", "volume", "as_of"]


def rejection_reason(ticker: Column, close: Column, adj_close: Column) -> Column:
    """First validation rule a quote breaks, or NULL for a valid quote.

    `close` and `adj_close` must already have NaN turned into NULL.
    """
    return (
        F.when(trimmed(ticker) == "", F.lit("empty_ticker"))
        .when(close.isNull(), F.lit("missing_close"))
        .when(close <= 0, F.lit("non_positive_close"))
        .when(adj_close <= 0, F.lit("non_positive_adj_close"))
    )


def _with_clean_values(quotes: DataFrame) -> DataFrame:
    return (
        quotes.withColumn("close", nan_to_null("close"))
        .withColumn("adj_close", nan_to_null("adj_close"))
        .withColumn("reason", rejection_reason(F.col("ticker"), F.col("close"), F.col("adj_close")))
    )


def quote_quarantine(quotes: DataFrame) -> DataFrame:
    """Every invalid raw quote row with the first reason that applies."""
    return (
        _with_clean_values(quotes.select("ticker", "trade_date", "as_of", "close", "adj_close", "source"))
        .filter(F.col("reason").isNotNull())
        .select("ticker", "trade_date", "as_of", "close", "adj_close", "source", "reason")
    )


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Valid rows with normalised ticker and NaN turned into NULL."""
    return (
        _with_clean_values(quotes.select("ticker", "trade_date", "as_of", "close", "adj_close", "volume"))
        .filter(F.col("reason").isNull())
        .select(clean_ticker("ticker").alias("ticker"), "trade_date", "as_of", "close", "adj_close", "volume")
    )


def current_bars(valid: DataFrame) -> DataFrame:
    """Reduce valid rows to the current row of each (ticker, trade_date)."""
    cur = F.max(F.struct("as_of", "close", "adj_close", "volume")).alias("cur")
    return valid.groupBy("ticker", "trade_date").agg(cur).select(
        "ticker", "trade_date", "cur.as_of", "cur.close", "cur.adj_close", "cur.volume"
    )


def prices_from_bars(bars: DataFrame) -> DataFrame:
    """Turn current bars into prices: adjusted tickers use adj_close, others close.

    A ticker is adjusted when any of its current bars carries an adjusted close;
    its bars without one are then dropped.  The per-ticker flag is a window over
    the reduced bars (one row per ticker and day), partitioned by ticker, which
    also leaves the result clustered by ticker for the per-series windows that
    follow.
    """
    adjusted = F.max(F.col("adj_close").isNotNull()).over(Window.partitionBy("ticker"))
    return (
        bars.withColumn("adjusted", adjusted)
        .withColumn("price", F.when(F.col("adjusted"), F.col("adj_close")).otherwise(F.col("close")))
        .filter(F.col("price").isNotNull())
        .select("ticker", F.col("trade_date").alias("date"), "price", "close", "adj_close", "volume", "as_of")
    )


def daily_prices(quotes: DataFrame) -> DataFrame:
    """The clean price table: one validated current price per (ticker, date)."""
    return prices_from_bars(current_bars(valid_quotes(quotes)))


def write_price_tables(quotes: DataFrame, prices_path: str, quarantine_path: str) -> None:
    """Write the clean price table (partitioned by year) and the quarantine.

    Both are deterministic functions of the input and are written with
    `publish`, so a rerun, or a rerun after a stop, leaves the same visible
    tables and deletes nothing.
    """
    publish(by_year(daily_prices(quotes)), prices_path, partition_by=["year"])
    publish(quote_quarantine(quotes), quarantine_path)


def by_year(prices: DataFrame) -> DataFrame:
    """Prices dealt out for a table partitioned by year, in ticker order; Spark splits years that are large."""
    return prices.withColumn("year", F.year("date")).hint("rebalance", "year").sortWithinPartitions("ticker", "date")


def publish(df: DataFrame, path: str, partition_by=None) -> str:
    """Write `df` as a new version folder under `path`; return the version's path.

    Versions are named by write time and a random token.  A version is
    complete once Spark writes its `_SUCCESS` marker; readers take the newest
    complete one (`latest_version`).  Nothing existing is overwritten.
    """
    import time
    import uuid

    target = f"{path.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


def latest_version(spark, path: str) -> str | None:
    """Path of the newest complete version written by `publish` under `path`."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(p)
        if st.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    return f"{path.rstrip('/')}/{names[-1]}" if names else None


def read_published(spark, path: str) -> DataFrame:
    """The newest complete version of a table written by `publish`."""
    v = latest_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(v)


def read_price_table(spark, prices_path: str) -> DataFrame:
    """Read a price table written by `write_price_tables`."""
    return read_published(spark, prices_path).select(*PRICE_COLUMNS)
