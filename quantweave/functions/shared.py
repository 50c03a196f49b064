"""Work on whole portfolios with the long series of their members."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantweave.functions.columns import spread_groups

#: Portfolios that share one copy of their members' series.
GROUP = 512


def with_shared_series(members: DataFrame, series: DataFrame, work: Callable[[pd.DataFrame, dict], pd.DataFrame], schema: str) -> DataFrame:
    """`work` on the members of every portfolio, with the series of their tickers.

    `members` has portfolio_id and ticker, `series` a row for each ticker.  `work` gets a group of up to
    about GROUP portfolios in order of portfolio and ticker, and the rows of `series` by ticker.  A
    series is sent once to each group that needs it, not to every portfolio.
    """
    cores = members.sparkSession.sparkContext.defaultParallelism
    groups = max(4 * cores, members.select("portfolio_id").distinct().count() // GROUP + 1)
    members = members.withColumn("group", F.pmod(F.xxhash64("portfolio_id"), F.lit(groups)))
    asked = members.select(F.col("group").alias("of"), F.col("ticker").alias("ticker")).distinct()
    found = asked.join(series, "ticker").select("of", *(F.col(c).alias(c) for c in series.columns))

    def run(own: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return work(own.sort_values(["portfolio_id", "ticker"], ignore_index=True), {row.ticker: row for row in known.itertuples()})

    return spread_groups(members, ["group"]).groupBy("group").cogroup(spread_groups(found, ["of"]).groupBy("of")).applyInPandas(run, schema)
