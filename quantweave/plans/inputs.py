"""Derived inputs shared by the jobs of one run.

`Inputs` builds each derived table at most once per job.  The clean price
table, the trading calendar and the return panel feed many branches of one
plan (calendars, spans, joins back), so they are materialised with a
reliable checkpoint in the session's shared checkpoint folder: the raw
quote feed, the largest table, is then scanned and reduced once per job
instead of once per branch, and the lineage that an executor loss would
replay stops at the checkpoint.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantweave.io import Tables
from quantweave.session import checkpoint_dir
from quantweave.operators import returns as R
from quantweave.operators import weights as W
from quantweave.sources import quotes as Q
from quantweave.sources import reference as S


class Inputs:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.raw = Tables(spark, folder)

    def materialise(self, df: DataFrame) -> DataFrame:
        """Write `df` to the shared checkpoint folder and continue from the written copy."""
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    # ---- prices and returns
    @cached_property
    def prices(self) -> DataFrame:
        return self.materialise(Q.daily_prices(self.raw.quotes))

    @cached_property
    def price_rows(self) -> DataFrame:
        """The clean prices for a job that reads them once: nothing is written before its own filters."""
        return Q.daily_prices(self.raw.quotes)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.materialise(R.trading_calendar(self.prices))

    @cached_property
    def return_panel(self) -> DataFrame:
        return self.materialise(R.return_panel(self.prices, self.calendar))

    @cached_property
    def returns(self) -> DataFrame:
        return self.return_panel.select("ticker", "date", "ret")

    @cached_property
    def returns_ffill(self) -> DataFrame:
        return self.return_panel.select("ticker", "date", F.col("ret_ffill").alias("ret"))

    @cached_property
    def features(self) -> DataFrame:
        from quantweave.operators.indicators import technical_features

        return self.materialise(technical_features(self.prices))

    @cached_property
    def price_bounds(self):
        """(first, last) date of the clean price table, as Python dates.

        A one-row aggregate: used to default date parameters, and as a literal
        it lets the scan prune row groups.
        """
        row = self.prices.agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
        return row["a"], row["b"]

    @cached_property
    def last_price_date(self):
        """The last date of the clean prices, for jobs that don't keep them."""
        return self.price_rows.agg(F.max("date")).first()[0]

    # ---- reference data
    @cached_property
    def master(self) -> DataFrame:
        return S.security_master(self.raw.securities)

    @cached_property
    def positions(self) -> DataFrame:
        return S.current_positions(self.raw.holdings)

    @cached_property
    def weights(self) -> DataFrame:
        return W.holding_weights(self.positions)

    @cached_property
    def settings(self) -> DataFrame:
        return S.portfolio_settings(self.raw.portfolios)

    @cached_property
    def rebalances(self) -> DataFrame:
        return W.clean_rebalances(self.raw.rebalances)

    @cached_property
    def complete_returns(self) -> DataFrame:
        return R.complete_case_returns(self.returns, self.positions)

    def settings_for(self, df: DataFrame) -> DataFrame:
        """Left-join portfolio settings, defaults where the portfolio is unknown."""
        s = self.settings
        j = df.join(s, "portfolio_id", "left")
        return (
            j.withColumn("rf", F.coalesce("rf", F.lit(S.DEFAULT_RISK_FREE_RATE)))
            .withColumn("max_vol", F.coalesce("max_vol", F.lit(S.DEFAULT_MAX_VOLATILITY)))
            .withColumn("lo", F.coalesce("lo", F.lit(S.DEFAULT_MIN_WEIGHT)))
            .withColumn("hi", F.coalesce("hi", F.lit(S.DEFAULT_MAX_WEIGHT)))
            .withColumn("slippage", F.coalesce("slippage", F.lit(S.DEFAULT_SLIPPAGE)))
            .withColumn("benchmark", F.coalesce("benchmark", F.lit(S.DEFAULT_BENCHMARK)))
        )
