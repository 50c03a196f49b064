"""Portfolio weights, sector views and daily portfolio returns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantweave.functions.columns import clean_ticker, clip
from quantweave.operators.returns import on_complete_days


def holding_weights(positions: DataFrame) -> DataFrame:
    """amount / total amount per portfolio."""
    total = F.sum("amount").over(Window.partitionBy("portfolio_id"))
    return positions.select("portfolio_id", "ticker", "amount", (F.col("amount") / total).alias("weight"))


def equal_weights(positions: DataFrame) -> DataFrame:
    n = F.count("*").over(Window.partitionBy("portfolio_id"))
    return positions.select("portfolio_id", "ticker", (1.0 / n).alias("weight"))


def clean_rebalances(rebalances: DataFrame) -> DataFrame:
    """Rebalance snapshots with exact repeats removed and tickers normalised."""
    return rebalances.distinct().select(
        "portfolio_id", "strategy", "rebalance_date", clean_ticker("ticker").alias("ticker"), "weight"
    )


def clip_renormalise(df: DataFrame, group_keys, weight="weight", lo="lo", hi="hi") -> DataFrame:
    """Clip each weight to [lo, hi], then divide by the group's clipped total (once)."""
    c = clip(F.col(weight), F.col(lo), F.col(hi))
    w = Window.partitionBy(*group_keys)
    return df.withColumn("_c", c).withColumn(weight, F.col("_c") / F.sum("_c").over(w)).drop("_c")


def clipped_weights(rebalances: DataFrame, settings: DataFrame) -> DataFrame:
    """Clip each rebalance snapshot to its portfolio's bounds and renormalise once."""
    r = clean_rebalances(rebalances).join(settings.select("portfolio_id", "lo", "hi"), "portfolio_id", "left")
    r = r.withColumn("lo", F.coalesce("lo", F.lit(0.01))).withColumn("hi", F.coalesce("hi", F.lit(0.25)))
    out = clip_renormalise(r, ["portfolio_id", "strategy", "rebalance_date"])
    return out.select("portfolio_id", "strategy", "rebalance_date", "ticker", "weight")


def weighted_portfolio_returns(weights: DataFrame, returns: DataFrame) -> DataFrame:
    """sum(weight * ret) per (portfolio, date) on dates where every member has a return.

    Those are the portfolio's complete-case dates.  A row is made only for the portfolio's own return.
    """

    def total(found: Iterator[tuple]) -> pd.DataFrame:
        own = [(row.portfolio_id, days, np.asarray(row.weight, float) @ rets) for row, days, rets in found]
        ids, days, rets = zip(*own) if own else ((), (), ())
        return pd.DataFrame({
            "portfolio_id": np.repeat(np.array(ids, int), [len(d) for d in days]),
            "day_index": np.concatenate([np.zeros(0, int), *days]),
            "port_ret": np.concatenate([np.zeros(0), *rets]),
        })

    found, days = on_complete_days(returns, weights.select("portfolio_id", "ticker", "weight"), total, "portfolio_id long, day_index int, port_ret double")
    return found.join(F.broadcast(days), "day_index").select("portfolio_id", "date", "port_ret")


def equal_weight_basket_returns(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Mean member return per (portfolio, date) on dates where every member has a return."""
    return weighted_portfolio_returns(equal_weights(members), returns).withColumnRenamed("port_ret", "basket_ret")


def with_sector(weights: DataFrame, master: DataFrame) -> DataFrame:
    """Attach the security master's sector, 'Other' for unknown tickers."""
    m = master.select("ticker", "sector")
    return weights.join(m, "ticker", "left").withColumn("sector", F.coalesce("sector", F.lit("Other")))


def sector_allocation(weights: DataFrame, master: DataFrame) -> DataFrame:
    s = with_sector(weights, master)
    return s.groupBy("portfolio_id", "sector").agg(
        (100 * F.sum("weight")).alias("weight_pct"), F.count("*").alias("n_tickers")
    )


def allocation_ranking(weights: DataFrame, master: DataFrame) -> DataFrame:
    """Ticker rank by weight (descending) and sector rank by total weight (ascending)."""
    s = with_sector(weights, master)
    p = Window.partitionBy("portfolio_id")
    s = s.withColumn("sector_total", F.sum("weight").over(Window.partitionBy("portfolio_id", "sector")))
    s = s.withColumn("ticker_rank", F.row_number().over(p.orderBy(F.col("weight").desc(), "ticker")))
    # dense_rank over (total, name) gives every member of a sector its sector's rank.
    s = s.withColumn("sector_rank", F.dense_rank().over(p.orderBy("sector_total", "sector")))
    return s.select(
        "portfolio_id", "ticker", "sector", "weight",
        F.col("ticker_rank").cast("int"), F.col("sector_rank").cast("int"),
    )


def sector_ticker_rollup(weights: DataFrame, master: DataFrame) -> DataFrame:
    """Sector -> ticker hierarchy with subtotals and a portfolio total (ROLLUP)."""
    s = with_sector(weights, master)
    r = s.rollup("portfolio_id", "sector", "ticker").agg(
        (100 * F.sum("weight")).alias("weight_pct"),
        F.count("*").alias("n_tickers"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "ticker").when(F.col("_g") == 1, "sector").when(F.col("_g") == 3, "total")
    return r.withColumn("level", level).filter(F.col("level").isNotNull()).select(
        "portfolio_id", "level", "sector", "ticker", "weight_pct", "n_tickers"
    )


def allocation_comparison(current: DataFrame, rebalances: DataFrame) -> DataFrame:
    """Current, latest 'mv' and latest 'ml_mv' weights side by side per (portfolio, ticker).

    A weight is 0 where the portfolio has that set but not the ticker, NULL
    where the portfolio has no such set at all.
    """
    r = clean_rebalances(rebalances).filter(F.col("strategy").isin("mv", "ml_mv"))
    latest = F.max("rebalance_date").over(Window.partitionBy("portfolio_id", "strategy"))
    r = r.withColumn("_latest", latest).filter(F.col("rebalance_date") == F.col("_latest"))
    r = r.groupBy("portfolio_id", "strategy", "ticker").agg(F.sum("weight").alias("weight"))
    cur = current.select("portfolio_id", "ticker", F.lit("current").alias("strategy"), "weight")
    allw = cur.unionByName(r.select("portfolio_id", "ticker", "strategy", "weight"))
    wide = allw.groupBy("portfolio_id", "ticker").pivot("strategy", ["current", "mv", "ml_mv"]).agg(F.sum("weight"))
    has = allw.groupBy("portfolio_id").pivot("strategy", ["current", "mv", "ml_mv"]).agg(F.max(F.lit(1)))
    has = has.select("portfolio_id", *[F.col(c).alias(f"_has_{c}") for c in ["current", "mv", "ml_mv"]])
    j = wide.join(has, "portfolio_id")
    cols = [
        F.when(F.col(f"_has_{c}").isNotNull(), F.coalesce(F.col(c), F.lit(0.0))).alias(c)
        for c in ["current", "mv", "ml_mv"]
    ]
    return j.select("portfolio_id", "ticker", *cols)
