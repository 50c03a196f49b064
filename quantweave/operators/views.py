"""Desk views: shrinkage towards history, cap-weighted priors and trading signals.

A view's historical prior is the mean daily return over the five years
before the view's date.  Instead of a range join of every view against five
years of its ticker's returns, each ticker's returns are turned into running
sums once; a view then needs two point lookups (the running sum just before
each end of its window), found through the civil-day to trading-day lookup.
The work per view is constant however long the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantweave.functions.columns import clip
from quantweave.operators.calendar import day_lookup
from quantweave.sources.reference import valid_views

TRADING_DAYS = 252
LOOKBACK_DAYS = 365 * 5
# Clipping bounds of the shrinkage: forecasts and priors to +-30%, the result to +-35%.
FORECAST_CLIP = 0.30
SHRUNK_CLIP = 0.35
MIN_CONFIDENCE = 0.05
DEFAULT_PRIOR = 0.08
# Signal thresholds on the annual return view: strong above 15%, plain above 5%.
STRONG_THRESHOLD = 0.15
SIGNAL_THRESHOLD = 0.05


def running_return_sums(returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """(ticker, day_index, cum_sum, cum_n): running sum and count of non-null returns."""
    run = Window.partitionBy("ticker").orderBy("day_index").rowsBetween(Window.unboundedPreceding, 0)
    r = returns.join(F.broadcast(calendar.select("date", "day_index")), "date")
    return r.select(
        "ticker", "day_index",
        F.sum(F.coalesce("ret", F.lit(0.0))).over(run).alias("cum_sum"),
        F.count("ret").over(run).alias("cum_n"),
    )


def sums_before(df: DataFrame, day: Column, lookup: DataFrame, sums: DataFrame, spans: DataFrame, tag: str) -> DataFrame:
    """Attach running sum/count of the ticker's returns on trading dates < `day`."""
    lk = F.broadcast(lookup.select(F.col("day").alias(f"_d{tag}"), F.col("n_le").alias(f"_i{tag}")))
    lo_hi = lookup.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    d = df.crossJoin(F.broadcast(lo_hi))
    # trading dates strictly before `day` are those on or before day - 1
    d = d.withColumn(f"_d{tag}", F.least(F.greatest(F.date_sub(day, 1), F.col("_lo")), F.col("_hi")))
    d = d.withColumn(f"_below{tag}", F.date_sub(day, 1) < F.col("_lo")).drop("_lo", "_hi")
    d = d.join(lk, f"_d{tag}", "left").join(spans, "ticker", "left")
    idx = F.when(F.col(f"_below{tag}"), F.lit(0)).otherwise(F.least(F.col(f"_i{tag}"), F.col("_last_idx")))
    d = d.withColumn("day_index", idx)
    s = sums.select("ticker", "day_index", F.col("cum_sum").alias(f"_s{tag}"), F.col("cum_n").alias(f"_n{tag}"))
    d = d.join(s, ["ticker", "day_index"], "left")
    return d.select(
        *[c for c in df.columns],
        F.coalesce(f"_s{tag}", F.lit(0.0)).alias(f"_s{tag}"),
        F.coalesce(f"_n{tag}", F.lit(0)).alias(f"_n{tag}"),
    )


def trailing_mean_return(df: DataFrame, returns: DataFrame, calendar: DataFrame,
                         as_of: str = "as_of", days: int = LOOKBACK_DAYS) -> DataFrame:
    """Append `_mean_ret`: mean non-null return of the row's ticker over [as_of - days, as_of)."""
    lookup = day_lookup(calendar)
    sums = running_return_sums(returns, calendar)
    spans = sums.groupBy("ticker").agg(F.max("day_index").alias("_last_idx"))
    d = sums_before(df, F.col(as_of), lookup, sums, spans, "hi")
    d = sums_before(d, F.date_sub(F.col(as_of), days), lookup, sums, spans, "lo")
    n = F.col("_nhi") - F.col("_nlo")
    mean = F.when(n > 0, (F.col("_shi") - F.col("_slo")) / n)
    return d.withColumn("_mean_ret", mean).drop("_shi", "_nhi", "_slo", "_nlo")


def view_shrinkage(views: DataFrame, returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Shrink each valid desk view towards its ticker's five-year mean return by confidence."""
    v = valid_views(views).select("view_id", "ticker", "as_of", "view", "confidence")
    v = trailing_mean_return(v, returns, calendar)
    prior = F.coalesce(clip(TRADING_DAYS * F.col("_mean_ret"), -FORECAST_CLIP, FORECAST_CLIP), F.lit(DEFAULT_PRIOR))
    ml = clip(F.col("view"), -FORECAST_CLIP, FORECAST_CLIP)
    c = F.greatest(F.col("confidence"), F.lit(MIN_CONFIDENCE))
    return v.select(
        "view_id", "ticker", prior.alias("prior"), ml.alias("ml"),
        clip(c * ml + (1 - c) * prior, -SHRUNK_CLIP, SHRUNK_CLIP).alias("shrunk"),
    )


def signal_action(trend_up: Column, view: Column) -> Column:
    """Trading action from the price trend and an annual return view; first match wins."""
    return (
        F.when(trend_up & (view > STRONG_THRESHOLD), "Strong Buy")
        .when(trend_up & (view > SIGNAL_THRESHOLD), "Buy")
        .when(trend_up & (view < -SIGNAL_THRESHOLD), "Sell")
        .when(~trend_up & (view < -STRONG_THRESHOLD), "Strong Sell")
        .when(~trend_up & (view < -SIGNAL_THRESHOLD), "Sell")
        .otherwise("Hold")
    )


def signals(trend: DataFrame, views: DataFrame, view_col: str = "view", confidence_col: str = "confidence") -> DataFrame:
    """Join a trend snapshot (ticker, last_price, ma_50, trend_up) to views and label actions."""
    j = trend.join(views.select("ticker", F.col(view_col).alias("_v"), F.col(confidence_col).alias("_c")), "ticker")
    return j.select(
        "ticker",
        F.round("last_price", 2).alias("last_price"),
        F.round("ma_50", 2).alias("ma_50"),
        "trend_up",
        F.round(100 * F.col("_v"), 2).alias("forecast_pct"),
        F.round("_c", 2).alias("confidence"),
        signal_action(F.col("trend_up"), F.col("_v")).alias("action"),
    )


def index_return(prices: DataFrame, start, end, benchmark: str = "MKX") -> DataFrame:
    """One row: benchmark price on its last date <= end over its first date >= start, minus 1."""
    p = prices.filter(
        (F.col("ticker") == benchmark) & (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))
    )
    return p.agg((F.max_by("price", "date") / F.min_by("price", "date") - 1).alias("index_return"))


def cap_weighted_prior(positions: DataFrame, caps: DataFrame, idx_return: DataFrame) -> DataFrame:
    """prior = cap / portfolio cap total * index return, per current position."""
    m = positions.select("portfolio_id", "ticker").join(caps.select("ticker", "market_cap"), "ticker", "left")
    m = m.withColumn("market_cap", F.coalesce("market_cap", F.lit(5e11)))
    share = F.col("market_cap") / F.sum("market_cap").over(Window.partitionBy("portfolio_id"))
    m = m.crossJoin(F.broadcast(idx_return))
    return m.select("portfolio_id", "ticker", "market_cap", (share * F.col("index_return")).alias("prior"))
