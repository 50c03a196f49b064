"""Per-series risk and performance statistics.

Every function takes a long table of returns, the key columns that identify a
series, and the return column; so the same code scores tickers, portfolios
and backtest strategies.  All are declarative aggregates with partial and
final phases; exact quantiles buffer one series (one value per trading day).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantweave.functions.scalars import with_scalars

TRADING_DAYS = 252
ZERO_STD = 1e-12
SQRT_DAYS = math.sqrt(TRADING_DAYS)


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def sharpe_expr(mean_e: Column, std_e: Column) -> Column:
    return F.when(std_e < ZERO_STD, F.lit(0.0)).otherwise(TRADING_DAYS * mean_e / (SQRT_DAYS * std_e))


def sharpe_sortino_aggs(ret: Column, rf) -> list[Column]:
    """Sharpe and Sortino as aggregate expressions (population std; Q4 and Q5 conventions)."""
    e = ret - _lit(rf) / TRADING_DAYS
    mean_e = F.avg(e)
    return [
        sharpe_expr(mean_e, F.stddev_pop(e)).alias("sharpe"),
        sharpe_expr(mean_e, F.stddev_pop(F.least(e, F.lit(0.0)))).alias("sortino"),
    ]


def sharpe_sortino(returns: DataFrame, rf=0.04, keys=("ticker",), ret_col="ret") -> DataFrame:
    keys = list(keys)
    r = returns.filter(F.col(ret_col).isNotNull())
    return r.groupBy(*keys).agg(*sharpe_sortino_aggs(F.col(ret_col), rf))


def ticker_return_stats(prices: DataFrame, returns: DataFrame) -> DataFrame:
    """Count, annualised mean, annualised population volatility and total return."""
    r = returns.filter(F.col("ret").isNotNull()).groupBy("ticker").agg(
        F.count("*").alias("n_returns"),
        (F.avg("ret") * TRADING_DAYS).alias("annual_mean"),
        (F.stddev_pop("ret") * SQRT_DAYS).alias("annual_vol"),
    )
    p = prices.groupBy("ticker").agg(
        (F.max_by("price", "date") / F.min_by("price", "date") - 1).alias("total_return")
    )
    return p.join(r, "ticker", "left").select(
        "ticker",
        F.coalesce("n_returns", F.lit(0)).cast("bigint").alias("n_returns"),
        "annual_mean",
        "annual_vol",
        "total_return",
    )


def information_ratio_aggs(active: Column) -> list[Column]:
    std = F.stddev_pop(active)
    return [
        F.when(std < ZERO_STD, F.lit(0.0)).otherwise(SQRT_DAYS * F.avg(active) / std).alias("info_ratio")
    ]


def information_ratio(excess: DataFrame, keys=("ticker",)) -> DataFrame:
    keys = list(keys)
    return excess.groupBy(*keys).agg(F.count("*").alias("n_common"), *information_ratio_aggs(F.col("active")))


def tail_risk(returns: DataFrame, keys=("ticker",), ret_col="ret") -> DataFrame:
    """Historical VaR 95/99 (linear interpolation, as numpy) and CVaR 95."""
    keys = list(keys)
    r = returns.filter(F.col(ret_col).isNotNull()).select(*keys, F.col(ret_col).alias("_r"))
    q = r.withColumn("_q", F.percentile("_r", F.array(F.lit(0.05), F.lit(0.01))).over(Window.partitionBy(*keys)))
    q05, q01 = F.col("_q")[0], F.col("_q")[1]
    out = q.groupBy(*keys).agg(
        F.first(q05).alias("q05"), F.first(q01).alias("q01"), F.avg(F.when(F.col("_r") <= q05, F.col("_r"))).alias("tail")
    )
    return out.select(
        *keys,
        (-F.col("q05")).alias("var_95"),
        (-F.col("q01")).alias("var_99"),
        F.when(F.col("tail").isNull(), -F.col("q05")).otherwise(-F.col("tail")).alias("cvar_95"),
    )


def approx_tail_risk(returns: DataFrame, keys=("ticker",), accuracy: int = 10_000) -> DataFrame:
    """Sketch-based VaR: a Greenwald-Khanna quantile per series, one partial pass.

    `accuracy` bounds the rank error at n / accuracy, and the answers are
    actual returns of the series.
    """
    keys = list(keys)
    r = returns.filter(F.col("ret").isNotNull())
    q = r.groupBy(*keys).agg(F.percentile_approx("ret", [0.05, 0.01], accuracy).alias("q"))
    return q.select(*keys, (-F.col("q")[0]).alias("var_95_approx"), (-F.col("q")[1]).alias("var_99_approx"))


def max_drawdown(drawdowns: DataFrame, keys=("ticker",)) -> DataFrame:
    """Smallest drawdown and its earliest date."""
    keys = list(keys)
    m = drawdowns.groupBy(*keys).agg(F.min(F.struct("drawdown", "date")).alias("m"))
    return m.select(*keys, F.col("m.drawdown").alias("max_drawdown"), F.col("m.date").alias("trough_date"))


def beta_alpha(returns: DataFrame, rf=0.04, benchmark: str = "MKX") -> DataFrame:
    """Beta on common dates (sample cov / population var) and Jensen's alpha.

    Each mean in alpha uses its own full series.  The benchmark's mean is a
    one-row aggregate attached by a broadcast constant-key join.
    """
    r = returns.filter(F.col("ret").isNotNull())
    b = r.filter(F.col("ticker") == benchmark).select("date", F.col("ret").alias("m"))
    mean_m = b.agg(F.avg("m").alias("mean_m"))
    common = r.join(F.broadcast(b), "date").groupBy("ticker").agg(
        F.count("*").alias("n_common"),
        F.covar_samp("ret", "m").alias("cov_rm"),
        F.var_pop("m").alias("var_m"),
    )
    own = r.groupBy("ticker").agg(F.avg("ret").alias("mean_r"))
    j = with_scalars(own.join(common, "ticker", "left"), mean_m)
    beta = F.when(
        (F.coalesce("n_common", F.lit(0)) < 2) | (F.col("var_m") < ZERO_STD), F.lit(1.0)
    ).otherwise(F.col("cov_rm") / F.col("var_m"))
    rf = _lit(rf)
    return j.withColumn("beta", beta).select(
        "ticker",
        "beta",
        (TRADING_DAYS * F.col("mean_r") - (rf + F.col("beta") * (TRADING_DAYS * F.col("mean_m") - rf))).alias("alpha"),
    )


def correlation_agg(x: Column, y: Column) -> Column:
    """Pearson correlation, NULL for fewer than 2 rows or a constant side; clipped to [-1, 1]."""
    vx, vy = F.var_samp(x), F.var_samp(y)
    c = F.covar_samp(x, y) / F.sqrt(vx * vy)
    return F.when((F.count(x) >= 2) & (vx > 0) & (vy > 0), F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))


def market_correlation(excess: DataFrame) -> DataFrame:
    return excess.groupBy("ticker").agg(correlation_agg(F.col("ret"), F.col("bench_ret")).alias("correlation"))


def return_histogram(returns: DataFrame, bins: int = 80, keys=("ticker",)) -> DataFrame:
    """Equal-width histogram of each series' returns with its VaR95 on each row.

    The min, max and 5% quantile are window aggregates over the series, and the
    (series, bin) count reuses the same partitioning, so there is one shuffle.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys)
    r = returns.filter(F.col("ret").isNotNull()).select(
        *keys,
        "ret",
        F.min("ret").over(w).alias("lo"),
        F.max("ret").over(w).alias("hi"),
        F.percentile("ret", 0.05).over(w).alias("q05"),
    )
    span = F.col("hi") - F.col("lo")
    b = F.when(span <= 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("ret") - F.col("lo")) / span * bins).cast("int") + 1, F.lit(bins))
    )
    h = r.withColumn("bin", b.cast("int")).groupBy(*keys, "bin").agg(
        F.count("*").alias("n"), F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.first("q05").alias("q05")
    )
    return h.select(
        *keys,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("bin_lo"),
        "n",
        (-F.col("q05")).alias("var_95"),
    )


def cagr_aggs(value: Column, date: Column) -> list[Column]:
    """CAGR of a value curve: (end / start)^(1 / years) - 1 by calendar days."""
    start = F.min_by(value, date)
    end = F.max_by(value, date)
    years = F.greatest(F.lit(1e-6), F.datediff(F.max(date), F.min(date)) / 365.25)
    start_ok = F.when(start <= 0, F.lit(1.0)).otherwise(start)
    cagr = F.when((F.count("*") < 2) | (end <= 0), F.lit(0.0)).otherwise(F.pow(end / start_ok, 1 / years) - 1)
    return [F.count("*").alias("n_rows"), cagr.alias("cagr")]


def cagr(returns: DataFrame, keys=("ticker",)) -> DataFrame:
    """CAGR from daily returns: NULL returns count as 0, compounded, then the curve's CAGR.

    The curve's first value is the first growth factor and its last value the
    product of all of them, so no running product is materialised.
    """
    keys = list(keys)
    g = 1 + F.coalesce(F.col("ret"), F.lit(0.0))
    start = F.min_by(g, F.col("date"))
    end = F.product(g)
    years = F.greatest(F.lit(1e-6), F.datediff(F.max("date"), F.min("date")) / 365.25)
    start_ok = F.when(start <= 0, F.lit(1.0)).otherwise(start)
    value = F.when((F.count("*") < 2) | (end <= 0), F.lit(0.0)).otherwise(F.pow(end / start_ok, 1 / years) - 1)
    return returns.groupBy(*keys).agg(F.count("*").alias("n_rows"), value.alias("cagr"))


def calendar_year_returns(returns: DataFrame, keys=("ticker",), ret_col="ret") -> DataFrame:
    keys = list(keys)
    r = returns.filter(F.col(ret_col).isNotNull())
    return r.groupBy(*keys, F.year("date").alias("year")).agg(
        (F.product(1 + F.col(ret_col)) - 1).alias("year_return")
    )


def risk_report(returns: DataFrame, market: DataFrame, rf: DataFrame | None = None,
                keys=("portfolio_id",), ret_col: str = "ret", default_rf: float = 0.04) -> DataFrame:
    """Eleven-metric risk report per series against a market series.

    `returns`: (*keys, date, ret_col); `market`: (date, ret) of the benchmark,
    one row per date, so it is broadcast; `rf`: optional (*keys, rf) table.
    One window stage per series (running growth, running peak, exact tail
    quantiles) feeds one aggregation, so the series are shuffled once.
    Ratios and tail values are rounded to 4 decimals, percentages to 2.
    """
    keys = list(keys)
    m = market.filter(F.col("ret").isNotNull()).select("date", F.col("ret").alias("_m"))
    mean_m = m.agg(F.avg("_m").alias("_mean_m"))
    r = returns.filter(F.col(ret_col).isNotNull()).select(*keys, "date", F.col(ret_col).alias("_r"))
    if rf is not None:
        r = r.join(rf.select(*keys, F.col("rf").alias("_rf")), keys, "left")
        r = r.withColumn("_rf", F.coalesce("_rf", F.lit(default_rf)))
    else:
        r = r.withColumn("_rf", F.lit(default_rf))
    r = r.join(F.broadcast(m), "date", "left")
    run = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    r = (
        r.withColumn("_v", F.product(1 + F.col("_r")).over(run))
        .withColumn("_dd", (F.col("_v") - F.max("_v").over(run)) / F.max("_v").over(run))
        .withColumn("_q", F.percentile("_r", F.array(F.lit(0.05), F.lit(0.01))).over(whole))
    )
    e = F.col("_r") - F.col("_rf") / TRADING_DAYS
    a = F.when(F.col("_m").isNotNull(), F.col("_r") - F.col("_m"))
    rm = F.when(F.col("_m").isNotNull(), F.col("_r"))
    agg = r.groupBy(*keys).agg(
        *sharpe_sortino_aggs(F.col("_r"), F.col("_rf")),
        *information_ratio_aggs(a),
        F.count(a).alias("_n_common"),
        F.covar_samp(rm, F.col("_m")).alias("_cov"),
        F.var_pop(F.when(F.col("_r").isNotNull(), F.col("_m"))).alias("_var_m"),
        F.avg("_r").alias("_mean_r"),
        F.first("_rf").alias("_rf"),
        F.first(F.col("_q")[0]).alias("_q05"),
        F.first(F.col("_q")[1]).alias("_q01"),
        F.avg(F.when(F.col("_r") <= F.col("_q")[0], F.col("_r"))).alias("_tail"),
        F.min("_dd").alias("_mdd"),
        F.product(1 + F.col("_r")).alias("_growth"),
        F.stddev_pop("_r").alias("_std"),
    )
    agg = with_scalars(agg, mean_m)
    beta = F.when((F.col("_n_common") < 2) | (F.col("_var_m") < ZERO_STD), F.lit(1.0)).otherwise(
        F.col("_cov") / F.col("_var_m")
    )
    agg = agg.withColumn("_beta", beta)
    alpha = TRADING_DAYS * F.col("_mean_r") - (
        F.col("_rf") + F.col("_beta") * (TRADING_DAYS * F.col("_mean_m") - F.col("_rf"))
    )
    cvar = F.when(F.col("_tail").isNull(), -F.col("_q05")).otherwise(-F.col("_tail"))
    return agg.select(
        *keys,
        F.round("sharpe", 4).alias("sharpe"),
        F.round("sortino", 4).alias("sortino"),
        F.round("info_ratio", 4).alias("info_ratio"),
        F.round("_beta", 4).alias("beta"),
        F.round(alpha, 4).alias("alpha"),
        F.round(-F.col("_q05") * 100, 4).alias("var_95_pct"),
        F.round(-F.col("_q01") * 100, 4).alias("var_99_pct"),
        F.round(cvar * 100, 4).alias("cvar_95_pct"),
        F.round(F.col("_mdd") * 100, 2).alias("max_drawdown_pct"),
        F.round((F.col("_growth") - 1) * 100, 2).alias("total_return_pct"),
        F.round(F.col("_std") * SQRT_DAYS * 100, 2).alias("annual_vol_pct"),
    )
