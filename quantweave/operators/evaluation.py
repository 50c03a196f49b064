"""Historical evaluation: rebalance calendars, turnover, weights in force and equity curves.

Target weights never depend on earlier value, and turnover looks back one
snapshot only, so a walk-forward simulation is expressed as joins, windows
and a running product instead of a day-by-day loop.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantweave.functions.columns import clip
from quantweave.functions.scalars import with_scalars
from quantweave.operators import risk as K
from quantweave.operators.calendar import day_lookup, expand_trading_dates
from quantweave.operators.held import STRATEGIES, Span, with_spans
from quantweave.operators.views import running_return_sums, sums_before

SNAPSHOT = ["portfolio_id", "strategy", "rebalance_date"]


def rebalance_calendar(
    spark: SparkSession,
    start: str | dt.date = "2015-01-01",
    end: str | dt.date = "2025-01-01",
    train_months: int = 36,
    step_months: int = 3,
) -> DataFrame:
    """Walk-forward windows: window_id (1..n), train_start, rebalance_date, eval_end.

    The first rebalance is `train_months` after `start`, then every
    `step_months` while before `end`; each window trains on
    [rebalance - train_months, rebalance] and is held until the next rebalance,
    the last one cut at `end`.
    """
    s = F.lit(str(start)).cast("date")
    e = F.lit(str(end)).cast("date")
    n = (F.floor(F.months_between(e, s) / step_months) + 1).cast("int")
    base = spark.range(1).select(F.posexplode(F.sequence(F.lit(0), n)).alias("k", "_v"))
    w = base.select(
        (F.col("k") + 1).cast("int").alias("window_id"),
        F.add_months(s, F.col("k") * step_months).alias("train_start"),
        F.add_months(s, train_months + F.col("k") * step_months).alias("rebalance_date"),
    ).filter(F.col("rebalance_date") < e)
    return w.select(
        "window_id", "train_start", "rebalance_date",
        F.least(F.add_months("rebalance_date", step_months), e).alias("eval_end"),
    )


def counted_windows(windows: DataFrame, calendar: DataFrame) -> DataFrame:
    """`windows` with the trading days each trains on and is evaluated on; 0 where there are none.

    Both sides are small: a row per rebalance, and a row per trading day.
    """
    inside = F.col("date").between(F.col("train_start"), F.col("eval_end"))
    days = windows.join(F.broadcast(calendar.select("date")), inside, "left").groupBy(*windows.columns)
    trains = F.col("date") <= F.col("rebalance_date")
    return days.agg(F.count(F.when(trains, 1)).alias("n_train_days"), F.count(F.when(~trains, 1)).alias("n_eval_days"))


def training_window_assignment(prices: DataFrame, windows: DataFrame) -> DataFrame:
    """Every price row in every window whose training range holds it.

    The window table has one row per rebalance (bounded by span / step), so it
    is broadcast; each price row meets a fixed number of windows.
    """
    w = F.broadcast(windows.select("window_id", "train_start", "rebalance_date"))
    j = prices.join(w, (F.col("date") >= F.col("train_start")) & (F.col("date") <= F.col("rebalance_date")))
    return j.select("window_id", "ticker", "date", "price")


def historical_prior(returns: DataFrame, members: DataFrame, windows: DataFrame, calendar: DataFrame, default: float = 0.08) -> DataFrame:
    """Annualised mean return of each member over each training window; `default` without data.

    A window's mean comes from its ticker's running sums at both ends, so windows that overlap
    copy no returns.
    """
    spans = windows.select("window_id", F.col("train_start").alias("first"), F.col("rebalance_date").alias("last"))
    means = window_means(returns, members.select("ticker").distinct(), spans, calendar)
    means = means.select("ticker", "window_id", F.coalesce(252 * F.col("mean"), F.lit(default)).alias("prior"))
    return members.select("portfolio_id", "ticker").join(means, "ticker").select("portfolio_id", "window_id", "ticker", "prior")


def window_means(returns: DataFrame, tickers: DataFrame, spans: DataFrame, calendar: DataFrame) -> DataFrame:
    """(ticker, window_id, mean): mean return of each ticker from `first` to `last` of each span; null without any.

    `spans`: window_id, first, last; a row per rebalance, so it is broadcast.
    """
    lookup, sums = day_lookup(calendar), running_return_sums(returns, calendar)
    ends = sums.groupBy("ticker").agg(F.max("day_index").alias("_last_idx"))
    asked = sums_before(tickers.crossJoin(F.broadcast(spans)), F.date_add("last", 1), lookup, sums, ends, "hi")
    asked = sums_before(asked, F.col("first"), lookup, sums, ends, "lo")
    n = F.col("_nhi") - F.col("_nlo")
    return asked.select("ticker", "window_id", F.when(n > 0, (F.col("_shi") - F.col("_slo")) / n).alias("mean"))


def _snapshot_weights(rebalances: DataFrame) -> DataFrame:
    """One weight per (snapshot, ticker): tickers equal after normalising are summed."""
    return rebalances.groupBy(*SNAPSHOT, "ticker").agg(F.sum("weight").alias("weight"))


def turnover_pairs(snapshots: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Turnover of each snapshot against the one before it in its (portfolio, strategy).

    `snapshots`: (portfolio_id, strategy, rebalance_date, ticker, weight).
    `initial`: optional (portfolio_id, ticker, weight) holdings that the first
    snapshot is compared with; without it the first snapshot gets no row.
    Each weight is emitted once as "current" of its snapshot and once as
    "previous" of the next one, so the union of tickers falls out of one
    grouped sum with no self-join.
    """
    s = _snapshot_weights(snapshots)
    heads = s.select(*SNAPSHOT).distinct()
    hw = Window.partitionBy("portfolio_id", "strategy").orderBy("rebalance_date")
    heads = heads.withColumn("seq", F.row_number().over(hw)).withColumn(
        "prev_date", F.lag("rebalance_date").over(hw)
    ).withColumn("next_date", F.lead("rebalance_date").over(hw))
    s = s.join(heads, SNAPSHOT)
    cur = s.select("portfolio_id", "strategy", "rebalance_date", "ticker", F.col("weight").alias("cur"), F.lit(0.0).alias("prev"))
    nxt = s.filter(F.col("next_date").isNotNull()).select(
        "portfolio_id", "strategy", F.col("next_date").alias("rebalance_date"), "ticker",
        F.lit(0.0).alias("cur"), F.col("weight").alias("prev"),
    )
    parts = cur.unionByName(nxt)
    if initial is not None:
        firsts = heads.filter(F.col("seq") == 1).select("portfolio_id", "strategy", "rebalance_date")
        init = firsts.join(initial.select("portfolio_id", "ticker", "weight"), "portfolio_id").select(
            "portfolio_id", "strategy", "rebalance_date", "ticker", F.lit(0.0).alias("cur"), F.col("weight").alias("prev")
        )
        parts = parts.unionByName(init)
    per_ticker = parts.groupBy(*SNAPSHOT, "ticker").agg(F.abs(F.sum("cur") - F.sum("prev")).alias("d"))
    t = per_ticker.groupBy(*SNAPSHOT).agg(F.sum("d").alias("turnover"))
    t = t.join(heads, SNAPSHOT)
    if initial is None:
        t = t.filter(F.col("seq") > 1)
    return t.select(*SNAPSHOT, "prev_date", "turnover", "seq")


def rebalance_turnover(rebalances: DataFrame) -> DataFrame:
    return turnover_pairs(rebalances).select(*SNAPSHOT, "prev_date", "turnover")


def transaction_cost_summary(rebalances: DataFrame, settings: DataFrame) -> DataFrame:
    """Turnover list, totals and cost per (portfolio, strategy); zeros below 2 snapshots."""
    t = rebalance_turnover(rebalances)
    agg = t.groupBy("portfolio_id", "strategy").agg(
        F.sort_array(F.collect_list(F.struct("rebalance_date", "turnover"))).alias("_t"),
        F.sum("turnover").alias("_total"),
        F.count("*").alias("_n"),
    )
    keys = rebalances.select("portfolio_id", "strategy").distinct()
    j = keys.join(agg, ["portfolio_id", "strategy"], "left").join(
        settings.select("portfolio_id", "slippage"), "portfolio_id", "left"
    )
    slip = F.coalesce("slippage", F.lit(0.001))
    n = F.coalesce("_n", F.lit(0))
    total = F.coalesce("_total", F.lit(0.0))
    return j.select(
        "portfolio_id",
        "strategy",
        F.round(total, 4).alias("total_turnover"),
        F.round(total * slip * 100, 4).alias("total_cost_pct"),
        F.round(F.when(n > 0, total / n).otherwise(F.lit(0.0)), 4).alias("avg_turnover"),
        n.cast("int").alias("n_rebalances"),
        F.coalesce(F.transform("_t", lambda x: x["turnover"]), F.array().cast("array<double>")).alias("turnovers"),
    )


def weights_in_force(rebalances: DataFrame, calendar: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Weights held on each trading date: snapshot s holds over (s.date, next.date]."""
    lookup = lookup if lookup is not None else day_lookup(calendar)
    s = _snapshot_weights(rebalances)
    hw = Window.partitionBy("portfolio_id", "strategy").orderBy("rebalance_date")
    heads = s.select(*SNAPSHOT).distinct().withColumn("next_date", F.lead("rebalance_date").over(hw))
    days = expand_trading_dates(
        heads, calendar, lookup, F.col("rebalance_date"), F.col("next_date"),
        start_inclusive=False, end_inclusive=True,
    )
    return days.join(s, SNAPSHOT).select("portfolio_id", "strategy", "date", "ticker", "rebalance_date", "weight")


def held_targets(rebalances: DataFrame, current_weights: DataFrame, settings: DataFrame, benchmark: str) -> DataFrame:
    """(portfolio_id, strategy, since, ticker, weight, rate): what each strategy holds from the day after `since` on.

    'mv' and 'ml_mv' hold the targets of a rebalance until the next one and pay `rate`, turnover *
    slippage, for it; the first is measured against the current holdings.  'original' holds the
    current weights and 'market' the benchmark from the portfolio's first rebalance on, free of cost.
    """
    turns = turnover_pairs(rebalances, current_weights).join(settings.select("portfolio_id", "slippage"), "portfolio_id", "left")
    rates = turns.select(*SNAPSHOT, (F.col("turnover") * F.coalesce("slippage", F.lit(0.001))).alias("rate"))
    targets = _snapshot_weights(rebalances.filter(F.col("strategy").isin("mv", "ml_mv"))).join(rates, SNAPSHOT, "left")
    first = rebalances.groupBy("portfolio_id").agg(F.min("rebalance_date").alias("rebalance_date"))
    original = first.join(current_weights.select("portfolio_id", "ticker", "weight"), "portfolio_id").withColumn("strategy", F.lit("original"))
    market = first.select("*", F.lit(benchmark).alias("ticker"), F.lit(1.0).alias("weight"), F.lit("market").alias("strategy"))
    held = targets.unionByName(original.unionByName(market).withColumn("rate", F.lit(0.0)))
    known = (F.coalesce(c, F.lit(0.0)).alias(c) for c in ("weight", "rate"))
    return held.select("portfolio_id", "strategy", F.col("rebalance_date").alias("since"), "ticker", *known)


def net_of_cost_equity_curves(
    rebalances: DataFrame,
    current_weights: DataFrame,
    settings: DataFrame,
    returns_ffill: DataFrame,
    calendar: DataFrame,
    benchmark: str = "MKX",
) -> DataFrame:
    """Daily value of 'mv', 'ml_mv', 'original' and 'market' from each portfolio's first rebalance.

    value = 1 on d0, then compounds 1 + sum(weight * ret) (a missing member
    return counts 0) and, on a rebalanced strategy's first date after each
    rebalance, pays turnover * slippage.  The first snapshot's turnover is
    measured against the current holdings.
    """

    def curves(portfolio: int, d0: int, days: np.ndarray, spans: list[Span]) -> list[tuple]:
        factors = {strategy: np.ones(len(days)) for strategy in STRATEGIES}
        for span in spans:
            own = factors[span.strategy][span.first : span.last]
            own += span.gains.sum(0)
            own[0] *= 1 - span.rate
        first = np.searchsorted(days, d0, "right")
        dates = np.append(d0, days[first:])
        return [(portfolio, strategy, dates, np.append(1.0, factor[first:].cumprod())) for strategy, factor in factors.items()]

    held = held_targets(rebalances, current_weights, settings, benchmark)
    packed = with_spans(held, returns_ffill, calendar, curves, "portfolio_id long, strategy string, day array<int>, value array<double>")
    rows = packed.select("portfolio_id", "strategy", F.inline(F.arrays_zip("day", "value")))
    return rows.select("portfolio_id", "strategy", F.date_from_unix_date("day").alias("date"), "value")


def curve_returns(curves: DataFrame) -> DataFrame:
    """r = value / previous value - 1, 0 on the first row of each curve."""
    w = Window.partitionBy("portfolio_id", "strategy").orderBy("date")
    return curves.withColumn("r", F.coalesce(F.col("value") / F.lag("value").over(w) - 1, F.lit(0.0)))


def year_strategy_table(curves: DataFrame) -> DataFrame:
    r = curve_returns(curves)
    y = r.groupBy("portfolio_id", "strategy", F.year("date").alias("year")).agg(
        (100 * (F.product(1 + F.col("r")) - 1)).alias("year_return_pct")
    )
    m = y.filter(F.col("strategy") == "market").select("portfolio_id", "year", F.col("year_return_pct").alias("_m"))
    return y.join(m, ["portfolio_id", "year"], "left").select(
        "portfolio_id", "strategy", F.col("year").cast("int"), "year_return_pct",
        (F.col("year_return_pct") - F.col("_m")).alias("excess_pct"),
    )


def strategy_comparison(curves: DataFrame, settings: DataFrame) -> DataFrame:
    """Growth, risk and risk-adjusted return of each backtest strategy."""
    r = curve_returns(curves).join(settings.select("portfolio_id", "rf"), "portfolio_id", "left")
    r = r.withColumn("rf", F.coalesce("rf", F.lit(0.04)))
    run = Window.partitionBy("portfolio_id", "strategy").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_dd", (F.col("value") - F.max("value").over(run)) / F.max("value").over(run))
    r = r.withColumn("_q05", F.percentile("r", 0.05).over(Window.partitionBy("portfolio_id", "strategy")))
    stats = r.groupBy("portfolio_id", "strategy").agg(
        *K.cagr_aggs(F.col("value"), F.col("date")),
        (100 * (F.max_by("value", "date") / F.min_by("value", "date") - 1)).alias("total_gain_pct"),
        (F.stddev_pop("r") * K.SQRT_DAYS).alias("annual_vol"),
        *K.sharpe_sortino_aggs(F.col("r"), F.col("rf")),
        F.min("_dd").alias("max_drawdown"),
        F.first("_q05").alias("_q05"),
        F.avg(F.when(F.col("r") <= F.col("_q05"), F.col("r"))).alias("_tail"),
    )
    m = stats.filter(F.col("strategy") == "market").select("portfolio_id", F.col("cagr").alias("_mc"))
    return stats.join(m, "portfolio_id", "left").select(
        "portfolio_id", "strategy", "cagr", (F.col("cagr") - F.col("_mc")).alias("excess_cagr"),
        "total_gain_pct", "annual_vol", "sharpe", "sortino", "max_drawdown",
        F.when(F.col("_tail").isNull(), -F.col("_q05")).otherwise(-F.col("_tail")).alias("cvar_95"),
    )


def confidence_blend(rebalances: DataFrame, settings: DataFrame, views_at: DataFrame) -> DataFrame:
    """alpha * w_ml_mv + (1 - alpha) * w_mv, alpha = clip(2 * mean confidence, 0.15, 0.5), then clip-renormalise.

    `views_at` is (D, ticker, confidence, ...) from `views_known_at` over the
    rebalance dates.
    """
    s = _snapshot_weights(rebalances.filter(F.col("strategy").isin("mv", "ml_mv")))
    both = s.groupBy("portfolio_id", "rebalance_date").agg(F.countDistinct("strategy").alias("_k")).filter(F.col("_k") == 2)
    s = s.join(both.drop("_k"), ["portfolio_id", "rebalance_date"])
    wide = s.groupBy("portfolio_id", "rebalance_date", "ticker").pivot("strategy", ["mv", "ml_mv"]).agg(F.sum("weight"))
    wide = wide.fillna(0.0, subset=["mv", "ml_mv"])
    v = views_at.select(F.col("D").alias("rebalance_date"), "ticker", "confidence")
    wide = wide.join(v, ["rebalance_date", "ticker"], "left")
    c = F.greatest(F.coalesce("confidence", F.lit(0.05)), F.lit(0.05))
    g = Window.partitionBy("portfolio_id", "rebalance_date")
    a = clip(2 * F.avg(c).over(g), 0.15, 0.50)
    wide = wide.withColumn("blend", a * F.col("ml_mv") + (1 - a) * F.col("mv"))
    wide = wide.join(settings.select("portfolio_id", "lo", "hi"), "portfolio_id", "left")
    wide = wide.withColumn("lo", F.coalesce("lo", F.lit(0.01))).withColumn("hi", F.coalesce("hi", F.lit(0.25)))
    cl = clip(F.col("blend"), F.col("lo"), F.col("hi"))
    wide = wide.withColumn("_c", cl).withColumn("weight", F.col("_c") / F.sum("_c").over(g))
    return wide.select("portfolio_id", "rebalance_date", "ticker", "blend", "weight")
