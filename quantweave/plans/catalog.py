"""Named jobs over a table folder: sources, returns, indicators, risk and weights.

Each job is a function of (SparkSession, folder) returning a lazy DataFrame
with the documented columns; parameters have keyword defaults.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantweave.functions.columns import clip

from quantweave.operators import indicators as I
from quantweave.operators import returns as R
from quantweave.operators import risk as K
from quantweave.operators import weights as W
from quantweave.plans.inputs import Inputs
from quantweave.session import checkpoint_dir
from quantweave.sources import quotes as Q
from quantweave.sources import reference as S
from quantweave.sources import scans as SC
from quantweave.sources.splits import split_adjusted

BENCHMARK = "MKX"


def _date(x):
    return dt.date.fromisoformat(x) if isinstance(x, str) else x


# ------------------------------------------------------------------ sources

def daily_prices(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Clean price table: one current validated price per ticker and day, written by year."""
    return _written(spark, Q.by_year(Q.daily_prices(Inputs(spark, folder).raw.quotes)), table_dir, "daily_prices", ["year"]).drop("year")


def quote_quarantine(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Every rejected raw quote with the first rule it breaks, written as a table."""
    return _written(spark, Q.quote_quarantine(Inputs(spark, folder).raw.quotes), table_dir, "quote_quarantine")


def security_master(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """One normalised row per ticker of the security master, written as a table."""
    return _written(spark, Inputs(spark, folder).master, table_dir, "security_master")


def current_positions(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Current dollar positions from the statement log, written as a table."""
    return _written(spark, Inputs(spark, folder).positions, table_dir, "current_positions")


def split_adjusted_prices(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Prices without the falls that stock splits leave in feeds without adjusted closes, written by year."""
    return _written(spark, Q.by_year(split_adjusted(Q.daily_prices(Inputs(spark, folder).raw.quotes))), table_dir, "split_adjusted_prices", ["year"]).drop("year")


def _written(spark: SparkSession, df: DataFrame, table_dir: str | None, name: str, partition_by=None) -> DataFrame:
    """Write `df` as the newest version of the table in `table_dir` and return what was written.

    Without `table_dir` the table goes to a new folder under the session's shared checkpoint folder.
    """
    path = table_dir or f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    return spark.read.schema(df.schema).parquet(Q.publish(df, path, partition_by))


def market_cap_resolution(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return S.market_cap_resolution(x.positions, x.master)


def current_views(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    x = Inputs(spark, folder)
    d = _date(as_of) if as_of is not None else x.price_bounds[1]
    return S.current_views(x.raw.analyst_views, d)


def coverage_audit(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    x = Inputs(spark, folder)
    lo, hi = x.price_bounds
    return SC.coverage_audit(x.positions, x.prices, _date(start) or lo, _date(end) or hi)


def price_scan(spark: SparkSession, folder: str, start=None, end=None, table_dir: str | None = None) -> DataFrame:
    """Prices of each portfolio's members; from the table that `daily_prices` wrote to `table_dir`, if given."""
    x = Inputs(spark, folder)
    return SC.price_scan(x.positions, _price_rows(x, table_dir), _date(start), _date(end))


def benchmark_scan(spark: SparkSession, folder: str, start=None, end=None, table_dir: str | None = None) -> DataFrame:
    """Each portfolio's benchmark prices; from the table that `daily_prices` wrote to `table_dir`, if given."""
    x = Inputs(spark, folder)
    return SC.benchmark_scan(x.settings, _price_rows(x, table_dir), _date(start), _date(end))


def five_year_lookback(spark: SparkSession, folder: str, as_of=None, table_dir: str | None = None) -> DataFrame:
    """All prices of the five years before `as_of`; from the table that `daily_prices` wrote to `table_dir`, if given."""
    x = Inputs(spark, folder)
    prices = _price_rows(x, table_dir)
    d = _date(as_of) if as_of is not None else x.last_price_date + dt.timedelta(days=1)
    return SC.lookback(prices, d).select("ticker", "date", "price")


def _price_rows(x: Inputs, table_dir: str | None) -> DataFrame:
    return Q.read_published(x.spark, table_dir) if table_dir else x.price_rows


# ------------------------------------------------------------------ returns

def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).returns


def daily_returns_ffill(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).returns_ffill


def complete_case_returns(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).complete_returns


def cumulative_growth(spark: SparkSession, folder: str) -> DataFrame:
    return R.cumulative_growth(Inputs(spark, folder).returns)


def drawdown_series(spark: SparkSession, folder: str) -> DataFrame:
    return R.drawdown_series(R.cumulative_growth(Inputs(spark, folder).returns))


def percentage_gain(spark: SparkSession, folder: str) -> DataFrame:
    return R.percentage_gain(R.cumulative_growth(Inputs(spark, folder).returns))


def benchmark_excess_returns(spark: SparkSession, folder: str) -> DataFrame:
    return R.benchmark_excess_returns(Inputs(spark, folder).returns, BENCHMARK)


def factor_returns(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return R.factor_returns(x.returns, x.raw.factor_defs)


# ------------------------------------------------------------------ indicators

def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return I.moving_averages(Inputs(spark, folder).price_rows)


def rsi_14(spark: SparkSession, folder: str) -> DataFrame:
    return I.rsi_14(Inputs(spark, folder).price_rows)


def ema_macd(spark: SparkSession, folder: str) -> DataFrame:
    return I.ema_macd(Inputs(spark, folder).price_rows)


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    return I.bollinger_bands(Inputs(spark, folder).price_rows)


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    return I.momentum(Inputs(spark, folder).price_rows)


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return I.rolling_volatility(Inputs(spark, folder).price_rows)


def technical_features(spark: SparkSession, folder: str) -> DataFrame:
    return I.technical_features(Inputs(spark, folder).price_rows)


def lag_features(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return I.lag_features(Inputs(spark, folder).price_rows, k)


def forward_return_labels(spark: SparkSession, folder: str) -> DataFrame:
    return I.forward_return_labels(Inputs(spark, folder).price_rows, (5, 60))


def trend_snapshot(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    x = Inputs(spark, folder)
    return I.trend_snapshot(x.prices, _date(as_of) or x.price_bounds[1])


def min_history_gate(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    x = Inputs(spark, folder)
    return I.min_history_gate(x.prices, _date(as_of) or x.price_bounds[1])


# ------------------------------------------------------------------ risk

def ticker_return_stats(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return K.ticker_return_stats(x.prices, x.returns)


def sharpe_sortino(spark: SparkSession, folder: str, rf: float = 0.04) -> DataFrame:
    return K.sharpe_sortino(Inputs(spark, folder).returns, rf)


def information_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return K.information_ratio(R.benchmark_excess_returns(Inputs(spark, folder).returns, BENCHMARK))


def tail_risk(spark: SparkSession, folder: str) -> DataFrame:
    return K.tail_risk(Inputs(spark, folder).returns)


def approx_tail_risk(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_tail_risk(Inputs(spark, folder).returns)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return K.max_drawdown(R.drawdown_series(R.cumulative_growth(Inputs(spark, folder).returns)))


def beta_alpha(spark: SparkSession, folder: str, rf: float = 0.04) -> DataFrame:
    return K.beta_alpha(Inputs(spark, folder).returns, rf, BENCHMARK)


def market_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return K.market_correlation(R.benchmark_excess_returns(Inputs(spark, folder).returns, BENCHMARK))


def return_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return K.return_histogram(Inputs(spark, folder).returns)


def cagr(spark: SparkSession, folder: str) -> DataFrame:
    return K.cagr(Inputs(spark, folder).returns)


def calendar_year_returns(spark: SparkSession, folder: str) -> DataFrame:
    return K.calendar_year_returns(Inputs(spark, folder).returns)


# ------------------------------------------------------------------ weights

def holding_weights(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).weights


def equal_weights(spark: SparkSession, folder: str) -> DataFrame:
    return W.equal_weights(Inputs(spark, folder).positions)


def clipped_weights(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return W.clipped_weights(x.raw.rebalances, x.settings)


def portfolio_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return W.weighted_portfolio_returns(x.weights, x.returns)


def equal_weight_basket_returns(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return W.equal_weight_basket_returns(x.positions, x.returns)


def sector_allocation(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return W.sector_allocation(x.weights, x.master)


def allocation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return W.allocation_ranking(x.weights, x.master)


def sector_ticker_rollup(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return W.sector_ticker_rollup(x.weights, x.master)


def allocation_comparison(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return W.allocation_comparison(x.weights, x.raw.rebalances)


# ------------------------------------------------------------------ evaluation

def _evaluation():
    from quantweave.operators import evaluation as E

    return E


def training_window_assignment(spark: SparkSession, folder: str) -> DataFrame:
    E = _evaluation()
    return E.training_window_assignment(Inputs(spark, folder).price_rows, E.rebalance_calendar(spark))


def historical_prior(spark: SparkSession, folder: str) -> DataFrame:
    E = _evaluation()
    x = Inputs(spark, folder)
    return E.historical_prior(x.returns, x.positions, E.rebalance_calendar(spark), x.calendar)


def rebalance_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return _evaluation().rebalance_turnover(Inputs(spark, folder).rebalances)


def transaction_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return _evaluation().transaction_cost_summary(x.rebalances, x.settings)


def weights_in_force(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return _evaluation().weights_in_force(x.rebalances, x.calendar)


def net_of_cost_equity_curves(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    return _evaluation().net_of_cost_equity_curves(x.rebalances, x.weights, x.settings, x.returns_ffill, x.calendar, BENCHMARK)


def year_strategy_table(spark: SparkSession, folder: str) -> DataFrame:
    return _evaluation().year_strategy_table(net_of_cost_equity_curves(spark, folder))


def strategy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    E = _evaluation()
    curves = E.net_of_cost_equity_curves(x.rebalances, x.weights, x.settings, x.returns_ffill, x.calendar, BENCHMARK)
    return E.strategy_comparison(curves, x.settings)


def confidence_blend(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    asked = x.rebalances.select(F.col("rebalance_date").alias("D"), "ticker").distinct()
    views = S.views_known_at(x.raw.analyst_views, asked)
    return _evaluation().confidence_blend(x.rebalances, x.settings, views)


# ------------------------------------------------------------------ moments

def _moments(x: Inputs):
    from quantweave.operators import moments as M

    sums = M.pair_sums(x.returns, x.positions)
    return M, M.covariance_from_sums(sums), M.member_means(sums)


def covariance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    M, cov, _ = _moments(Inputs(spark, folder))
    return cov


def ex_ante_portfolio_score(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    M, cov, mu = _moments(x)
    return M.ex_ante_portfolio_score(x.weights, cov, mu, x.settings)


def risk_contribution(spark: SparkSession, folder: str) -> DataFrame:
    x = Inputs(spark, folder)
    M, cov, _ = _moments(x)
    return M.risk_contribution(x.weights, cov)


def risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Risk report of every portfolio held at its current weights, against MKX."""
    x = Inputs(spark, folder)
    port = W.weighted_portfolio_returns(x.weights, x.returns)
    market = x.returns.filter(F.col("ticker") == BENCHMARK).select("date", "ret")
    return K.risk_report(port, market, x.settings.select("portfolio_id", "rf"), ret_col="port_ret")


# ------------------------------------------------------------------ views and priors

def _views():
    from quantweave.operators import views as V

    return V


def view_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid desk view shrunk towards its ticker's five-year mean return."""
    x = Inputs(spark, folder)
    return _views().view_shrinkage(x.raw.analyst_views, x.returns, x.calendar)


def cap_weighted_prior(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Index return split over each portfolio's members by market-cap share."""
    return _cap_prior_over(Inputs(spark, folder), _date(start), _date(end))


def signals_from_views(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Buy/hold/sell per ticker from its five-year price trend and the desks' current view."""
    x = Inputs(spark, folder)
    d = _date(as_of) or x.price_bounds[1]
    window = SC.lookback(x.prices, d + dt.timedelta(days=1))
    trend = I.trend_snapshot(window, d)
    return _views().signals(trend, S.current_views(x.raw.analyst_views, d))


# ------------------------------------------------------------------ forecast inputs

def _forecast():
    from quantweave.operators import forecast as Fc

    return Fc


def chronological_split(spark: SparkSession, folder: str, horizon: int = 60, gap: int | None = None) -> DataFrame:
    """Train / gap / test role of every labelled feature row, in time order."""
    s = _forecast().chronological_split(Inputs(spark, folder).features, horizon, gap)
    return s.select("ticker", "date", "row_number", "role")


def expanding_cv_folds(spark: SparkSession, folder: str, horizon: int = 5, k: int = 5) -> DataFrame:
    """Expanding-window cross-validation folds over each ticker's labelled rows."""
    f = _forecast().expanding_cv_folds(Inputs(spark, folder).features, horizon, k)
    return f.select("ticker", "fold", "date", "role")


def feature_standardisation(spark: SparkSession, folder: str) -> DataFrame:
    """Features imputed and scaled with each ticker's training-row statistics."""
    Fc = _forecast()
    return Fc.feature_standardisation(Fc.chronological_split(Inputs(spark, folder).features))


def linear_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-sample fit of a per-ticker linear 60-row return forecast."""
    Fc = _forecast()
    return Fc.linear_forecast_metrics(Fc.chronological_split(Inputs(spark, folder).features))


def factor_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Three-factor OLS of every ticker's daily returns on Market, SMB and HML."""
    from quantweave.operators import factors as Fa

    x = Inputs(spark, folder)
    return Fa.factor_regression(x.returns, R.factor_returns(x.returns, x.raw.factor_defs))


# ------------------------------------------------------------------ allocation

def _allocation_inputs(x: Inputs):
    """Covariance rows and (portfolio_id, ticker, mu, weight) per member."""
    from quantweave.operators import moments as M

    sums = M.pair_sums(x.returns, x.positions)
    cov = M.covariance_from_sums(sums)
    members = x.weights.select("portfolio_id", "ticker", "weight").join(M.member_means(sums), ["portfolio_id", "ticker"])
    return cov, members


def _allocation():
    from quantweave.operators import allocation as A

    return A


def max_sharpe_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-Sharpe weights per portfolio under its bounds and volatility cap."""
    x = Inputs(spark, folder)
    cov, members = _allocation_inputs(x)
    return _allocation().max_sharpe_allocation(cov, members, x.settings_for(x.settings.select("portfolio_id")))


def volatility_cap_sweep(spark: SparkSession, folder: str, caps=None) -> DataFrame:
    """Maximum-Sharpe result of every portfolio under each cap of a grid."""
    A = _allocation()
    x = Inputs(spark, folder)
    cov, members = _allocation_inputs(x)
    settings = x.settings_for(members.select("portfolio_id").distinct())
    return A.volatility_cap_sweep(cov, members, settings, caps or A.DEFAULT_CAPS)


def efficient_frontier(spark: SparkSession, folder: str, n_points: int = 50) -> DataFrame:
    """Minimum-volatility portfolios at evenly spaced target returns."""
    x = Inputs(spark, folder)
    cov, members = _allocation_inputs(x)
    settings = x.settings_for(members.select("portfolio_id").distinct())
    return _allocation().efficient_frontier(cov, members, settings, n_points)


def best_frontier_point(spark: SparkSession, folder: str) -> DataFrame:
    """Highest-Sharpe frontier point of each portfolio, with its weights."""
    return _allocation().best_frontier_point(efficient_frontier(spark, folder))


def risk_parity_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-risk-contribution weights of each portfolio's members."""
    cov, _ = _allocation_inputs(Inputs(spark, folder))
    return _allocation().risk_parity_allocation(cov)


def black_litterman_posterior(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior expected returns from cap-weighted priors and the desks' current views."""
    x = Inputs(spark, folder)
    cov, _ = _allocation_inputs(x)
    priors = _cap_prior_over(x)
    views = S.current_views(x.raw.analyst_views, x.price_bounds[1])
    return _allocation().black_litterman_posterior(cov, priors, views)


# ------------------------------------------------------------------ forecasts and models

def _models():
    from quantweave.operators import models as Mo

    return Mo


def newest_complete(features: DataFrame, keys=("ticker",)) -> DataFrame:
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    return features.filter("complete").withColumn("_rk", F.row_number().over(w)).filter("_rk = 1").drop("_rk")


def _window_views(spark: SparkSession, x: Inputs, windows: DataFrame) -> DataFrame:
    """Linear-model views per (window_id, ticker) from each window's own training prices."""
    keys = ["window_id", "ticker"]
    spans = windows.select("window_id", F.col("train_start").alias("first"), F.col("rebalance_date").alias("last"))
    fits = _models().window_fits(I.technical_features(x.prices), spans)
    w = F.broadcast(windows.select("window_id", "train_start", "rebalance_date"))
    r = x.returns.filter(F.col("ret").isNotNull()).join(
        w, (F.col("date") >= F.col("train_start")) & (F.col("date") <= F.col("rebalance_date")))
    fits = fits.join(r.groupBy(*keys).agg((F.avg("ret") * 252).alias("_m")), keys, "left")
    views = _models().views_of_fits(fits.withColumn("prior", F.coalesce(clip(F.col("_m"), -0.30, 0.30), F.lit(0.08))), keys)
    return views.join(windows.select("window_id", "rebalance_date"), "window_id")


def investor_views(spark: SparkSession, folder: str) -> DataFrame:
    """Model-based annual return view and confidence per walk-forward window and ticker.

    Features, labels and the split restart inside every window (prices from
    the window's training range only), so no view sees past its rebalance
    date.  Short histories fall back to the window's historical prior.
    """
    x = Inputs(spark, folder)
    return _window_views(spark, x, _priced_windows(spark, x, None, None, 36, 3))


def trading_signals(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Buy/sell signals from a five-year lookback: price trend and a model-based annual view."""
    x = Inputs(spark, folder)
    return _signals(x, _date(as_of) or (x.price_bounds[1] + dt.timedelta(days=1)))


def _signals(x: Inputs, d: dt.date) -> DataFrame:
    look = SC.lookback(x.prices, d)
    feats = x.materialise(I.technical_features(look))
    split = _forecast().chronological_split(feats, 60)
    start = d - dt.timedelta(days=SC.LOOKBACK_DAYS)
    r = x.returns.filter(F.col("ret").isNotNull() & (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(d)))
    prior = look.select("ticker").distinct().join(
        r.groupBy("ticker").agg((F.avg("ret") * 252).alias("_m")), "ticker", "left"
    ).select("ticker", F.coalesce(clip(F.col("_m"), -0.30, 0.30), F.lit(0.08)).alias("prior"))
    views = _models().linear_views(split, newest_complete(feats), prior, ["ticker"])
    trend = I.trend_snapshot(look, d - dt.timedelta(days=1))
    out = _views().signals(trend, views)
    return out.join(views.select("ticker", "source"), "ticker")


# ------------------------------------------------------------------ pipelines

def _backtest():
    from quantweave.operators import backtest as B

    return B


def _strategy_settings(x: Inputs, default_cap: float = 0.25) -> DataFrame:
    p = x.raw.portfolios
    return p.select(
        "portfolio_id",
        F.coalesce("risk_free_rate", F.lit(S.DEFAULT_RISK_FREE_RATE)).alias("rf"),
        F.coalesce("min_weight", F.lit(S.DEFAULT_MIN_WEIGHT)).alias("lo"),
        F.coalesce("max_weight", F.lit(S.DEFAULT_MAX_WEIGHT)).alias("hi"),
        F.coalesce("max_volatility", F.lit(default_cap)).alias("max_vol"),
        F.coalesce("slippage", F.lit(S.DEFAULT_SLIPPAGE)).alias("slippage"),
    )


def walk_forward_weights(spark: SparkSession, x: Inputs, windows: DataFrame) -> DataFrame:
    """Target weights of 'mv' and 'ml_mv' at every rebalance of every portfolio.

    Each window's weights use only prices up to its rebalance date.
    """
    views = _window_views(spark, x, windows).select("window_id", "ticker", "view", "confidence")
    return _backtest().solve_windows(_window_problems(x, windows, views))


def _window_problems(x: Inputs, windows: DataFrame, views: DataFrame | None = None) -> DataFrame:
    return _backtest().window_problems(x.weights, _strategy_settings(x), x.prices, x.returns, windows, x.calendar, views)


def walk_forward_fit_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether an allocation can be fitted for every portfolio and walk-forward window, and if not, why."""
    from quantweave.operators import evaluation as E

    x = Inputs(spark, folder)
    return _backtest().fit_status(_window_problems(x, E.rebalance_calendar(spark)))


def _priced_windows(spark: SparkSession, x: Inputs, start, end, train_months: int, step_months: int) -> DataFrame:
    """Walk-forward windows from `start` to `end`; by default they span all prices."""
    from quantweave.operators import evaluation as E

    first, last = x.price_bounds
    return E.rebalance_calendar(spark, start or first, end or last + dt.timedelta(days=1), train_months, step_months)


def walk_forward_backtest(spark: SparkSession, folder: str, start=None, end=None,
                          train_months: int = 36, step_months: int = 3) -> DataFrame:
    """Quarterly walk-forward backtest per portfolio, net of costs, as percentage gain by date.

    Every window: mean-variance weights from the window's history ('mv'),
    Black-Litterman weights from historical priors and model views, blended
    with 'mv' by the views' confidence ('ml_mv').  Both pay turnover costs at
    each rebalance; 'original' (current weights) and 'market' (MKX) pay none.
    `status` tells how the weights held on the date were found ('held' for the
    last two).  By default the windows span all prices.
    """
    from quantweave.operators import evaluation as E

    x = Inputs(spark, folder)
    windows = _priced_windows(spark, x, start, end, train_months, step_months)
    history = x.materialise(walk_forward_weights(spark, x, windows))
    curves = E.net_of_cost_equity_curves(history.drop("status"), x.weights, _strategy_settings(x), x.returns_ffill,
                                         x.calendar, BENCHMARK)
    fits = history.groupBy("portfolio_id", "strategy", "rebalance_date").agg(F.first("status").alias("status"))
    held = x.calendar.select("date").join(
        F.broadcast(windows), (F.col("date") > F.col("rebalance_date")) & (F.col("date") <= F.col("eval_end"))
    ).select("date", "rebalance_date")
    if end:
        curves = curves.filter(F.col("date") <= F.lit(str(end)).cast("date"))
    out = curves.join(F.broadcast(held), "date", "left").join(fits, ["portfolio_id", "strategy", "rebalance_date"], "left")
    return out.select("portfolio_id", "strategy", "date", "value", ((F.col("value") - 1) * 100).alias("gain_pct"),
                      F.coalesce("status", F.lit("held")).alias("status"))


def _range_problem(x: Inputs, start, end):
    """Covariance rows and member means over [start, end), of the members priced throughout it.

    As in a walk-forward window, these have a price on or before the first trading day and one in the
    last days.  A name listed later would leave its portfolio without a single complete date.
    """
    from quantweave.operators import moments as M

    r = x.returns.filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    first = x.calendar.where(F.col("date") >= F.lit(start)).agg(F.min("date")).first()[0]
    recent = (F.col("date") >= F.lit(end - dt.timedelta(days=_backtest().RECENT_DAYS))) & (F.col("date") < F.lit(end))
    priced = x.prices.groupBy("ticker").agg((F.min("date") <= F.lit(first)).alias("_early"), F.max(recent).alias("_late"))
    members = x.positions.join(priced.where("_early and _late"), "ticker", "left_semi")
    sums = M.pair_sums(r, members)
    return M.covariance_from_sums(sums), M.member_means(sums)


def _range_views(x: Inputs, start, end) -> DataFrame:
    """Linear-model views per ticker from prices in [start, end)."""
    p = x.prices.filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    feats = x.materialise(I.technical_features(p))
    split = _forecast().chronological_split(feats, 60)
    r = x.returns.filter(F.col("ret").isNotNull() & (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    prior = p.select("ticker").distinct().join(
        r.groupBy("ticker").agg((F.avg("ret") * 252).alias("_m")), "ticker", "left"
    ).select("ticker", F.coalesce(clip(F.col("_m"), -0.30, 0.30), F.lit(0.08)).alias("prior"))
    return _models().linear_views(split, newest_complete(feats), prior, ["ticker"])


def _cap_prior_over(x: Inputs, start=None, end=None) -> DataFrame:
    """`cap_weighted_prior` over [start, end], by default over all prices."""
    V = _views()
    idx = V.index_return(x.prices, start or x.price_bounds[0], end or x.price_bounds[1], BENCHMARK)
    return V.cap_weighted_prior(x.positions, S.market_cap_resolution(x.positions, x.master), idx)


def _fit_on_range(x: Inputs, start, end, default_cap: float = 0.25):
    """MV and Black-Litterman weights of every portfolio fitted on [start, end)."""
    cov, mu = _range_problem(x, start, end)
    views = _range_views(x, start, end).select("ticker", "view", "confidence")
    prior = _cap_prior_over(x, start, end - dt.timedelta(days=1)).select("portfolio_id", "ticker", "prior")
    members = (
        mu.join(x.weights.select("portfolio_id", "ticker", "weight"), ["portfolio_id", "ticker"])
        .join(prior, ["portfolio_id", "ticker"], "left")
        .withColumn("prior", F.coalesce("prior", "mu"))
        .join(views, "ticker", "left")
        .withColumn("window_id", F.lit(0))
    )
    cov = cov.withColumn("window_id", F.lit(0))
    return _backtest().solve_strategies(cov, members, _strategy_settings(x, default_cap).drop("slippage"), blend=False)


HOLDOUT_VOLATILITY_CAP = 0.225


def holdout_evaluation(spark: SparkSession, folder: str, train_start="2013-11-27", train_end="2020-11-27",
                       test_end=None) -> DataFrame:
    """Fit once on [train_start, train_end), hold the weights over [train_end, test_end), by default to the last price.

    Strategies: 'ml_mv' (Black-Litterman from cap-weighted priors and model
    views), 'mv', 'original' (current weights) and 'market'.  Reported per
    strategy: Sharpe and Sortino at the portfolio's risk-free rate,
    information ratio against the market, and final percentage gain.

    Members without prices throughout the training range get no weight.  Every
    portfolio has a row per strategy; `status` tells how its weights were found, or
    'no_history' where no member could be fitted.
    """
    x = Inputs(spark, folder)
    a, b, c = _date(train_start), _date(train_end), _date(test_end) or x.price_bounds[1] + dt.timedelta(days=1)
    solved = _fit_on_range(x, a, b, HOLDOUT_VOLATILITY_CAP)
    solved = x.materialise(solved.withColumn(
        "strategy", F.when(F.col("strategy") == "bl", "ml_mv").otherwise(F.col("strategy"))))
    weights = solved.select("portfolio_id", "strategy", "ticker", "weight")
    held = x.weights.select("portfolio_id").distinct()
    weights = weights.unionByName(
        x.weights.select("portfolio_id", F.lit("original").alias("strategy"), "ticker", "weight")
    ).unionByName(
        held.select("portfolio_id", F.lit("market").alias("strategy"), F.lit(BENCHMARK).alias("ticker"),
                      F.lit(1.0).alias("weight"))
    )
    test = x.returns_ffill.filter((F.col("date") >= F.lit(b)) & (F.col("date") < F.lit(c)))
    daily = _backtest().fixed_weight_returns(weights, test)
    market = test.filter(F.col("ticker") == BENCHMARK).select("date", F.col("ret").alias("_m"))
    settings = _strategy_settings(x).select("portfolio_id", "rf")
    d = daily.join(F.broadcast(market), "date", "left").join(settings, "portfolio_id", "left")
    d = d.withColumn("rf", F.coalesce("rf", F.lit(0.04)))
    active = F.when(F.col("_m").isNotNull(), F.col("ret") - F.col("_m"))
    out = d.groupBy("portfolio_id", "strategy").agg(
        F.count("*").alias("n_days"),
        *K.sharpe_sortino_aggs(F.col("ret"), F.col("rf")),
        *K.information_ratio_aggs(active),
        ((F.product(1 + F.col("ret")) - 1) * 100).alias("final_gain_pct"),
    )
    status = solved.groupBy("portfolio_id", "strategy").agg(F.first("status").alias("status"))
    every = held.withColumn("strategy", F.explode(F.array(*map(F.lit, ("ml_mv", "mv", "original", "market")))))
    held_as_is = F.when(F.col("strategy").isin("original", "market"), "held").otherwise("no_history")
    out = every.join(out, ["portfolio_id", "strategy"], "left").join(status, ["portfolio_id", "strategy"], "left")
    return out.select("portfolio_id", "strategy", "n_days", "sharpe", "sortino", "info_ratio", "final_gain_pct",
                      F.coalesce("status", held_as_is).alias("status"))


def live_allocation_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """As-of report per portfolio and member: current, mean-variance and Black-Litterman weights
    fitted on the five years before `as_of`, with each member's trading signal."""
    x = Inputs(spark, folder)
    d = _date(as_of) or (x.price_bounds[1] + dt.timedelta(days=1))
    start = d - dt.timedelta(days=SC.LOOKBACK_DAYS)
    solved = _fit_on_range(x, start, d)
    wide = solved.groupBy("portfolio_id", "ticker").pivot("strategy", ["mv", "bl"]).agg(
        F.first("weight").alias("w"), F.first("status").alias("status"))
    wide = wide.select("portfolio_id", "ticker", F.col("mv_w").alias("mv"), F.col("bl_w").alias("bl"),
                       F.col("mv_status"), F.col("bl_status"))
    cur = x.weights.select("portfolio_id", "ticker", F.col("weight").alias("current"))
    sig = _signals(x, d).select("ticker", "action", "forecast_pct", F.col("confidence").alias("signal_confidence"))
    return cur.join(wide, ["portfolio_id", "ticker"], "left").join(sig, "ticker", "left")


# ------------------------------------------------------------------ stream and tables

def quote_stream_upsert(spark: SparkSession, folder: str, table_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the quote feed of `folder` as a stream into a clean price table; return the table.

    Without `table_dir` the table and its stream checkpoint go to a new
    folder under the session's shared checkpoint folder.
    """
    from quantweave.streaming import quotes as QS

    base = table_dir or f"{checkpoint_dir(spark).rstrip('/')}/quote-stream-{uuid.uuid4().hex}"
    # A file stream reads a folder or a glob; the character class makes the
    # raw table's single file a glob that matches exactly that file.
    source = f"{folder.rstrip('/')}/quote[s].parquet"
    return QS.run_quote_stream(spark, source, f"{base}/table", f"{base}/checkpoint",
                               max_files_per_trigger).select("ticker", "date", "price", "close", "adj_close", "volume", "as_of")


def publish_clean_tables(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the clean price table (by year), the quarantine, the security master and current positions.

    Every table is a deterministic function of the raw tables, written as a
    new complete version (`sources.quotes.publish`), so a rerun, or a rerun
    after a stop, leaves the same visible tables; read them with
    `sources.quotes.read_published`.
    """
    x = Inputs(spark, folder)
    out = out_dir.rstrip("/")
    Q.write_price_tables(x.raw.quotes, f"{out}/daily_prices", f"{out}/quote_quarantine")
    Q.publish(x.master.orderBy("ticker"), f"{out}/security_master")
    Q.publish(x.positions.orderBy("portfolio_id", "ticker"), f"{out}/current_positions")


def walk_forward_target_weights(spark: SparkSession, folder: str, start=None, end=None,
                                train_months: int = 36, step_months: int = 3) -> DataFrame:
    """Target weights of 'mv' and 'ml_mv' at every walk-forward rebalance of every portfolio, with their status."""
    x = Inputs(spark, folder)
    return walk_forward_weights(spark, x, _priced_windows(spark, x, start, end, train_months, step_months))
