"""Walk-forward weights without look-ahead, view fallbacks, signal rules and holdout reports."""

import datetime as dt
import shutil
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from quantweave.operators import evaluation as E
from quantweave.plans import catalog
from quantweave.plans.inputs import Inputs
from tests.compare import assert_same_rows

TABLES = ["quotes", "securities", "portfolios", "holdings", "rebalances", "analyst_views", "factor_defs"]


def _copy_with_later_prices_changed(src, cut: dt.date):
    """A copy of the tables whose quotes after `cut` are scaled by made-up factors."""
    out = tempfile.mkdtemp(prefix="tables-")
    for t in TABLES[1:]:
        shutil.copyfile(f"{src}/{t}.parquet", f"{out}/{t}.parquet")
    q = pq.read_table(f"{src}/quotes.parquet")
    later = pc.greater(q["trade_date"], pa.scalar(cut))
    rng = np.random.default_rng(3)
    factor = pa.array(np.where(later.to_numpy(zero_copy_only=False), rng.uniform(0.5, 1.5, q.num_rows), 1.0))
    q = q.set_column(q.schema.get_field_index("close"), "close", pc.multiply(q["close"], factor))
    q = q.set_column(q.schema.get_field_index("adj_close"), "adj_close", pc.multiply(q["adj_close"], factor))
    pq.write_table(q, f"{out}/quotes.parquet")
    return out


def test_walk_forward_weights_ignore_later_prices(spark, data_dir):
    src = data_dir / "sf0.001"
    cut = dt.date(2023, 7, 1)
    windows = E.rebalance_calendar(spark)
    base = catalog.walk_forward_weights(spark, Inputs(spark, str(src)), windows)
    changed_dir = _copy_with_later_prices_changed(src, cut)
    changed = catalog.walk_forward_weights(spark, Inputs(spark, changed_dir), windows)
    keep = f"rebalance_date <= date'{cut.isoformat()}'"
    a, b = base.filter(keep).toPandas(), changed.filter(keep).toPandas()
    assert len(a) > 0
    assert_same_rows(b, a, rtol=1e-9, atol=1e-12, name="weights before the cut")
    later = "rebalance_date > date'2023-10-01'"
    keys = ["portfolio_id", "strategy", "rebalance_date", "ticker"]
    a, b = (w.filter(later).toPandas().sort_values(keys, ignore_index=True) for w in (base, changed))
    assert not a.equals(b)


def test_walk_forward_weights_are_valid(spark, data_dir):
    w = catalog.walk_forward_weights(spark, Inputs(spark, str(data_dir / "sf0.01")), E.rebalance_calendar(spark)).toPandas()
    sums = w.groupby(["portfolio_id", "strategy", "rebalance_date"])["weight"].sum()
    assert np.allclose(sums, 1.0, atol=1e-9)
    assert (w["weight"] >= -1e-12).all()


def test_window_problems_equal_direct_moments(spark, data_dir):
    """Also for windows that begin and end within a month; every portfolio has every window."""
    x = Inputs(spark, str(data_dir / "sf0.001"))
    windows = E.rebalance_calendar(spark, "2015-01-20", "2024-01-01")
    found = catalog._window_problems(x, windows).toPandas()
    spans = windows.toPandas().set_index("window_id")
    returns = x.returns.toPandas().pivot(index="date", columns="ticker", values="ret")
    assert len(found) == len(spans) * x.weights.select("portfolio_id").distinct().count()
    fitted = found[found["n_days"] >= 2]
    assert len(fitted) > 0
    for row in fitted.itertuples():
        span = spans.loc[row.window_id]
        r = returns.loc[span["train_start"]:span["rebalance_date"], list(row.tickers)].dropna()
        assert len(r) == row.n_days
        assert np.allclose(row.cov, np.asarray(r.cov()).ravel() * 252) and np.allclose(row.mu, r.mean() * 252)


def test_fit_status_agrees_with_prices(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    x = Inputs(spark, folder)
    status = catalog.walk_forward_fit_status(spark, folder).toPandas()
    members = x.weights.select("portfolio_id", "ticker").toPandas()
    dates = x.prices.select("ticker", "date").toPandas()
    of = dates.groupby("ticker")["date"].agg(list).to_dict()
    every = sorted(set(dates["date"]))
    assert len(status) == 28 * members["portfolio_id"].nunique()
    for row in status.itertuples():
        start = row.rebalance_date.replace(year=row.rebalance_date.year - 3)
        first = next(d for d in every if d >= start)
        recent = row.rebalance_date - dt.timedelta(days=10)
        held = members[members["portfolio_id"] == row.portfolio_id]["ticker"]
        priced = [t for t in held if any(d <= first for d in of.get(t, [])) and any(recent < d <= row.rebalance_date for d in of.get(t, []))]
        assert (row.n_members, row.n_priced) == (len(held), len(priced))
        assert (row.status == "no_history") == (not priced)


def test_backtest_has_every_portfolio(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    b = catalog.walk_forward_backtest(spark, folder).toPandas()
    held = {r[0] for r in Inputs(spark, folder).weights.select("portfolio_id").distinct().collect()}
    assert set(b["portfolio_id"]) == held and (b.groupby("portfolio_id")["strategy"].nunique() == 4).all()
    assert b["date"].max() == Inputs(spark, folder).price_bounds[1]
    assert not b.duplicated(["portfolio_id", "strategy", "date"]).any()


def test_investor_views_fall_back_to_prior(spark, data_dir):
    v = catalog.investor_views(spark, str(data_dir / "sf0.001")).toPandas()
    prior = v[v["source"] == "prior"]
    assert np.allclose(prior["view"], prior["prior"]) and np.allclose(prior["confidence"], 0.05)
    model = v[v["source"] == "model"]
    assert (model["n_labelled"] >= 50).all()
    assert model["confidence"].between(0.05, 1.0).all()
    assert v["view"].between(-0.35, 0.35).all()


def _expected_action(trend_up, view):
    if trend_up:
        if view > 0.15:
            return "Strong Buy"
        if view > 0.05:
            return "Buy"
        if view < -0.05:
            return "Sell"
        return "Hold"
    if view < -0.15:
        return "Strong Sell"
    if view < -0.05:
        return "Sell"
    return "Hold"


def test_trading_signal_rules(spark, data_dir):
    s = catalog.trading_signals(spark, str(data_dir / "sf0.01")).toPandas()
    assert len(s) > 0
    for _, r in s.iterrows():
        v = r["forecast_pct"] / 100
        if min(abs(abs(v) - 0.05), abs(abs(v) - 0.15)) < 0.0001:
            continue  # rounded to a boundary
        assert r["action"] == _expected_action(r["trend_up"], v)
        assert r["trend_up"] == (r["last_price"] > r["ma_50"] - 0.005)


def test_holdout_report(spark, data_dir):
    h = catalog.holdout_evaluation(spark, str(data_dir / "sf0.01")).toPandas()
    assert set(h["strategy"]) <= {"ml_mv", "mv", "original", "market"}
    market = h[h["strategy"] == "market"]
    assert len(market) > 0 and np.allclose(market["info_ratio"], 0.0)
    assert (h.groupby("portfolio_id")["n_days"].nunique() == 1).all()


def test_holdout_report_has_every_portfolio(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    h = catalog.holdout_evaluation(spark, folder).toPandas()
    x = Inputs(spark, folder)
    members = x.weights.select("portfolio_id", "ticker").toPandas()
    assert set(h["portfolio_id"]) == set(members["portfolio_id"]) and (h.groupby("portfolio_id").size() == 4).all()
    dates = x.prices.select("ticker", "date").toPandas()
    first = dates[dates["date"] >= dt.date(2013, 11, 27)]["date"].min()
    early, late = dates[dates["date"] <= first], dates[dates["date"].between(dt.date(2020, 11, 17), dt.date(2020, 11, 26))]
    priced = members[members["ticker"].isin(set(early["ticker"]) & set(late["ticker"]))]
    mv = h[h["strategy"] == "mv"]
    assert set(mv[mv["status"] != "no_history"]["portfolio_id"]) == set(priced["portfolio_id"])


def test_live_report_covers_every_position(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    report = catalog.live_allocation_report(spark, folder).toPandas()
    held = Inputs(spark, folder).weights.select("portfolio_id", "ticker", "weight").toPandas()
    both = report.merge(held, on=["portfolio_id", "ticker"])
    assert len(both) == len(report) == len(held) and np.allclose(both["current"], both["weight"])
    for weights in ("mv", "bl"):
        sums = report.dropna(subset=[weights]).groupby("portfolio_id")[weights].sum()
        assert len(sums) and np.allclose(sums, 1)
    assert set(report["action"].dropna()) <= {"Strong Buy", "Buy", "Hold", "Sell", "Strong Sell"}


def test_risk_parity_weights_share_the_risk(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    weights = catalog.risk_parity_allocation(spark, folder).toPandas()
    cov = catalog.covariance_matrix(spark, folder).toPandas()
    assert np.allclose(weights.groupby("portfolio_id")["weight"].sum(), 1)
    equal = weights[weights["status"] == "equal_risk"]
    assert len(equal)
    for portfolio, own in equal.groupby("portfolio_id"):
        w = own.set_index("ticker")["weight"]
        s = cov[cov["portfolio_id"] == portfolio].pivot(index="ticker_i", columns="ticker_j", values="cov").loc[w.index, w.index]
        parts = w * (s @ w)
        assert np.allclose(parts, parts.mean(), rtol=1e-4)
