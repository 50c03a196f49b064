"""Factor regressions and linear forecasts against direct NumPy computations."""

import math

import numpy as np
import pandas as pd
import pytest

from quantweave.functions.special import incomplete_beta, t_two_sided_p
from quantweave.operators.forecast import fit_linear
from quantweave.plans import catalog


def test_incomplete_beta_known_values():
    assert incomplete_beta(1.0, 1.0, 0.3) == pytest.approx(0.3, abs=1e-12)
    assert incomplete_beta(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-12)
    # t with 1 degree of freedom is Cauchy: P(|T| >= 1) = 0.5
    assert t_two_sided_p(1.0, 1) == pytest.approx(0.5, abs=1e-12)
    # large df approaches the normal: P(|Z| >= 1.96) ~ 0.05
    assert t_two_sided_p(1.959963984540054, 1e7) == pytest.approx(0.05, abs=1e-6)


def _tail_p_by_integration(t, df, steps=200_000):
    """Brute-force P(|T| >= |t|) by numerical integration of the density."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    x = np.linspace(0, abs(t), steps + 1)
    f = c * (1 + x * x / df) ** (-(df + 1) / 2)
    return 1 - 2 * np.trapezoid(f, x)


@pytest.mark.parametrize("t,df", [(0.5, 3), (2.1, 10), (-1.3, 57), (3.2, 250)])
def test_t_tail_matches_integration(t, df):
    assert t_two_sided_p(t, df) == pytest.approx(_tail_p_by_integration(t, df), abs=1e-7)


def test_factor_regression_matches_numpy(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = catalog.factor_regression(spark, folder).toPandas().set_index("ticker")
    r = catalog.daily_returns(spark, folder).toPandas()
    f = catalog.factor_returns(spark, folder).toPandas().pivot(index="date", columns="factor", values="ret").dropna()
    checked = 0
    for ticker, g in r.dropna(subset=["ret"]).groupby("ticker"):
        j = g.set_index("date")[["ret"]].join(f, how="inner")
        if len(j) < 5:
            assert ticker not in got.index
            continue
        x = np.column_stack([np.ones(len(j)), j[["Market", "SMB", "HML"]].to_numpy()])
        y = j["ret"].to_numpy()
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ beta
        rss, tss = resid @ resid, ((y - y.mean()) ** 2).sum()
        if rss < 1e-12 * tss:
            assert ticker not in got.index
            continue
        df = len(j) - 4
        se = math.sqrt(rss / df * np.linalg.inv(x.T @ x)[0, 0])
        row = got.loc[ticker]
        assert row["n"] == len(j)
        assert row["alpha_daily"] == pytest.approx(beta[0], abs=1e-6)
        assert row["beta_market"] == pytest.approx(beta[1], abs=1e-4)
        assert row["smb_loading"] == pytest.approx(beta[2], abs=1e-4)
        assert row["hml_loading"] == pytest.approx(beta[3], abs=1e-4)
        assert row["r_squared"] == pytest.approx(1 - rss / tss, abs=1e-4)
        assert row["p_value_alpha"] == pytest.approx(_tail_p_by_integration(beta[0] / se, df), abs=1e-4)
        checked += 1
    assert checked > 0
    assert "MKX" not in got.index


def test_linear_fit_predictions_are_unique_under_collinearity():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 3))
    x = np.column_stack([x, x[:, 0] - x[:, 1]])  # an exact linear combination, as MACD histogram is
    y = x[:, 0] * 0.5 - x[:, 2] + rng.normal(scale=0.1, size=200)
    predict = fit_linear(x[:150], y[:150])
    ref, *_ = np.linalg.lstsq(np.column_stack([np.ones(150), x[:150, :3]]), y[:150], rcond=None)
    want = np.column_stack([np.ones(50), x[150:, :3]]) @ ref
    np.testing.assert_allclose(predict(x[150:]), want, rtol=1e-8, atol=1e-10)


def test_linear_forecast_metrics_match_numpy(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = catalog.linear_forecast_metrics(spark, folder).toPandas().set_index("ticker")
    feats = catalog.technical_features(spark, folder).toPandas()
    split = catalog.chronological_split(spark, folder).toPandas()
    labels = catalog.forward_return_labels(spark, folder).toPandas()
    labels = labels[labels["horizon"] == 60][["ticker", "date", "label"]]
    rows = split.merge(feats, on=["ticker", "date"]).merge(labels, on=["ticker", "date"])
    from quantweave.operators.indicators import FEATURE_COLUMNS

    expected = 0
    for ticker, g in rows.groupby("ticker"):
        tr, te = g[g["role"] == "train"], g[g["role"] == "test"]
        if len(tr) < 40 or len(te) == 0:
            assert ticker not in got.index
            continue
        expected += 1
        a = np.column_stack([np.ones(len(tr)), tr[FEATURE_COLUMNS].to_numpy()])
        beta, *_ = np.linalg.lstsq(a, tr["label"].to_numpy(), rcond=None)
        pred = np.column_stack([np.ones(len(te)), te[FEATURE_COLUMNS].to_numpy()]) @ beta
        y = te["label"].to_numpy()
        r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        row = got.loc[ticker]
        assert (row["n_train"], row["n_test"]) == (len(tr), len(te))
        assert row["r2"] == pytest.approx(r2, rel=1e-4, abs=1e-6)
        assert row["mae"] == pytest.approx(np.abs(y - pred).mean(), rel=1e-4)
        assert row["confidence"] == pytest.approx(min(max(r2, 0.05), 1.0), rel=1e-4, abs=1e-6)
    assert len(got) == expected
