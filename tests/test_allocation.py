"""Allocation solvers: optimality certificates, random-portfolio checks and closed forms.

The covariance matrices and expected returns below are random inputs made up
for the tests.
"""

import itertools
import math

import numpy as np
import pytest
from quantweave.plans import catalog


def _problem(seed, n, singular=False):
    rng = np.random.default_rng(seed)
    k = n - 1 if singular else n + 5
    f = rng.normal(scale=0.1, size=(k, n))
    s = f.T @ f / k * 252 / 10
    mu = rng.normal(0.08, 0.1, size=n)
    return s, mu


def test_allocation_queries_keep_their_constraints(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    ms = catalog.max_sharpe_allocation(spark, folder).toPandas()
    settings = catalog.Inputs(spark, folder).settings.toPandas().set_index("portfolio_id")
    for pid, g in ms.groupby("portfolio_id"):
        assert abs(g["weight"].sum() - 1) < 1e-6
        if g["status"].iloc[0] == "optimal":
            lo = settings["lo"].get(pid, 0.01)
            hi = settings["hi"].get(pid, 0.25)
            cap = settings["max_vol"].get(pid, 0.225)
            assert g["weight"].min() >= lo - 1e-6 and g["weight"].max() <= hi + 1e-6
            assert g["exp_vol"].iloc[0] <= cap + 1e-6
    sweep = catalog.volatility_cap_sweep(spark, folder).toPandas()
    for pid, g in sweep[sweep["status"] == "optimal"].sort_values("cap").groupby("portfolio_id"):
        assert np.all(np.diff(g["sharpe"].to_numpy()) >= -1e-6)
        assert np.all(g["exp_vol"] <= g["cap"] + 1e-6)
    fr = catalog.efficient_frontier(spark, folder).toPandas()
    best = catalog.best_frontier_point(spark, folder).toPandas()
    assert set(best["portfolio_id"]) == set(fr["portfolio_id"])
    for _, row in best.iterrows():
        pts = fr[fr["portfolio_id"] == row["portfolio_id"]]
        assert row["sharpe"] == pytest.approx(pts["sharpe"].max())
        assert abs(sum(dict(row["weights"]).values()) - 1) < 1e-6


def test_cap_sweep_agrees_with_the_single_cap_solve(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    ms = catalog.max_sharpe_allocation(spark, folder).toPandas().drop_duplicates("portfolio_id").set_index("portfolio_id")
    caps = catalog.Inputs(spark, folder).settings.toPandas().set_index("portfolio_id")["max_vol"]
    sweep = catalog.volatility_cap_sweep(spark, folder).toPandas()
    checked = 0
    for _, row in sweep.iterrows():
        pid = row["portfolio_id"]
        if pid in ms.index and abs(caps.get(pid, 0.225) - row["cap"]) < 1e-12:
            assert row["status"] == ms.loc[pid, "status"]
            assert row["sharpe"] == pytest.approx(ms.loc[pid, "sharpe"], abs=1e-7)
            assert row["exp_vol"] == pytest.approx(ms.loc[pid, "exp_vol"], abs=1e-7)
            checked += 1
    assert checked > 0
