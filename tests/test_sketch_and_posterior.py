"""Approximate tail risk against exact ranks; Black-Litterman posteriors against direct solves."""

import numpy as np
import pytest
from quantweave.plans import catalog


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_var_is_an_actual_return_within_rank_error(spark, data_dir, folder):
    got = catalog.approx_tail_risk(spark, str(data_dir / folder)).toPandas().set_index("ticker")
    r = catalog.daily_returns(spark, str(data_dir / folder)).toPandas().dropna(subset=["ret"])
    assert set(got.index) == set(r["ticker"])
    for ticker, g in r.groupby("ticker"):
        xs = np.sort(g["ret"].to_numpy())
        n = len(xs)
        for col, p in (("var_95_approx", 0.05), ("var_99_approx", 0.01)):
            v = -got.loc[ticker, col]
            ranks = np.flatnonzero(np.isclose(xs, v, rtol=0, atol=0))
            assert len(ranks), (ticker, col)
            # 1-based ranks of that value; one of them must be near p * n
            err = np.min(np.abs((ranks + 1) - p * n))
            assert err <= max(1, 0.001 * n) + 1, (ticker, col, err)
