import datetime as dt

import numpy as np
import pandas as pd
import pytest

from quantweave.operators import returns, weights


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up returns on 1,200 days: "B" starts late and has gaps, "D" never has a return."""
    rng = np.random.default_rng(3)
    days = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(1200)]
    wide = pd.DataFrame({t: rng.normal(0, 0.01, len(days)) for t in "ABCD"}, index=days)
    wide.loc[days[:40], "B"] = wide.loc[days[1150:], "C"] = np.nan
    gaps = [days[i] for i in (300, 301, 1100)]
    rows = [(t, d, None if d in gaps and t == "B" or t == "D" else float(r)) for t in wide for d, r in wide[t].dropna().items()]
    wide.loc[gaps, "B"] = np.nan
    held = {1: {"A": 0.5, "B": 0.2, "C": 0.3}, 2: {"A": 1.0}, 3: {"A": 0.5, "D": 0.5}}
    members = [(p, t, w) for p, own in held.items() for t, w in own.items()]
    return (spark.createDataFrame(rows, "ticker string, date date, ret double"),
            spark.createDataFrame(members, "portfolio_id long, ticker string, weight double"),
            {p: wide[list(own)].dropna() for p, own in held.items() if "D" not in own}, held)


def test_returns_reach_a_portfolio_as_one_array_for_each_member_and_block(tables):
    r, members, complete, _ = tables

    def shapes(found) -> pd.DataFrame:
        return pd.DataFrame([(row.portfolio_id, *rets.shape) for row, _, rets in found], columns=["portfolio_id", "members", "days"])

    rows = returns.on_complete_days(r, members, shapes, "portfolio_id long, members int, days int")[0].toPandas()
    assert sorted(zip(*(rows[rows.portfolio_id == 1][c] for c in ("members", "days")))) == [(3, 125), (3, 470), (3, 512)]
    assert set(rows.portfolio_id) == {1, 2}


def test_incomplete_days_are_dropped_before_rows_are_made(tables):
    r, members, _, _ = tables
    plan = returns.complete_case_returns(r, members)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate inline(" in plan and "array_contains" not in plan
