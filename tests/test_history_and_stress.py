"""Portfolio values, crash losses and the luck of a lead, on hand-worked rows and by their laws."""

import datetime as dt

import numpy as np
import pytest
from quantweave.operators.significance import RUN, lead_significance, random_means
from quantweave.operators.stress import crash_losses, market_crashes

DAYS = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(12)]
PRICES = "ticker string, date date, price double"


def test_crashes_and_losses_by_hand(spark):
    market = [100, 95, 100, 80, 85, 101, 100, 92, 120, 60, 60, 70]
    rows = [("MKX", d, float(p)) for d, p in zip(DAYS, market, strict=True)]
    rows += [("A", DAYS[1], 10.0), ("A", DAYS[3], 5.0), ("A", DAYS[9], 6.0), ("OLD", DAYS[0] - dt.timedelta(days=20), 1.0)]
    prices = spark.createDataFrame(rows, PRICES)
    crashes = market_crashes(prices)
    # The second 100 is as high as the first, so the fall starts there. The fall to 92 is too small.
    assert sorted(map(tuple, crashes.collect())) == [(DAYS[2], DAYS[3], pytest.approx(-0.2)), (DAYS[8], DAYS[9], pytest.approx(-0.5))]
    weights = spark.createDataFrame([(1, "A", 0.5), (1, "OLD", 0.3), (1, "NEW", 0.2)], "portfolio_id long, ticker string, weight double")
    betas = spark.createDataFrame([("OLD", 3.0)], "ticker string, beta double")
    got = {r.peak_date: (r.portfolio_move, r.own_share, r.worst_ticker) for r in crash_losses(weights, prices, crashes, betas).collect()}
    assert got == {
        DAYS[2]: (pytest.approx(0.5 * -0.5 + 0.3 * -0.6 + 0.2 * -0.2), 0.5, "A"),
        DAYS[8]: (pytest.approx(0.5 * 0.2 + 0.3 * -1 + 0.2 * -0.5), 0.5, "OLD"),
    }


def test_no_crash_gives_no_rows(spark):
    prices = spark.createDataFrame([("MKX", d, 1.0) for d in DAYS], PRICES)
    weights = spark.createDataFrame([(1, "A", 1.0)], "portfolio_id long, ticker string, weight double")
    assert not crash_losses(weights, prices, market_crashes(prices), spark.createDataFrame([], "ticker string, beta double")).count()


@pytest.mark.parametrize("n", [1, 7, RUN, 45])
def test_random_histories_keep_the_mean_and_their_runs(n):
    a = np.random.default_rng(n).normal(size=n)
    means = random_means(a, 40_000, np.random.default_rng(1))
    assert means.mean() == pytest.approx(a.mean(), abs=4 * means.std() / 200 + 1e-12)
    if n == RUN:  # one run takes in every value, wherever it starts
        assert means == pytest.approx(a.mean())


def test_a_sure_lead_and_none(spark):
    rng = np.random.default_rng(3)
    rows = []
    for name, lead in (("market", 0.0), ("mv", 0.002), ("original", 0.0)):
        value = np.cumprod(1 + lead + (rng.normal(0, 0.001, 300) if lead else np.zeros(300)))
        rows += [(1, name, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate(value)]
    curves = spark.createDataFrame(rows, "portfolio_id long, strategy string, date date, value double")
    got = {r.strategy: r for r in lead_significance(curves).collect()}
    assert set(got) == {"mv", "original"} and got["mv"].n_days == 299
    assert got["mv"].no_lead == 0 and got["mv"].low < got["mv"].excess < got["mv"].high
    assert (got["original"].no_lead, got["original"].excess) == (1, 0)
    assert {r.strategy: r for r in lead_significance(curves).collect()} == got
