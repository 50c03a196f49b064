"""Gain attribution, orders, desk scores, splits and windows, on hand-worked rows and by their laws."""

import datetime as dt

import numpy as np
import pytest

from quantweave.operators.attribution import gain_attribution
from quantweave.operators.desks import desk_view_scores, next_price
from quantweave.operators.evaluation import rebalance_calendar
from quantweave.operators.orders import rebalance_orders
from quantweave.plans import catalog
from quantweave.sources.quotes import read_published

DAY = dt.date(2020, 1, 1)


def days(n, start=DAY):
    return [start + dt.timedelta(days=i) for i in range(n)]


def test_the_split_adjusted_table_is_written(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.1")
    got = catalog.split_adjusted_prices(spark, folder, str(tmp_path / "t"))
    stored = read_published(spark, str(tmp_path / "t"))
    assert got.count() == stored.count() == catalog.daily_prices(spark, folder).count()
    assert stored.where("split_ratio > 1").count() > 0


def test_orders_by_hand(spark):
    # Portfolio 1 moves 100 in A and 300 in B to half A, half C (weights sum to 0.8); 2 holds nothing.
    snapshots = [(1, "mv", DAY, " a", 0.4), (1, "mv", DAY, "C", 0.4), (1, "mv", DAY, "C", 0.4), (1, "mv", DAY - dt.timedelta(1), "B", 1.0), (2, "mv", DAY, "A", 1.0), (3, "mv", DAY, "A", 0.0)]
    rebalances = spark.createDataFrame(snapshots, "portfolio_id long, strategy string, rebalance_date date, ticker string, weight double")
    positions = spark.createDataFrame([(1, "A", 100.0), (1, "B", 300.0), (3, "A", 5.0)], "portfolio_id long, ticker string, amount double")
    settings = spark.createDataFrame([(1, 0.01)], "portfolio_id long, slippage double")
    prices = spark.createDataFrame([("A", DAY, 99.0), ("A", days(2)[1], 50.0), ("B", DAY, 10.0)], "ticker string, date date, close double")
    got = {r.ticker: tuple(r)[3:] for r in rebalance_orders(rebalances, positions, settings, prices).collect()}
    assert got == {"A": (100, 200, 100, 2, 1), "B": (300, 0, -300, -30, 3), "C": (0, 200, 200, None, 2)}


def test_a_view_starts_at_the_next_price(spark):
    prices = spark.createDataFrame([("A", DAY, 1.0), ("A", days(5)[4], 2.0), ("B", DAY, 3.0)], "ticker string, date date, price double")
    events = spark.createDataFrame([("A", days(9)[k], k) for k in (0, 1, 4, 5)] + [("B", DAY, 9)], "ticker string, at date, n int")
    got = {r.n: r.next and r.next.price for r in next_price(events, prices, "at").collect()}
    assert got == {0: 1.0, 1: 2.0, 4: 2.0, 5: None, 9: 3.0}


def test_desk_scores_by_hand(spark):
    # Prices double over 2 rows from any weekday; the weekend between has no rows.
    dates = [DAY + dt.timedelta(days=i) for i in (0, 1, 2, 5, 6, 7)]
    prices = spark.createDataFrame([("A", d, 2.0 ** (i / 2)) for i, d in enumerate(dates)], "ticker string, date date, price double")
    noon = dt.datetime(2020, 1, 1, 12)
    up = 2.0**126 - 1  # an annual view that means doubling within 2 of 252 days
    rows = [
        (1, "a ", DAY, up, 0.5, "X", noon),
        (2, "A", DAY + dt.timedelta(3), -0.5, 7.0, "X", noon),  # a weekend, and a confidence out of range
        (3, "A", DAY, up, 0.9, "X", noon + dt.timedelta(days=6)),  # handed in too late for an outcome
        (4, "A", DAY, float("nan"), 0.9, "X", noon), (5, "A", DAY, -1.0, 0.9, "X", noon), (6, "Q", DAY, 0.1, 0.9, "Y", noon),
    ]
    views = spark.createDataFrame(rows, "view_id long, ticker string, as_of date, view double, confidence double, desk string, submitted_at timestamp")
    (got,) = desk_view_scores(views, prices, 2).collect()
    low = 0.5 ** (2 / 252) - 1
    assert (got.desk, got.n_views, got.hit_rate, got.r2, got.earned_confidence, got.stated_confidence) == ("X", 2, 0.5, None, 0.05, 0.5)
    assert (got.mae, got.rmse) == (pytest.approx((1 - low) / 2), pytest.approx((1 - low) / 2**0.5))


def test_targets_are_not_copied_to_every_day(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4, 5)]
    calendar = spark.createDataFrame([(d, i) for i, d in enumerate(days, 1)], "date date, day_index int")
    returns = spark.createDataFrame([("A", d, 0.1) for d in days[1:]] + [("B", days[3], -0.5)], "ticker string, date date, ret double")
    targets = spark.createDataFrame([(1, "mv", days[0], "A", 1.0), (1, "mv", days[2], "B", 1.0)], "portfolio_id long, strategy string, rebalance_date date, ticker string, weight double")
    current = spark.createDataFrame([(1, "A", 1.0)], "portfolio_id long, ticker string, weight double")
    settings = spark.createDataFrame([(1, 0.01)], "portfolio_id long, slippage double")
    master = spark.createDataFrame([("A", "Tech")], "ticker string, sector string")
    got = gain_attribution(targets, current, settings, returns, calendar, master)
    assert "explode(sequence" not in got._jdf.queryExecution().optimizedPlan().toString()
    gains = {(r.strategy, r.sector): r.gain for r in got.collect()}
    # A earns 10 % on two days, then all of it is sold for B, which loses half.
    assert gains == pytest.approx({("mv", "Tech"): 0.21, ("mv", "Other"): -0.605, ("mv", "Trading Costs"): -0.0121,
                                   ("original", "Tech"): 0.331, ("market", "Other"): 0.0})
