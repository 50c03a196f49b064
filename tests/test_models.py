"""Tree models of single series, their time folds and the search for their settings."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from quantweave.operators import forecast as Fc
from quantweave.operators import indicators as I
from quantweave.operators import models as M
from quantweave.operators.indicators import FEATURE_COLUMNS
from quantweave.plans import catalog

RNG = np.random.default_rng(12)


def test_trees_beat_a_line_where_the_effect_bends():
    x = RNG.normal(size=(1500, 17))
    y = np.abs(x[:, 0]) + 0.1 * RNG.normal(size=1500)
    train, test = np.arange(1200), np.arange(1200, 1500)
    r2 = {m: Fc.fit_metrics(y[test], M.fit_predict(m, x, y, train)[0][test])[0] for m in M.MODELS}
    assert r2["linear"] < 0.1 and min(r2[m] for m in M.TREES) > 0.8
    for model in M.TREES:
        importances = M.fit_predict(model, x, y, train)[1]
        assert importances.argmax() == 0 and importances.sum() == pytest.approx(1)


@pytest.mark.parametrize("n", [0, 3, 59, 120, 179, 180, 1000])
def test_fold_bounds_equal_the_fold_table(spark, n):
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), 1.0 + i, True) for i in range(n + 5)]
    folds = Fc.expanding_cv_folds(spark.createDataFrame(rows, "ticker string, date date, price double, complete boolean"))
    got = folds.where("role = 'test'").groupBy("fold").agg({"row_number": "min", "date": "count"}).toPandas().sort_values("fold")
    want = [(a + 1, b - a) for a, b in Fc.fold_bounds(n)]
    assert sorted(zip(got["min(row_number)"], got["count(date)"], strict=True)) == want


def labelled(n, ticker="A"):
    """Made-up feature rows whose label is the first feature, with noise."""
    x = RNG.normal(size=(n, len(FEATURE_COLUMNS)))
    out = pd.DataFrame(x, columns=FEATURE_COLUMNS)
    out.insert(0, "label", x[:, 0] + 0.1 * RNG.normal(size=n))
    out.insert(0, "date", [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(n)])
    out.insert(0, "ticker", ticker)
    return out


def test_training_labels_end_before_the_test_rows(spark):
    rows = pd.concat([labelled(400), labelled(200, "B"), labelled(20, "C")])
    scores = M.model_fold_scores(spark.createDataFrame(rows), models=("linear", "gradient_boosting")).toPandas()
    assert set(scores["ticker"]) == {"A", "B"} and (scores.groupby(["ticker", "model"]).size() >= 2).all()
    # A label looks 5 rows ahead, and every row is a day.
    assert all((b - a).days == 6 for a, b in zip(scores["train_end"], scores["test_start"], strict=True))


def test_the_best_setting_is_chosen_without_test_rows(spark):
    rows = pd.concat([labelled(700), labelled(90, "B"), labelled(30, "C")])
    rows["role"] = np.where(rows.groupby("ticker").cumcount() < 0.8 * rows.groupby("ticker")["label"].transform("size"), "train", "test")
    got = M.tuned_model_scores(spark.createDataFrame(rows), n=4).toPandas().set_index(["ticker", "model"]).sort_index()
    assert list(got.index) == [("A", "tuned"), ("A", "untuned"), ("B", "untuned")]
    assert np.isnan(got.loc[("B", "untuned"), "cv_mse"])
    assert np.ptp((1 - got.loc["A", "r2"]) / got.loc["A", "rmse"] ** 2) < 1e-9
    table = M.searched_settings(spark.createDataFrame(rows), 4).toPandas()
    best = table[table["rank"] == 1].iloc[0]
    assert best["cv_mse"] == table["cv_mse"].min() == got.loc[("A", "tuned"), "cv_mse"]
    assert (best["trees"], best["max_depth"]) == tuple(got.loc[("A", "tuned"), ["trees", "max_depth"]])
    rows.loc[rows["role"] == "test", "label"] *= -3.0
    changed = M.tuned_model_scores(spark.createDataFrame(rows), n=4).toPandas().set_index(["ticker", "model"]).sort_index()
    chosen = ["trees", "max_depth", "learning_rate", "row_share", "column_share", "min_child_weight", "cv_mse"]
    pd.testing.assert_frame_equal(got[chosen], changed[chosen])


def test_windows_cut_from_one_series_equal_fits_on_their_own_prices(spark):
    """Made-up prices; the second ticker begins within the first window, the third is short."""
    sizes = {"A": 700, "B": 450, "C": 30}
    rows = [(t, dt.date(2021, 12, 1) - dt.timedelta(days=n - i), float(p)) for t, n in sizes.items() for i, p in enumerate(100 * np.exp(0.02 * RNG.normal(size=n).cumsum()))]
    prices = spark.createDataFrame(rows, "ticker string, date date, price double")
    spans = [(1, dt.date(2020, 3, 1), dt.date(2021, 6, 1)), (2, dt.date(2020, 9, 1), dt.date(2021, 12, 1))]
    table = spark.createDataFrame(spans, "window_id int, first date, last date")
    got = M.views_of_fits(M.window_fits(I.technical_features(prices), table).selectExpr("*", "0.1D AS prior"), ["window_id", "ticker"]).toPandas()
    for window, first, last in spans:
        own = I.technical_features(prices.where(f"date BETWEEN '{first}' AND '{last}'"))
        prior = own.select("ticker").distinct().selectExpr("ticker", "0.1D AS prior")
        want = M.linear_views(Fc.chronological_split(own), catalog.newest_complete(own), prior, ["ticker"]).toPandas()
        mine = got[got["window_id"] == window].drop(columns="window_id")
        pd.testing.assert_frame_equal(*(f.sort_values("ticker", ignore_index=True) for f in (mine, want)), rtol=1e-8)
    assert {"model", "prior"} == set(got["source"])
