"""Return forecasts: every model family fits each series on its own rows.

* `linear` - least squares with intercept.
* `random_forest` - 100 trees on samples with replacement.
* `gradient_boosting` - 100 trees of depth 3, step 0.1.
* `boosted_trees` - the same with a penalty that shrinks the values of small leaves.

All fits of a series run in one grouped pass over its rows, so many small models train in a
single Spark job.  A training set ends before its test rows begin, by as many rows as a label
looks ahead: no training label reaches a test date.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import astuple, replace
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantweave.functions.columns import clip, spread_groups
from quantweave.operators import trees
from quantweave.operators.forecast import (
    COMPARISON_HORIZON,
    CONFIDENCE_FLOOR,
    CV_FOLDS,
    MIN_TRAIN_ROWS,
    TRAIN_SHARE,
    VIEW_HORIZON,
    clipped_confidence,
    fit_linear,
    fit_metrics,
    fold_bounds,
)
from quantweave.operators.indicators import FEATURE_COLUMNS, MA_WINDOWS, macd_parts

TREES = {
    "random_forest": trees.Forest(),
    "gradient_boosting": trees.Boosting(),
    "boosted_trees": trees.Boosting(penalty=1.0),
}
MODELS = ("linear", *TREES)
MIN_LABELLED_ROWS = 50
TRADING_DAYS = 252


def fit_predict(model: str, x: np.ndarray, y: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Fit on the rows `train`; predictions for all rows, and importances of a tree model's features."""
    if model == "linear":
        return fit_linear(x[train], y[train])(x), None
    codes, settings = trees.binned(x, train), TREES[model]
    if isinstance(settings, trees.Forest):
        return trees.bag(codes, y, train, settings)
    done, importances = trees.boost(codes, y, train, settings)
    return done[settings.trees], importances


def _series(rows: DataFrame, *columns: str) -> DataFrame:
    """The features and `columns` of labelled rows, dealt out by ticker."""
    return spread_groups(rows.select("ticker", "date", *columns, *FEATURE_COLUMNS), ["ticker"])


def _values(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return pdf[FEATURE_COLUMNS].to_numpy("float64"), pdf["label"].to_numpy("float64")


def model_fold_scores(labelled: DataFrame, models=MODELS, gap: int = COMPARISON_HORIZON, k: int = CV_FOLDS) -> DataFrame:
    """(ticker, model, fold, train_end, test_start, n_test, r2, rmse, mae) over expanding time folds.

    `labelled`: ticker, date, label and the features.  The last `gap` rows before a fold's test
    rows train nothing; folds left with fewer than MIN_TRAIN_ROWS don't count.
    """

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        x, y = _values(pdf)
        out = []
        for fold, (start, end) in enumerate(fold_bounds(len(y), k)):
            if start - gap < MIN_TRAIN_ROWS:
                continue
            for model in models:
                guess, _ = fit_predict(model, x[:end], y[:end], np.arange(start - gap))
                out.append((pdf["ticker"].iloc[0], model, fold, pdf["date"].iloc[start - gap - 1], pdf["date"].iloc[start], end - start, *fit_metrics(y[start:end], guess[start:])))
        return pd.DataFrame(out, columns=["ticker", "model", "fold", "train_end", "test_start", "n_test", "r2", "rmse", "mae"])

    schema = "ticker string, model string, fold int, train_end date, test_start date, n_test long, r2 double, rmse double, mae double"
    return _series(labelled, "label").groupBy("ticker").applyInPandas(score, schema)


def model_comparison(scores: DataFrame) -> DataFrame:
    """Mean RMSE and MAE, mean, population std and best R squared per (ticker, model), 4 decimals."""
    agg = scores.groupBy("ticker", "model").agg(
        F.count("*").alias("n_folds"),
        F.avg("rmse").alias("mean_rmse"),
        F.avg("mae").alias("mean_mae"),
        F.avg("r2").alias("mean_r2"),
        F.stddev_pop("r2").alias("std_r2"),
        F.max("r2").alias("best_r2"),
    )
    return agg.select(
        "ticker", "model", "n_folds",
        *[F.round(c, 4).alias(c) for c in ("mean_rmse", "mean_mae", "mean_r2", "std_r2", "best_r2")],
    )


def model_leaderboard(comparison: DataFrame) -> DataFrame:
    """Rank model families per ticker by mean R squared, best first; name breaks ties."""
    w = Window.partitionBy("ticker").orderBy(F.col("mean_r2").desc_nulls_last(), "model")
    return comparison.select("ticker", "model", "mean_r2", "mean_rmse", "mean_mae",
                             F.row_number().over(w).cast("int").alias("rank"))


def feature_importances(labelled: DataFrame, gap: int = COMPARISON_HORIZON, k: int = CV_FOLDS) -> DataFrame:
    """(ticker, model, feature, importance) of each ticker's tree models, fitted on its last fold."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = _values(pdf.sort_values("date", kind="stable"))
        folds = fold_bounds(len(y), k)
        train = np.arange(max(folds[-1][0] - gap, 0) if folds else 0)
        out = []
        if len(train) >= MIN_TRAIN_ROWS:
            for model in TREES:
                shares = fit_predict(model, x, y, train)[1]
                out += [(pdf["ticker"].iloc[0], model, f, float(v)) for f, v in zip(FEATURE_COLUMNS, shares, strict=True)]
        return pd.DataFrame(out, columns=["ticker", "model", "feature", "importance"])

    return _series(labelled, "label").groupBy("ticker").applyInPandas(fit, "ticker string, model string, feature string, importance double")


def top_features(importances: DataFrame, k: int = 15) -> DataFrame:
    """The k most important features of each ticker's models; feature name breaks ties."""
    w = Window.partitionBy("ticker", "model").orderBy(F.col("importance").desc(), "feature")
    return importances.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def _forecasts(models, x: np.ndarray, y: np.ndarray, train: np.ndarray, test: np.ndarray, score: np.ndarray) -> list[tuple]:
    """(model, n_train, r2, forecast) of each model for the row `score`."""
    out = []
    for model in models:
        r2 = forecast = None
        if len(train) >= MIN_TRAIN_ROWS and len(test):
            guess, _ = fit_predict(model, x, y, train)
            r2, forecast = fit_metrics(y[test], guess[test])[0], float(guess[score[-1]])
        out.append((model, len(train), r2, forecast))
    return out


def newest_forecasts(split: DataFrame, newest: DataFrame, models=MODELS, keys=("ticker",)) -> DataFrame:
    """(keys, model, n_train, date, r2, forecast): each model's forecast of a series' newest row.

    `split` has date, role, label and the features of labelled rows, `newest` the newest complete
    feature row.  Models train on `train` rows, and r2 is taken over `test` rows.  With fewer than
    MIN_TRAIN_ROWS of the first, or none of the second, forecast and r2 are null.
    """
    keys = list(keys)
    rows = split.select(*keys, "date", "role", "label", *FEATURE_COLUMNS)
    last = newest.select(*keys, "date", F.lit("score").alias("role"), F.lit(None).cast("double").alias("label"), *FEATURE_COLUMNS)
    columns = ["model", "n_train", "date", "r2", "forecast"]

    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        x, y = _values(pdf)
        train, test, score = (np.flatnonzero(pdf["role"] == role) for role in ("train", "test", "score"))
        date = pdf["date"].iloc[score[-1]]
        return pd.DataFrame([(*key, model, n, date, r2, forecast) for model, n, r2, forecast in _forecasts(models, x, y, train, test, score)], columns=[*keys, *columns])

    both = rows.unionByName(last)
    schema = ", ".join(f"{k} {both.schema[k].dataType.simpleString()}" for k in keys)
    return spread_groups(both, keys).groupBy(*keys).applyInPandas(fit, f"{schema}, model string, n_train long, date date, r2 double, forecast double")


def in_windows(features: DataFrame, spans: DataFrame, work: Callable[..., list[tuple]], schema: str, horizon: int = VIEW_HORIZON) -> DataFrame:
    """(window_id, ticker, n_prices, trend_up) and what `work` makes of every series in every window with prices of it.

    `features`: `technical_features` of whole series; `spans`: window_id, first, last; a row per
    rebalance.  Features, labels and the split restart in each window, so nothing outside it is
    seen.  A series travels once: its windows are cut out of the same rows.  `work` gets the features
    and labels of the labelled rows and the newest complete one, and the places of the `train`, `test` and
    newest rows among them.  `trend_up` tells if the last price is above the mean of the last 50.
    """
    windows = spans.select("window_id", F.unix_date("first"), F.unix_date("last")).collect()
    longest, averages = max(MA_WINDOWS), [FEATURE_COLUMNS.index(c) for c in ("macd", "macd_signal", "macd_hist")]
    names = ["window_id", "ticker", "n_prices", "trend_up", *(field.split()[0] for field in schema.split(", "))]

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, out = pdf.sort_values("day", kind="stable"), []
        days, prices, complete, features = (pdf[c].to_numpy() for c in ("day", "price", "complete", FEATURE_COLUMNS))
        for window, first, last in windows:
            own = slice(np.searchsorted(days, first), np.searchsorted(days, last, "right"))
            price, x = prices[own], features[own].copy()
            n = len(price)
            if not n:
                continue
            # From the row on which the longest average is full, only exponential averages reach back further.
            x[:, averages] = np.column_stack(macd_parts(price)[2:])
            usable = np.flatnonzero(complete[own] & (np.arange(n) >= longest - 1))
            labelled = usable[usable < n - horizon]
            m = int(np.floor(len(labelled) * TRAIN_SHARE))
            rows, place = np.concatenate([labelled, usable[-1:]]), np.arange(len(labelled) + len(usable[-1:]))
            y = np.append(price[labelled + horizon] / price[labelled] - 1, np.full(len(usable[-1:]), np.nan))
            found = work(x[rows], y, place[: max(m - horizon, 0)], place[m : len(labelled)], place[len(labelled) :])
            trend_up = bool(price[-1] > x[-1, FEATURE_COLUMNS.index(f"ma_{longest}")]) if n >= longest else None
            out += [(window, key[0], n, trend_up, *row) for row in found]
        return pd.DataFrame(out, columns=names)

    rows = features.select("ticker", F.unix_date("date").alias("day"), "price", "complete", *FEATURE_COLUMNS)
    return spread_groups(rows, ["ticker"]).groupBy("ticker").applyInPandas(run, f"window_id int, ticker string, n_prices long, trend_up boolean, {schema}")


def window_forecasts(features: DataFrame, spans: DataFrame, models=MODELS) -> DataFrame:
    """`in_windows` with (model, n_train, r2, forecast): each model's forecast of a window's newest row."""
    return in_windows(features, spans, lambda *sample: _forecasts(models, *sample), "model string, n_train long, r2 double, forecast double")


def confidence(r2) -> Column:
    """Out-of-sample R squared clipped to [CONFIDENCE_FLOOR, 1]; the floor where there is none."""
    return F.coalesce(clip(r2, CONFIDENCE_FLOOR, 1.0), F.lit(CONFIDENCE_FLOOR))


# ---------------------------------------------------------------- views from forecasts

def view_from_prediction(pred, confidence, prior, horizon: int) -> Column:
    """Annualise a horizon return forecast, then shrink it towards the prior by confidence."""
    ml = F.pow(1 + clip(pred, -0.30, 0.30), F.lit(TRADING_DAYS / horizon)) - 1
    return clip(confidence * ml + (1 - confidence) * prior, -0.35, 0.35)


def _linear_fit(x: np.ndarray, y: np.ndarray, train: np.ndarray, test: np.ndarray, score: np.ndarray) -> tuple:
    """(n_labelled, n_train, r2, prediction) of a linear fit; the last two are None for too short a series."""
    n, r2, prediction = len(train) + len(test), None, None
    if len(train) >= MIN_TRAIN_ROWS and len(score) and n >= MIN_LABELLED_ROWS:
        predict = fit_linear(x[train], y[train])
        r2 = fit_metrics(y[test], predict(x[test]))[0] if len(test) else None
        prediction = float(predict(x[score])[-1])
    return n, len(train), r2, prediction


def linear_views(split: DataFrame, newest: DataFrame, prior: DataFrame, keys, horizon: int = 60) -> DataFrame:
    """Per key: linear fit on 'train' rows, confidence from 'test' rows, forecast of the newest row.

    `split`: keys, date, role, label, features; `newest`: keys, date and the
    features of the newest complete feature row; `prior`: keys, prior.
    Keys with fewer than 50 labelled rows or 40 training rows fall back to
    (prior, 0.05).
    """
    keys = list(keys)
    rows = split.filter(F.col("role").isin("train", "test")).select(*keys, "date", "role", "label", *FEATURE_COLUMNS)
    score = newest.select(*keys, "date", F.lit("score").alias("role"), F.lit(None).cast("double").alias("label"),
                          *FEATURE_COLUMNS)
    both = rows.unionByName(score)
    schema = T.StructType([both.schema[k] for k in keys] + [
        T.StructField("n_labelled", T.LongType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        found = _linear_fit(*_values(pdf), *(np.flatnonzero(pdf["role"] == role) for role in ("train", "test", "score")))
        return pd.DataFrame([(*(pdf[k].iloc[0] for k in keys), *found)], columns=schema.names)

    fits = spread_groups(both, keys).groupBy(*keys).applyInPandas(fit, schema)
    return views_of_fits(prior.join(fits, keys, "left"), keys, horizon)


def window_fits(features: DataFrame, spans: DataFrame) -> DataFrame:
    """`in_windows` with (n_labelled, n_train, r2, prediction): the fits of `linear_views` in each window."""
    return in_windows(features, spans, lambda *sample: [_linear_fit(*sample)], "n_labelled long, n_train long, r2 double, prediction double")


def views_of_fits(fits: DataFrame, keys, horizon: int = VIEW_HORIZON) -> DataFrame:
    """Annual view and confidence from n_labelled, r2, prediction and prior; without a prediction, the prior."""
    conf = F.when(F.col("prediction").isNull(), F.lit(CONFIDENCE_FLOOR)).otherwise(
        F.coalesce(F.least(F.greatest(F.col("r2"), F.lit(CONFIDENCE_FLOOR)), F.lit(1.0)), F.lit(CONFIDENCE_FLOOR))
    )
    view = F.when(F.col("prediction").isNull(), F.col("prior")).otherwise(
        view_from_prediction(F.col("prediction"), conf, F.col("prior"), horizon)
    )
    return fits.select(
        *keys, F.coalesce("n_labelled", F.lit(0)).alias("n_labelled"), "prediction", "prior",
        conf.alias("confidence"), view.alias("view"),
        F.when(F.col("prediction").isNull(), "prior").otherwise("model").alias("source"),
    )


# ---------------------------------------------------------------- tuning

GRID = {
    # Values that the search for boosted-tree settings draws from: 1,728 settings.
    "trees": [50, 100, 200, 300],
    "max_depth": [3, 5, 7, 10],
    "learning_rate": [0.01, 0.05, 0.1, 0.2],
    "row_share": [0.6, 0.8, 1.0],
    "column_share": [0.6, 0.8, 1.0],
    "min_child_weight": [1, 3, 5],
}
CANDIDATES = 20
#: Parts into which the settings of a ticker are dealt, so that few tickers still fill a cluster.
PARTS = 4


def candidates(n: int = CANDIDATES, seed: int = trees.SEED) -> list[trees.Boosting]:
    """n different settings of the grid, chosen by a seeded draw."""
    every = list(product(*GRID.values()))
    return [replace(TREES["boosted_trees"], **dict(zip(GRID, values, strict=True))) for values in random.Random(seed).sample(every, min(n, len(every)))]


def search_errors(train: DataFrame, settings: list[trees.Boosting], gap: int = VIEW_HORIZON, k: int = CV_FOLDS) -> DataFrame:
    """(ticker, setting, cv_mse): each setting's squared error, averaged over a ticker's time folds.

    `train`: ticker, date, label and features of training rows only.  The last `gap` rows before a
    fold's test rows train nothing; folds left with fewer than MIN_TRAIN_ROWS don't count, and
    tickers without any fold have no rows.  Settings that differ only in their trees share one fit.
    """
    alike: dict[trees.Boosting, dict[int, list[int]]] = {}
    for i, s in enumerate(settings):
        alike.setdefault(replace(s, trees=0), {}).setdefault(s.trees, []).append(i)
    # The slowest fits go first and to different parts.
    fits = sorted(alike.items(), key=lambda fit: -max(fit[1]) * fit[0].max_depth)

    def search(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = _values(pdf.sort_values("date", kind="stable"))
        folds = [(start, end) for start, end in fold_bounds(len(y), k) if start - gap >= MIN_TRAIN_ROWS]
        errors = np.zeros(len(settings))
        own = fits[key[1]::PARTS]
        for start, end in folds:
            rows = np.arange(start - gap)
            codes = trees.binned(x[:end], rows)
            for common, stages in own:
                for n, guess in trees.boost(codes, y[:end], rows, common, tuple(stages))[0].items():
                    errors[stages[n]] += np.mean((y[start:end] - guess[start:]) ** 2) / len(folds)
        rated = [i for _, stages in own for same in stages.values() for i in same] if folds else []
        return pd.DataFrame({"ticker": key[0], "setting": rated, "cv_mse": errors[rated]})

    rows = train.select("ticker", "date", "label", *FEATURE_COLUMNS).withColumn("part", F.explode(F.array(*map(F.lit, range(PARTS)))))
    return spread_groups(rows, ["ticker", "part"]).groupBy("ticker", "part").applyInPandas(search, "ticker string, setting int, cv_mse double")


def tuned_scores(split: DataFrame, best: DataFrame, settings: list[trees.Boosting]) -> DataFrame:
    """Scores on the test rows of a ticker's best setting, beside those of the untuned model.

    `split`: ticker, date, role, label and features; `best`: ticker, setting, cv_mse.  Both models
    are fitted on all training rows.  Tickers with fewer than MIN_TRAIN_ROWS of them, or without
    test rows, have no rows; those without a setting have the untuned model alone.
    """
    plain = TREES["boosted_trees"]
    names = ["trees", "max_depth", "learning_rate", "row_share", "column_share", "min_child_weight"]

    def refit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        x, y = _values(pdf)
        train, test = (np.flatnonzero(pdf["role"] == role) for role in ("train", "test"))
        out = []
        if len(train) >= MIN_TRAIN_ROWS and len(test):
            codes, setting, mse = trees.binned(x, train), pdf["setting"].iloc[0], pdf[["cv_mse", "plain_mse"]].iloc[0]
            models = {"untuned": (plain, mse["plain_mse"])} | ({} if pd.isna(setting) else {"tuned": (settings[int(setting)], mse["cv_mse"])})
            for model, (s, cv_mse) in models.items():
                guess = trees.boost(codes, y, train, s)[0][s.trees]
                out.append((pdf["ticker"].iloc[0], model, *astuple(s)[:6], cv_mse, len(train), len(test), *fit_metrics(y[test], guess[test])))
        return pd.DataFrame(out, columns=["ticker", "model", *names, "cv_mse", "n_train", "n_test", "r2", "rmse", "mae"])

    rows = split.filter(F.col("role").isin("train", "test")).select("ticker", "date", "role", "label", *FEATURE_COLUMNS)
    rows = rows.join(best, "ticker", "left")
    return _series(rows, "role", "label", "setting", "cv_mse", "plain_mse").groupBy("ticker").applyInPandas(
        refit, "ticker string, model string, trees int, max_depth int, learning_rate double, row_share double, column_share double, "
        "min_child_weight int, cv_mse double, n_train long, n_test long, r2 double, rmse double, mae double")


def tuned_model_scores(split: DataFrame, n: int = CANDIDATES) -> DataFrame:
    """Search n settings per ticker on its training rows, refit the best and score it on the test rows."""
    settings = candidates(n)
    plain = TREES["boosted_trees"]
    rated = search_errors(split.filter("role = 'train'"), [*settings, plain])
    drawn = F.col("setting") < len(settings)
    best = rated.groupBy("ticker").agg(
        F.min(F.when(drawn, F.struct("cv_mse", "setting"))).alias("best"),
        F.min(F.when(~drawn, F.col("cv_mse"))).alias("plain_mse"),
    ).select("ticker", "best.setting", "best.cv_mse", "plain_mse")
    return tuned_scores(split, best, settings)


def searched_settings(split: DataFrame, n: int = CANDIDATES) -> DataFrame:
    """Every searched setting of a ticker with its cv_mse and rank; the first setting wins a tie."""
    settings = candidates(n)
    names = ["trees", "max_depth", "learning_rate", "row_share", "column_share", "min_child_weight"]
    table = split.sparkSession.createDataFrame([(i, *astuple(s)[:6]) for i, s in enumerate(settings)], ["setting", *names])
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy("cv_mse", "setting"))
    rated = search_errors(split.filter("role = 'train'"), settings)
    return rated.join(F.broadcast(table), "setting").select("ticker", rank.alias("rank"), *names, "cv_mse")
