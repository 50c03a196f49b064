"""Training rows for the return forecasts: labels, splits, folds, scaling and linear fits.

Every split is expressed with per-series row numbers and counts, so all
tickers are split in one pass.  Statistics for imputation and scaling come
from training rows only.  The per-ticker linear fit runs in a grouped pandas
function whose group is one ticker's labelled rows (one row per trading day,
so its size is bounded by the length of the price history).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantweave.functions.columns import spread_groups
from quantweave.operators.indicators import FEATURE_COLUMNS, forward_label

VIEW_HORIZON = 60
COMPARISON_HORIZON = 5
TRAIN_SHARE = 0.8
MIN_TRAIN_ROWS = 40
CV_FOLDS = 5
CONFIDENCE_FLOOR = 0.05


def labelled_rows(features: DataFrame, horizon: int, keys=("ticker",)) -> DataFrame:
    """Complete feature rows with a non-null h-row forward label, numbered 1..n per series.

    The label is computed over all of the series' price rows (before the
    completeness filter), then rows are numbered in date order.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    lab = features.withColumn("label", forward_label(keys, horizon))
    lab = lab.filter(F.col("complete") & F.col("label").isNotNull())
    return lab.withColumn("row_number", F.row_number().over(w)).withColumn(
        "n_rows", F.count("*").over(Window.partitionBy(*keys))
    )


def chronological_split(features: DataFrame, horizon: int = VIEW_HORIZON, gap: int | None = None,
                        keys=("ticker",)) -> DataFrame:
    """Role per labelled row: 'train', 'gap' (the last `gap` training rows) or 'test'.

    The first floor(0.8 n) rows are the training range; its last `gap` rows
    are held out so that no training label looks into the test range.
    """
    keys = list(keys)
    gap = horizon if gap is None else gap
    lab = labelled_rows(features, horizon, keys)
    m = F.floor(F.col("n_rows") * TRAIN_SHARE)
    i = F.col("row_number")
    role = F.when(i <= m - gap, "train").when(i <= m, "gap").otherwise("test")
    return lab.withColumn("role", role).withColumn("row_number", F.col("row_number").cast("int"))


def expanding_cv_folds(features: DataFrame, horizon: int = COMPARISON_HORIZON, k: int = CV_FOLDS,
                       keys=("ticker",)) -> DataFrame:
    """Expanding-window time-series folds over each series' labelled rows.

    With n rows (index i = 0..n-1), fold f tests t = n // (k + 1) rows from
    n - (k - f) t and trains on every earlier row.  Short series use fewer
    folds: k = max(2, min(k, n // 60)) when n < 30 (k + 1).
    """
    keys = list(keys)
    lab = labelled_rows(features, horizon, keys)
    n = F.col("n_rows")
    kk = F.when(n < 30 * (k + 1), F.greatest(F.lit(2), F.least(F.lit(k), F.floor(n / 60).cast("int")))).otherwise(F.lit(k))
    lab = lab.withColumn("_k", kk.cast("int")).withColumn("_t", F.floor(n / (F.col("_k") + 1)).cast("int"))
    lab = lab.filter(F.col("_t") > 0).withColumn("_i", F.col("row_number") - 1)
    f = lab.withColumn("fold", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    test_lo = n - (F.col("_k") - F.col("fold")) * F.col("_t")
    test_hi = n - (F.col("_k") - F.col("fold") - 1) * F.col("_t")
    role = F.when(F.col("_i") < test_lo, "train").when(F.col("_i") < test_hi, "test")
    f = f.withColumn("role", role).filter(F.col("role").isNotNull())
    return f.withColumn("fold", F.col("fold").cast("int")).drop("_k", "_t", "_i")


def fold_bounds(n: int, k: int = CV_FOLDS) -> list[tuple[int, int]]:
    """(first, after last) test row of every fold of `expanding_cv_folds` over n rows in time order."""
    if n < 30 * (k + 1):
        k = max(2, min(k, n // 60))
    t = n // (k + 1)
    return [(n - (k - f) * t, n - (k - f - 1) * t) for f in range(k)] if t else []


def feature_standardisation(split: DataFrame, keys=("ticker",), features=FEATURE_COLUMNS) -> DataFrame:
    """Long table of features imputed and scaled with each series' training statistics."""
    keys = list(keys)
    series = Window.partitionBy(*keys)

    def scaled(c: str) -> Column:
        value, train = F.col(c).cast("double"), F.when(F.col("role") == "train", F.col(c).cast("double"))
        mean, std = F.avg(train).over(series), F.stddev_pop(train).over(series)
        return (F.coalesce(value, mean) - mean) / F.when(std < 1e-12, F.lit(1.0)).otherwise(std)

    # Statistics are taken over wide rows, which turn into one row a feature last.
    wide = split.select(*keys, "date", *(scaled(c).alias(c) for c in features))
    long = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("scaled")) for c in features)))
    return wide.select(*keys, "date", long.alias("f")).select(*keys, "date", "f.feature", "f.scaled")


# ---------------------------------------------------------------- linear forecasts

_LINEAR_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
])


def fit_linear(x: np.ndarray, y: np.ndarray):
    """Least squares with intercept; minimum-norm on collinear columns.

    Columns are centred and scaled by their training statistics first (an
    affine change that leaves predictions unchanged) so that rank detection is
    not thrown off by price-level columns next to return-level ones.
    Returns a predict function.
    """
    mean = x.mean(axis=0)
    std = x.std(axis=0)
    std[std < 1e-12] = 1.0
    z = (x - mean) / std
    a = np.column_stack([np.ones(len(z)), z])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)

    def predict(xn: np.ndarray) -> np.ndarray:
        zn = (xn - mean) / std
        return np.column_stack([np.ones(len(zn)), zn]) @ beta

    return predict


def fit_metrics(y: np.ndarray, pred: np.ndarray) -> tuple[float | None, float, float]:
    """Out-of-sample R squared (None for constant labels), RMSE and MAE."""
    resid = y - pred
    sse = float(np.sum(resid ** 2))
    sst = float(np.sum((y - y.mean()) ** 2))
    r2 = 1 - sse / sst if sst > 0 else None
    return r2, float(np.sqrt(np.mean(resid ** 2))), float(np.mean(np.abs(resid)))


def clipped_confidence(r2) -> float:
    return CONFIDENCE_FLOOR if r2 is None else float(min(max(r2, CONFIDENCE_FLOOR), 1.0))


def _linear_metrics(pdf: pd.DataFrame) -> pd.DataFrame:
    train = pdf[pdf["role"] == "train"]
    test = pdf[pdf["role"] == "test"]
    if len(train) < MIN_TRAIN_ROWS or len(test) == 0:
        return pd.DataFrame(columns=[f.name for f in _LINEAR_SCHEMA.fields])
    predict = fit_linear(train[FEATURE_COLUMNS].to_numpy("float64"), train["label"].to_numpy("float64"))
    y = test["label"].to_numpy("float64")
    r2, rmse, mae = fit_metrics(y, predict(test[FEATURE_COLUMNS].to_numpy("float64")))
    return pd.DataFrame([{
        "ticker": pdf["ticker"].iloc[0], "n_train": len(train), "n_test": len(test),
        "r2": r2, "rmse": rmse, "mae": mae, "confidence": clipped_confidence(r2),
    }])


def linear_forecast_metrics(split: DataFrame) -> DataFrame:
    """Per-ticker linear 60-row forecast: train on 'train' rows, score 'test' rows."""
    cols = ["ticker", "role", "label", *FEATURE_COLUMNS]
    rows = spread_groups(split.filter(F.col("role").isin("train", "test")).select(*cols), ["ticker"])
    return rows.groupBy("ticker").applyInPandas(
        _linear_metrics, _LINEAR_SCHEMA
    )
