"""Technical indicators over each series' own price rows, ordered by date.

Frames count rows, not days.  Every rolling value is NULL until its frame is
full.  All indicators but the exponential averages are native window
expressions sharing one partitioning; the exponential averages are a true
recursion and run in one grouped pandas pass per series that appends columns
to the rows it receives (no join back).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantweave.functions.columns import spread_groups
MA_WINDOWS = (5, 10, 20, 50)
MOMENTUM_WINDOWS = (5, 10, 20)
VOLATILITY_WINDOWS = (10, 20)
RSI_WINDOW = 14
BOLLINGER_WINDOW = 20
BOLLINGER_WIDTH = 2.0
EMA_FAST, EMA_SLOW, EMA_SIGNAL = 12, 26, 9

# The seventeen model features, in the order the forecasts use them.
FEATURE_COLUMNS = [
    "ma_5", "ma_10", "ma_20", "ma_50", "rsi", "macd", "macd_signal", "macd_hist",
    "bb_upper", "bb_lower", "bb_width", "bb_position",
    "momentum_5", "momentum_10", "momentum_20", "volatility_10", "volatility_20",
]


def _w(keys, order="date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def _last(keys, n: int) -> Window:
    return _w(keys).rowsBetween(-(n - 1), 0)


def _full(keys, n: int, c: Column | None = None) -> Column:
    """True when the n-row frame ending here holds n rows (or n non-null `c`)."""
    return F.count(c if c is not None else F.lit(1)).over(_last(keys, n)) == n


def moving_average_cols(keys, price="price") -> list[Column]:
    return [
        F.when(_full(keys, n), F.avg(price).over(_last(keys, n))).alias(f"ma_{n}") for n in MA_WINDOWS
    ]


def rsi_col(keys, price="price", n: int = RSI_WINDOW) -> Column:
    """RSI from simple means; the first row's change counts as 0, and NULL without losses."""
    d = F.coalesce(F.col(price) - F.lag(price).over(_w(keys)), F.lit(0.0))
    gain = F.avg(F.greatest(d, F.lit(0.0))).over(_last(keys, n))
    loss = F.avg(F.greatest(-d, F.lit(0.0))).over(_last(keys, n))
    return F.when(_full(keys, n) & (loss > 0), 100 - 100 / (1 + gain / loss)).alias("rsi")


def bollinger_stats(df: DataFrame, keys, price="price", n: int = BOLLINGER_WINDOW) -> DataFrame:
    """Append the n-row mean, sample std and row count once, for the band columns to share."""
    w = _last(keys, n)
    return (df.withColumn("_bb_m", F.avg(price).over(w))
              .withColumn("_bb_s", F.stddev_samp(price).over(w))
              .withColumn("_bb_n", F.count(F.lit(1)).over(w)))


def bollinger_cols(keys, price="price", n: int = BOLLINGER_WINDOW, k: float = BOLLINGER_WIDTH) -> list[Column]:
    """Band columns from the statistics appended by `bollinger_stats`."""
    m, s = F.col("_bb_m"), F.col("_bb_s")
    full = F.col("_bb_n") == n
    upper = m + k * s
    lower = m - k * s
    # Flat prices give coinciding bands; guard against the rounding residue of a
    # zero standard deviation as well as an exact zero.
    spread_ok = s > F.abs(m) * 1e-12
    return [
        F.when(full, upper).alias("bb_upper"),
        F.when(full, lower).alias("bb_lower"),
        F.when(full, (upper - lower) / m).alias("bb_width"),
        F.when(full & spread_ok, (F.col(price) - lower) / (upper - lower)).alias("bb_position"),
    ]


def momentum_cols(keys, price="price") -> list[Column]:
    return [
        (F.col(price) / F.lag(price, n).over(_w(keys)) - 1).alias(f"momentum_{n}") for n in MOMENTUM_WINDOWS
    ]


def moving_averages(prices: DataFrame, keys=("ticker",)) -> DataFrame:
    keys = list(keys)
    return prices.select(*keys, "date", "price", *moving_average_cols(keys))


def rsi_14(prices: DataFrame, keys=("ticker",)) -> DataFrame:
    keys = list(keys)
    return prices.select(*keys, "date", "price").withColumn("rsi", rsi_col(keys)).select(*keys, "date", "rsi")


def bollinger_bands(prices: DataFrame, keys=("ticker",)) -> DataFrame:
    keys = list(keys)
    return bollinger_stats(prices.select(*keys, "date", "price"), keys).select(*keys, "date", *bollinger_cols(keys))


def momentum(prices: DataFrame, keys=("ticker",)) -> DataFrame:
    keys = list(keys)
    return prices.select(*keys, "date", *momentum_cols(keys))


def _with_row_return(prices: DataFrame, keys) -> DataFrame:
    return prices.withColumn("_r", F.col("price") / F.lag("price").over(_w(keys)) - 1)


def _volatility_from_r(keys) -> list[Column]:
    return [
        F.when(_full(keys, n, F.col("_r")), F.stddev_samp("_r").over(_last(keys, n))).alias(f"volatility_{n}")
        for n in VOLATILITY_WINDOWS
    ]


def rolling_volatility(prices: DataFrame, keys=("ticker",)) -> DataFrame:
    keys = list(keys)
    p = _with_row_return(prices.select(*keys, "date", "price"), keys)
    return p.select(*keys, "date", *_volatility_from_r(keys))


# ---------------------------------------------------------------- exponential averages

def ema(values: np.ndarray, span: int) -> np.ndarray:
    """e1 = x1, e_t = a x_t + (1 - a) e_(t-1), a = 2 / (span + 1)."""
    return pd.Series(values, dtype="float64").ewm(span=span, adjust=False).mean().to_numpy()


def macd_parts(price: np.ndarray) -> tuple[np.ndarray, ...]:
    """EMA12, EMA26, MACD, its span-9 signal and histogram of one series."""
    fast, slow = ema(price, EMA_FAST), ema(price, EMA_SLOW)
    macd = fast - slow
    signal = ema(macd, EMA_SIGNAL)
    return fast, slow, macd, signal, macd - signal


def _ema_schema(schema: T.StructType) -> T.StructType:
    extra = [T.StructField(c, T.DoubleType()) for c in ("ema_12", "ema_26", "macd", "macd_signal", "macd_hist")]
    return T.StructType([f for f in schema.fields if f.name not in {x.name for x in extra}] + extra)


def with_ema_macd(df: DataFrame, keys=("ticker",), price: str = "price") -> DataFrame:
    """Append EMA12, EMA26, MACD, its span-9 signal and histogram to every row.

    One grouped pandas pass per series: the group is a single series' rows (one
    per trading day), and every input column is passed through, so callers need
    no join to put the averages back.
    """
    keys = list(keys)
    out_schema = _ema_schema(df.schema)
    names = [f.name for f in out_schema.fields]

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        fast, slow, macd, signal, hist = macd_parts(pdf[price].to_numpy(dtype="float64"))
        pdf = pdf.assign(ema_12=fast, ema_26=slow, macd=macd, macd_signal=signal, macd_hist=hist)
        return pdf[names]

    return spread_groups(df, keys).groupBy(*keys).applyInPandas(add, out_schema)


def ema_macd(prices: DataFrame, keys=("ticker",)) -> DataFrame:
    keys = list(keys)
    e = with_ema_macd(prices.select(*keys, "date", "price"), keys)
    return e.select(*keys, "date", "ema_12", "ema_26", "macd", "macd_signal", "macd_hist")


def technical_features(prices: DataFrame, keys=("ticker",)) -> DataFrame:
    """The seventeen-column feature table, with `complete` when none is NULL.

    The exponential averages run first, on the narrow (keys, date, price)
    rows, so only three columns cross into Python and back; the grouped
    pass leaves the rows clustered by the keys, so the window features that
    follow reuse that partitioning without another shuffle.
    """
    keys = list(keys)
    e = with_ema_macd(prices.select(*keys, "date", "price"), keys)
    p = bollinger_stats(_with_row_return(e, keys), keys)
    full = p.select(
        *keys,
        "date",
        "price",
        *moving_average_cols(keys),
        rsi_col(keys),
        "macd", "macd_signal", "macd_hist",
        *bollinger_cols(keys),
        *momentum_cols(keys),
        *_volatility_from_r(keys),
    )
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return full.select(*keys, "date", "price", *FEATURE_COLUMNS, complete.alias("complete"))


def lag_features(prices: DataFrame, k: int = 5, keys=("ticker",)) -> DataFrame:
    """Prices 1..k rows earlier; rows lacking any lag are dropped."""
    keys = list(keys)
    lags = [F.lag("price", i).over(_w(keys)).alias(f"lag_{i}") for i in range(1, k + 1)]
    out = prices.select(*keys, "date", "price", *lags)
    return out.filter(F.col(f"lag_{k}").isNotNull()) if k > 0 else out


def forward_label(keys, horizon: int, price="price") -> Column:
    """price h rows later / price - 1; NULL near the end of the series."""
    return F.lead(price, horizon).over(_w(keys)) / F.col(price) - 1


def forward_return_labels(prices: DataFrame, horizons=(5, 60), keys=("ticker",)) -> DataFrame:
    keys = list(keys)
    labelled = prices.select(
        *keys, "date", F.array(*[
            F.struct(F.lit(h).alias("horizon"), forward_label(keys, h).alias("label")) for h in horizons
        ]).alias("_l")
    )
    return labelled.select(*keys, "date", F.explode("_l").alias("l")).select(*keys, "date", "l.horizon", "l.label")


def trend_snapshot(prices: DataFrame, as_of, n: int = 50, keys=("ticker",)) -> DataFrame:
    """Latest price at or before `as_of` against the mean of the latest n prices."""
    keys = list(keys)
    p = prices.filter(F.col("date") <= F.lit(as_of).cast("date"))
    ranked = p.withColumn("_rk", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("date").desc())))
    recent = ranked.filter(F.col("_rk") <= n)
    snap = recent.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.max("date").alias("last_date"),
        F.max_by("price", "date").alias("last_price"),
        F.avg("price").alias("ma_50"),
    )
    return snap.filter(F.col("_n") >= n).select(
        *keys, "last_date", "last_price", "ma_50", (F.col("last_price") > F.col("ma_50")).alias("trend_up")
    )


def min_history_gate(prices: DataFrame, as_of, horizon: int = 60, keys=("ticker",)) -> DataFrame:
    """Whether each series has 50 prices for a signal and 50 labelled rows for a fit."""
    keys = list(keys)
    p = prices.filter(F.col("date") <= F.lit(as_of).cast("date"))
    feats = technical_features(p, keys).select(*keys, "date", "price", "complete")
    labelled = feats.withColumn("label", forward_label(keys, horizon))
    agg = labelled.groupBy(*keys).agg(
        F.count("*").alias("n_prices"),
        F.count(F.when(F.col("complete") & F.col("label").isNotNull(), 1)).alias("n_labelled"),
    )
    return agg.select(
        *keys, "n_prices", "n_labelled",
        (F.col("n_prices") >= 50).alias("signal_ok"), (F.col("n_labelled") >= 50).alias("model_ok"),
    )
