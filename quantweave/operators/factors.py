"""Three-factor regressions of every ticker's daily returns.

Spark reduces each ticker's aligned (return, factor) rows to means and
central second moments in one aggregation with partial and final phases.
The 3x3 solve and the t tail probability then run on that one-row-per-ticker
table in a vectorised pandas function: no ticker's history is ever gathered
in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantweave.functions.special import t_two_sided_p

FACTORS = ("Market", "SMB", "HML")
MIN_ROWS = 5
TRADING_DAYS = 252

_OUT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("alpha_daily", T.DoubleType()),
    T.StructField("alpha_annual", T.DoubleType()),
    T.StructField("beta_market", T.DoubleType()),
    T.StructField("smb_loading", T.DoubleType()),
    T.StructField("hml_loading", T.DoubleType()),
    T.StructField("r_squared", T.DoubleType()),
    T.StructField("p_value_alpha", T.DoubleType()),
])

_X = ["x0", "x1", "x2"]


def regression_moments(returns: DataFrame, factor_returns: DataFrame, factors=FACTORS) -> DataFrame:
    """Per ticker: n, means and population (co)variances of (ret, factor returns).

    Factor returns are pivoted to one row per date (one row per trading day,
    so the table is small and broadcast) and joined to every ticker's returns.
    """
    wide = factor_returns.groupBy("date").pivot("factor", list(factors)).agg(F.first("ret"))
    wide = wide.select("date", *[F.col(f).alias(x) for f, x in zip(factors, _X)]).dropna()
    r = returns.filter(F.col("ret").isNotNull()).select("ticker", "date", F.col("ret").alias("y"))
    j = r.join(F.broadcast(wide), "date")
    aggs = [F.count("*").alias("n"), F.avg("y").alias("m_y")]
    aggs += [F.avg(x).alias(f"m_{x}") for x in _X]
    aggs += [F.var_pop("y").alias("c_y_y")]
    aggs += [F.covar_pop(x, "y").alias(f"c_{x}_y") for x in _X]
    for i, a in enumerate(_X):
        for b in _X[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    return j.groupBy("ticker").agg(*aggs)


def _solve(row) -> dict | None:
    n = int(row["n"])
    if n < MIN_ROWS:
        return None
    sxx = np.empty((3, 3))
    for i, a in enumerate(_X):
        for j, b in enumerate(_X):
            lo, hi = (a, b) if i <= j else (b, a)
            sxx[i, j] = row[f"c_{lo}_{hi}"]
    sxy = np.array([row[f"c_{x}_y"] for x in _X])
    if not np.all(np.isfinite(sxx)) or np.linalg.matrix_rank(sxx, tol=1e-14 * max(np.abs(sxx).max(), 1e-300)) < 3:
        return None
    b = np.linalg.solve(sxx, sxy)
    mx = np.array([row[f"m_{x}"] for x in _X])
    alpha = row["m_y"] - b @ mx
    tss = n * row["c_y_y"]
    rss = n * (row["c_y_y"] - b @ sxy)
    if not tss > 0 or rss < 1e-12 * tss:
        return None
    df = n - 4
    s2 = rss / df if df > 0 else float("nan")
    var_alpha = s2 * (1.0 / n + mx @ np.linalg.solve(n * sxx, mx))
    p = t_two_sided_p(alpha / np.sqrt(var_alpha), df) if df > 0 and var_alpha > 0 else float("nan")
    return {
        "ticker": row["ticker"], "n": n,
        "alpha_daily": float(alpha),
        "alpha_annual": float(TRADING_DAYS * alpha),
        "beta_market": float(b[0]),
        "smb_loading": float(b[1]),
        "hml_loading": float(b[2]),
        "r_squared": float(1 - rss / tss),
        "p_value_alpha": float(p),
    }


def _solve_batches(batches):
    for pdf in batches:
        rows = [r for r in (_solve(rec) for rec in pdf.to_dict("records")) if r is not None]
        yield pd.DataFrame(rows, columns=[f.name for f in _OUT.fields])


def factor_regression(returns: DataFrame, factor_returns: DataFrame, factors=FACTORS) -> DataFrame:
    """OLS of each ticker's returns on an intercept and the three factor returns.

    The daily alpha is rounded half-up to 6 decimals, the other six figures to 4.
    """
    fit = regression_moments(returns, factor_returns, factors).mapInPandas(_solve_batches, _OUT)
    four = ["alpha_annual", "beta_market", "smb_loading", "hml_loading", "r_squared", "p_value_alpha"]
    return fit.select("ticker", "n", F.round("alpha_daily", 6).alias("alpha_daily"),
                      *[F.round(c, 4).alias(c) for c in four])
