"""Whether a strategy's lead over the market could be luck."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantweave.functions.columns import spread_groups

TRADING_DAYS = 252
#: Days that a random history takes over in one run, so that it keeps how returns follow one another.
RUN = 20
HISTORIES = 10_000


def random_means(a: np.ndarray, histories: int, rng: np.random.Generator) -> np.ndarray:
    """Means of random histories as long as `a`, strung together from runs of it; after its end it starts anew."""
    sums = np.concatenate([[0.0], np.cumsum(np.concatenate([a, a[: RUN - 1]] if len(a) >= RUN else [np.tile(a, RUN)]))])
    runs, rest = divmod(len(a), RUN)
    total = np.zeros(histories)
    for length in [RUN] * runs + [rest] * (rest > 0):
        start = rng.integers(0, len(a), histories)
        total += sums[start + length] - sums[start]
    return total / len(a)


def lead_significance(curves: DataFrame, histories: int = HISTORIES, market: str = "market") -> DataFrame:
    """Annual excess return of every strategy over the market, its 95 % range and the share of histories without a lead.

    `curves`: portfolio_id, strategy, date, value.  The draws follow from the portfolio and strategy,
    so a rerun gives the same rows.
    """
    curve = Window.partitionBy("portfolio_id", "strategy").orderBy("date")
    daily = curves.withColumn("r", F.col("value") / F.lag("value").over(curve) - 1).where("r is not null")
    other = daily.where(F.col("strategy") == market).select("portfolio_id", "date", F.col("r").alias("m"))
    lead = F.col("r") - F.col("m")
    rows = daily.where(F.col("strategy") != market).join(other, ["portfolio_id", "date"]).select("portfolio_id", "strategy", "date", F.when(F.abs(lead) < 1e-12, 0.0).otherwise(lead).alias("a"))

    def draw(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        a = pdf.sort_values("date")["a"].to_numpy(float)
        means = TRADING_DAYS * random_means(a, histories, np.random.default_rng([key[0] & (2**63 - 1), zlib.crc32(key[1].encode())]))
        low, high = np.quantile(means, [0.025, 0.975])
        return pd.DataFrame([(*key, len(a), TRADING_DAYS * a.mean(), low, high, float((means <= 0).mean()))])

    return spread_groups(rows, ["portfolio_id", "strategy"]).groupBy("portfolio_id", "strategy").applyInPandas(
        draw, "portfolio_id long, strategy string, n_days long, excess double, low double, high double, no_lead double")
