"""Market crashes, and what portfolios as held today would have lost in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A ticker has a price at a peak if it has one in so many calendar days up to it.
RECENT_DAYS = 10


def market_crashes(prices: DataFrame, benchmark: str = "MKX", depth: float = 0.10) -> DataFrame:
    """(peak_date, trough_date, market_move) of every fall of the benchmark by `depth` or more.

    A fall starts at a price that no earlier one exceeds, and lasts until the next such price.
    """
    series = prices.where(F.col("ticker") == benchmark).select("date", "price")
    by_date = Window.partitionBy(F.lit(benchmark)).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.when(F.col("price") >= F.max("price").over(by_date), F.struct("date", "price"))
    falls = series.withColumn("_peak", peak).withColumn("peak", F.last("_peak", ignorenulls=True).over(by_date))
    lowest = falls.groupBy("peak").agg(F.min(F.struct("price", "date")).alias("low"))
    move = F.col("low.price") / F.col("peak.price") - 1
    return lowest.select(F.col("peak.date").alias("peak_date"), F.col("low.date").alias("trough_date"), move.alias("market_move")).where(F.col("market_move") <= -depth)


def crash_losses(weights: DataFrame, prices: DataFrame, crashes: DataFrame, betas: DataFrame) -> DataFrame:
    """One row per portfolio and crash: its move, the weight of members priced then, and its worst member.

    `prices` has split-adjusted prices.  Members without a price at the peak move by their beta.
    """
    found = crashes.collect()  # falls of the benchmark: a handful a decade
    seen = []
    for c in found:
        upto = lambda day: F.max_by(F.when(F.col("date") <= F.lit(day), F.col("price")), F.when(F.col("date") <= F.lit(day), F.col("date")))
        recent = F.max((F.col("date") <= F.lit(c.peak_date)) & (F.col("date") > F.date_sub(F.lit(c.peak_date), RECENT_DAYS)))
        seen.append(F.struct(F.lit(c.peak_date).alias("peak_date"), F.when(recent, upto(c.trough_date) / upto(c.peak_date) - 1).alias("own")))
    moves = F.array(*seen) if seen else F.array().cast("array<struct<peak_date: date, own: double>>")
    # All crashes are read off a ticker's prices in one pass.
    own = prices.groupBy("ticker").agg(moves.alias("moves")).select("ticker", F.inline("moves"))
    members = weights.select("portfolio_id", "ticker", "weight").crossJoin(F.broadcast(crashes))
    rows = members.join(own, ["ticker", "peak_date"], "left").join(betas.select("ticker", "beta"), "ticker", "left")
    by_beta = F.greatest(F.coalesce("beta", F.lit(1.0)) * F.col("market_move"), F.lit(-1.0))
    rows = rows.withColumn("part", F.col("weight") * F.coalesce("own", by_beta))
    return rows.groupBy("portfolio_id", "peak_date", "trough_date", "market_move").agg(
        F.sum("part").alias("portfolio_move"),
        F.sum(F.when(F.col("own").isNotNull(), F.col("weight")).otherwise(0.0)).alias("own_share"),
        F.min(F.struct("part", "ticker")).getField("ticker").alias("worst_ticker"),
    )
