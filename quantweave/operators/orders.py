"""The trades that bring portfolios from their positions to their target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantweave.operators.weights import clean_rebalances

DEFAULT_SLIPPAGE = 0.001


def rebalance_orders(rebalances: DataFrame, positions: DataFrame, settings: DataFrame, prices: DataFrame) -> DataFrame:
    """Orders of every portfolio and strategy, from current dollar positions to the latest snapshot.

    A positive `order_amount` buys.  Targets share out what the positions are worth, so the orders of
    a portfolio add up to 0.  `shares` is null for tickers without a price.  A snapshot whose weights
    don't add up to more than 0 gives no orders, nor does a portfolio without positions.
    """
    keys = ["portfolio_id", "strategy"]
    snapshots = clean_rebalances(rebalances)
    latest = snapshots.groupBy(*keys).agg(F.max("rebalance_date").alias("rebalance_date"))
    target = snapshots.join(latest, [*keys, "rebalance_date"]).groupBy(*keys, "ticker").agg(F.sum("weight").alias("weight"))
    target = target.withColumn("whole", F.sum("weight").over(Window.partitionBy(*keys))).where("whole > 0")
    worth = positions.groupBy("portfolio_id").agg(F.sum("amount").alias("total"))
    wanted = target.join(worth, "portfolio_id").select(*keys, "ticker", F.lit(0.0).alias("current_amount"), (F.col("weight") / F.col("whole") * F.col("total")).alias("target_amount"))
    held = target.select(*keys).distinct().join(positions, "portfolio_id").select(*keys, "ticker", F.col("amount").alias("current_amount"), F.lit(0.0).alias("target_amount"))
    rows = wanted.unionByName(held).groupBy(*keys, "ticker").agg(F.sum("current_amount").alias("current_amount"), F.sum("target_amount").alias("target_amount"))
    last = prices.groupBy("ticker").agg(F.max_by("close", "date").alias("close"))
    rows = rows.join(last, "ticker", "left").join(settings.select("portfolio_id", "slippage"), "portfolio_id", "left")
    order = F.col("target_amount") - F.col("current_amount")
    return rows.select(*keys, "ticker", "current_amount", "target_amount", order.alias("order_amount"), (order / F.col("close")).alias("shares"),
                       (F.abs(order) * F.coalesce("slippage", F.lit(DEFAULT_SLIPPAGE))).alias("cost"))
