"""How well the research desks' return views came true."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantweave.functions.columns import clean_ticker, nan_to_null, utc_date
from quantweave.operators.forecast import CONFIDENCE_FLOOR, VIEW_HORIZON
from quantweave.operators.indicators import forward_label

TRADING_DAYS = 252


def next_price(events: DataFrame, prices: DataFrame, day: str) -> DataFrame:
    """`events` (ticker, `day`, ...) with `next`: the ticker's first row of `prices` on or after `day`.

    Both are put into one order by ticker, latest first, and each event takes the price row met
    last.  An event after the last price has none.
    """
    row = F.struct(*prices.columns)
    both = prices.select("ticker", F.col("date").alias("_day"), row.alias("_price"), F.lit(None).alias("_event"))
    both = both.unionByName(events.select("ticker", F.col(day).alias("_day"), F.lit(None).alias("_price"), F.struct(*events.columns).alias("_event")))
    so_far = Window.partitionBy("ticker").orderBy(F.desc("_day"), F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("next", F.last("_price", ignorenulls=True).over(so_far)).where("_event is not null").select("_event.*", "next")


def desk_view_scores(views: DataFrame, prices: DataFrame, horizon: int = VIEW_HORIZON) -> DataFrame:
    """Hits, errors and earned confidence of every desk, over its views whose outcome is known.

    A view counts from the ticker's first price after it was both valid and handed in.  Views are
    annual, so they are scaled to the `horizon` rows of the return that followed.
    """
    view, confidence = nan_to_null("view"), nan_to_null("confidence")
    known = F.greatest("as_of", utc_date("submitted_at"))
    given = views.where(view > -1).select("desk", clean_ticker("ticker").alias("ticker"), known.alias("start"), view.alias("view"), F.when(confidence.between(0, 1), confidence).alias("confidence"))
    labels = prices.select("ticker", "date", forward_label(["ticker"], horizon).alias("label"))
    scored = next_price(given, labels, "start").where("next.label is not null").select(
        "desk", "confidence", (F.pow(1 + F.col("view"), F.lit(horizon / TRADING_DAYS)) - 1).alias("expected"), F.col("next.label").alias("actual"))
    error = F.col("actual") - F.col("expected")
    scores = scored.groupBy("desk").agg(
        F.count("*").alias("n_views"),
        F.avg(((F.col("expected") > 0) == (F.col("actual") > 0)).cast("double")).alias("hit_rate"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(F.min("actual") < F.max("actual"), 1 - F.avg(error * error) / F.var_pop("actual")).alias("r2"),
        F.avg("confidence").alias("stated_confidence"),
    )
    earned = F.least(F.greatest(F.coalesce("r2", F.lit(CONFIDENCE_FLOOR)), F.lit(CONFIDENCE_FLOOR)), F.lit(1.0))
    return scores.select("desk", "n_views", "hit_rate", "rmse", "mae", "r2", earned.alias("earned_confidence"), "stated_confidence")
