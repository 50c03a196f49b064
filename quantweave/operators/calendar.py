"""Calendar arithmetic on the trading calendar without range joins.

A date interval is turned into a range of trading-day indexes through a
lookup of every civil day (one row per day, so its size is bounded by the
span in days and it is broadcast), then expanded with `explode(sequence)` and
matched back to dates by an equi-join on the index.  This replaces a
nested-loop range join between intervals and calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_lookup(calendar: DataFrame) -> DataFrame:
    """(day, n_le): for every civil day from the day before the first trading
    date to the last, the number of trading dates on or before it."""
    bounds = calendar.agg(F.min("date").alias("a"), F.max("date").alias("b"))
    days = bounds.select(F.explode(F.sequence(F.date_sub("a", 1), F.col("b"))).alias("day"))
    marked = days.join(F.broadcast(calendar.select(F.col("date").alias("day"), "day_index")), "day", "left")
    n_le = F.count("day_index").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return marked.select("day", n_le.alias("n_le"), F.min("day").over(Window.partitionBy()).alias("first_day"),
                         F.max("day").over(Window.partitionBy()).alias("last_day"))


def _n_le(df: DataFrame, day: Column, lookup: DataFrame, name: str) -> DataFrame:
    """Attach the count of trading dates <= `day` (clamped to the lookup's span)."""
    lk = F.broadcast(lookup.select(F.col("day").alias(f"_{name}_day"), F.col("n_le").alias(name)))
    span = lookup.select(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    d = df.withColumn("_one", F.lit(1)).join(F.broadcast(span.withColumn("_one", F.lit(1))), "_one").drop("_one")
    d = d.withColumn(f"_{name}_day", F.least(F.greatest(day, F.col("_lo")), F.col("_hi"))).drop("_lo", "_hi")
    return d.join(lk, f"_{name}_day", "left").drop(f"_{name}_day")


def expand_trading_dates(
    df: DataFrame,
    calendar: DataFrame,
    lookup: DataFrame,
    start: Column | None,
    end: Column | None,
    start_inclusive: bool = True,
    end_inclusive: bool = True,
) -> DataFrame:
    """One row per trading date inside [start, end] (bounds as chosen) for each input row.

    A NULL or missing `start` means the first trading date, a NULL or missing
    `end` the last.
    """
    n_days = calendar.agg(F.count("*").alias("_n_days"))
    d = df.withColumn("_one", F.lit(1)).join(F.broadcast(n_days.withColumn("_one", F.lit(1))), "_one").drop("_one")
    if start is not None:
        s = start if start_inclusive else F.date_add(start, 1)
        d = _n_le(d, F.date_sub(s, 1), lookup, "_lo_n")
        d = d.withColumn("_lo_idx", F.when(start.isNull(), F.lit(1)).otherwise(F.col("_lo_n") + 1))
    else:
        d = d.withColumn("_lo_idx", F.lit(1)).withColumn("_lo_n", F.lit(0))
    if end is not None:
        e = end if end_inclusive else F.date_sub(end, 1)
        d = _n_le(d, e, lookup, "_hi_n")
        d = d.withColumn("_hi_idx", F.when(end.isNull(), F.col("_n_days")).otherwise(F.col("_hi_n")))
    else:
        d = d.withColumn("_hi_idx", F.col("_n_days")).withColumn("_hi_n", F.lit(0))
    d = d.filter(F.col("_lo_idx") <= F.col("_hi_idx"))
    d = d.withColumn("day_index", F.explode(F.sequence("_lo_idx", "_hi_idx")))
    d = d.drop("_lo_idx", "_hi_idx", "_lo_n", "_hi_n", "_n_days")
    return d.join(F.broadcast(calendar.select("day_index", "date")), "day_index").drop("day_index")
