"""Returns on the common trading calendar, growth curves and drawdowns.

The calendar is every date on which any ticker has a price.  It has at most
one row per calendar day, so it is small by construction and is broadcast
wherever it is joined; everything per ticker runs in windows partitioned by
ticker, which reuse the ticker clustering of the clean price table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantweave.functions.columns import spread_groups
from quantweave.functions.skew import salted_join

TRADING_DAYS = 252


def trading_calendar(prices: DataFrame) -> DataFrame:
    """Distinct price dates numbered 1..n in date order (`day_index`).

    The ordering window has no partition key, but its input is the set of
    distinct dates (at most 366 rows per year), never the price rows.
    """
    dates = prices.select("date").distinct()
    return dates.withColumn("day_index", F.row_number().over(Window.orderBy("date")))


def return_panel(prices: DataFrame, calendar: DataFrame | None = None, keys=("ticker",)) -> DataFrame:
    """Daily simple returns per series on the common calendar, with and without fill.

    One row per calendar date strictly after a series' first priced date up to
    its last priced date.  `ret` is NULL when the date or the previous calendar
    date has no price; `ret_ffill` carries the last price forward, so a gap day
    has 0 and the next priced day carries the whole move.

    Gap rows are generated from the index distance between consecutive priced
    rows (`explode(sequence(...))`) and a broadcast lookup, so no dense
    ticker x calendar grid is ever joined.
    """
    keys = list(keys)
    cal = F.broadcast(calendar if calendar is not None else trading_calendar(prices))
    w = Window.partitionBy(*keys).orderBy("day_index")
    p = (
        prices.select(*keys, "date", "price")
        .join(cal, "date")
        .withColumn("prev_index", F.lag("day_index").over(w))
        .withColumn("prev_price", F.lag("price").over(w))
        .filter(F.col("prev_index").isNotNull())
    )
    moved = F.col("price") / F.col("prev_price") - 1
    priced = p.select(
        *keys,
        "date",
        F.when(F.col("prev_index") == F.col("day_index") - 1, moved).alias("ret"),
        moved.alias("ret_ffill"),
    )
    gaps = (
        p.filter(F.col("prev_index") < F.col("day_index") - 1)
        .select(*keys, F.explode(F.sequence(F.col("prev_index") + 1, F.col("day_index") - 1)).alias("day_index"))
        .join(cal, "day_index")
        .select(*keys, "date", F.lit(None).cast("double").alias("ret"), F.lit(0.0).alias("ret_ffill"))
    )
    return priced.unionByName(gaps)


def daily_returns(prices: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Simple returns on the common calendar, gaps left NULL."""
    return return_panel(prices, calendar).select("ticker", "date", "ret")


def daily_returns_ffill(prices: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Simple returns on the common calendar with missing prices carried forward."""
    return return_panel(prices, calendar).select("ticker", "date", F.col("ret_ffill").alias("ret"))


#: Trading days whose returns travel, and are worked on, together.
BLOCK_DAYS = 512
#: Portfolios that share one copy of these returns.
GROUP = 16384


def _complete_spans(returns: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Trading days, packed returns and members with the span on which their whole portfolio has returns.

    A ticker's packed returns are one row: its first day's number and an array with a place for every
    trading day up to its last.  Members come with `_lo` and `_hi`, the latest first and earliest last
    return of their portfolio; portfolios without such a span are left out.
    """
    r = returns.select("ticker", "date", "ret")
    days = r.select("date").distinct().withColumn("day_index", F.row_number().over(Window.orderBy("date")))
    has = F.when(F.col("ret").isNotNull(), F.col("day_index"))
    series = r.join(F.broadcast(days), "date").groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("day_index", "ret"))).alias("_r"),
        F.collect_list(F.when(F.col("ret").isNull(), F.col("day_index"))).alias("_gaps"),
        F.min(has).alias("_first"), F.max(has).alias("_last"),
    ).filter(F.col("_first").isNotNull())
    series = series.select("ticker", F.col("_r")[0]["day_index"].alias("_start"), F.col("_r.ret").alias("_rets"), "_gaps", "_first", "_last")
    spans = members.select("portfolio_id", "ticker").join(series.select("ticker", "_first", "_last"), "ticker", "left").groupBy("portfolio_id").agg(
        F.max("_first").alias("_lo"), F.min("_last").alias("_hi"), F.count("*").alias("_n"), F.count("_first").alias("_n_have"),
    ).filter((F.col("_n") == F.col("_n_have")) & (F.col("_lo") <= F.col("_hi")))
    return days, series, members.join(spans.select("portfolio_id", "_lo", "_hi"), "portfolio_id")


def complete_case_returns(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Member returns on the dates where every member of the portfolio has one.

    `members` is (portfolio_id, ticker).  A series has a row for every
    calendar date between its first and last price, so a portfolio's
    complete dates are the trading days between the latest first and the
    earliest last non-null return of its members, minus the (few) days on
    which some member's return is null.  Both are found before any return is
    fetched; members then meet their ticker's packed returns, and rows are
    made last, so none of them is shuffled.
    """
    days, series, m = _complete_spans(returns, members.select("portfolio_id", "ticker"))
    inside = F.filter("_gaps", lambda d: d.between(F.col("_lo"), F.col("_hi")))
    gaps = m.join(series.select("ticker", "_gaps"), "ticker").select("portfolio_id", F.explode(inside).alias("_gap"))
    gaps = gaps.distinct().groupBy("portfolio_id").agg(F.collect_list("_gap").alias("_missing"))
    m = salted_join(m.join(gaps, "portfolio_id", "left"), series.select("ticker", "_start", "_rets"), "ticker", "portfolio_id")
    # Days are dropped while they are packed: no row is made for them, and none carries the list of them.
    complete = F.array_except(F.sequence("_lo", "_hi"), F.coalesce("_missing", F.array().cast("array<int>")))
    own = F.transform(complete, lambda d: F.struct(d.alias("day_index"), F.get("_rets", d - F.col("_start")).alias("ret")))
    return m.select("portfolio_id", "ticker", F.inline(own)).join(F.broadcast(days), "day_index").select("portfolio_id", "date", "ticker", "ret")


def packed_returns(returns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ticker, block, at, rets): a ticker's returns in each block of BLOCK_DAYS trading days, and (date, day_index).

    `at` has the places of the returns in their block; days without a return have none.
    """
    r = returns.select("ticker", "date", "ret").where("ret is not null")
    days = r.select("date").distinct().withColumn("day_index", F.row_number().over(Window.orderBy("date")) - 1)
    place = F.struct((F.col("day_index") % BLOCK_DAYS).alias("at"), "ret")
    packed = r.join(F.broadcast(days), "date").groupBy("ticker", F.floor(F.col("day_index") / BLOCK_DAYS).cast("int").alias("block")).agg(F.collect_list(place).alias("_r"))
    return packed.select("ticker", "block", F.col("_r.at").alias("at"), F.col("_r.ret").alias("rets")), days


def on_complete_days(returns: DataFrame, members: DataFrame, work: Callable[[Iterator[tuple]], pd.DataFrame], schema: str) -> tuple[DataFrame, DataFrame]:
    """What `work` makes of portfolios on the days on which all their members have a return, and (date, day_index).

    `members`: portfolio_id, ticker and any other columns.  `work` gets one block of days of a group of portfolios:
    each portfolio's row, with its members' values as arrays in order of ticker, the numbers of its complete
    days and the members' returns on them.  Portfolios without such a day in the block are left out.

    A ticker's returns are sent once to each group, and a portfolio's members once to each block, so
    returns are never copied to the members of every portfolio.
    """
    packed, days = packed_returns(returns)
    fields = [c for c in members.columns if c != "portfolio_id"]
    own = members.where("portfolio_id is not null").groupBy("portfolio_id").agg(F.sort_array(F.collect_list(F.struct("ticker", *(c for c in fields if c != "ticker")))).alias("_m"))
    # Blocks are few, so that small tables need several groups to fill all cores.
    groups = max(members.sparkSession.sparkContext.defaultParallelism // 2, members.select("portfolio_id").distinct().count() // GROUP) + 1
    own = own.select("portfolio_id", F.pmod(F.xxhash64("portfolio_id"), F.lit(groups)).cast("int").alias("group"), *(F.col(f"_m.{c}").alias(c) for c in fields))
    asked = own.select("group", F.explode("ticker").alias("ticker")).groupBy("ticker").agg(F.collect_set("group").alias("groups"))
    known = packed.join(asked, "ticker").select(F.explode("groups").alias("of"), F.col("block").alias("days_of"), F.col("ticker").alias("name"), "at", "rets")
    last = days.agg(F.floor(F.max("day_index") / BLOCK_DAYS).cast("int").alias("_last"))  # a single row
    own = own.crossJoin(F.broadcast(last.where("_last is not null"))).withColumn("block", F.explode(F.sequence(F.lit(0), "_last"))).drop("_last")

    def run(key: tuple, own: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        table = np.full((len(known) + 1, BLOCK_DAYS), np.nan)  # the last row stands for tickers without returns
        for row, at, rets in zip(table, known["at"], known["rets"]):
            row[at] = rets
        place = {name: i for i, name in enumerate(known["name"])}

        def complete() -> Iterator[tuple]:
            for row in own.itertuples():
                rets = table[[place.get(name, -1) for name in row.ticker]]
                found = np.flatnonzero(~np.isnan(rets).any(0))
                if len(found):
                    yield row, key[1] * BLOCK_DAYS + found, rets[:, found]

        return work(complete())

    known = spread_groups(known, ["of", "days_of"]).groupBy("of", "days_of")
    return spread_groups(own, ["group", "block"]).groupBy("group", "block").cogroup(known).applyInPandas(run, schema), days


def cumulative_growth(returns: DataFrame, keys=("ticker",), ret_col: str = "ret") -> DataFrame:
    """Running product of (1 + ret) over non-null returns; a NULL return row stays NULL."""
    keys = list(keys)
    run = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    r = F.col(ret_col)
    growth = F.when(r.isNotNull(), F.product(F.coalesce(1 + r, F.lit(1.0))).over(run))
    return returns.select(*keys, "date", growth.alias("growth"))


def drawdown_series(growth: DataFrame, keys=("ticker",), value_col: str = "growth") -> DataFrame:
    """Running peak and drawdown (value - peak) / peak of a growth curve."""
    keys = list(keys)
    run = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    g = growth.filter(F.col(value_col).isNotNull())
    return g.select(
        *keys, "date", F.col(value_col).alias("growth"), F.max(value_col).over(run).alias("peak")
    ).withColumn("drawdown", (F.col("growth") - F.col("peak")) / F.col("peak"))


def percentage_gain(growth: DataFrame, keys=("ticker",)) -> DataFrame:
    """Growth as percentage gain, with the series' final gain on every row."""
    keys = list(keys)
    g = growth.filter(F.col("growth").isNotNull()).withColumn("gain_pct", (F.col("growth") - 1) * 100)
    final = F.max_by("gain_pct", "date").over(Window.partitionBy(*keys))
    return g.select(*keys, "date", "gain_pct", final.alias("final_gain_pct"))


def benchmark_excess_returns(returns: DataFrame, benchmark: str = "MKX") -> DataFrame:
    """Each ticker's return beside the benchmark's on common dates, with the active return.

    The benchmark series has one row per date, so it is broadcast.
    """
    r = returns.filter(F.col("ret").isNotNull())
    b = r.filter(F.col("ticker") == benchmark).select("date", F.col("ret").alias("bench_ret"))
    return r.join(F.broadcast(b), "date").select(
        "ticker", "date", "ret", "bench_ret", (F.col("ret") - F.col("bench_ret")).alias("active")
    )


def factor_returns(returns: DataFrame, factor_defs: DataFrame) -> DataFrame:
    """Long-minus-short factor returns on the dates where every factor has a value.

    Only the factor legs' return rows are read (a semi-join on the few leg
    tickers), and the date filter is a count over (date) against the factor
    count.
    """
    from quantweave.functions.columns import clean_ticker

    # The factor table is a handful of rows; its size rides along as a column.
    defs = factor_defs.select(
        "factor", clean_ticker("long_ticker").alias("long_t"), clean_ticker("short_ticker").alias("short_t")
    ).withColumn("n_factors", F.count("*").over(Window.partitionBy()))
    r = returns.filter(F.col("ret").isNotNull()).select("ticker", "date", "ret")
    legs = defs.select(F.col("long_t").alias("ticker")).union(
        defs.filter(F.col("short_t").isNotNull()).select(F.col("short_t").alias("ticker"))
    ).distinct()
    r = r.join(F.broadcast(legs), "ticker", "left_semi")
    lng = r.withColumnRenamed("ticker", "long_t").withColumnRenamed("ret", "long_ret")
    sht = r.withColumnRenamed("ticker", "short_t").withColumnRenamed("ret", "short_ret")
    f = (
        F.broadcast(defs)
        .join(lng, "long_t")
        .join(sht, ["short_t", "date"], "left")
        .filter(F.col("short_t").isNull() | F.col("short_ret").isNotNull())
        .select("date", "factor", "n_factors",
                (F.col("long_ret") - F.coalesce("short_ret", F.lit(0.0))).alias("ret"))
    )
    return (
        f.withColumn("n", F.count("*").over(Window.partitionBy("date")))
        .filter(F.col("n") == F.col("n_factors"))
        .select("date", "factor", "ret")
    )
