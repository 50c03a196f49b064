"""Reference data: security master, current positions, portfolio settings, desk views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantweave.functions.columns import clean_ticker, title_case, utc_date

# Defaults used when a portfolio leaves a setting null.
DEFAULT_RISK_FREE_RATE = 0.04
DEFAULT_MAX_VOLATILITY = 0.225
DEFAULT_MIN_WEIGHT = 0.01
DEFAULT_MAX_WEIGHT = 0.25
DEFAULT_SLIPPAGE = 0.001
DEFAULT_BENCHMARK = "MKX"
# Market capitalisation assumed for a ticker the security master does not know.
UNKNOWN_MARKET_CAP = 5e11
# Of two views, the one that is greater in these columns, from the first on, replaces the other.
VIEW_ORDER = ["as_of", "submitted_at", "view_id", "view", "confidence", "trend_up"]


def security_master(securities: DataFrame) -> DataFrame:
    """One row per normalised ticker with canonical sector and resolved market cap.

    market_cap_resolved: reported cap, else shares outstanding (1e9 when
    unknown) times the current price, else the market price, else 100.
    """
    s = securities.select(
        clean_ticker("ticker").alias("ticker"),
        "security_id",
        "name",
        "sector",
        "exchange",
        "market_cap",
        "shares_outstanding",
        "current_price",
        "market_price",
        "delisted_on",
        "updated_at",
    )
    # Latest snapshot wins, then the largest id: a struct maximum, aggregated
    # partially before the shuffle.
    keep = ["security_id", "name", "sector", "exchange", "market_cap", "shares_outstanding",
            "current_price", "market_price", "delisted_on"]
    s = s.groupBy("ticker").agg(F.max(F.struct("updated_at", *keep)).alias("r")).select(
        "ticker", *[F.col(f"r.{c}").alias(c) for c in keep]
    )
    sector = title_case("sector")
    resolved = F.coalesce(
        F.col("market_cap"),
        F.coalesce(F.col("shares_outstanding"), F.lit(1e9))
        * F.coalesce(F.col("current_price"), F.col("market_price"), F.lit(100.0)),
    )
    return s.select(
        "ticker",
        "security_id",
        "name",
        F.when(sector.isNull() | (sector == ""), F.lit("Other")).otherwise(sector).alias("sector"),
        "exchange",
        resolved.alias("market_cap_resolved"),
        F.col("delisted_on").isNull().alias("listed"),
    )


def current_positions(holdings: DataFrame) -> DataFrame:
    """Current dollar position per (portfolio, ticker) from the statement log.

    The latest statement wins (ties to the larger amount); a current amount of
    zero or below closes the position.  Exact repeats cannot change a maximum,
    so they need no separate de-duplication.
    """
    h = holdings.filter(F.col("amount").isNotNull()).select(
        "portfolio_id", clean_ticker("ticker").alias("ticker"), "recorded_at", "amount"
    )
    cur = h.groupBy("portfolio_id", "ticker").agg(F.max(F.struct("recorded_at", "amount")).alias("c"))
    return cur.select("portfolio_id", "ticker", "c.amount", "c.recorded_at").filter(F.col("amount") > 0)


def market_cap_resolution(positions: DataFrame, master: DataFrame) -> DataFrame:
    """Market cap of every currently held ticker; the fixed default when unknown."""
    held = positions.select("ticker").distinct()
    m = master.select("ticker", "market_cap_resolved")
    return held.join(m, "ticker", "left").select(
        "ticker",
        F.coalesce(F.col("market_cap_resolved"), F.lit(UNKNOWN_MARKET_CAP)).alias("market_cap"),
        F.when(F.col("market_cap_resolved").isNull(), F.lit("default")).otherwise(F.lit("master")).alias("source"),
    )


def portfolio_settings(portfolios: DataFrame) -> DataFrame:
    """Per-portfolio optimisation settings with defaults filled in."""
    bench = clean_ticker("benchmark")
    return portfolios.select(
        "portfolio_id",
        F.when(bench.isNull() | (bench == ""), F.lit(DEFAULT_BENCHMARK)).otherwise(bench).alias("benchmark"),
        F.coalesce("risk_free_rate", F.lit(DEFAULT_RISK_FREE_RATE)).alias("rf"),
        F.coalesce("max_volatility", F.lit(DEFAULT_MAX_VOLATILITY)).alias("max_vol"),
        F.coalesce("min_weight", F.lit(DEFAULT_MIN_WEIGHT)).alias("lo"),
        F.coalesce("max_weight", F.lit(DEFAULT_MAX_WEIGHT)).alias("hi"),
        F.coalesce("slippage", F.lit(DEFAULT_SLIPPAGE)).alias("slippage"),
    )


def valid_views(views: DataFrame) -> DataFrame:
    """Views with a value and a confidence inside [0, 1], ticker normalised."""
    return views.filter(
        F.col("view").isNotNull()
        & F.col("confidence").isNotNull()
        & (F.col("confidence") >= 0)
        & (F.col("confidence") <= 1)
        & ~F.isnan("view")
        & ~F.isnan("confidence")
    ).withColumn("ticker", clean_ticker("ticker"))


def views_known_at(views: DataFrame, asked: DataFrame, date_col: str = "D") -> DataFrame:
    """Latest valid view known at each asked (`date_col`, ticker), which must be distinct; none without one.

    Known means as_of <= D and the UTC date of submission <= D.  Views and questions of a ticker stand
    in one order by the day from which they count, and the best view so far is carried forward.
    """
    view = F.struct(*VIEW_ORDER)
    known = valid_views(views).select("ticker", F.greatest("as_of", utc_date("submitted_at")).alias("_day"), view.alias("_view"), F.lit(False).alias("_asks"))
    both = known.unionByName(asked.select("ticker", F.col(date_col).alias("_day"), F.lit(None).alias("_view"), F.lit(True).alias("_asks")))
    so_far = Window.partitionBy("ticker").orderBy("_day", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    best = both.withColumn("b", F.max("_view").over(so_far)).where(F.col("_asks") & F.col("b").isNotNull())
    return best.select(F.col("_day").alias(date_col), "ticker", "b.view_id", "b.as_of", "b.view", "b.confidence", "b.trend_up")


def current_views(views: DataFrame, as_of) -> DataFrame:
    """Latest valid view per ticker known at the date `as_of` (a literal)."""
    v = valid_views(views).withColumn("_sub", utc_date("submitted_at"))
    d = F.lit(as_of).cast("date")
    v = v.filter((F.col("as_of") <= d) & (F.col("_sub") <= d))
    return _latest_view(v, ["ticker"])


def _latest_view(v: DataFrame, keys) -> DataFrame:
    """Per key: latest as_of, then latest submission, then largest view_id."""
    best = F.max(F.struct(*VIEW_ORDER)).alias("b")
    return v.groupBy(*keys).agg(best).select(
        *keys, "b.view_id", "b.as_of", "b.view", "b.confidence", "b.trend_up"
    )
