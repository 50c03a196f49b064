"""Column expressions: normalisation, clipping and rounding.

All of these stay JVM-side so they compile into whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_ticker(c) -> Column:
    """Trim surrounding white space and upper-case a symbol."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def trimmed(c) -> Column:
    """Trim surrounding white space, keeping case."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value is kept."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clip(c, lo, hi) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (plain least/greatest skip NULLs)."""
    c = _col(c)
    lo = lo if isinstance(lo, Column) else F.lit(lo)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(c, lo), hi))


def title_case(c) -> Column:
    """Each white-space separated word with a capital first letter, rest lower case."""
    return F.initcap(F.lower(trimmed(c)))


def round_half_up(c, digits: int) -> Column:
    """Half-up rounding to `digits` decimals (Spark's `round` is half-up)."""
    return F.round(_col(c), digits)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def safe_div(num, den) -> Column:
    """Division that yields NULL for a zero or NULL divisor."""
    return F.try_divide(_col(num), _col(den))


def spread_groups(df, keys):
    """Hash-partition `df` by `keys` into twice the session's shuffle-partition count.

    Grouped pandas functions are CPU-bound per group while their input is
    often small in bytes; adaptive execution would coalesce such a shuffle
    into a few partitions and run the groups nearly serially.  An explicit
    partition count is kept as given, and the following grouping by the same
    keys needs no further shuffle.  The count differs from the session's own:
    with an equal one, Spark drops this step where a join or window has already
    shuffled by `keys`, and coalesces that earlier shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(2 * n, *keys)
