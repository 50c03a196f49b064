"""Column-expression helpers shared by every operator."""

from quantweave.functions.columns import (
    clean_ticker,
    clip,
    nan_to_null,
    round_half_up,
    title_case,
    utc_date,
)
