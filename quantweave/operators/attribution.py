"""What made a strategy's value change: the gains of every sector, and trading costs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from quantweave.operators.evaluation import held_targets
from quantweave.operators.held import Span, with_spans
from quantweave.operators.weights import with_sector

COSTS = "Trading Costs"


def gain_attribution(rebalances: DataFrame, current_weights: DataFrame, settings: DataFrame, returns_ffill: DataFrame,
                     calendar: DataFrame, master: DataFrame, benchmark: str = "MKX") -> DataFrame:
    """(portfolio_id, strategy, year, sector, gain): what each sector and trading added to a curve's value.

    A day's value is the value before, times the growth of what was held, less the cost of a
    rebalance on its first day.  A ticker's gain is the value before, times its weight and return.
    All gains of a curve, with costs as the negative sector COSTS, add up to its last value less 1.
    """

    def attribute(portfolio: int, _: int, days: np.ndarray, spans: list[Span]) -> list[tuple]:
        years = days.astype("datetime64[D]").astype("datetime64[Y]").astype(int) + 1970
        value, total = defaultdict(lambda: 1.0), defaultdict(float)
        for span in spans:
            growth = 1 + span.gains.sum(0)
            after = growth.copy()
            after[0] *= 1 - span.rate
            after = value[span.strategy] * after.cumprod()
            before = np.append(value[span.strategy], after[:-1])
            value[span.strategy] = after[-1]
            own, starts = np.unique(years[span.first : span.last], return_index=True)
            gains = np.add.reduceat(span.gains * before, starts, axis=1)
            for sector, row in zip(span.targets["sector"], gains, strict=True):
                for year, gain in zip(own, row, strict=True):
                    total[span.strategy, year, sector] += gain
            if span.rate > 0:
                total[span.strategy, own[0], COSTS] -= before[0] * growth[0] * span.rate
        return [(portfolio, *cause, gain) for cause, gain in total.items()]

    held = with_sector(held_targets(rebalances, current_weights, settings, benchmark), master)
    return with_spans(held, returns_ffill, calendar, attribute, "portfolio_id long, strategy string, year int, sector string, gain double")
