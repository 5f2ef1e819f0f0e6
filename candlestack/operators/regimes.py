"""Periods in which a pair's price stayed around one level.

Each series of daily closes is cut where that explains it best, by dynamic programming over
all cuts.  A series has one row per day, so every task holds few thousand rows at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.operators import daily

SHORTEST = 7
SERIES = ["symbol", "market", "interval"]
REGIMES_DDL = (
    "symbol string, market string, interval string, regime int, start_date date, end_date date, "
    "days bigint, level double"
)


def best_cuts(x: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Starts of the periods, the first being 0.

    Least total of squared distances from the periods' means and a penalty of ``2 * v * ln(n)`` per
    period, ``v`` being the sample variance.  Equal totals go to fewer periods, then
    to the earlier first differing cut.
    """
    n = len(x)
    if n < 2 * shortest or x.min() == x.max():
        return [0]
    x = x - x.mean()
    penalty = 2 * x.var(ddof=1) * np.log(n)
    # Totals that differ by rounding alone are equal.
    tolerance = 1e-11 * float(x @ x)
    sums, squares = (np.append(0, np.cumsum(v)) for v in (x, x * x))
    # From the end on: the least total of each rest, its number of periods and its first cut.
    total, periods, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[n] = 0
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        totals = np.maximum(spread, 0) + penalty + total[ends]
        best = np.flatnonzero(totals <= totals.min() + tolerance)
        chosen = best[np.argmin(periods[ends[best]])]  # the earliest of those with the fewest
        total[i], periods[i], following[i] = totals[chosen], periods[ends[chosen]] + 1, ends[chosen]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def regimes_of_series(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date")
    x = np.log(rows["close"].to_numpy())
    starts = best_cuts(x)
    ends = [*starts[1:], len(x)]
    dates = rows["date"].to_numpy()
    return pd.DataFrame({
        **{c: rows[c].iloc[0] for c in SERIES},
        "regime": np.arange(1, len(starts) + 1, dtype=np.int32),
        "start_date": dates[starts],
        "end_date": dates[np.array(ends) - 1],
        "days": np.array(ends) - starts,
        "level": [float(np.exp(x[a:b].mean())) for a, b in zip(starts, ends, strict=True)],
    })


def price_regimes(fact: DataFrame) -> DataFrame:
    """Per symbol, market and interval the periods of its daily closes: ``regime`` from 1, first and
    last date, number of days with a close, and ``level``, the geometric mean close.

    Days without a close above 0 are left out.  A series with fewer than two shortest
    periods, or with one close throughout, is one period.
    """
    closes = daily.daily_rollup(fact).where(F.col("close") > 0).select(*SERIES, "date", "close")
    return closes.groupBy(*SERIES).applyInPandas(regimes_of_series, REGIMES_DDL)
