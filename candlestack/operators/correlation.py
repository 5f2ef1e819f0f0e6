"""The pairs whose daily returns move most alike.

Every pair of symbols is compared, but never as a row: symbols are dealt into blocks of a
few hundred, and a task correlates two blocks with a handful of matrix products
and passes on only the best neighbours of each symbol.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.operators import daily
from candlestack.sources.workspace import stored

NEIGHBOURS = 5
LEAST_DAYS = 30
BLOCK = 500
# Correlations that agree in so many places count as equal.
PLACES = 6


def return_series(fact: DataFrame) -> DataFrame:
    """Per symbol its known daily returns: arrays of ``days`` since the epoch and of ``returns``.

    Each market and interval has returns of its own; of several on a date, the first by
    market, then interval, counts."""
    returns = daily.agg_daily_per_series(fact).where("return_1d is not null")
    chosen = returns.groupBy("symbol", "date").agg(F.min_by("return_1d", F.struct("market", "interval")).alias("r"))
    listed = chosen.groupBy("symbol").agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "r")).alias("each"))
    return listed.select("symbol", F.col("each.day").alias("days"), F.col("each.r").alias("returns"))


def _matrix(rows: pd.DataFrame, first: int, n_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Returns by symbol and day, centred per symbol, with 0 for unknown ones; and which are known."""
    x, known = np.zeros((len(rows), n_days)), np.zeros((len(rows), n_days))
    for i, (days, returns) in enumerate(zip(rows["days"], rows["returns"], strict=True)):
        x[i, days - first], known[i, days - first] = returns - returns.mean(), 1
    return x, known


def correlations(x: np.ndarray, x_known: np.ndarray, y: np.ndarray, y_known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``x`` with each of ``y`` over the days that both know, and the number
    of these; NaN where a row has one value on all of them."""
    n = x_known @ y_known.T
    sum_x, sum_y = x @ y_known.T, x_known @ y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x = (x * x) @ y_known.T - sum_x**2 / n
        spread_y = x_known @ (y * y).T - sum_y**2 / n
        r = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    # Where next to nothing is left of a row's spread, look whether it varies at all.
    small_x = spread_x <= 1e-9 * (x * x).sum(1)[:, None]
    small_y = spread_y <= 1e-9 * (y * y).sum(1)[None, :]
    for i, j in zip(*np.nonzero((small_x | small_y) & (n >= LEAST_DAYS)), strict=True):
        both = (x_known[i] * y_known[j]) > 0
        a, b = x[i, both], y[j, both]
        r[i, j] = np.nan if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]
    return np.clip(r, -1, 1), n.astype(np.int64)


def nearest_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The best neighbours that the symbols of one side have on the other."""
    one, other = rows[rows["side"] == 0], rows[rows["side"] == 1]
    names = other["symbol"].to_numpy()
    found = []
    if len(one) and len(other):
        days = np.concatenate(rows["days"].tolist())
        first, n_days = days.min(), days.max() - days.min() + 1
        r, n = correlations(*_matrix(one, first, n_days), *_matrix(other, first, n_days))
        for i, symbol in enumerate(one["symbol"]):
            usable = np.flatnonzero((n[i] >= LEAST_DAYS) & ~np.isnan(r[i]) & (names != symbol))
            best = sorted(usable.tolist(), key=lambda j: (-round(r[i, j], PLACES), names[j]))[:NEIGHBOURS]
            found += [(symbol, names[j], float(r[i, j]), int(n[i, j])) for j in best]
    return pd.DataFrame(found, columns=["symbol", "neighbour", "correlation", "common_days"])


def nearest_pairs(fact: DataFrame) -> DataFrame:
    """Per symbol the ``NEIGHBOURS`` others with the greatest correlation of daily returns.

    Symbols are comparable if they share ``LEAST_DAYS`` dates with a return and neither has
    one value on all of them.  Ranks go by the correlation rounded to ``PLACES``, then by the
    neighbour's name.  A symbol without a comparable other gives no row.
    """
    series = stored(return_series(fact).where("symbol is not null"), "return-series")
    n_blocks = -(-series.count() // BLOCK) or 1
    dealt = series.withColumn("own", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    sides = dealt.select(F.col("own").alias("a"), others.alias("b"), F.lit(0).alias("side"), *series.columns).unionByName(
        dealt.select(others.alias("a"), F.col("own").alias("b"), F.lit(1).alias("side"), *series.columns)
    )
    near = sides.groupBy("a", "b").applyInPandas(
        nearest_in_block, "symbol string, neighbour string, correlation double, common_days bigint"
    )
    best = Window.partitionBy("symbol").orderBy(F.desc(F.round("correlation", PLACES)), "neighbour")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEIGHBOURS).select(
        "symbol", "rank", "neighbour", "correlation", "common_days"
    )
