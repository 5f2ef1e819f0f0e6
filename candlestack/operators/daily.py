"""Daily KPIs: rollup of bars to UTC days, then per-series window KPIs.

Plan shape: scan -> partial aggregate -> shuffle on the day key -> final
aggregate -> shuffle on the series key -> one sort -> all windows.  Windows
run on daily rows only (a few hundred per symbol and year), never on the
hourly table, so a symbol holding a large share of the bars is collapsed by
the map-side partial aggregate before any window sees it.

Series rules: frames count rows, not calendar days, missing dates are not
filled, and a series is keyed on ``symbol`` alone by default (market and
interval only break date ties).  ``series_keys`` makes each symbol, market
and interval its own series instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.functions import (
    last_non_null_by,
    nan_to_null,
    rolling_with_min_count,
    utc_date,
)

SYMBOL_SERIES = ("symbol",)
PER_MARKET_SERIES = ("symbol", "market", "interval")
GROUP_KEYS = ["symbol", "market", "interval", "date"]


def value_traded_hour(fact: DataFrame) -> DataFrame:
    """Adds each bar's turnover proxy ``close * volume_base`` (NaN as null).

    This is neither daily close times daily volume nor the stored
    ``quote_asset_volume``; it is what the daily ``value_traded`` sums."""
    return fact.withColumn(
        "value_traded_hour", nan_to_null("close") * nan_to_null("volume_base")
    )


def daily_rollup(fact: DataFrame) -> DataFrame:
    """One row per symbol, market, interval and UTC date with at least one bar.

    ``close`` is the last non-null close by open time (equal times go to the
    greater close); volume, turnover and trades are summed with missing values
    as 0.  Repeated bars count every time: duplicates are reported by the
    quality job, never removed here.  Bars without an open time are ignored.
    """
    t = F.col("open_time_utc")
    close = nan_to_null("close")
    volume = nan_to_null("volume_base")
    bars = fact.where(t.isNotNull()).select(
        "symbol",
        "market",
        "interval",
        utc_date(t).alias("date"),
        t.alias("t"),
        close.alias("close"),
        volume.alias("volume_base"),
        (close * volume).alias("value_traded_hour"),
        "trades_count",
    )
    daily = bars.groupBy(*GROUP_KEYS).agg(
        last_non_null_by("close", "t").alias("close"),
        F.coalesce(F.sum("volume_base"), F.lit(0.0)).alias("volume_base"),
        F.coalesce(F.sum("value_traded_hour"), F.lit(0.0)).alias("value_traded"),
        F.sum("trades_count").alias("trades_count"),
    )
    return daily.select(*S.DAILY_ROLLUP_COLUMNS)


def series_window(series_keys: Sequence[str] = SYMBOL_SERIES) -> WindowSpec:
    """Row-ordered window of one series: by date, then market and interval."""
    order = ["date"] + [k for k in ("market", "interval") if k not in series_keys]
    return Window.partitionBy(*series_keys).orderBy(*order)


def _return_1d(w: WindowSpec) -> Column:
    # try_divide: a zero previous close gives a null return, not an error.
    return F.try_divide(F.col("close"), F.lag("close").over(w)) - 1


def _drawdown(w: WindowSpec) -> Column:
    peak = F.max("close").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.try_divide(F.col("close"), peak) - 1


def with_daily_kpis(
    daily: DataFrame,
    series_keys: Sequence[str] = SYMBOL_SERIES,
    keep_drawdown: bool = False,
) -> DataFrame:
    """Adds return_1d, vol_7d, drawdown and max_dd_30d to daily rollup rows.

    * return_1d: close over the previous row's close, minus 1; null on the
      first row, on a null close on either side, and on a zero previous close.
    * vol_7d: sample deviation of the non-null returns over this and the 6
      previous rows; null with fewer than 3 of them.  Not annualised.
    * drawdown: close over the highest close since the series began, minus
      1.  The peak is never reset.
    * max_dd_30d: least drawdown over this and the 29 previous rows; null with
      fewer than 5 of them.  Not a peak-to-trough within 30 days.

    All windows share one partitioning and one sort.
    """
    w = series_window(series_keys)
    vol_frame = w.rowsBetween(-(S.VOL_WINDOW - 1), Window.currentRow)
    dd_frame = w.rowsBetween(-(S.DRAWDOWN_WINDOW - 1), Window.currentRow)
    out = (
        daily.withColumn("return_1d", _return_1d(w))
        .withColumn("drawdown", _drawdown(w))
        .withColumn(
            "vol_7d",
            rolling_with_min_count(F.stddev_samp, "return_1d", vol_frame, S.VOL_MIN_PERIODS),
        )
        .withColumn(
            "max_dd_30d",
            rolling_with_min_count(F.min, "drawdown", dd_frame, S.DRAWDOWN_MIN_PERIODS),
        )
    )
    cols = list(S.AGG_DAILY_COLUMNS) + (["drawdown"] if keep_drawdown else [])
    return out.select(*cols)


def agg_daily(fact: DataFrame, series_keys: Sequence[str] = SYMBOL_SERIES) -> DataFrame:
    """The published daily KPI table (11 columns) from stored bars."""
    return with_daily_kpis(daily_rollup(fact), series_keys)


def agg_daily_per_series(fact: DataFrame) -> DataFrame:
    """Daily KPIs with each symbol, market and interval as its own series, so
    windows never mix two markets or intervals of one symbol."""
    return agg_daily(fact, PER_MARKET_SERIES)


def return_1d(fact: DataFrame) -> DataFrame:
    """Per symbol and day, the simple return against the previous daily close."""
    daily = daily_rollup(fact)
    return daily.select(
        "date", "symbol", "market", "interval", _return_1d(series_window()).alias("return_1d")
    )


def vol_7d(fact: DataFrame) -> DataFrame:
    """Per symbol and day, the 7-row rolling sample deviation of returns."""
    return with_daily_kpis(daily_rollup(fact)).select(
        "date", "symbol", "market", "interval", "vol_7d"
    )


def drawdown(fact: DataFrame) -> DataFrame:
    """Per symbol and day, close relative to its running peak, minus one."""
    daily = daily_rollup(fact)
    return daily.select(
        "date", "symbol", "market", "interval", _drawdown(series_window()).alias("drawdown")
    )


def max_dd_30d(fact: DataFrame) -> DataFrame:
    """Per symbol and day, the worst drawdown over the last 30 daily rows."""
    return with_daily_kpis(daily_rollup(fact)).select(
        "date", "symbol", "market", "interval", "max_dd_30d"
    )
