"""Builders of small bar tables for hand-worked cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from candlestack import schemas as S

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def bar(t, close, volume=1.0, symbol="ABCUSDC", interval="1h", trades=1, open_=None,
        high=None, low=None, market="SPOT", close_time="auto"):
    """One fact row; ``t`` is an hour offset from T0 or a datetime (None for no time)."""
    if isinstance(t, (int, float)):
        t = T0 + timedelta(hours=t)
    if close_time == "auto":
        length = timedelta(milliseconds=S.INTERVAL_MS.get(interval, 3_600_000))
        close_time = None if t is None else t + length - timedelta(milliseconds=1)
    f = lambda x: None if x is None else float(x)
    p = f(close) if close is not None else 1.0
    return (t, close_time, symbol, market, interval,
            p if open_ is None else f(open_), p if high is None else f(high),
            p if low is None else f(low), f(close), f(volume), None, trades)


def daily_bars(closes, symbol="ABCUSDC", step_days=1):
    """One bar at noon per day, ``step_days`` apart."""
    return [bar(24 * i * step_days + 12, c, symbol=symbol) for i, c in enumerate(closes)]


def fact_df(spark, rows):
    return spark.createDataFrame(rows, S.FACT_KLINES)
