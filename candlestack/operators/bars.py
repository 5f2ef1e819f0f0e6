"""Operators on the stored bar table: filters, union, clean-up and checks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.functions import hour_start
from candlestack.operators.joins import join_small

BAR_KEY = ["symbol", "market", "interval", "open_time_utc"]
# The key in the order in which bar tables are stored: bars grouped by it need no other sort.
STORED_KEY = ["symbol", "open_time_utc", "market", "interval"]
PRICES = ("open", "high", "low", "close")


def epoch_micros(instant: datetime) -> int:
    """Epoch microseconds of an instant; naive datetimes are taken as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def timestamp_literal(instant: datetime) -> Column:
    """A timestamp literal for an instant (naive datetimes are UTC), built
    from epoch microseconds so the session time zone does not shift it."""
    return F.timestamp_micros(F.lit(epoch_micros(instant)))


def filter_symbols(fact: DataFrame, symbols: Iterable[str]) -> DataFrame:
    """Keeps the bars of the given symbols (exact strings).  The predicate is
    pushed down to the Parquet scan."""
    return fact.where(F.col("symbol").isin(list(symbols)))


def filter_lookback(
    fact: DataFrame, as_of: datetime, days_back: int = S.DEFAULT_DAYS_BACK
) -> DataFrame:
    """Keeps bars opening in ``[as_of - days_back * 24h, as_of]``, both bounds
    included; bars without an open time are dropped.  A range predicate on
    the scan column, so Parquet row groups outside the window are skipped."""
    end = epoch_micros(as_of)
    start = end - days_back * 86_400_000_000
    t = F.col("open_time_utc")
    return fact.where(
        t.between(F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end)))
    )


def filter_tracked_symbols(fact: DataFrame, tracked: DataFrame) -> DataFrame:
    """Keeps bars whose symbol is on any user list, compared exactly.  A bar
    appears once however many entries match it (a semi join); the list side
    is broadcast when its stored size allows."""
    listed = tracked.select("symbol").distinct()
    return join_small(fact, listed, ["symbol"], "left_semi").select(*S.FACT_COLUMNS)


def union_batches(*facts: DataFrame) -> DataFrame:
    """Stacks fact batches into one table, keeping every repeat (UNION ALL)."""
    if not facts:
        raise ValueError("union_batches needs at least one table")
    out = facts[0].select(*S.FACT_COLUMNS)
    for f in facts[1:]:
        out = out.unionByName(f.select(*S.FACT_COLUMNS))
    return out


def dedup_fact_klines(fact: DataFrame) -> DataFrame:
    """One row per bar key (symbol, market, interval, open time); rows without
    a time are dropped.  Exact repeats collapse; of a revised bar one whole
    input row is kept, never a mix of columns.

    Planned as an aggregate on the key with map-side partial aggregation, so
    duplicates are removed before the shuffle and a hot symbol spreads over
    its many distinct times."""
    timed = fact.where(F.col("open_time_utc").isNotNull())
    return timed.dropDuplicates(BAR_KEY).select(*S.FACT_COLUMNS)


def _interval_micros() -> Column:
    """Bar length of the row's interval label in microseconds; null if unknown."""
    expr = F
    for label, ms in S.INTERVAL_MS.items():
        expr = expr.when(F.col("interval") == label, F.lit(ms * 1000).cast("long"))
    return expr


def with_bar_check(fact: DataFrame) -> DataFrame:
    """Adds ``reason``: the first bar rule the row breaks, or null.

    Rules in order: null_time, interval (unknown label), off_grid (open time
    not a whole number of interval lengths since the epoch), close_time (not
    open + length - 1 ms), null_price (null or NaN open/high/low/close),
    zero_price (any of them <= 0), range (high below max(open, close) or low
    above min(open, close)), volume (null, NaN or negative base volume).
    """
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    length_us = _interval_micros()
    open_us = F.unix_micros(F.col("open_time_utc"))
    close_us = F.unix_micros(F.col("close_time_utc"))
    off_grid = F.pmod(open_us, length_us) != 0
    bad_close = close_us != open_us + length_us - 1000
    null_price = F.lit(False)
    zero_price = F.lit(False)
    for x in (o, h, l, c):
        null_price = null_price | x.isNull() | F.isnan(x)
        zero_price = zero_price | (x <= 0)
    vol = F.col("volume_base")
    reason = (
        F.when(F.col("open_time_utc").isNull() | F.col("close_time_utc").isNull(), "null_time")
        .when(length_us.isNull(), "interval")
        .when(off_grid, "off_grid")
        .when(bad_close, "close_time")
        .when(null_price, "null_price")
        .when(zero_price, "zero_price")
        .when((h < F.greatest(o, c)) | (l > F.least(o, c)), "range")
        .when(vol.isNull() | F.isnan(vol) | (vol < 0), "volume")
    )
    return fact.withColumn("reason", reason)


def ordered_head(df: DataFrame, order: Sequence[str | Column], n: int | None = None) -> DataFrame:
    """Puts a table in its published order, optionally keeping the first n rows
    (planned as a top-k, not a full sort, when n is given)."""
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out


def preview_fact(fact: DataFrame, n: int = 3) -> DataFrame:
    """First n bars by symbol, then open time with null times last."""
    return ordered_head(fact, [F.col("symbol").asc(), F.col("open_time_utc").asc_nulls_last()], n)


def resample_hourly(fact: DataFrame) -> DataFrame:
    """Bars of an hour or less as bars of UTC hours, one series per stored interval.

    The first and last known price of the hour open and close it; bars at the same time
    go to the greater price.  NaN counts as null.  Repeated bars count every time in the sums."""
    at = F.col("open_time_utc")
    hour = hour_start(at)
    known = {c: F.when(~F.isnan(c), F.col(c)) for c in (*PRICES, "volume_base", "quote_asset_volume")}
    first = F.min(F.when(known["open"].isNotNull(), F.struct(at, (-known["open"]).alias("price"))))
    last = F.max(F.when(known["close"].isNotNull(), F.struct(at, known["close"].alias("price"))))
    total = lambda c: F.coalesce(F.sum(known[c]), F.lit(0.0)).alias(c)
    hourly = fact.where(F.col("interval").isin("1s", "15m", "1h") & at.isNotNull()).groupBy(
        "symbol", "market", F.col("interval").alias("source_interval"), hour.alias("hour")
    ).agg(
        (-first["price"]).alias("open"), F.max(known["high"]).alias("high"), F.min(known["low"]).alias("low"),
        last["price"].alias("close"), total("volume_base"), total("quote_asset_volume"),
        F.coalesce(F.sum("trades_count"), F.lit(0)).alias("trades_count"),
    )
    return hourly.select(
        F.col("hour").alias("open_time_utc"),
        (F.col("hour") + F.expr("interval 3599.999 seconds")).alias("close_time_utc"),
        "symbol", "market", F.lit("1h").alias("interval"), "source_interval",
        *PRICES, "volume_base", "quote_asset_volume", "trades_count",
    )


__all__ = [
    "BAR_KEY",
    "STORED_KEY",
    "dedup_fact_klines",
    "epoch_micros",
    "filter_lookback",
    "filter_symbols",
    "filter_tracked_symbols",
    "ordered_head",
    "preview_fact",
    "timestamp_literal",
    "union_batches",
    "with_bar_check",
    "resample_hourly",
]
