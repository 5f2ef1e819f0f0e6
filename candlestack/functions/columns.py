"""Column expressions: time buckets, symbol split, rolling and z-score helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen.  Time bucketing is done on epoch microseconds rather than with
``to_date`` / ``date_trunc`` so that results never depend on the session time
zone: a bar's day and hour are always its UTC day and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that comparisons and sums skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def hour_index(ts: str | Column) -> Column:
    """Whole hours since the epoch (floored), as a long."""
    return F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR)


def hour_start(ts: str | Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(hour_index(ts) * _MICROS_PER_HOUR)


def utc_millis(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(_col(ts))


def last_non_null_by(value: str | Column, order: str | Column) -> Column:
    """Aggregate: the value of the row with the greatest ``order`` among rows
    whose value is not null; equal orders go to the greater value."""
    v, o = _col(value), _col(order)
    return F.max(F.when(v.isNotNull(), F.struct(o.alias("o"), v.alias("v"))))["v"]


def rolling_with_min_count(agg, c: str | Column, frame: WindowSpec, min_count: int) -> Column:
    """Rolling aggregate over a row frame that is null unless the frame holds
    at least ``min_count`` non-null values (pandas' ``min_periods``)."""
    x = _col(c)
    return F.when(F.count(x).over(frame) >= min_count, agg(x).over(frame))


def guarded_zscore(c: str | Column, partition: WindowSpec) -> Column:
    """Whole-partition z-score of a metric, nulls counted as 0.

    ``(x - mean) / sample deviation``; 0 when the deviation is 0 or undefined
    (a constant or one-row series)."""
    x = F.coalesce(_col(c), F.lit(0.0))
    z = F.try_divide(x - F.avg(x).over(partition), F.stddev_samp(x).over(partition))
    return F.coalesce(z, F.lit(0.0))


def base_asset(symbol: str | Column) -> Column:
    """Naive base asset of a pair code.

    A code ending in ``USDC`` loses *every* occurrence of ``USDC``; any other
    code loses its last four characters.  So ``ETHBTC`` gives ``ET`` and
    ``USDCUSDC`` an empty string: the split does not know real asset codes.
    """
    s = _col(symbol)
    before_last_four = F.substring(s, F.lit(1), F.greatest(F.char_length(s) - 4, F.lit(0)))
    return F.when(s.endswith("USDC"), F.replace(s, F.lit("USDC"), F.lit(""))).otherwise(
        before_last_four
    )


def quote_asset(symbol: str | Column) -> Column:
    """Naive quote asset: ``USDC`` for codes ending in it, else the last four
    characters (the whole code when it is shorter)."""
    s = _col(symbol)
    return F.when(s.endswith("USDC"), F.lit("USDC")).otherwise(F.right(s, F.lit(4)))


def normalized_symbol(symbol: str | Column) -> Column:
    """Canonical spelling of a pair code: surrounding white space removed and
    letters upper-cased (Unicode rules)."""
    trimmed = F.regexp_replace(_col(symbol), r"(?U)^\s+|\s+$", "")
    return F.upper(trimmed)
