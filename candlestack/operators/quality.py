"""Data-quality report: hour coverage, duplicates and completeness per symbol.

Rules kept from the original report, on purpose:

* the span is each symbol's own first to last bar hour, so leading and
  trailing gaps are invisible;
* the step is one hour whatever the interval label says;
* distinct bar times are *not* truncated to the hour, while the span is, so
  off-grid or sub-hour bars can make ``missing_hours`` negative and the
  completeness exceed 100 -- nothing is clamped;
* a row without a time counts as a duplicate row.

Plan shape: the exact distinct count is planned as a two-level aggregate,
first on (symbol, time) and then on symbol, both with map-side partial
aggregation; a symbol holding a third of all rows is spread over the
(symbol, time) shuffle and reaches the second level already collapsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions import hour_index, hour_start, normalized_symbol

_MICROS_PER_HOUR = 3_600_000_000


def _span_columns(first: Column, last: Column) -> list[Column]:
    start = hour_start(first)
    end = hour_start(last)
    expected = (
        F.floor(F.unix_micros(end) / _MICROS_PER_HOUR)
        - F.floor(F.unix_micros(start) / _MICROS_PER_HOUR)
        + 1
    ).cast("long")
    return [start.alias("start_utc"), end.alias("end_utc"), expected.alias("expected_hours")]


def coverage_span(fact: DataFrame) -> DataFrame:
    """Per symbol: first and last bar hour and the inclusive hour count."""
    t = F.col("open_time_utc")
    spans = fact.groupBy("symbol").agg(F.min(t).alias("first"), F.max(t).alias("last"))
    return spans.select("symbol", *_span_columns(F.col("first"), F.col("last")))


def duplicate_counts(fact: DataFrame) -> DataFrame:
    """Per symbol: distinct bar times and the rows in excess of them."""
    counts = fact.groupBy("symbol").agg(
        F.count_distinct("open_time_utc").alias("present_unique_hours"),
        F.count(F.lit(1)).alias("rows"),
    )
    return counts.select(
        "symbol",
        "present_unique_hours",
        (F.col("rows") - F.col("present_unique_hours")).alias("duplicate_rows"),
    )


def _quality_from_counts(counts: DataFrame) -> DataFrame:
    span = _span_columns(F.col("first"), F.col("last"))
    with_span = counts.select("symbol", *span, "present_unique_hours", "rows")
    expected, present = F.col("expected_hours"), F.col("present_unique_hours")
    pct = F.bround(F.try_divide(present, expected) * 100.0, 2)
    return with_span.select(
        "symbol",
        "start_utc",
        "end_utc",
        "expected_hours",
        present.cast("long").alias("present_unique_hours"),
        (expected - present).cast("long").alias("missing_hours"),
        (F.col("rows") - present).cast("long").alias("duplicate_rows"),
        # A symbol whose times are all null has no span: 0.0 rather than an error.
        F.coalesce(pct, F.lit(0.0)).alias("completeness_pct"),
    )


def data_quality(fact: DataFrame) -> DataFrame:
    """Per symbol: expected, present, missing and duplicate hours and the
    completeness rate (half-even to 2 places), all markets and intervals
    together."""
    t = F.col("open_time_utc")
    counts = fact.groupBy("symbol").agg(
        F.min(t).alias("first"),
        F.max(t).alias("last"),
        F.count_distinct(t).alias("present_unique_hours"),
        F.count(F.lit(1)).alias("rows"),
    )
    return _quality_from_counts(counts)


def approx_data_quality(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """As :func:`data_quality`, with distinct bar times estimated by
    HyperLogLog++ (default relative standard deviation 1%).

    One aggregation level instead of two: no shuffle on (symbol, time), and
    the sketch merges map-side, so the cost no longer depends on how many
    distinct times a symbol has.  Span fields stay exact."""
    t = F.col("open_time_utc")
    counts = fact.groupBy("symbol").agg(
        F.min(t).alias("first"),
        F.max(t).alias("last"),
        F.approx_count_distinct(t, relative_sd).alias("present_unique_hours"),
        F.count(F.lit(1)).alias("rows"),
    )
    return _quality_from_counts(counts)


def quality_from_time_counts(counts: DataFrame) -> DataFrame:
    """As :func:`data_quality`, from rows counted per (symbol, open_time_utc)
    in column ``n`` (one row per distinct time, null time included) -- the
    state a streaming job keeps instead of the bars themselves."""
    t = F.col("open_time_utc")
    per_symbol = counts.groupBy("symbol").agg(
        F.min(t).alias("first"),
        F.max(t).alias("last"),
        F.count(t).alias("present_unique_hours"),
        F.sum("n").alias("rows"),
    )
    return _quality_from_counts(per_symbol)


def missing_bar_runs(fact: DataFrame) -> DataFrame:
    """Each maximal run of consecutive absent hours inside a symbol's span.

    An hour is present when some bar of the symbol opens in it; coarser bars
    leave the hours after their open absent.  Bars are first reduced to
    distinct (symbol, hour) pairs, so the per-symbol window sees at most one
    row per hour of the span however many bars the symbol has.
    """
    hours = (
        fact.where(F.col("open_time_utc").isNotNull())
        .select("symbol", hour_index("open_time_utc").alias("h"))
        .distinct()
    )
    w = Window.partitionBy("symbol").orderBy("h")
    with_prev = hours.withColumn("prev_h", F.lag("h").over(w))
    gaps = with_prev.where(F.col("h") - F.col("prev_h") > 1)
    micros = F.lit(_MICROS_PER_HOUR)
    return gaps.select(
        "symbol",
        F.timestamp_micros((F.col("prev_h") + 1) * micros).alias("gap_start_utc"),
        F.timestamp_micros((F.col("h") - 1) * micros).alias("gap_end_utc"),
        (F.col("h") - F.col("prev_h") - 1).cast("long").alias("missing_hours"),
    )


def last_bars(fact: DataFrame) -> DataFrame:
    """Per normalised symbol the greatest close time: ``symbol``, ``last_bar_utc``."""
    timed = fact.where(F.col("close_time_utc").isNotNull())
    return timed.groupBy(normalized_symbol("symbol").alias("symbol")).agg(F.max("close_time_utc").alias("last_bar_utc"))


def silent_pairs(last: DataFrame, hours: int = 24) -> DataFrame:
    """Symbols of :func:`last_bars` whose last bar is more than ``hours`` older than the newest of
    all, with the full hours since."""
    # One row per symbol, so that all fit a single window.
    newest = F.max("last_bar_utc").over(Window.partitionBy(F.lit(0)))
    silence = F.unix_micros("newest") - F.unix_micros("last_bar_utc")
    return last.withColumn("newest", newest).where(silence > hours * _MICROS_PER_HOUR).select(
        "symbol", "last_bar_utc", F.floor(silence / _MICROS_PER_HOUR).cast("long").alias("silent_hours")
    )


def quality_summary(quality: DataFrame) -> DataFrame:
    """Per-symbol quality rows plus one overall row (symbol null, is_total
    true).  Counts are summed skipping nulls; the overall completeness is a
    ratio of sums, not an average of rates."""
    counts = ("expected_hours", "present_unique_hours", "missing_hours", "duplicate_rows")
    # Every row counts for its symbol and for the total; a row without counts makes
    # sure that there is a total.
    total = F.struct(F.lit(None).cast("string").alias("symbol"), F.lit(1).alias("g"))
    own = F.struct(F.col("symbol"), F.lit(0).alias("g"))
    none = quality.sparkSession.range(1).select(
        total.alias("k"), *[F.lit(None).cast("long").alias(c) for c in counts]
    )
    rolled = quality.select(F.explode(F.array(own, total)).alias("k"), *counts).unionByName(none)
    rolled = rolled.groupBy("k.symbol", "k.g").agg(
        F.sum("expected_hours").alias("expected_hours"),
        F.sum("present_unique_hours").alias("present_unique_hours"),
        F.sum("missing_hours").alias("missing_hours"),
        F.sum("duplicate_rows").alias("duplicate_rows"),
    )
    expected, present = F.col("expected_hours"), F.col("present_unique_hours")
    pct = F.bround(F.try_divide(present, expected) * 100.0, 2)
    return rolled.select(
        F.when(F.col("g") == 0, F.col("symbol")).alias("symbol"),
        (F.col("g") == 1).alias("is_total"),
        expected.cast("long").alias("expected_hours"),
        present.cast("long").alias("present_unique_hours"),
        F.col("missing_hours").cast("long").alias("missing_hours"),
        F.col("duplicate_rows").cast("long").alias("duplicate_rows"),
        F.coalesce(pct, F.lit(0.0)).alias("completeness_pct"),
    )


__all__ = [
    "approx_data_quality",
    "coverage_span",
    "data_quality",
    "duplicate_counts",
    "last_bars",
    "missing_bar_runs",
    "quality_from_time_counts",
    "quality_summary",
    "silent_pairs",
]
