"""Planning downloads: request slices, resume cursors and gap refills.

The bar service returns at most ``limit`` bars per answer.  Instead of a
serial cursor loop, a range is cut beforehand into disjoint slices of at most
``limit`` bars each, so one request per slice suffices and slices can be
fetched in parallel (see :mod:`candlestack.sources.fetch`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.operators.bars import epoch_micros
from candlestack.sources.pages import check_pages, records


def slice_range(start_ms: Column, end_ms: Column, limit: int, step_ms: int | Column) -> Column:
    """Array of (slice_start_ms, slice_end_ms) structs cutting the inclusive
    range [start_ms, end_ms] into disjoint slices of at most ``limit`` steps.
    An empty array when start > end."""
    width = F.lit(step_ms).cast("long") * limit
    starts = F.when(start_ms <= end_ms, F.sequence(start_ms, end_ms, width))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<long>")),
        lambda s: F.struct(
            s.alias("slice_start_ms"), F.least(s + (width - 1), end_ms).alias("slice_end_ms")
        ),
    )


def plan_request_slices(
    tracked: DataFrame,
    as_of: datetime,
    days_back: int = S.DEFAULT_DAYS_BACK,
    limit: int = S.DEFAULT_PAGE_LIMIT,
    step_ms: int = S.MS_PER_HOUR,
    list_name: str = "core",
) -> DataFrame:
    """Request slices for every distinct symbol on a list (taken exactly as
    typed) over the look-back range ending at ``as_of``."""
    end_ms = epoch_micros(as_of) // 1000
    start_ms = end_ms - days_back * S.MS_PER_DAY
    symbols = tracked.where(F.col("list_name") == list_name).select("symbol").distinct()
    slices = symbols.select(
        "symbol",
        F.explode(slice_range(F.lit(start_ms), F.lit(end_ms), limit, step_ms)).alias("s"),
    )
    return slices.select("symbol", "s.slice_start_ms", "s.slice_end_ms")


def plan_gap_requests(
    runs: DataFrame, limit: int = S.DEFAULT_PAGE_LIMIT, step_ms: int = S.MS_PER_HOUR
) -> DataFrame:
    """Request slices that refill each run of missing hours.  A run covers
    its first hour's first millisecond to its last hour's last millisecond."""
    first = F.unix_millis(F.col("gap_start_utc"))
    last = F.unix_millis(F.col("gap_end_utc")) + (S.MS_PER_HOUR - 1)
    slices = runs.select("symbol", F.explode(slice_range(first, last, limit, step_ms)).alias("s"))
    return slices.select("symbol", "s.slice_start_ms", "s.slice_end_ms")


def plan_catch_up_requests(
    fact: DataFrame,
    tracked: DataFrame,
    as_of: datetime,
    days_back: int = S.DEFAULT_DAYS_BACK,
    limit: int = S.DEFAULT_PAGE_LIMIT,
    list_name: str = "core",
) -> DataFrame:
    """Request slices from each listed symbol's last stored bar up to ``as_of``, per
    stored interval.  The last bar is asked for again, as it may have been stored
    before it closed.  A symbol without stored bars gets the whole look-back of hourly bars.

    A slice holds ``limit`` bars of its interval's length, so that short bars are
    fetched in parallel, too; intervals of unknown length are cut by hours."""
    end_ms = epoch_micros(as_of) // 1000
    symbols = tracked.where(F.col("list_name") == list_name).select("symbol").distinct()
    last = fact.groupBy("symbol", "interval").agg(F.max("open_time_utc").alias("last")).where(
        "last is not null and interval is not null"
    )
    start_ms = F.coalesce(F.unix_millis("last"), F.lit(end_ms - days_back * S.MS_PER_DAY))
    lengths = F.create_map(*[F.lit(x) for pair in S.INTERVAL_MS.items() for x in pair])
    step_ms = F.coalesce(F.try_element_at(lengths, "interval"), F.lit(S.MS_PER_HOUR))
    slices = symbols.join(last, "symbol", "left").withColumn("step_ms", step_ms).select(
        "symbol",
        F.coalesce("interval", F.lit(S.DEFAULT_INTERVAL)).alias("interval"),
        F.explode(slice_range(start_ms, F.lit(end_ms), limit, F.col("step_ms"))).alias("s"),
    )
    return slices.select("symbol", "interval", "s.slice_start_ms", "s.slice_end_ms")


def next_page_cursor(pages: DataFrame, limit: int = S.DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Where each symbol and interval's next request must start, and whether
    its download is complete.

    Complete when the latest valid page (by fetch time, then page id) holds
    fewer than ``limit`` records, or the next start is at or past that
    page's requested end.  Only symbols with at least one received bar get
    a row.  One aggregate per (symbol, interval) over page-level summaries:
    records are never exploded."""
    checked = check_pages(pages)
    valid = F.col("reason").isNull()
    per_page = checked.select(
        "symbol",
        "interval",
        F.when(valid, F.struct("fetched_at", "page_id")).alias("fetch_order"),
        "end_ms",
        F.when(valid, F.size(records())).alias("n"),
        F.when(
            valid, F.array_max(F.transform(records(), lambda r: r[0].cast("long")))
        ).alias("page_last_open"),
    )
    # max_by skips rows whose order is null, so only valid pages compete.
    latest = F.max_by(F.struct(F.col("n"), F.col("end_ms")), F.col("fetch_order"))
    per_series = per_page.groupBy("symbol", "interval").agg(
        F.max("page_last_open").alias("last_open_ms"), latest.alias("latest")
    )
    with_bars = per_series.where(F.col("last_open_ms").isNotNull())
    next_start = F.col("last_open_ms") + 1
    complete = (F.col("latest.n") < limit) | (next_start >= F.col("latest.end_ms"))
    return with_bars.select(
        "symbol",
        "interval",
        F.col("last_open_ms").cast("long").alias("last_open_ms"),
        next_start.cast("long").alias("next_start_ms"),
        complete.alias("complete"),
    )
