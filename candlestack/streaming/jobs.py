"""Streaming jobs over arriving bars and service pages.

The batch operators are reused on streaming DataFrames.  The daily rollup is a
stateful streaming aggregate without a watermark, so no row is ever dropped for
arriving late; its state holds one small buffer per symbol and day.  Bar-time
counts and merge winners keep no state: each micro-batch stores its own part,
and readers combine the parts.  Results that depend
on a symbol's whole history (KPI windows, z-scores) are recomputed from the
current aggregate table, which is small: one row per symbol and day.

Every job runs with ``trigger(availableNow=True)`` by default: it processes
everything that has arrived, in micro-batches, then stops; rerunning it
with the same checkpoint folder continues where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlestack import schemas as S
from candlestack.operators import anomalies, daily, merge, quality, reports
from candlestack.sources import pages as page_ops
from candlestack.sources.tables import write_fact_klines
from candlestack.streaming.changelog import (
    BATCH_COLUMN,
    batch_writer,
    compact_changelog,
    newest_rows,
    read_batches,
)


@dataclass(frozen=True)
class StreamSource:
    """Files of one table arriving in a folder, read with a fixed schema.

    ``max_files_per_trigger`` bounds each micro-batch, so a backlog is
    worked off in steps instead of one huge batch."""

    folder: str
    file_glob: str = "*.parquet"
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", self.file_glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.folder)

    @classmethod
    def of_table(cls, path: str, max_files_per_trigger: int | None = None) -> StreamSource:
        """A table's own files, whether ``path`` is one file or a folder of parts."""
        # A stream takes a single file only through a pattern, so the name is written as one.
        folder, _, name = path.rstrip("/").rpartition("/")
        return cls(f"{folder}/[{name[0]}]{name[1:]}", "*", max_files_per_trigger)


def _run(query_builder, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# --- bars -------------------------------------------------------------------

def run_daily_rollup_stream(
    spark: SparkSession, source: StreamSource, work_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the daily rollup current as bars arrive; late bars update their
    own day's close and sums, repeats count every time."""
    bars = source.read(spark, S.FACT_KLINES)
    rolled = daily.daily_rollup(bars)
    builder = rolled.writeStream.outputMode("update").foreachBatch(
        batch_writer(f"{work_dir}/daily_rollup")
    )
    return _run(builder, f"{work_dir}/_checkpoints/daily_rollup", available_now)


def _daily_rollup_schema(spark: SparkSession):
    return daily.daily_rollup(spark.createDataFrame([], S.FACT_KLINES)).schema


def current_daily_rollup(spark: SparkSession, work_dir: str) -> DataFrame:
    """The daily rollup as of the last processed micro-batch, read from the
    last compaction (if any) and the batches after it."""
    rows = newest_rows(
        spark,
        f"{work_dir}/daily_rollup",
        daily.GROUP_KEYS,
        _daily_rollup_schema(spark),
        f"{work_dir}/daily_rollup_compacted",
    )
    return rows.select(*S.DAILY_ROLLUP_COLUMNS)


def compact_daily_rollup(spark: SparkSession, work_dir: str) -> str:
    """Folds the daily rollup changelog into one row per (symbol, market,
    interval, date); readers then scan that table and newer batches only."""
    return compact_changelog(
        spark,
        f"{work_dir}/daily_rollup",
        daily.GROUP_KEYS,
        _daily_rollup_schema(spark),
        f"{work_dir}/daily_rollup_compacted",
    )


def _time_counts(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "open_time_utc").agg(F.count(F.lit(1)).alias("n"))


def run_bar_time_counts_stream(
    spark: SparkSession, source: StreamSource, work_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Counts received rows per (symbol, open time), which the quality report needs.

    Each micro-batch stores its own counts, and readers add them up, so the stream
    keeps no state that grows with all data received."""
    builder = source.read(spark, S.FACT_KLINES).writeStream.foreachBatch(
        batch_writer(f"{work_dir}/bar_time_counts", _time_counts)
    )
    return _run(builder, f"{work_dir}/_checkpoints/bar_time_counts", available_now)


def current_data_quality(spark: SparkSession, work_dir: str) -> DataFrame:
    """data_quality over everything received so far."""
    schema = _time_counts(spark.createDataFrame([], S.FACT_KLINES)).schema
    parts = read_batches(spark, f"{work_dir}/bar_time_counts", schema)
    counts = parts.groupBy("symbol", "open_time_utc").agg(F.sum("n").alias("n"))
    return quality.quality_from_time_counts(counts)


def current_anomaly_events(
    spark: SparkSession, work_dir: str, z_thresh: float = S.DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Anomaly events rescored over each symbol's whole received history."""
    kpis = daily.with_daily_kpis(current_daily_rollup(spark, work_dir))
    return anomalies.anomaly_events(kpis, z_thresh)


def current_report_kpis(spark: SparkSession, work_dir: str) -> DataFrame:
    """Each symbol's latest KPI row over everything received so far."""
    return reports.report_kpis(daily.with_daily_kpis(current_daily_rollup(spark, work_dir)))


def _watch_batch(work_dir: str, hours: int):
    last_dir, alert_dir = f"{work_dir}/last_bars", f"{work_dir}/alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_writer(last_dir, quality.last_bars)(batch, batch_id)
        silent = quality.silent_pairs(_last_bars(spark, work_dir), hours)
        # A batch that runs again replaces its alerts, so only those of others count as sent.
        sent = read_batches(spark, alert_dir, silent.schema).where(F.col(BATCH_COLUMN) < batch_id)
        new = silent.join(sent.select("symbol", "last_bar_utc"), ["symbol", "last_bar_utc"], "left_anti")
        batch_writer(alert_dir)(new, batch_id)

    return write


def _last_bars(spark: SparkSession, work_dir: str) -> DataFrame:
    schema = quality.last_bars(spark.createDataFrame([], S.FACT_KLINES)).schema
    parts = read_batches(spark, f"{work_dir}/last_bars", schema)
    return parts.groupBy("symbol").agg(F.max("last_bar_utc").alias("last_bar_utc"))


def run_silent_pairs_stream(
    spark: SparkSession, source: StreamSource, work_dir: str, hours: int = 24, available_now: bool = True
) -> StreamingQuery:
    """Watches for symbols that stop sending bars.

    After each micro-batch, a symbol whose last bar is more than ``hours`` behind the newest of all
    gives one alert in ``<work_dir>/alerts``; a silence is told by its last bar, so it gives no second
    one, also after a restart.  A late bar that ends the silence takes the symbol off
    :func:`current_silent_pairs`."""
    builder = source.read(spark, S.FACT_KLINES).writeStream.foreachBatch(_watch_batch(work_dir, hours))
    return _run(builder, f"{work_dir}/_checkpoints/silent_pairs", available_now)


def current_silent_pairs(spark: SparkSession, work_dir: str, hours: int = 24) -> DataFrame:
    """The symbols that are silent after everything received so far."""
    return quality.silent_pairs(_last_bars(spark, work_dir), hours)


# --- pages ------------------------------------------------------------------

def _ingest_batch(fact_dir: str, quarantine_dir: str, market: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = page_ops.check_pages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            page_ops.invalid_rows(checked).write.mode("overwrite").parquet(
                f"{quarantine_dir}/batch_id={batch_id}"
            )
            decoded = page_ops.decode_pages(checked, keep=("symbol", "interval"))
            write_fact_klines(
                page_ops.fact_klines(decoded, market), f"{fact_dir}/batch_id={batch_id}"
            )
        finally:
            checked.unpersist()

    return write


def run_ingest_pages_stream(
    spark: SparkSession,
    source: StreamSource,
    work_dir: str,
    market: str = S.DEFAULT_MARKET,
    available_now: bool = True,
) -> StreamingQuery:
    """Decodes arriving pages and appends their bars to the fact table;
    invalid pages go to the quarantine table.  Each micro-batch replaces its
    own output folder, so a re-run batch never doubles rows."""
    pages = source.read(spark, S.KLINE_PAGES)
    builder = pages.writeStream.foreachBatch(
        _ingest_batch(f"{work_dir}/fact_klines", f"{work_dir}/quarantine", market)
    )
    return _run(builder, f"{work_dir}/_checkpoints/ingest_pages", available_now)


def ingested_fact(spark: SparkSession, work_dir: str) -> DataFrame:
    """Bars appended by :func:`run_ingest_pages_stream` so far."""
    return read_batches(spark, f"{work_dir}/fact_klines", S.FACT_KLINES).select(*S.FACT_COLUMNS)


def run_upsert_stream(
    spark: SparkSession, source: StreamSource, work_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Keeps, per bar key, the page bar of the latest fetch (ties to the
    greater page id) whatever order pages arrive in, and sets invalid pages
    aside.  Two queries over one source, each with its own checkpoint.

    Each micro-batch stores the winners among its own bars with their fetch, and
    readers pick the winners of all, so the stream keeps no state."""
    pages = source.read(spark, S.KLINE_PAGES)

    def winners(batch: DataFrame) -> DataFrame:
        return merge.winning_page_bars(page_ops.page_bars_with_fetch(batch), merge.FETCH)

    q1 = _run(
        pages.writeStream.foreachBatch(batch_writer(f"{work_dir}/page_winners", winners)),
        f"{work_dir}/_checkpoints/page_winners",
        available_now,
    )
    invalid = page_ops.invalid_rows(page_ops.check_pages(pages))
    q2 = _run(
        invalid.writeStream.foreachBatch(batch_writer(f"{work_dir}/quarantine")),
        f"{work_dir}/_checkpoints/quarantine",
        available_now,
    )
    return [q1, q2]


def current_upserted_fact(spark: SparkSession, stored: DataFrame, work_dir: str) -> DataFrame:
    """The stored bar table with every page bar received so far merged in."""
    fetch = [f for f in S.KLINE_PAGES.fields if f.name in merge.FETCH]
    parts = read_batches(spark, f"{work_dir}/page_winners", StructType([*S.FACT_KLINES.fields, *fetch]))
    return merge.upsert_klines(stored, merge.winning_page_bars(parts))
