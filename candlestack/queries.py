"""Named queries over a folder of input tables.

Each function takes a session and the folder holding ``fact_klines``,
``kline_pages`` and ``tracked_symbols`` as Parquet, runs one operator or job
over the whole tables and returns the result as a DataFrame.  Jobs that
store outputs write them under a fresh folder of the session's shared
checkpoint folder and return what they stored.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from candlestack import schemas as S
from candlestack.operators import (
    anomalies, bars, correlation, currencies, daily, merge, planning, profiles, quality, regimes,
    reports, shapes, symbols, tracking, versions,
)
from candlestack.plans import jobs
from candlestack.sources import pages as page_ops
from candlestack.sources.tables import (
    read_fact_klines, read_kline_pages, read_service_klines, read_tracked_symbols, table_path,
)
from candlestack.sources.workspace import new_run_dir
from candlestack.streaming import jobs as stream_jobs
from candlestack.streaming.jobs import StreamSource

# Fixed instants that make look-back and planning queries repeatable.
LOOKBACK_AS_OF = datetime(2025, 12, 31, tzinfo=timezone.utc)
PLANNING_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fact_klines(spark, data_dir)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_kline_pages(spark, data_dir)
    return page_ops.spread_pages(pages, spark.sparkContext.defaultParallelism)


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.agg_daily(_fact(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_events(_daily(spark, data_dir))


# --- bars -------------------------------------------------------------------

def append_page_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.union_batches(_fact(spark, data_dir), page_ops.page_bars(_pages(spark, data_dir)))


def filter_tracked_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.filter_tracked_symbols(_fact(spark, data_dir), read_tracked_symbols(spark, data_dir))


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.filter_lookback(_fact(spark, data_dir), LOOKBACK_AS_OF)


def value_traded_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.value_traded_hour(_fact(spark, data_dir))


def normalize_fact_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbols.normalize_fact_symbols(_fact(spark, data_dir))


def ordered_preview_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.preview_fact(_fact(spark, data_dir), 3)


def dedup_fact_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "dedup_fact_klines")
    return jobs.dedup_fact_klines(spark, _fact(spark, data_dir), f"{out}/fact_klines")


def validate_fact_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "validate_fact_klines")
    return jobs.validate_fact_klines(
        spark, _fact(spark, data_dir), f"{out}/rejected", f"{out}/fact_klines"
    )


def export_fact_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "export_fact_csv")
    return jobs.export_fact_csv_roundtrip(spark, _fact(spark, data_dir), f"{out}/fact_klines_csv")


# --- symbols ----------------------------------------------------------------

def dim_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbols.dim_symbol(_fact(spark, data_dir))


def tracked_symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbols.tracked_symbol_list(read_tracked_symbols(spark, data_dir), _fact(spark, data_dir))


# --- daily KPIs -------------------------------------------------------------

def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_rollup(_fact(spark, data_dir))


def agg_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir)


def agg_daily_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.agg_daily_per_series(_fact(spark, data_dir))


def return_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.return_1d(_fact(spark, data_dir))


def vol_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.vol_7d(_fact(spark, data_dir))


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.drawdown(_fact(spark, data_dir))


def max_dd_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.max_dd_30d(_fact(spark, data_dir))


def lookback_agg_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.agg_daily(bars.filter_lookback(_fact(spark, data_dir), LOOKBACK_AS_OF))


def ordered_preview_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.ordered_head(_daily(spark, data_dir), ["symbol", "date", "market", "interval"], 3)


# --- quality ----------------------------------------------------------------

def coverage_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coverage_span(_fact(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_counts(_fact(spark, data_dir))


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality(_fact(spark, data_dir))


def approx_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_data_quality(_fact(spark, data_dir))


def lookback_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality(bars.filter_lookback(_fact(spark, data_dir), LOOKBACK_AS_OF))


def missing_bar_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_bar_runs(_fact(spark, data_dir))


def plan_gap_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.plan_gap_requests(quality.missing_bar_runs(_fact(spark, data_dir)))


# --- anomalies --------------------------------------------------------------

def zscore_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.zscore_daily(_daily(spark, data_dir)).select(
        "date", "symbol", "market", "interval", "z_return", "z_value_traded"
    )


def return_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.return_spikes(_daily(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.volume_spikes(_daily(spark, data_dir))


def anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir)


def lookback_anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_events(lookback_agg_daily(spark, data_dir))


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.threshold_sweep(_daily(spark, data_dir))


def ordered_preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.ordered_head(_events(spark, data_dir), S.PUBLISHED_ORDER["anomaly_events"], 10)


# --- reports ----------------------------------------------------------------

def report_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_prices(_daily(spark, data_dir))


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_kpis(_daily(spark, data_dir))


def report_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_activity(_daily(spark, data_dir))


def report_recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_recent_anomalies(_daily(spark, data_dir))


def report_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_event_table(_events(spark, data_dir))


def report_anomalies_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_anomalies_by_type(_events(spark, data_dir))


def report_anomaly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_anomaly_timeline(_events(spark, data_dir))


def report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_quality(quality.data_quality(_fact(spark, data_dir)))


def tracked_symbol_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact(spark, data_dir)
    kpis = reports.report_kpis(daily.agg_daily(fact))
    return reports.tracked_symbol_kpis(read_tracked_symbols(spark, data_dir), fact, kpis)


# --- pages ------------------------------------------------------------------

def decode_kline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.decode_kline_pages(_pages(spark, data_dir))


def validate_kline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.invalid_pages(_pages(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.quarantine_summary(_pages(spark, data_dir))


def ingest_counts_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.ingest_counts_per_symbol(_pages(spark, data_dir))


def page_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality(page_ops.page_bars(_pages(spark, data_dir)))


def next_page_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.next_page_cursor(_pages(spark, data_dir))


def plan_request_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.plan_request_slices(read_tracked_symbols(spark, data_dir), PLANNING_AS_OF)


def revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    winners = merge.winning_page_bars(page_ops.page_bars_with_fetch(_pages(spark, data_dir)))
    return merge.revised_bars(_fact(spark, data_dir), winners)


def ingest_kline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "ingest_kline_pages")
    fact, _ = jobs.ingest_kline_pages(
        spark, _pages(spark, data_dir), f"{out}/fact_klines", f"{out}/quarantine"
    )
    return fact


def upsert_klines_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "upsert_klines")
    return jobs.upsert_klines_from_pages(
        spark, _fact(spark, data_dir), _pages(spark, data_dir), f"{out}/fact_klines"
    )


def agg_daily_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "agg_daily_after_upsert")
    return jobs.agg_daily_after_upsert(spark, _fact(spark, data_dir), _pages(spark, data_dir), out)


def refresh_anomalies_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "refresh_anomalies_after_upsert")
    return jobs.refresh_anomalies_after_upsert(
        spark, _fact(spark, data_dir), _pages(spark, data_dir), out
    )


def incremental_anomaly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the KPI set of the stored bars, then refreshes it with the
    pages, rescoring only the symbols they touch; returns the new events."""
    out = new_run_dir(spark, "incremental_anomaly_refresh")
    fact = _fact(spark, data_dir)
    jobs.build_kpi_tables(spark, fact, f"{out}/kpi")
    _, tables = jobs.refresh_kpi_tables_for_touched_symbols(
        spark, fact, _pages(spark, data_dir), f"{out}/kpi", f"{out}/bars"
    )
    return tables["anomaly_events"]


# --- published table sets ---------------------------------------------------

def build_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "build_kpi_tables")
    _, tables = jobs.build_kpi_tables(spark, _fact(spark, data_dir), out)
    return jobs.table_counts(tables)


def refresh_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "refresh_from_pages")
    return jobs.refresh_from_pages(spark, _pages(spark, data_dir), out)


def export_dashboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "export_dashboard_csv")
    return jobs.export_dashboard_csv(spark, _fact(spark, data_dir), out)


def refresh_dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "refresh_dashboard_reports")
    return jobs.refresh_dashboard_reports(spark, _fact(spark, data_dir), out)


def resample_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.resample_hourly(_fact(spark, data_dir))


def anomaly_changes_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.event_changes(
        _events(spark, data_dir), refresh_anomalies_after_upsert(spark, data_dir)
    )


def repair_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "repair_stored_bars")
    return jobs.repair_stored_bars(
        spark, _fact(spark, data_dir), read_service_klines(spark, data_dir), f"{out}/fact_klines", f"{out}/rejected"
    )


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.bar_versions(_pages(spark, data_dir))


# --- pairs over time ----------------------------------------------------------

def return_since_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.return_since_tracked(read_tracked_symbols(spark, data_dir), _fact(spark, data_dir))


def turnover_in_usdc(spark: SparkSession, data_dir: str) -> DataFrame:
    return currencies.turnover_in_usdc(_fact(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.volume_profile(_fact(spark, data_dir))


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.price_regimes(_fact(spark, data_dir))


def nearest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.nearest_pairs(_fact(spark, data_dir))


def repeated_price_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapes.repeated_shapes(_fact(spark, data_dir))


# --- streaming --------------------------------------------------------------
# Each runs the stream over everything that has arrived in the folder, then
# returns the current table.

def _bar_source(data_dir: str) -> StreamSource:
    return StreamSource.of_table(table_path(data_dir, "fact_klines"))


def _page_source(data_dir: str) -> StreamSource:
    return StreamSource.of_table(table_path(data_dir, "kline_pages"))


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_daily_rollup")
    stream_jobs.run_daily_rollup_stream(spark, _bar_source(data_dir), work)
    return stream_jobs.current_daily_rollup(spark, work)


def daily_rollup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the daily rollup stream, folds its changelog into one row per
    key, and reads the rollup back through the compacted table."""
    work = new_run_dir(spark, "daily_rollup_compaction")
    stream_jobs.run_daily_rollup_stream(spark, _bar_source(data_dir), work)
    stream_jobs.compact_daily_rollup(spark, work)
    return stream_jobs.current_daily_rollup(spark, work)


def stream_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_data_quality")
    stream_jobs.run_bar_time_counts_stream(spark, _bar_source(data_dir), work)
    return stream_jobs.current_data_quality(spark, work)


def stream_anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_anomaly_events")
    stream_jobs.run_daily_rollup_stream(spark, _bar_source(data_dir), work)
    return stream_jobs.current_anomaly_events(spark, work)


def stream_report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_report_kpis")
    stream_jobs.run_daily_rollup_stream(spark, _bar_source(data_dir), work)
    return stream_jobs.current_report_kpis(spark, work)


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_ingest_pages")
    stream_jobs.run_ingest_pages_stream(spark, _page_source(data_dir), work)
    return stream_jobs.ingested_fact(spark, work)


def stream_upsert_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_upsert_klines")
    stream_jobs.run_upsert_stream(spark, _page_source(data_dir), work)
    return stream_jobs.current_upserted_fact(spark, _fact(spark, data_dir), work)


def stream_silent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_silent_pairs")
    stream_jobs.run_silent_pairs_stream(spark, _bar_source(data_dir), work)
    return stream_jobs.current_silent_pairs(spark, work)
