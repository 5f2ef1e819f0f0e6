"""Jobs: chains of operators that store their outputs.

Each job reads its inputs, writes every output it promises and returns a
DataFrame over what it wrote, so callers and checks see stored data, not a
recomputation.  Writes go to folders given as arguments; tables that must be
seen together are published as one versioned set (see
:mod:`candlestack.sources.table_set`).  Later steps read earlier outputs back
from storage, which cuts lineage: a lost executor recomputes from the last
stored table, not from the raw input.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.functions import normalized_symbol
from candlestack.operators import (
    anomalies, bars, daily, merge, planning, quality, repair, reports, symbols,
)
from candlestack.sources import csv, pages as page_ops
from candlestack.operators.joins import join_small
from candlestack.sources.fetch import Fetch, RequestFailed, fetch_pages
from candlestack.sources.table_set import publish_tables, read_published
from candlestack.sources.tables import sorted_for_scans, write_fact_klines

KPI_TABLES = ("dim_symbol", "agg_daily", "data_quality", "anomaly_events")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, as one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def kpi_builders(fact: DataFrame, z_thresh: float = S.DEFAULT_Z_THRESHOLD):
    """Builders of the four KPI tables, reading the bars twice: the quality
    report has a row for every symbol of the bars, so the dimension is taken
    from the stored report (one row per symbol) rather than a third scan, and
    anomaly events are scored from the stored daily table just written."""
    return {
        "data_quality": lambda _: quality.data_quality(fact),
        "dim_symbol": lambda done: symbols.dim_symbol(done["data_quality"]),
        "agg_daily": lambda _: daily.agg_daily(fact),
        "anomaly_events": lambda done: anomalies.anomaly_events(done["agg_daily"], z_thresh),
    }


def build_kpi_tables(
    spark: SparkSession, fact: DataFrame, out_root: str, z_thresh: float = S.DEFAULT_Z_THRESHOLD
) -> tuple[str, dict[str, DataFrame]]:
    """Derives and publishes dim_symbol, agg_daily, data_quality and
    anomaly_events from stored bars as one consistent set."""
    return publish_tables(spark, out_root, kpi_builders(fact, z_thresh))


def ingest_kline_pages(
    spark: SparkSession,
    pages: DataFrame,
    fact_path: str,
    quarantine_path: str,
    market: str = S.DEFAULT_MARKET,
) -> tuple[DataFrame, DataFrame]:
    """Raw pages to the stored fact table.

    Every page is checked once; invalid pages are written to
    ``quarantine_path`` with their page id and reason, the others are
    decoded into fact rows written to ``fact_path``, replacing earlier
    output.  The stored quarantine tells which pages to leave out (page ids are
    unique), so no page is checked again and no payload is stored a second
    time.  Returns (fact, quarantine) as stored."""
    page_ops.invalid_pages(pages).write.mode("overwrite").parquet(quarantine_path)
    quarantine = spark.read.parquet(quarantine_path)
    valid = join_small(pages, quarantine.select("page_id"), ["page_id"], "left_anti")
    decoded = page_ops.decode_pages(page_ops.without_check(valid), keep=("symbol", "interval"))
    write_fact_klines(page_ops.fact_klines(decoded, market), fact_path)
    return spark.read.parquet(fact_path), quarantine


def download_bars(
    spark: SparkSession, slices: DataFrame, fetch: Fetch, out: str, limit: int = S.DEFAULT_PAGE_LIMIT
) -> DataFrame:
    """From planned ranges to stored bars: fetches every slice until it is covered,
    stores the pages, and writes their bars as the fact table ``<out>/fact_klines``,
    each bar once.  Returns the stored bars.

    A request without a usable answer fails the job before any bar is stored, and so
    does a page with a bar that can't be decoded; ``<out>/quarantine`` then lists it."""
    fetch_pages(slices, fetch, limit=limit).write.mode("overwrite").parquet(f"{out}/kline_pages")
    pages = spark.read.parquet(f"{out}/kline_pages")
    page_ops.invalid_pages(pages).write.mode("overwrite").parquet(f"{out}/quarantine")
    if bad := spark.read.parquet(f"{out}/quarantine").first():
        raise RequestFailed(f"undecodable answer for {bad['symbol']} ({bad['reason']}), see {out}/quarantine")
    once = merge.winning_page_bars(page_ops.page_bars_with_fetch(pages, checked=True))
    write_fact_klines(once, f"{out}/fact_klines")
    return spark.read.parquet(f"{out}/fact_klines")


def refill_missing_bars(spark: SparkSession, fact: DataFrame, fetch: Fetch, out: str) -> DataFrame:
    """Downloads only the runs of missing hours, in each interval that the symbol has,
    and stores the bars with those found added as ``<out>/merged``."""
    gaps = planning.plan_gap_requests(quality.missing_bar_runs(fact))
    intervals = fact.select("symbol", "interval").distinct()
    found = download_bars(spark, gaps.join(intervals, "symbol"), fetch, f"{out}/download")
    write_fact_klines(bars.union_batches(fact.select(*S.FACT_COLUMNS), found), f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


def catch_up_bars(
    spark: SparkSession, fact: DataFrame, tracked: DataFrame, fetch: Fetch, as_of: datetime, out: str
) -> DataFrame:
    """Downloads what came since each listed symbol's last stored bar and stores the
    bars with it merged in as ``<out>/merged``; a downloaded bar replaces its stored copies."""
    slices = planning.plan_catch_up_requests(fact, tracked, as_of)
    found = download_bars(spark, slices, fetch, f"{out}/download")
    write_fact_klines(merge.upsert_klines(fact, found), f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


def refresh_from_pages(
    spark: SparkSession, pages: DataFrame, work_dir: str, z_thresh: float = S.DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Full refresh: pages to stored bars, then the four KPI tables built on
    those bars.  Returns the row count of every output."""
    fact, quarantine = ingest_kline_pages(
        spark, pages, f"{work_dir}/fact_klines", f"{work_dir}/quarantine"
    )
    _, tables = build_kpi_tables(spark, fact, f"{work_dir}/kpi", z_thresh)
    return table_counts({"fact_klines": fact, **tables, "quarantine": quarantine})


def export_dashboard_csv(
    spark: SparkSession, fact: DataFrame, out_dir: str, z_thresh: float = S.DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Writes the four KPI tables as CSV folders in their published order,
    dates as yyyy-MM-dd and timestamps with a +00:00 offset.  Returns the row
    count read back from each folder."""
    _, tables = build_kpi_tables(spark, fact, f"{out_dir}/_tables", z_thresh)
    read_back = {}
    for name in KPI_TABLES:
        path = f"{out_dir}/{name}"
        csv.export_csv(tables[name], path, order_by=S.PUBLISHED_ORDER[name])
        read_back[name] = csv.read_csv(spark, path, tables[name].schema)
    return table_counts(read_back)


REPORTS = (
    "report_prices",
    "report_kpis",
    "report_activity",
    "report_recent_anomalies",
    "report_event_table",
    "report_anomalies_by_type",
    "report_anomaly_timeline",
    "report_quality",
)


def report_builders(kpi: Mapping[str, DataFrame], z_thresh: float = S.DEFAULT_Z_THRESHOLD):
    """Builders of the eight dashboard reports from stored KPI tables."""
    d, e, q = kpi["agg_daily"], kpi["anomaly_events"], kpi["data_quality"]
    return {
        "report_prices": lambda _: reports.report_prices(d),
        "report_kpis": lambda _: reports.report_kpis(d),
        "report_activity": lambda _: reports.report_activity(d),
        "report_recent_anomalies": lambda _: reports.report_recent_anomalies(d, z_thresh),
        "report_event_table": lambda _: reports.report_event_table(e),
        "report_anomalies_by_type": lambda _: reports.report_anomalies_by_type(e),
        "report_anomaly_timeline": lambda _: reports.report_anomaly_timeline(e),
        "report_quality": lambda _: reports.report_quality(q),
    }


def refresh_dashboard_reports(
    spark: SparkSession, fact: DataFrame, out_root: str, z_thresh: float = S.DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Rebuilds every report from one shared, stored computation of the KPI
    tables and publishes the eight reports as one set.  Returns row counts."""
    _, kpi = build_kpi_tables(spark, fact, f"{out_root}/kpi", z_thresh)
    _, written = publish_tables(spark, f"{out_root}/reports", report_builders(kpi, z_thresh))
    return table_counts(written)


def upsert_klines_from_pages(
    spark: SparkSession, stored: DataFrame, pages: DataFrame, out_path: str
) -> DataFrame:
    """Merges bars of newly fetched pages into the stored bar table (newer
    fetches winning) and writes the merged table to ``out_path``, replacing
    earlier output.  Rerunning with the same pages writes the same table.

    The winning page bars are stored first (next to ``out_path``), so pages
    are decoded once and the merge reads a small stored table whose size is
    known before it is broadcast."""
    winners_path = f"{out_path.rstrip('/')}_page_winners"
    merge.winning_page_bars(page_ops.page_bars_with_fetch(pages)).write.mode(
        "overwrite"
    ).parquet(winners_path)
    winners = spark.read.parquet(winners_path)
    write_fact_klines(merge.upsert_klines(stored, winners), out_path)
    return spark.read.parquet(out_path)


def agg_daily_after_upsert(
    spark: SparkSession, stored: DataFrame, pages: DataFrame, work_dir: str
) -> DataFrame:
    """Merges pages into the bar table first, then writes agg_daily of the
    merged table; returns the stored daily table."""
    merged = upsert_klines_from_pages(spark, stored, pages, f"{work_dir}/fact_klines")
    daily.agg_daily(merged).write.mode("overwrite").parquet(f"{work_dir}/agg_daily")
    return spark.read.parquet(f"{work_dir}/agg_daily")


def refresh_anomalies_after_upsert(
    spark: SparkSession,
    stored: DataFrame,
    pages: DataFrame,
    work_dir: str,
    z_thresh: float = S.DEFAULT_Z_THRESHOLD,
) -> DataFrame:
    """Anomaly events over the whole history of the merged bar table.

    New days change every score of their symbol, so each symbol with a page
    bar is rescored over its full merged history; the result equals a full
    recomputation."""
    merged_daily = agg_daily_after_upsert(spark, stored, pages, work_dir)
    return anomalies.anomaly_events(merged_daily, z_thresh)


def refresh_kpi_tables_for_touched_symbols(
    spark: SparkSession,
    stored: DataFrame,
    pages: DataFrame,
    kpi_root: str,
    bars_dir: str,
    z_thresh: float = S.DEFAULT_Z_THRESHOLD,
) -> tuple[str, dict[str, DataFrame]]:
    """Brings the KPI set published under ``kpi_root`` (built from
    ``stored``) up to date with new pages, recomputing only the symbols that
    the pages touch.

    Every KPI table is computed per symbol (daily windows, quality spans,
    z-scores over a symbol's whole history), so a symbol without a page bar
    keeps its published rows unchanged and the new set equals a full rebuild
    over the merged bar table.  Only the touched symbols' bars are read,
    merged with the winning page bars and re-aggregated; the merged bars of
    those symbols are stored under ``bars_dir`` (with the bar table
    partitioned by symbol they replace exactly the touched partitions).  The
    touched-symbol list is stored before it is joined; symbols match
    null-safely.  Publishes and returns a new version of the set."""
    winners_path = f"{bars_dir}/page_winners"
    merge.winning_page_bars(page_ops.page_bars_with_fetch(pages)).write.mode(
        "overwrite"
    ).parquet(winners_path)
    winners = spark.read.parquet(winners_path)
    touched = winners.select("symbol").distinct()

    def only_touched(df: DataFrame) -> DataFrame:
        return join_small(df, touched, ["symbol"], "left_semi", null_safe=True)

    def untouched(df: DataFrame) -> DataFrame:
        return join_small(df, touched, ["symbol"], "left_anti", null_safe=True)

    merged_path = f"{bars_dir}/merged_touched_symbols"
    write_fact_klines(merge.upsert_klines(only_touched(stored), winners), merged_path)
    merged = spark.read.parquet(merged_path)

    prior = {name: read_published(spark, kpi_root, name) for name in KPI_TABLES}
    builders = {
        "dim_symbol": lambda _: untouched(prior["dim_symbol"]).unionByName(
            symbols.dim_symbol(merged)
        ),
        "agg_daily": lambda _: untouched(prior["agg_daily"]).unionByName(daily.agg_daily(merged)),
        "data_quality": lambda _: untouched(prior["data_quality"]).unionByName(
            quality.data_quality(merged)
        ),
        "anomaly_events": lambda done: untouched(prior["anomaly_events"]).unionByName(
            anomalies.anomaly_events(only_touched(done["agg_daily"]), z_thresh)
        ),
    }
    return publish_tables(spark, kpi_root, builders)


def repair_stored_bars(
    spark: SparkSession, fact: DataFrame, service: DataFrame, fact_path: str, rejected_path: str
) -> DataFrame:
    """Writes one row per bar to ``fact_path``, with broken, revised and missing bars taken from
    what the service holds, and the broken stored rows with their reason to
    ``rejected_path``, both replacing earlier output.  Returns the repaired bars."""
    checked = repair.checked_bars(fact)
    checked.where("reason is not null").write.mode("overwrite").parquet(rejected_path)
    write_fact_klines(repair.repaired_bars(checked, repair.service_bars(service)), fact_path)
    return spark.read.parquet(fact_path)


def nightly_update(
    spark: SparkSession, fact: DataFrame, tracked: DataFrame, service: DataFrame, fetch: Fetch,
    as_of: datetime, out_root: str, work_dir: str, z_thresh: float = S.DEFAULT_Z_THRESHOLD,
) -> tuple[str, dict[str, DataFrame]]:
    """From followed pairs to a current dashboard.

    Downloads what came since the followed pairs' last stored bars (into ``work_dir``), repairs
    the bars, and publishes under ``out_root`` the repaired bars, the broken ones, the
    four KPI tables and the eight reports.  They are one set: a run that fails, at the
    latest before its commit, leaves readers the last whole set.  Symbols are normalised first."""
    listed = tracked.withColumn("symbol", normalized_symbol("symbol"))
    caught = catch_up_bars(spark, symbols.normalize_fact_symbols(fact), listed, fetch, as_of, work_dir)
    checked = repair.checked_bars(caught)

    def later(builders_of, name: str):
        return lambda done: builders_of(done)[name](done)

    kpi = {name: later(lambda done: kpi_builders(done["fact_klines"], z_thresh), name)
           for name in ("data_quality", "dim_symbol", "agg_daily", "anomaly_events")}
    shown = {name: later(lambda done: report_builders(done, z_thresh), name) for name in REPORTS}
    return publish_tables(spark, out_root, {
        "rejected_bars": lambda _: checked.where("reason is not null"),
        "fact_klines": lambda _: sorted_for_scans(repair.repaired_bars(checked, repair.service_bars(service))),
        **kpi, **shown,
    })


def dedup_fact_klines(spark: SparkSession, fact: DataFrame, out_path: str) -> DataFrame:
    """Writes the bar table with one row per bar key, replacing earlier output."""
    write_fact_klines(bars.dedup_fact_klines(fact), out_path)
    return spark.read.parquet(out_path)


def validate_fact_klines(
    spark: SparkSession, fact: DataFrame, rejected_path: str, checked_path: str
) -> DataFrame:
    """Sorts bar rows by the bar rules: those breaking one go to ``rejected_path``
    with the first broken rule, the others to ``checked_path``.  Returns the
    rejected rows as stored.  The rules cost less than storing their outcome, so
    each output is a filtered pass of its own."""
    flagged = bars.with_bar_check(fact)
    flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(rejected_path)
    write_fact_klines(flagged.where(F.col("reason").isNull()).drop("reason"), checked_path)
    return spark.read.parquet(rejected_path)


def export_fact_csv_roundtrip(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Writes the bar table as CSV and reads it back with its schema."""
    csv.export_fact_csv(fact, path)
    return csv.read_fact_csv(spark, path)
