"""Streaming jobs end equal to their batch queries, across stops and restarts.

Rows of a sample table arrive as several files in shuffled order, in two
waves; the job is stopped after each wave and restarted on the same
checkpoint, and once more with nothing new.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.operators import anomalies, daily, merge, quality, reports
from candlestack.sources import pages as page_ops
from candlestack.sources.tables import read_fact_klines, read_kline_pages
from candlestack.streaming import jobs as sj
from candlestack.streaming.jobs import StreamSource
from tests.frames import assert_same_rows, spark_rows


def _source(folder):
    return StreamSource(folder, "*.parquet", max_files_per_trigger=1)


def _flat_arrivals(spark, df, scratch_dir, run):
    """Writes a shuffled split of ``df`` into one folder in two waves of files,
    running the job after each wave and once more with nothing new."""
    arrivals = f"{scratch_dir}/arrivals"
    work = f"{scratch_dir}/work"
    shuffled = df.withColumn("_part", (F.rand(7) * 6).cast("int")).persist()
    for wave, parts in ((0, range(0, 3)), (1, range(3, 6)), (2, [])):
        for p in parts:
            tmp = f"{scratch_dir}/staging/part_{p:02d}"
            shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(tmp)
            for i, f in enumerate(sorted(glob.glob(f"{tmp}/part-*.parquet"))):
                shutil.copy(f, f"{arrivals}/wave{wave}_part{p:02d}_{i}.parquet")
        run(spark, _source(arrivals), work)
    shuffled.unpersist()
    return work


@pytest.fixture()
def odd_fact(spark, data_root):
    return read_fact_klines(spark, f"{data_root}/odd")


@pytest.fixture()
def arrivals_dir(scratch_dir):
    os.makedirs(f"{scratch_dir}/arrivals", exist_ok=True)
    return scratch_dir


def test_stream_daily_rollup_and_derived_tables(spark, odd_fact, arrivals_dir):
    work = _flat_arrivals(spark, odd_fact, arrivals_dir, sj.run_daily_rollup_stream)
    assert_same_rows(spark_rows(sj.current_daily_rollup(spark, work)),
                     spark_rows(daily.daily_rollup(odd_fact)))
    assert_same_rows(spark_rows(sj.current_anomaly_events(spark, work)),
                     spark_rows(anomalies.anomaly_events(daily.agg_daily(odd_fact))))
    assert_same_rows(spark_rows(sj.current_report_kpis(spark, work)),
                     spark_rows(reports.report_kpis(daily.agg_daily(odd_fact))))


def test_stream_data_quality(spark, odd_fact, arrivals_dir):
    work = _flat_arrivals(spark, odd_fact, arrivals_dir, sj.run_bar_time_counts_stream)
    assert_same_rows(spark_rows(sj.current_data_quality(spark, work)),
                     spark_rows(quality.data_quality(odd_fact)))


def test_stream_ingest_pages_exactly_once(spark, data_root, arrivals_dir):
    pages = read_kline_pages(spark, f"{data_root}/odd")
    work = _flat_arrivals(spark, pages, arrivals_dir, sj.run_ingest_pages_stream)
    assert_same_rows(spark_rows(sj.ingested_fact(spark, work)), spark_rows(page_ops.page_bars(pages)))


def test_stream_upsert_matches_batch_merge(spark, data_root, odd_fact, arrivals_dir):
    pages = read_kline_pages(spark, f"{data_root}/odd")
    work = _flat_arrivals(spark, pages, arrivals_dir, sj.run_upsert_stream)
    winners = merge.winning_page_bars(page_ops.page_bars_with_fetch(pages))
    expected = merge.upsert_klines(odd_fact, winners).select(*S.FACT_COLUMNS)
    assert_same_rows(spark_rows(sj.current_upserted_fact(spark, odd_fact, work)), spark_rows(expected))


def test_compacted_daily_rollup_equals_batch_rollup(spark, odd_fact, arrivals_dir):
    runs = []

    def run_compacting_first_wave(spark, source, work):
        sj.run_daily_rollup_stream(spark, source, work)
        if not runs:
            sj.compact_daily_rollup(spark, work)
        runs.append(work)

    # Read = compaction of the first wave + the later waves' batches.
    work = _flat_arrivals(spark, odd_fact, arrivals_dir, run_compacting_first_wave)
    expected = spark_rows(daily.daily_rollup(odd_fact))
    assert_same_rows(spark_rows(sj.current_daily_rollup(spark, work)), expected)

    # Folding the later batches into the compaction keeps the same table.
    sj.compact_daily_rollup(spark, work)
    assert_same_rows(spark_rows(sj.current_daily_rollup(spark, work)), expected)

    # The folded batches are pruned from the read by their batch id.
    from tests.test_plans import plan_text
    plan = plan_text(sj.current_daily_rollup(spark, work))
    assert "PartitionFilters: [isnotnull(batch_id" in plan

    # Compacting again with nothing new changes nothing.
    sj.compact_daily_rollup(spark, work)
    assert_same_rows(spark_rows(sj.current_daily_rollup(spark, work)), expected)
