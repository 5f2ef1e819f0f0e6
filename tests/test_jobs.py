"""Jobs that store outputs: CSV round trip, checks, dedup and table sets."""

from __future__ import annotations

import glob
import math
from datetime import datetime, timezone

from candlestack.plans import jobs
from candlestack.sources.table_set import latest_version, read_published
from candlestack.sources.tables import read_fact_klines
from tests.bars import bar, fact_df


def _multiset(rows):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def test_csv_round_trip_loses_nothing(spark, scratch_dir):
    rows = [
        bar(0, 1.0 / 3.0, volume=float("nan")),
        bar(0, 1.0 / 3.0, volume=float("nan")),
        bar(datetime(2024, 5, 1, 12, 0, 0, 123456, tzinfo=timezone.utc), 1e-5, volume=3.9792659443562e8),
        bar(None, None, volume=None),
        bar(3, float("inf"), symbol="abc usdc"),
    ]
    fact = fact_df(spark, rows)
    back = jobs.export_fact_csv_roundtrip(spark, fact, f"{scratch_dir}/csv")
    assert _multiset(back.collect()) == _multiset(fact.collect())
    header = open(sorted(glob.glob(f"{scratch_dir}/csv/part-*.csv"))[0]).readline()
    assert header.startswith("open_time_utc,close_time_utc,symbol")


def test_bar_checks_give_first_broken_rule(spark, scratch_dir):
    rows = [
        bar(0, 10.0),                                   # fine
        bar(None, 10.0),                                # null_time
        bar(1, 10.0, interval="2h"),                    # interval
        bar(1.5, 10.0),                                 # off_grid
        bar(2, 10.0, close_time=datetime(2024, 1, 1, 3, tzinfo=timezone.utc)),  # close_time
        bar(3, float("nan")),                           # null_price
        bar(4, 0.0),                                    # zero_price
        bar(5, 10.0, high=9.0),                         # range
        bar(6, 10.0, volume=-1.0),                      # volume
    ]
    rejected = jobs.validate_fact_klines(
        spark, fact_df(spark, rows), f"{scratch_dir}/rejected", f"{scratch_dir}/checked"
    )
    assert sorted(r.reason for r in rejected.collect()) == sorted(
        ["null_time", "interval", "off_grid", "close_time", "null_price", "zero_price", "range", "volume"]
    )
    assert spark.read.parquet(f"{scratch_dir}/checked").count() == 1


def test_dedup_keeps_one_whole_row_per_key(spark, scratch_dir):
    rows = [bar(0, 1.0), bar(0, 1.0), bar(0, 2.0, volume=5.0), bar(1, 3.0), bar(None, 4.0)]
    out = jobs.dedup_fact_klines(spark, fact_df(spark, rows), f"{scratch_dir}/dedup").collect()
    assert len(out) == 2
    inputs = {tuple(r) for r in fact_df(spark, rows).collect()}
    assert all(tuple(r) in inputs for r in out)


def test_kpi_tables_publish_one_consistent_set(spark, data_root, scratch_dir):
    fact = read_fact_klines(spark, f"{data_root}/sf0.001")
    first, tables = jobs.build_kpi_tables(spark, fact, scratch_dir)
    counts = {r.table_name: r.rows for r in jobs.table_counts(tables).collect()}
    assert set(counts) == {"dim_symbol", "agg_daily", "data_quality", "anomaly_events"}
    # A run that stops before its commit leaves the last committed set visible.
    (spark.range(1).write.parquet(f"{scratch_dir}/v=99999999999999999999-stopped/dim_symbol"))
    assert latest_version(spark, scratch_dir) == first
    second, _ = jobs.build_kpi_tables(spark, fact, scratch_dir)
    assert latest_version(spark, scratch_dir) == second
    assert read_published(spark, scratch_dir, "agg_daily").count() == counts["agg_daily"]


def test_refresh_from_pages_counts_every_output(spark, data_root, scratch_dir):
    from candlestack.sources import pages as page_ops
    from candlestack.sources.tables import read_kline_pages

    pages = read_kline_pages(spark, f"{data_root}/odd")
    counts = {r.table_name: r.rows for r in jobs.refresh_from_pages(spark, pages, scratch_dir).collect()}
    assert set(counts) == {"fact_klines", "dim_symbol", "agg_daily", "data_quality",
                           "anomaly_events", "quarantine"}
    assert counts["quarantine"] == page_ops.invalid_pages(pages).count() == 2


def test_dashboard_csv_read_back_counts(spark, data_root, scratch_dir):
    fact = read_fact_klines(spark, f"{data_root}/sf0.001")
    counts = {r.table_name: r.rows for r in jobs.export_dashboard_csv(spark, fact, scratch_dir).collect()}
    assert counts["dim_symbol"] == fact.select("symbol").distinct().count()
    line = open(sorted(glob.glob(f"{scratch_dir}/data_quality/part-*.csv"))[0]).readlines()[1]
    assert "+00:00" in line


def test_stored_bar_files_are_sorted_by_symbol_and_time(spark, data_root, scratch_dir):
    import pyarrow.parquet as pq

    fact = read_fact_klines(spark, f"{data_root}/sf0.01").repartition(4)
    jobs.dedup_fact_klines(spark, fact, f"{scratch_dir}/dedup")
    files = sorted(glob.glob(f"{scratch_dir}/dedup/part-*.parquet"))
    assert files
    for f in files:
        t = pq.read_table(f, columns=["symbol", "open_time_utc"]).to_pylist()
        keys = [(r["symbol"] is not None, r["symbol"] or "", r["open_time_utc"]) for r in t]
        assert keys == sorted(keys)


def test_stored_dimension_equals_dimension_of_the_bars(spark, data_root, scratch_dir):
    from candlestack.operators import symbols
    from tests.frames import assert_same_rows, spark_rows

    fact = read_fact_klines(spark, f"{data_root}/odd")
    _, tables = jobs.build_kpi_tables(spark, fact, scratch_dir)
    assert_same_rows(spark_rows(tables["dim_symbol"]), spark_rows(symbols.dim_symbol(fact)))


def test_dedup_over_odd_rows_keeps_one_input_row_per_key(spark, data_root, scratch_dir):
    from candlestack.operators.bars import BAR_KEY

    fact = read_fact_klines(spark, f"{data_root}/odd")
    out = jobs.dedup_fact_klines(spark, fact, f"{scratch_dir}/dedup")
    timed_keys = fact.where("open_time_utc IS NOT NULL").select(*BAR_KEY).distinct().count()
    assert out.count() == timed_keys == out.select(*BAR_KEY).distinct().count()
    # Every stored row is a whole input row (EXCEPT compares nulls and NaN as equal).
    assert out.subtract(fact).count() == 0
