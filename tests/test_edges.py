"""Inputs at the edges: tables as folders, odd payloads, no rows, awkward strings."""

from __future__ import annotations

import json
import os
import sys
from datetime import timedelta

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from candlestack import queries, schemas as S
from candlestack.operators import anomalies, bars, planning, quality, reports
from candlestack.plans import jobs
from candlestack.sources import csv, fetch, pages as page_ops, workspace
from tests.bars import T0, bar, fact_df
from tests.frames import assert_same_rows, spark_rows

# Executors may not find this module, so the services below go to them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD = [1700000000000, "1", "2", "0.5", "1.5", "10", 1700003599999, "15", 7, "0", "0", "0"]


@pytest.mark.parametrize("name", ["stream_daily_rollup", "stream_ingest_pages"])
def test_streams_read_a_table_stored_as_a_folder(spark, data_root, scratch_dir, name):
    small = f"{data_root}/sf0.001"
    for table in ("fact_klines", "kline_pages"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    from_file = queries.__dict__[name](spark, small)
    from_folder = queries.__dict__[name](spark, scratch_dir)
    assert from_file.count() > 0
    assert_same_rows(spark_rows(from_folder), spark_rows(from_file), ordered=False)


def test_payloads_with_more_than_an_answer(spark):
    good = json.dumps([RECORD])
    large = json.dumps([[*RECORD[:8], 10**20, *RECORD[9:]]])
    late = json.dumps([[10**17, *RECORD[1:]]])
    cases = {
        good: None, f" {good}\n": None, "[]": None, f"{good} x": "not_json", f"{good} <html>": "not_json",
        good + good: "not_json", f"{good},{good}": "not_json", good[:-3]: "not_json", "": "not_json",
        "null": "not_array", '{"a": 1}': "not_array", large: "not_numeric", late: "not_numeric",
    }
    rows = [(i, "A", "1h", 0, 1, None, 200, payload) for i, payload in enumerate(cases)]
    pages = spark.createDataFrame(rows, S.KLINE_PAGES)
    found = {r.page_id: r.reason for r in page_ops.check_pages(pages).collect()}
    assert found == dict(enumerate(cases.values()))
    assert page_ops.page_bars(pages).count() == 2


def test_reports_without_rows(spark):
    events = spark.createDataFrame([], "date date, symbol string, anomaly_type string, score double")
    assert reports.report_anomalies_by_type(events).collect() == []
    total = quality.quality_summary(quality.data_quality(fact_df(spark, []))).collect()
    assert [(r.symbol, r.is_total) for r in total] == [(None, True)]


def test_csv_keeps_awkward_strings(spark, scratch_dir):
    symbols = [" ABC ", "", None, "a\nb", "a\r\nb", 'say "x"', "a,b", "\\", '"', "NaN", " "]
    fact = fact_df(spark, [bar(i, i + 1, symbol=s) for i, s in enumerate(symbols)])
    csv.export_fact_csv(fact, f"{scratch_dir}/bars")
    back = csv.read_fact_csv(spark, f"{scratch_dir}/bars")
    assert [r.symbol for r in back.orderBy("open_time_utc").collect()] == symbols
    assert back.exceptAll(fact).count() == fact.exceptAll(back).count() == 0


def quarter_hours(symbol: str, interval: str, start_ms: int, end_ms: int, limit: int) -> tuple[int, str]:
    """A service that has a bar for every quarter of an hour, made up for the test."""
    step = 900_000
    opens = range(-(-start_ms // step) * step, end_ms + 1, step)[:limit]
    return 200, json.dumps([[o, *["1"] * 5, o + step - 1, "1", 1, "0", "0", "0"] for o in opens])


def test_a_full_answer_is_followed_up(spark, scratch_dir):
    slices = spark.createDataFrame([("A", 0, 36_000_000), ("B", 5, 900_000)], "symbol string, slice_start_ms long, slice_end_ms long")
    pages = fetch.fetch_pages(slices, quarter_hours, interval="15m", limit=10).collect()
    assert len({p.page_id for p in pages}) == len(pages) == 6
    assert sorted(p.start_ms for p in pages if p.symbol == "A") == [0, 8_100_001, 17_100_001, 26_100_001, 35_100_001]
    found = jobs.download_bars(spark, slices.withColumn("interval", F.lit("15m")), quarter_hours, scratch_dir, limit=10)
    assert sorted(r["count"] for r in found.groupBy("symbol").count().collect()) == [1, 41]


def test_requests_of_a_pair_follow_each_other(spark):
    slices = [(f"P{i % 7}", start, start + 9) for i in range(70) for start in (i * 10,)]
    slices = spark.createDataFrame(slices, "symbol string, slice_start_ms long, slice_end_ms long")
    asked = [(p.symbol, p.start_ms) for p in fetch.fetch_pages(slices, quarter_hours, parallelism=3).collect()]
    assert len(asked) == 70 and asked == sorted(asked)


class Unsteady:
    """A service that answers each request only after some tries, made up for the test."""

    def __init__(self, folder: str, answers: list[tuple[int, str]]):
        self.folder, self.answers = folder, answers

    def __call__(self, symbol: str, interval: str, start_ms: int, end_ms: int, limit: int) -> tuple[int, str]:
        log = f"{self.folder}/{symbol}-{start_ms}"
        with open(log, "a+") as tries:
            tries.write("x")
        n = os.path.getsize(log) - 1
        if n < len(self.answers):
            status, body = self.answers[n]
            if status == 0:
                raise ConnectionError(body)
            return status, body
        return quarter_hours(symbol, interval, start_ms, end_ms, limit)


FAILURES = [(429, '{"code": -1, "msg": "too many"}'), (0, "reset"), (200, '[[1704067200000, "10'), (200, ""), (503, "")]


def test_a_refused_request_is_repeated(spark, scratch_dir):
    slices = spark.createDataFrame([("A", 0, 36_000_000), ("B", 5, 900_000)], "symbol string, slice_start_ms long, slice_end_ms long")
    service = Unsteady(scratch_dir, FAILURES)
    pages = fetch.fetch_pages(slices, service, interval="15m", limit=10, first_pause=0.001)
    pages = workspace.stored(pages, "pages")
    assert page_ops.page_bars(pages).count() == 42
    assert page_ops.invalid_pages(pages).count() == 0


def test_an_unanswered_request_fails_the_job(spark, scratch_dir):
    slices = spark.createDataFrame([("A", 0, 900_000), ("B", 0, 900_000)], "symbol string, slice_start_ms long, slice_end_ms long")
    service = Unsteady(scratch_dir, FAILURES)
    with pytest.raises(Exception, match="no usable answer"):
        fetch.fetch_pages(slices, service, limit=10, attempts=5, first_pause=0.001).collect()


def test_an_undecodable_answer_fails_before_bars_are_stored(spark, scratch_dir):
    def wrong_price(symbol, interval, start_ms, end_ms, limit):
        return 200, json.dumps([[start_ms, "x", *["1"] * 4, start_ms + 1, "1", 1, "0", "0", "0"]])

    slices = spark.createDataFrame([("A", 0, 900_000)], "symbol string, slice_start_ms long, slice_end_ms long")
    with pytest.raises(fetch.RequestFailed, match="not_numeric"):
        jobs.download_bars(spark, slices, wrong_price, f"{scratch_dir}/out")
    assert sorted(os.listdir(f"{scratch_dir}/out")) == ["kline_pages", "quarantine"]


def hours(symbol: str, interval: str, start_ms: int, end_ms: int, limit: int) -> tuple[int, str]:
    """A service that lacks the bar of the fourth hour, made up for the test."""
    step, lacking = 3_600_000, int(T0.timestamp() * 1000) + 4 * 3_600_000
    opens = [o for o in range(-(-start_ms // step) * step, end_ms + 1, step) if o != lacking][:limit]
    return 200, json.dumps([[o, *["1"] * 5, o + step - 1, "1", 1, "0", "0", "0"] for o in opens])


def test_refill_adds_only_missing_hours(spark, scratch_dir):
    fact = fact_df(spark, [bar(h, 5) for h in (0, 1, 1, 7)])
    filled = jobs.refill_missing_bars(spark, fact, hours, f"{scratch_dir}/once")
    assert sorted((r.open_time_utc.hour, r.close) for r in filled.collect()) == [
        (0, 5.0), (1, 5.0), (1, 5.0), (2, 1.0), (3, 1.0), (5, 1.0), (6, 1.0), (7, 5.0)]
    assert jobs.refill_missing_bars(spark, filled, hours, f"{scratch_dir}/again").count() == filled.count()


def test_catching_up_replaces_the_last_bar_and_adds_newer_ones(spark, scratch_dir):
    fact = fact_df(spark, [bar(0, 5, symbol="A"), bar(1, 5, symbol="A"), bar(1, 6, symbol="A"), bar(None, 5, symbol="A"), bar(1, 5, symbol="B")])
    tracked = spark.createDataFrame([("A", "core"), ("A", "core"), ("B", "watch"), ("C", "core")], "symbol string, list_name string")
    as_of = T0 + timedelta(hours=3)
    merged = jobs.catch_up_bars(spark, fact, tracked, hours, as_of, f"{scratch_dir}/once")
    a_and_b = [(r.symbol, r.open_time_utc and r.open_time_utc.hour, r.close) for r in merged.where("symbol < 'C'").collect()]
    assert sorted(a_and_b, key=str) == [
        ("A", 0, 5.0), ("A", 1, 1.0), ("A", 2, 1.0), ("A", 3, 1.0), ("A", None, 5.0), ("B", 1, 5.0)]
    # Never stored before: the whole look-back, both ends included.
    assert merged.where("symbol = 'C'").count() == 180 * 24 + 1
    again = jobs.catch_up_bars(spark, merged, tracked, hours, as_of, f"{scratch_dir}/again")
    assert again.exceptAll(merged).count() == merged.exceptAll(again).count() == 0


def test_catch_up_requests_hold_a_page_of_bars_of_any_length(spark):
    rows = [bar(0, 1, symbol="A", interval=i) for i in ("1s", "15m", "1h", "other")]
    tracked = spark.createDataFrame([("A", "core")], "symbol string, list_name string")
    slices = planning.plan_catch_up_requests(fact_df(spark, rows), tracked, T0 + timedelta(hours=10), limit=20).collect()
    start = int(T0.timestamp() * 1000)
    for interval, step in (("1s", 1000), ("15m", 900_000), ("1h", 3_600_000), ("other", 3_600_000)):
        found = sorted((r.slice_start_ms, r.slice_end_ms) for r in slices if r.interval == interval)
        assert found == [(at, min(at + 20 * step - 1, start + 36_000_000)) for at in range(start, start + 36_000_001, 20 * step)]


def test_short_bars_become_hourly_ones(spark):
    nan = float("nan")
    rows = [bar(0.25, 3, symbol="A", interval="15m", open_=2, high=4, low=1), bar(0, nan, symbol="A", interval="15m", open_=nan, high=9, low=nan),
            bar(0.25, 5, symbol="A", interval="15m", open_=7, high=4, low=1), bar(1, 8, symbol="A", interval="15m"),
            bar(0, 1, symbol="A", interval="4h"), bar(None, 1, symbol="A")]
    hourly = bars.resample_hourly(fact_df(spark, rows)).orderBy("open_time_utc").collect()
    assert [(r.open_time_utc.hour, r.open, r.high, r.low, r.close, r.volume_base, r.trades_count) for r in hourly] == [
        (0, 7.0, 9.0, 1.0, 5.0, 3.0, 3), (1, 8.0, 8.0, 8.0, 8.0, 1.0, 1)]
    assert (hourly[0].close_time_utc - hourly[0].open_time_utc).total_seconds() == 3599.999


def test_events_on_one_side_only(spark):
    schema = "date string, symbol string, anomaly_type string, score double"
    before = spark.createDataFrame([("d", "A", "x", 3.5), ("d", "B", "x", 4.0), ("d", "B", "x", 5.0)], schema)
    after = spark.createDataFrame([("d", "A", "x", 9.0), ("e", "A", "x", 3.1)], schema)
    changes = anomalies.event_changes(before, after).collect()
    assert sorted(map(tuple, changes)) == [("d", "B", "x", "removed", 5.0), ("e", "A", "x", "added", 3.1)]


def test_hourly_bars_follow_utc_in_every_time_zone(spark):
    rows = [bar(h, h + 1, interval="15m") for h in (0, 0.25, 0.5, 0.75, 1)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hourly = bars.resample_hourly(fact_df(spark, rows)).select(F.unix_seconds("open_time_utc").alias("t"), "close")
        assert sorted((r.t - int(T0.timestamp()), r.close) for r in hourly.collect()) == [(0, 1.75), (3600, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
