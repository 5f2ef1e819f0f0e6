"""Raw pages: decoding, failure reasons, merges, cursors and request slices."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest

from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.operators import merge, planning
from candlestack.plans import jobs
from candlestack.sources import pages as page_ops
from tests.bars import bar, fact_df

# Pages below are made up for the test; some are corrupted on purpose.
GOOD_RECORD = [1704067200000, "100.0", "112.0", "99.0", "110.0", "2.5", 1704070799999,
               "265.0", 7, "1.0", "106.0", "0"]
FETCH = datetime(2024, 1, 2, tzinfo=timezone.utc)


def page(page_id, payload, status=200, symbol="ABCUSDC", fetched=FETCH, start=0, end=10**13):
    body = payload if isinstance(payload, str) else json.dumps(payload)
    return (page_id, symbol, "1h", start, end, fetched, status, body)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, S.KLINE_PAGES)


def record(open_ms, close, volume="1.0", trades=1):
    return [open_ms, "1", "1", "1", str(close), volume, open_ms + 3_599_999, "1", trades, "0", "0", "0"]


def test_one_bar_page_decodes(spark):
    bars = page_ops.page_bars(pages_df(spark, [page(1, [GOOD_RECORD])])).collect()
    assert len(bars) == 1
    b = bars[0]
    assert b.open_time_utc == datetime(2024, 1, 1)
    assert b.close_time_utc == datetime(2024, 1, 1, 0, 59, 59, 999000)
    assert (b.close, b.trades_count, b.market, b.interval) == (110.0, 7, "SPOT", "1h")
    full = page_ops.decode_kline_pages(pages_df(spark, [page(1, [GOOD_RECORD])])).collect()[0]
    assert (full.page_id, full.taker_buy_base_vol, full.taker_buy_quote_vol) == (1, 1.0, 106.0)


def test_empty_page_is_valid_and_empty(spark):
    df = pages_df(spark, [page(1, [])])
    assert page_ops.page_bars(df).count() == 0
    assert page_ops.invalid_pages(df).count() == 0
    assert page_ops.page_bars(df).columns == S.FACT_COLUMNS


@pytest.mark.parametrize(
    "payload, status, reason",
    [
        ([GOOD_RECORD], 503, "http_status"),
        ([[*GOOD_RECORD[:8], 5.0, *GOOD_RECORD[9:]]], 200, "not_numeric"),
        ([[float(GOOD_RECORD[0]), *GOOD_RECORD[1:]]], 200, "not_numeric"),
        ([GOOD_RECORD], None, "http_status"),
        ("", 200, "not_json"),
        ('[[1704067200000, "100.0"', 200, "not_json"),
        ({"code": -1, "msg": "rejected"}, 200, "not_array"),
        ([1, 2], 200, "not_array"),
        ([GOOD_RECORD[:11]], 200, "width"),
        ([GOOD_RECORD[:1] + ["x"] + GOOD_RECORD[2:]], 200, "not_numeric"),
        ([["1704067200000"] + GOOD_RECORD[1:]], 200, "not_numeric"),
        ([GOOD_RECORD[:8] + [7.5] + GOOD_RECORD[9:]], 200, "not_numeric"),
    ],
)
def test_invalid_pages_are_set_aside_with_first_reason(spark, payload, status, reason):
    df = pages_df(spark, [page(1, payload, status=status), page(2, [GOOD_RECORD])])
    bad = page_ops.invalid_pages(df).collect()
    assert [(r.page_id, r.reason) for r in bad] == [(1, reason)]
    assert page_ops.page_bars(df).count() == 1


def test_pages_in_the_usual_form_are_told_by_their_text(spark):
    # Made-up bars, as the service writes them, and texts that only look like its pages.
    bar = '[1735689600000, "1.5", "2.0", "1e-05", "1.5", "10.0", 1735693199999, "15.0", 7, "0", "0", "0"]'
    close = bar.replace(", ", ",")
    usual = [f"[{bar}]", f"[{bar}, {bar}]", f"[{close},{close},{close}]"]
    others = {
        f"[{bar}],[]": "not_json", f"[{bar}][{bar}]": "not_json", f"[{bar} {bar}]": "not_json", f"[{bar}": "not_json",
        f"[{bar}]]": "not_json", f"[[{bar}]]": "width", f"[{bar}, []]": "width", f"[{bar}, 1]": "not_array",
        f"[{bar.replace('7,', '7.5,')}]": "not_numeric", f"[{bar.replace('2.0', 'x')}]": "not_numeric",
        f" [{bar}]\n": None, "[]": None,
    }
    texts = [*usual, *others]
    left = F.regexp_replace("payload", page_ops.USUAL_RECORD, "")
    pages = spark.createDataFrame(list(enumerate(texts)), "page_id long, payload string").withColumn("http_status", F.lit(200))
    assert [r[0] for r in pages.where(f"page_id < {len(usual)}").select(left).collect()] == ["[]"] * len(usual)
    found = {r.payload: r.reason for r in page_ops.check_pages(pages).collect()}
    assert found == dict.fromkeys(usual) | others


def test_numbers_and_numeric_strings_both_decode(spark):
    rec = [1704067200000, 100.5, "1e2", 99, "110", "2.5", 1704070799999, 265, 7, 1.0, "106", "0"]
    b = page_ops.page_bars(pages_df(spark, [page(1, [rec])])).collect()[0]
    assert (b.open, b.high, b.low, b.close) == (100.5, 100.0, 99.0, 110.0)


def test_upsert_newest_fetch_wins_and_is_idempotent(spark):
    t = 1704067200000
    stored = fact_df(spark, [
        bar(0, 1.0), bar(0, 1.0), bar(1, 5.0), bar(None, 3.0),
    ])
    later = datetime(2024, 1, 3, tzinfo=timezone.utc)
    pages = pages_df(spark, [
        page(10, [record(t, 2.0)]),
        page(11, [record(t, 4.0)], fetched=later),
        page(12, [record(t, 3.0)], fetched=later),
    ])
    winners = merge.winning_page_bars(page_ops.page_bars_with_fetch(pages))
    merged = merge.upsert_klines(stored, winners)
    rows = sorted((r.open_time_utc is None, str(r.open_time_utc), r.close) for r in merged.collect())
    assert rows == [(False, "2024-01-01 00:00:00", 3.0), (False, "2024-01-01 01:00:00", 5.0),
                    (True, "None", 3.0)]
    again = merge.upsert_klines(merged, winners)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)
    revised = merge.revised_bars(stored, winners).collect()
    assert [(r.old_close, r.new_close) for r in revised] == [(1.0, 3.0), (1.0, 3.0)]


def test_cursor_and_completeness(spark):
    t = 1704067200000
    full = [record(t + i * 3_600_000, 1.0) for i in range(1000)]
    pages = pages_df(spark, [
        page(1, full, end=t + 5000 * 3_600_000),
        page(2, [record(t, 1.0)], symbol="XYZUSDC", end=t + 3_600_000),
        page(3, [], symbol="XYZUSDC", fetched=datetime(2024, 1, 5, tzinfo=timezone.utc)),
    ])
    got = {r.symbol: r for r in planning.next_page_cursor(pages).collect()}
    a = got["ABCUSDC"]
    assert (a.last_open_ms, a.next_start_ms, a.complete) == (t + 999 * 3_600_000, t + 999 * 3_600_000 + 1, False)
    assert got["XYZUSDC"].complete is True


def test_request_slices_cover_range_without_overlap(spark):
    tracked = spark.createDataFrame(
        [("ABCUSDC", "core", FETCH), ("ABCUSDC", "core", FETCH), ("XYZUSDC", "watch", FETCH)],
        S.TRACKED_SYMBOLS,
    )
    as_of = datetime(2026, 2, 10, 15, tzinfo=timezone.utc)
    slices = planning.plan_request_slices(tracked, as_of).orderBy("slice_start_ms").collect()
    assert [r.symbol for r in slices] == ["ABCUSDC"] * 5
    end_ms = int(as_of.timestamp() * 1000)
    assert slices[0].slice_start_ms == end_ms - 180 * 86_400_000
    assert slices[-1].slice_end_ms == end_ms
    for a, b in zip(slices, slices[1:]):
        assert b.slice_start_ms == a.slice_end_ms + 1
    hours = [(r.slice_end_ms - r.slice_start_ms + 1) / 3_600_000 for r in slices]
    assert hours[:4] == [1000.0] * 4


def test_a_page_with_a_fraction_for_a_count_stops_no_other_page(spark, scratch_dir):
    broken = [*GOOD_RECORD[:8], 5.0, *GOOD_RECORD[9:]]
    pages = pages_df(spark, [page(1, [broken]), page(2, [GOOD_RECORD]), page(3, "", status=500)])
    fact, quarantine = jobs.ingest_kline_pages(spark, pages, f"{scratch_dir}/fact", f"{scratch_dir}/quarantine")
    assert [r.trades_count for r in fact.collect()] == [7]
    assert {(r.page_id, r.reason) for r in quarantine.collect()} == {(1, "not_numeric"), (3, "http_status")}
    assert sorted(os.listdir(scratch_dir)) == ["fact", "quarantine"]
    counts = page_ops.ingest_counts_per_symbol(pages).first()
    assert tuple(counts) == ("ABCUSDC", 3, 1, 1, 1)
