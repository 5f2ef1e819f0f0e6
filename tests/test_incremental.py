"""Refreshing a published KPI set for the symbols new pages touch.

The refreshed set must equal a full rebuild over the fully merged bar table,
table by table, while untouched symbols keep their published rows.
"""

from __future__ import annotations

import pytest

from candlestack.plans import jobs
from candlestack.sources import pages as page_ops
from candlestack.sources.tables import read_fact_klines, read_kline_pages
from tests.bars import T0, bar, fact_df
from tests.frames import assert_same_rows, spark_rows
from tests.test_pages_merge import page, pages_df, record


def _full_rebuild(spark, fact, pages, root):
    merged = jobs.upsert_klines_from_pages(spark, fact, pages, f"{root}/merged")
    return jobs.build_kpi_tables(spark, merged, f"{root}/full")[1]


def _incremental(spark, fact, pages, root):
    jobs.build_kpi_tables(spark, fact, f"{root}/kpi")
    return jobs.refresh_kpi_tables_for_touched_symbols(
        spark, fact, pages, f"{root}/kpi", f"{root}/bars"
    )[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_equals_full_rebuild(spark, data_root, scratch_dir, folder):
    fact = read_fact_klines(spark, f"{data_root}/{folder}")
    pages = read_kline_pages(spark, f"{data_root}/{folder}")
    full = _full_rebuild(spark, fact, pages, scratch_dir)
    inc = _incremental(spark, fact, pages, scratch_dir)
    for name in jobs.KPI_TABLES:
        assert_same_rows(spark_rows(inc[name]), spark_rows(full[name].select(*inc[name].columns)))


def test_untouched_symbols_keep_their_rows(spark, scratch_dir):
    # Made-up bars: two symbols, one repeated bar, one bar without a symbol.
    stored = fact_df(spark, [
        *[bar(h, 100.0 + h, symbol="AAAUSDC") for h in range(0, 24 * 40, 24)],
        *[bar(h, 50.0 + (h % 7), symbol="BBBUSDC") for h in range(0, 24 * 40, 24)],
        bar(0, 100.0, symbol="AAAUSDC"),
        bar(5, 1.0, symbol=None),
    ])
    # A made-up page revising one AAAUSDC bar and adding a later day.
    hour_ms = 3_600_000
    base_ms = int(T0.timestamp() * 1000)
    payload = [record(base_ms + 24 * hour_ms, 900.0), record(base_ms + 24 * 45 * hour_ms, 120.0)]
    pages = pages_df(spark, [page(1, payload, symbol="AAAUSDC")])

    full = _full_rebuild(spark, stored, pages, scratch_dir)
    inc = _incremental(spark, stored, pages, scratch_dir)
    for name in jobs.KPI_TABLES:
        assert_same_rows(spark_rows(inc[name]), spark_rows(full[name].select(*inc[name].columns)))

    merged = spark.read.parquet(f"{scratch_dir}/bars/merged_touched_symbols")
    assert {r.symbol for r in merged.select("symbol").distinct().collect()} == {"AAAUSDC"}
    assert page_ops.page_bars(pages).count() == 2
    revised_day = (T0.date().toordinal() + 1)
    closes = {
        r.date.toordinal(): r.close
        for r in inc["agg_daily"].where("symbol = 'AAAUSDC'").collect()
    }
    assert closes[revised_day] == 900.0
    assert max(closes) == T0.date().toordinal() + 45
