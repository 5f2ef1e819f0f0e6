"""Physical plan shapes that the jobs rely on to scale.

These check what Catalyst makes of the operators, not their results:
filters and column lists reach the Parquet scan, aggregates reduce rows
before every exchange, per-symbol windows see reduced rows, Python stays
out of the KPI path, and a join broadcasts its small side only when its
stored size bounds it.
"""

from __future__ import annotations

import contextlib
import io
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from candlestack import queries as Q
from candlestack.operators import bars, merge, repair
from candlestack.operators.joins import join_small
from candlestack.sources.tables import (
    read_fact_klines, read_service_klines, sorted_for_scans, write_fact_klines,
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(plan: str) -> list[set[str]]:
    """Column names of every Parquet scan's ReadSchema."""
    found = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [{field.split(":")[0] for field in s.split(",")} for s in found]


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture()
def no_auto_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_lookback_bounds_reach_the_scan(spark, small_dir):
    fact = read_fact_klines(spark, small_dir)
    plan = plan_text(bars.filter_lookback(fact, datetime(2025, 12, 31), 180))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert "GreaterThanOrEqual(open_time_utc" in pushed
    assert "LessThanOrEqual(open_time_utc" in pushed
    assert "Exchange" not in plan


def test_symbol_filter_reaches_the_scan(spark, small_dir):
    fact = read_fact_klines(spark, small_dir)
    plan = plan_text(bars.filter_symbols(fact, ["BTCUSDC", "ETHUSDC"]))
    assert re.search(r"PushedFilters: \[.*In\(symbol", plan)


def test_daily_kpis_read_only_their_columns_and_shuffle_twice(spark, small_dir):
    plan = plan_text(Q.agg_daily(spark, small_dir))
    (columns,) = read_schemas(plan)
    assert columns == {
        "open_time_utc", "symbol", "market", "interval", "close", "volume_base", "trades_count"
    }
    # One exchange for the day buckets, one for the per-symbol windows.
    assert plan.count("Exchange (") == 2
    # Partial aggregation before the first exchange.
    first_exchange = plan.index("Exchange (")
    assert "Aggregate (" in plan[first_exchange:first_exchange + 400]


def test_quality_reads_two_columns_with_hash_aggregates(spark, small_dir):
    plan = plan_text(Q.data_quality(spark, small_dir))
    assert read_schemas(plan) == [{"open_time_utc", "symbol"}]
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan


def test_gap_window_runs_on_distinct_hours(spark, small_dir):
    plan = plan_text(Q.missing_bar_runs(spark, small_dir))
    tree = plan.split("\n\n")[0]
    window_at = tree.index("Window")
    # The distinct (symbol, hour) aggregate sits below the window.
    assert "HashAggregate" in tree[window_at:]


def test_latest_row_per_symbol_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_text(Q.report_kpis(spark, small_dir))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "name",
    ["agg_daily", "data_quality", "anomaly_events", "report_kpis", "report_quality",
     "tracked_symbol_kpis", "decode_kline_pages", "upsert_klines_from_pages"],
)
def test_no_python_in_the_plan(spark, small_dir, name):
    plan = plan_text(getattr(Q, name)(spark, small_dir))
    assert "EvalPython" not in plan
    assert "MapInPandas" not in plan


def test_small_side_is_broadcast_by_its_stored_size(spark):
    large = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan_text(join_small(large, small, ["k"], "inner"))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_large_side_is_never_broadcast(spark, no_auto_broadcast):
    large = spark.range(1000).withColumnRenamed("id", "k")
    plan = plan_text(join_small(large, large, ["k"], "left_semi"))
    assert "BroadcastHashJoin" not in plan
    assert "SortMergeJoin" in plan


def test_null_safe_semi_and_anti_joins_match_null_keys(spark):
    large = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v int")
    small = spark.createDataFrame([("a",), (None,)], "k string")
    semi = join_small(large, small, ["k"], "left_semi", null_safe=True)
    anti = join_small(large, small, ["k"], "left_anti", null_safe=True)
    assert sorted(r.v for r in semi.collect()) == [1, 2]
    assert [r.v for r in anti.collect()] == [3]
    # Without it, a null key matches nothing.
    plain = join_small(large, small, ["k"], "left_semi")
    assert [r.v for r in plain.collect()] == [1]


def test_recent_anomalies_read_the_bars_once(spark, small_dir):
    plan = plan_text(Q.report_recent_anomalies(spark, small_dir))
    assert len(read_schemas(plan)) == 1
    assert "Subquery" not in plan


def sorts(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Sort\b", plan, re.MULTILINE))


def test_downloaded_bars_need_no_sort_of_their_own_to_be_stored(spark, small_dir):
    fetched = read_fact_klines(spark, small_dir).selectExpr("*", "close_time_utc as fetched_at", "trades_count as page_id")
    # One before and one after the shuffle.
    assert sorts(plan_text(sorted_for_scans(merge.winning_page_bars(fetched)))) == 2


def test_repaired_bars_are_sorted_once(spark, small_dir):
    checked = repair.checked_bars(read_fact_klines(spark, small_dir))
    held = repair.service_bars(read_service_klines(spark, small_dir))
    assert sorts(plan_text(sorted_for_scans(repair.repaired_bars(checked, held)))) == 1


def test_stored_prices_have_no_dictionary(spark, small_dir, tmp_path):
    write_fact_klines(read_fact_klines(spark, small_dir), f"file:{tmp_path}/bars")
    block = pq.ParquetFile(next(tmp_path.glob("bars/*.parquet"))).metadata.row_group(0)
    encodings = {column.path_in_schema: column.encodings for column in map(block.column, range(block.num_columns))}
    assert "PLAIN_DICTIONARY" in encodings["symbol"] and "PLAIN_DICTIONARY" not in encodings["close"]
