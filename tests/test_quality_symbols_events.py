"""Hand-worked cases for the symbol split, completeness and anomaly events."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from candlestack.operators import anomalies, daily, quality, reports, symbols
from tests.bars import T0, bar, fact_df

# --- symbols ------------------------------------------------------------------

S1 = [
    ("BTCUSDC", "BTC", "USDC"),
    ("BTCUSDT", "BTC", "USDT"),
    ("USDCUSDT", "USDC", "USDT"),
    ("ETHBTC", "ET", "HBTC"),
    ("USDCUSDC", "", "USDC"),
    ("BTC", "", "BTC"),
    ("abcdusdc", "abcd", "usdc"),
    ("ABCDFDUSD", "ABCDF", "DUSD"),
]


def test_naive_symbol_split(spark):
    rows = [bar(0, 1.0, symbol=s) for s, _, _ in S1] + [bar(1, 1.0, symbol="BTCUSDC")]
    got = {tuple(r) for r in symbols.dim_symbol(fact_df(spark, rows)).collect()}
    assert got == set(S1)


def test_normalize_is_idempotent(spark):
    rows = [bar(0, 1.0, symbol=" abcdusdc "), bar(1, 1.0, symbol="ABCDUSDC")]
    once = symbols.normalize_fact_symbols(fact_df(spark, rows))
    twice = symbols.normalize_fact_symbols(once)
    assert {r.symbol for r in once.collect()} == {"ABCDUSDC"}
    assert sorted(once.collect()) == sorted(twice.collect())


# --- completeness ---------------------------------------------------------------

def _quality(spark, times):
    rows = [bar(t, 1.0) for t in times]
    return quality.data_quality(fact_df(spark, rows)).collect()[0]


@pytest.mark.parametrize(
    "times, expected",
    [
        ([0, 1, 1, 4, 5], (6, 4, 2, 1, 66.67)),
        ([0, 0.5, 1], (2, 3, -1, 0, 150.0)),
        ([0, None], (1, 1, 0, 1, 100.0)),
    ],
)
def test_completeness_cases(spark, times, expected):
    q = _quality(spark, times)
    got = (q.expected_hours, q.present_unique_hours, q.missing_hours, q.duplicate_rows, q.completeness_pct)
    assert got == expected


def test_full_grid_and_gaps(spark):
    start = datetime(2025, 8, 14, 16, tzinfo=timezone.utc)
    hours = [start + timedelta(hours=h) for h in range(4320)]
    q = _quality(spark, hours)
    assert (q.expected_hours, q.missing_hours, q.completeness_pct) == (4320, 0, 100.0)
    gaps = set(range(100, 181))
    q = _quality(spark, [h for i, h in enumerate(hours) if i not in gaps])
    assert (q.present_unique_hours, q.missing_hours, q.completeness_pct) == (4239, 81, 98.12)


def test_all_null_times(spark):
    q = _quality(spark, [None, None])
    assert q.expected_hours is None and q.missing_hours is None
    assert (q.present_unique_hours, q.duplicate_rows, q.completeness_pct) == (0, 2, 0.0)


def test_missing_runs_and_total_row(spark):
    rows = [bar(t, 1.0) for t in (0, 1, 4, 5, 9)] + [bar(0, 1.0, symbol="XYZUSDC")]
    fact = fact_df(spark, rows)
    runs = sorted((r.gap_start_utc, r.missing_hours) for r in quality.missing_bar_runs(fact).collect())
    utc = lambda h: (T0 + timedelta(hours=h)).replace(tzinfo=None)
    assert runs == [(utc(2), 2), (utc(6), 3)]
    total = [r for r in reports.report_quality(quality.data_quality(fact)).collect() if r.is_total][0]
    assert (total.expected_hours, total.present_unique_hours, total.missing_hours) == (11, 6, 5)
    assert total.completeness_pct == 54.55


def test_approx_quality_is_close(spark):
    rows = [bar(t, 1.0) for t in range(3000)]
    exact = quality.data_quality(fact_df(spark, rows)).collect()[0]
    approx = quality.approx_data_quality(fact_df(spark, rows)).collect()[0]
    assert abs(approx.present_unique_hours - exact.present_unique_hours) <= 0.05 * 3000
    assert approx.expected_hours == exact.expected_hours


# --- events ----------------------------------------------------------------

def _daily_rows(spark, values, column):
    """Daily KPI rows of one symbol where only ``column`` varies."""
    rows = []
    for i, v in enumerate(values):
        d = (T0 + timedelta(days=i)).date()
        r = {"date": d, "symbol": "ABCUSDC", "market": "SPOT", "interval": "1h", "close": 1.0,
             "return_1d": 0.0, "vol_7d": None, "max_dd_30d": None, "volume_base": 1.0,
             "value_traded": 100.0, "trades_count": 1}
        r[column] = v
        rows.append(r)
    schema = ("date date, symbol string, market string, interval string, close double, "
              "return_1d double, vol_7d double, max_dd_30d double, volume_base double, "
              "value_traded double, trades_count long")
    return spark.createDataFrame([tuple(r.values()) for r in rows], schema)


def test_volume_spike_fires_at_eleven_rows(spark):
    ev = anomalies.anomaly_events(_daily_rows(spark, [100.0] * 10 + [1000.0], "value_traded")).collect()
    assert [(e.anomaly_type, e.score, e.metric_value) for e in ev] == [("VOLUME_SPIKE", 3.015, 1000.0)]


def test_no_event_below_eleven_rows_and_no_low_tail(spark):
    assert anomalies.anomaly_events(_daily_rows(spark, [100.0] * 9 + [1000.0], "value_traded")).count() == 0
    assert anomalies.anomaly_events(_daily_rows(spark, [1000.0] * 10 + [100.0], "value_traded")).count() == 0


def test_null_return_counts_as_zero(spark):
    ev = anomalies.anomaly_events(_daily_rows(spark, [None] + [0.0] * 9 + [-0.5], "return_1d")).collect()
    assert [(e.anomaly_type, e.score, e.metric_value) for e in ev] == [("RETURN_SPIKE", 3.015, -0.5)]


def test_constant_series_keeps_columns(spark):
    ev = anomalies.anomaly_events(_daily_rows(spark, [5.0] * 20, "value_traded"))
    assert ev.count() == 0
    assert ev.columns == ["date", "symbol", "anomaly_type", "score", "metric", "metric_value"]


def test_threshold_is_inclusive(spark):
    ev = anomalies.anomaly_events(_daily_rows(spark, [1.0, 2.0, 3.0], "value_traded"), z_thresh=1.0).collect()
    assert [(e.anomaly_type, e.score, e.metric_value) for e in ev] == [("VOLUME_SPIKE", 1.0, 3.0)]


def test_sweep_counts_never_rise(spark):
    rows = [bar(24 * i + 12, 100.0 + (i % 7) * 3 + (40 if i == 20 else 0), volume=1 + (i % 5)) for i in range(60)]
    sweep = anomalies.threshold_sweep(daily.agg_daily(fact_df(spark, rows))).collect()
    assert len(sweep) == 12
    for kind in ("RETURN_SPIKE", "VOLUME_SPIKE"):
        counts = [r.events for r in sorted(sweep, key=lambda r: r.z_thresh) if r.anomaly_type == kind]
        assert counts == sorted(counts, reverse=True)
