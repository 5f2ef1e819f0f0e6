"""Daily rollup and KPI windows on hand-worked series."""

from __future__ import annotations

import math

import pytest

from candlestack.operators import daily
from tests.bars import bar, daily_bars, fact_df

K1_CLOSES = [100, 110, 99, 99, 118.8, 89.1]
K1_EXPECTED = [
    # return_1d, vol_7d, drawdown, max_dd_30d
    (None, None, 0.0, None),
    (0.1, None, 0.0, None),
    (-0.1, None, -0.1, None),
    (0.0, 0.1, -0.1, None),
    (0.2, 0.129099, 0.0, -0.1),
    (-0.25, 0.174642, -0.25, -0.25),
]


def _kpis(spark, rows):
    out = daily.with_daily_kpis(daily.daily_rollup(fact_df(spark, rows)), keep_drawdown=True)
    return out.orderBy("symbol", "date").collect()


def _approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=1e-6)


@pytest.mark.parametrize("step_days", [1, 10])
def test_kpi_series_counts_rows_not_days(spark, step_days):
    rows = _kpis(spark, daily_bars(K1_CLOSES, step_days=step_days))
    got = [(r.return_1d, r.vol_7d, r.drawdown, r.max_dd_30d) for r in rows]
    for g, e in zip(got, K1_EXPECTED):
        assert all(_approx(x, y) for x, y in zip(g, e)), (g, e)


def test_peak_is_never_reset(spark):
    rows = _kpis(spark, daily_bars([200] + [100] * 39))
    assert rows[39].max_dd_30d == pytest.approx(-0.5)


def test_thirty_row_minimum_slides(spark):
    rows = _kpis(spark, daily_bars([100, 50] + [100] * 38))
    assert rows[30].max_dd_30d == pytest.approx(-0.5)
    assert rows[31].max_dd_30d == pytest.approx(0.0)


def test_daily_close_is_last_non_null_and_sums_count_repeats(spark):
    rows = [bar(0, 10.0, 1.0), bar(1, 20.0, 2.0), bar(1, 20.0, 2.0), bar(2, None, 4.0)]
    d = daily.daily_rollup(fact_df(spark, rows)).collect()[0]
    assert d.close == 20.0
    assert d.volume_base == 9.0
    assert d.value_traded == 90.0
    assert d.trades_count == 4


def test_equal_times_go_to_greater_close_and_nan_is_null(spark):
    rows = [bar(5, 7.0), bar(5, 9.0), bar(6, float("nan"), volume=float("nan"))]
    d = daily.daily_rollup(fact_df(spark, rows)).collect()[0]
    assert d.close == 9.0
    assert d.volume_base == 2.0


def test_zero_and_missing_closes_give_null_returns(spark):
    rows = daily_bars([10, 0, 5, None, 8])
    got = [r.return_1d for r in _kpis(spark, rows)]
    assert got[:2] == [None, -1.0]
    assert got[2:] == [None, None, None]


def test_rows_without_time_are_ignored(spark):
    rows = [bar(0, 10.0), bar(None, 99.0)]
    out = daily.daily_rollup(fact_df(spark, rows)).collect()
    assert len(out) == 1 and out[0].close == 10.0


def test_per_series_keeps_intervals_apart(spark):
    rows = daily_bars([100, 200, 100]) + [
        bar(24 * i + 12, c, interval="4h") for i, c in enumerate([50, 50, 50])
    ]
    mixed = daily.agg_daily(fact_df(spark, rows)).orderBy("date", "interval").collect()
    apart = daily.agg_daily_per_series(fact_df(spark, rows)).orderBy("interval", "date").collect()
    assert [r.return_1d for r in apart if r.interval == "4h"] == [None, 0.0, 0.0]
    assert mixed[1].return_1d == pytest.approx(-0.5)
