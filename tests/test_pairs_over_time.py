"""Operators on pairs over time against plain versions on small made-up bars."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from candlestack import schemas as S
from candlestack.operators import correlation, currencies, merge, profiles, quality, regimes, shapes, tracking, versions
from candlestack.sources import pages as page_ops
from candlestack.streaming import jobs as streams
from tests.bars import T0, bar, daily_bars, fact_df
from tests.test_pages_merge import page, pages_df, record


def every_segmentation(n: int, shortest: int):
    if n == 0:
        yield ()
    for size in range(shortest, n + 1):
        for rest in every_segmentation(n - size, shortest):
            yield (size, *rest)


def plain_cuts(x: np.ndarray, shortest: int) -> list[int]:
    penalty = 2 * x.var(ddof=1) * math.log(len(x))

    def total(sizes):
        parts = np.split(x, np.cumsum(sizes)[:-1])
        return sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)

    best = min(every_segmentation(len(x), shortest), key=lambda sizes: (round(total(sizes), 9), len(sizes), sizes))
    return [0, *np.cumsum(best)[:-1].tolist()]


def test_regimes_equal_a_search_over_all_cuts():
    rng = np.random.default_rng(1)
    found = set()
    for i in range(60):
        n, level = int(rng.integers(14, 33)), rng.normal(size=4) * 3
        x = np.repeat(level, 9)[:n] + rng.normal(size=n) * (0.1 + i % 5 / 4)
        if i % 6 == 0:
            x = np.round(x)  # many equal totals
        found.add(len(regimes.best_cuts(x)))
        assert regimes.best_cuts(x) == plain_cuts(x, regimes.SHORTEST)
    assert len(found) > 2
    assert regimes.best_cuts(np.zeros(50)) == [0] == regimes.best_cuts(np.arange(13.0))


def test_price_regimes_of_two_levels(spark):
    closes = [10.0] * 10 + [20.0, None, 20.0, 0.0] + [20.0] * 10
    rows = regimes.price_regimes(fact_df(spark, daily_bars(closes) + daily_bars([5.0, 6.0], symbol="NEW"))).orderBy("symbol", "regime")
    start = date(2024, 1, 1)
    assert [(r.symbol, r.regime, (r.start_date - start).days, (r.end_date - start).days, r.days, round(r.level, 6)) for r in rows.collect()] == [
        ("ABCUSDC", 1, 0, 9, 10, 10), ("ABCUSDC", 2, 10, 23, 12, 20), ("NEW", 1, 0, 1, 2, round(math.sqrt(30), 6)),
    ]


def plain_rate(pairs: list[tuple[str, float]], start: str) -> float | None:
    """Tries all paths without a repeated pair."""
    known = [(s, s[: -len(q)], q, c) for s, c in pairs for q in [next(q for q in currencies.QUOTES if s.endswith(q))]]
    for length in range(len(pairs) + 1):
        found = []
        for path in itertools.permutations(known, length):
            at, rate = start, 1.0
            for _, base, quote, close in path:
                if at == base:
                    at, rate = quote, rate * close
                elif at == quote:
                    at, rate = base, rate / close
                else:
                    break
            else:
                if at == "USDC":
                    found.append(([p[0] for p in path], rate))
        if found:
            return min(found)[1]
    return None


def test_rates_follow_the_shortest_path_whose_symbols_sort_first():
    rng = random.Random(2)
    some = ["BTCUSDC", "ETHBTC", "AETH", "AUSDC", "AEUR", "BEUR", "BBTC", "USDTTRY", "BTCTRY", "USDCUSDT", "ETHEUR", "ZFDUSD"]
    for _ in range(40):
        pairs = [(s, rng.uniform(0.1, 9)) for s in rng.sample(some, 6)]
        rows = [(date(2024, 1, 1), s, c, s[: -len(q)], q) for s, c in pairs for q in [next(q for q in currencies.QUOTES if s.endswith(q))]]
        found = currencies.rates_of_day(pd.DataFrame(rows, columns=["date", "symbol", "close", "base", "quote"]))
        rates = dict(zip(found["quote_asset"], found["usdc_rate"], strict=True))
        for q in currencies.QUOTES:
            assert rates.get(q) == pytest.approx(plain_rate(pairs, q))


def test_turnover_without_a_path_or_currency(spark):
    rows = [bar(0, 2, volume=3, symbol=s) for s in ("ABTC", " btcusdc ", "AEUR", "BTRY", "ODD", "TRY")]
    rows += [bar(24, 2, volume=3, symbol="ABTC"), bar(24, 0, symbol="BTCUSDC")]
    found = {(r.date.day, r.symbol): (r.quote_asset, r.usdc_rate, r.turnover_usdc) for r in currencies.turnover_in_usdc(fact_df(spark, rows)).collect()}
    assert found == {
        (1, "ABTC"): ("BTC", 2, 12), (1, "BTCUSDC"): ("USDC", 1, 6), (1, "AEUR"): ("EUR", 2, 12), (1, "BTRY"): ("TRY", None, None),
        (1, "ODD"): (None, None, None), (1, "TRY"): ("TRY", None, None), (2, "ABTC"): ("BTC", None, None), (2, "BTCUSDC"): ("USDC", 1, 0),
    }


def test_entry_bar_is_the_last_one_closed_before(spark):
    rows = [bar(h, h + 1) for h in range(6)] + [bar(2, 9), bar(4.5, None), bar(None, 3)]
    tracked = [(" abcusdc", "core", T0 + timedelta(hours=h)) for h in (0, 3, 3, 9)] + [("NONE", "core", T0)]
    found = tracking.return_since_tracked(spark.createDataFrame(tracked, S.TRACKED_SYMBOLS), fact_df(spark, rows))
    assert sorted((r.symbol, r.added_at.hour, r.entry_close, r.last_close, r.return_since) for r in found.collect() if r.symbol != "NONE") == [
        ("ABCUSDC", 0, None, 6, None), ("ABCUSDC", 3, 9, 6, 6 / 9 - 1), ("ABCUSDC", 9, 6, 6, 0),
    ]
    assert found.count() == 4


def test_versions_give_the_bars_that_a_merge_takes_at_any_instant(spark):
    rng = random.Random(6)
    start = datetime(2024, 1, 2)
    rows = [
        page(i, [record(3_600_000 * hour, rng.choice([1.0, 2.0])) for hour in rng.sample(range(4), 3)], status=rng.choice([200, 200, 500]),
             fetched=(start + timedelta(hours=rng.randrange(12))).replace(tzinfo=timezone.utc))
        for i in range(40)
    ]
    all_pages = pages_df(spark, rows)
    found = versions.bar_versions(all_pages).cache()
    for hour in (0, 3, 7, 12):
        instant = (start + timedelta(hours=hour)).replace(tzinfo=timezone.utc)
        winners = merge.winning_page_bars(page_ops.page_bars_with_fetch(all_pages.where(all_pages.fetched_at <= instant)))
        known = versions.valid_at(found, instant)
        assert sorted(map(tuple, known.collect())) == sorted(map(tuple, winners.collect()))
    assert found.where("version > 1").count() > 3
    found.unpersist()


def test_versions_take_the_last_record_and_skip_repeats(spark):
    later = datetime(2024, 1, 5, tzinfo=timezone.utc)
    rows = [page(1, [record(0, 1.0), record(0, 2.0)]), page(2, [record(0, 2.0)], fetched=later)]
    found = versions.bar_versions(pages_df(spark, rows)).collect()
    assert [(r.close, r.version, r.valid_to) for r in found] == [(2.0, 1, None)]


def test_profile_prices_hold_their_shares(spark):
    rng = random.Random(9)
    rows = [bar(i, rng.choice([rng.gauss(0, 50), rng.uniform(1, 1.001), 0]), volume=rng.choice([0.5, 3, 40, 0, None])) for i in range(400)]
    bars = [(r[8], r[9]) for r in rows if r[9]]
    total = sum(v for _, v in bars)
    found = profiles.volume_profile(fact_df(spark, rows), shares=(0.01, 0.5, 0.9, 1.0)).orderBy("share").collect()
    assert len(found) == 4
    for r in found:
        assert sum(v for c, v in bars if c < r.price) < r.share * total <= sum(v for c, v in bars if c <= r.price) + 1e-6


def test_neighbours_across_blocks_equal_numpy(spark, monkeypatch):
    rng = np.random.default_rng(3)
    common = rng.normal(size=80) * 0.05
    closes = {f"S{i:02}": np.exp(np.cumsum(common * rng.uniform(-1, 1) + rng.normal(size=80) * 0.02)) for i in range(12)}
    closes["FLAT"] = np.full(80, 3.0)
    closes["SHORT"] = closes["S01"][:20]
    monkeypatch.setattr(correlation, "BLOCK", 4)
    fact = fact_df(spark, [r for s, c in closes.items() for r in daily_bars(c.tolist(), symbol=s)])
    found = {(r.symbol, r["rank"]): (r.neighbour, r.correlation, r.common_days) for r in correlation.nearest_pairs(fact).collect()}
    returns = {s: c[1:] / c[:-1] - 1 for s, c in closes.items() if s.startswith("S") and s != "SHORT"}
    assert len(found) == 12 * 5
    for s, r in returns.items():
        best = sorted(((-np.corrcoef(r, other)[0, 1], o) for o, other in returns.items() if o != s))[:5]
        for rank, (c, o) in enumerate(best, 1):
            neighbour, value, days = found[s, rank]
            assert (neighbour, days) == (o, 79) and value == pytest.approx(-c)


def test_most_similar_earlier_days_equal_numpy(spark, monkeypatch):
    rng = np.random.default_rng(8)
    days = {(s, d): 50 + np.cumsum(rng.normal(size=24)) for s in ("A", "B", "C") for d in range(40)}
    days["C", 39] = days["A", 5] * 2 + 1   # the same shape at another level
    days["B", 0] = np.full(24, 7.0)        # one price throughout
    rows = [bar(24 * d + h, c, symbol=s) for (s, d), x in days.items() for h, c in enumerate(x)]
    rows += [bar(24 * 40 + h, h, symbol="A") for h in range(23)]  # an hour is missing
    fact = fact_df(spark, rows + rows[:30])
    start = date(2024, 1, 1)
    del days["B", 0]

    def compare(least_right):
        found = {(r.symbol, (r.date - start).days): r for r in shapes.repeated_shapes(fact).collect()}
        assert set(found) == {k for k in days if k[1] > 0}
        right = 0
        for (s, d), r in found.items():
            likeness = {k: np.corrcoef(days[s, d], x)[0, 1] for k, x in days.items() if k[1] < d}
            assert r.likeness == pytest.approx(likeness[r.match_symbol, (r.match_date - start).days], abs=1e-6)
            right += r.likeness > max(likeness.values()) - 0.01
        assert right >= least_right * len(found)
        assert (found["C", 39].match_symbol, found["C", 39].likeness) == ("A", 1.0)

    compare(1)  # few earlier days: all are compared
    monkeypatch.setattr(shapes, "LEAST_MET", 20)
    monkeypatch.setattr(shapes, "PROBED", 6)
    monkeypatch.setattr(shapes, "BLOCK", 15)
    compare(0.8)
    assert shapes.repeated_shapes(fact.where("false")).count() == 0


def test_one_alert_per_silence_also_after_a_restart(spark, scratch_dir):
    source, work = f"{scratch_dir}/bars", f"{scratch_dir}/work"

    def arrive(*rows):
        fact_df(spark, list(rows)).write.mode("append").parquet(source)
        streams.run_silent_pairs_stream(spark, streams.StreamSource(source), work)
        return sorted((r.symbol, r.silent_hours) for r in streams.current_silent_pairs(spark, work).collect())

    alerts = lambda: sorted(r.symbol for r in spark.read.parquet(f"{work}/alerts").collect())
    assert arrive(bar(0, 1, symbol="A"), bar(0, 1, symbol="B")) == []
    assert arrive(bar(24, 1, symbol="B")) == []
    assert arrive(bar(25, 1, symbol=" b "), bar(None, 1, symbol="C")) == [("A", 25)]
    assert arrive(bar(30, 1, symbol="B")) == [("A", 30)]
    assert alerts() == ["A"]
    assert arrive(bar(20, 1, symbol="A")) == []
    assert arrive(bar(50, 1, symbol="B")) == [("A", 30)]
    assert alerts() == ["A", "A"]
    assert quality.silent_pairs(quality.last_bars(fact_df(spark, []))).count() == 0
