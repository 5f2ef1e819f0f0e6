"""Merging newly fetched bars into the stored bar table.

Page bars are decoded from valid pages.  Per bar key (symbol, market,
interval, open time) the bar of the latest fetch wins, ties going to the
greater page id.  Every stored row with that key is replaced; stored rows
whose key has no page bar, repeats and rows without a time included, stay
unchanged.  Applying the same pages twice changes nothing.

Plan shape: page bars are reduced to one winner per key first (an aggregate
with map-side partial aggregation), then the stored table is anti-joined on
the key.  The winners side is broadcast when its stored size allows, so the
large stored table is scanned once and never shuffled; beyond the bound the
planner falls back to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.operators.bars import BAR_KEY, STORED_KEY
from candlestack.operators.joins import join_small

_BAR_VALUES = [c for c in S.FACT_COLUMNS if c not in BAR_KEY]


FETCH = ("fetched_at", "page_id")


def winning_page_bars(bars_with_fetch: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One bar per key: the one from the latest fetch, ties to the greater page id.

    With ``FETCH`` kept, winners of several parts can compete again."""
    winner = F.max_by(
        F.struct(*[F.col(c) for c in (*_BAR_VALUES, *keep)]),
        F.struct(F.col("fetched_at"), F.col("page_id")),
    )
    won = bars_with_fetch.groupBy(*STORED_KEY).agg(winner.alias("_w"))
    return won.select(*BAR_KEY, "_w.*").select(*S.FACT_COLUMNS, *keep)


def upsert_klines(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored rows without a winning page bar, plus all winning page bars."""
    keys = winners.select(*BAR_KEY)
    kept = join_small(stored, keys, BAR_KEY, "left_anti")
    return kept.select(*S.FACT_COLUMNS).unionByName(winners.select(*S.FACT_COLUMNS))


def revised_bars(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored rows (repeats included) that their key's winning page bar
    changes in any value column; nulls equal nulls and NaN equals NaN."""
    new = winners.select(*BAR_KEY, *[F.col(c).alias(f"new_{c}") for c in _BAR_VALUES])
    paired = join_small(stored, new, BAR_KEY, "inner")
    same = F.lit(True)
    for c in _BAR_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"new_{c}"))
    return paired.where(~same).select(
        "symbol",
        "market",
        "interval",
        "open_time_utc",
        F.col("close").alias("old_close"),
        F.col("new_close"),
        F.col("volume_base").alias("old_volume_base"),
        F.col("new_volume_base"),
    )
