"""One trustworthy bar table from stored bars and what the service holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.functions import normalized_symbol
from candlestack.operators.bars import BAR_KEY, STORED_KEY, with_bar_check
from candlestack.operators.joins import join_small

SERIES = ["symbol", "market", "interval"]
# A bar only grows until it ends, so of several copies the greatest is the most complete.
_GROWTH = ["volume_base", "trades_count", "close", "open", "high", "low", "quote_asset_volume"]
_VALUES = [c for c in S.FACT_COLUMNS if c not in BAR_KEY]


def _null_then_nan(c: str) -> Column:
    """Orders null below NaN below numbers."""
    x = F.col(c).cast("double")
    number = x.isNotNull() & ~F.isnan(x)
    return F.struct(F.when(number, 2).when(x.isNotNull(), 1).otherwise(0), F.when(number, F.col(c)))


def checked_bars(fact: DataFrame) -> DataFrame:
    """The bars under normalised symbols with ``reason``, the first bar rule that they break."""
    return with_bar_check(fact.withColumn("symbol", normalized_symbol("symbol")))


def service_bars(service: DataFrame, market: str = S.DEFAULT_MARKET) -> DataFrame:
    """What the service holds as bars under normalised symbols; of the rows of one bar, the greatest ``bar_id`` is the newest."""
    rows = service.withColumn("symbol", normalized_symbol("symbol")).withColumn("market", F.lit(market))
    return rows.select(*S.FACT_COLUMNS, "bar_id")


def repaired_bars(checked: DataFrame, held: DataFrame) -> DataFrame:
    """One row per series and open time, from :func:`checked_bars` and :func:`service_bars`.

    The service's newest row of a bar counts where it has one, also for missing bars between the first
    and last stored time of the series; else the most complete sound stored row does.
    Broken rows that the service can't replace are left out.  Repairing the result again
    changes nothing.
    """
    spans = checked.groupBy(*SERIES).agg(
        F.min("open_time_utc").alias("first"), F.max("open_time_utc").alias("last")
    )
    replacing = join_small(held, spans, SERIES, "inner").where("open_time_utc between first and last")
    sound = checked.where("reason is null")
    candidates = sound.select(*S.FACT_COLUMNS, F.lit(0).alias("source"), F.lit(None).cast("long").alias("bar_id")).unionByName(
        replacing.select(*S.FACT_COLUMNS, F.lit(1).alias("source"), "bar_id")
    )
    # Most bars have one or two rows, so they are moved as they are and ranked and sorted only once.
    rank = F.struct("source", "bar_id", *[_null_then_nan(c) for c in _GROWTH])
    best = candidates.repartition(*BAR_KEY).groupBy(*STORED_KEY).agg(F.max_by(F.struct(*_VALUES), rank).alias("values"))
    return best.select(*BAR_KEY, "values.*").select(*S.FACT_COLUMNS)
