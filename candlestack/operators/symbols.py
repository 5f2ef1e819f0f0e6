"""Symbol dimension, symbol clean-up and the users' tracked pair lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.functions import base_asset, normalized_symbol, quote_asset


def with_assets(df: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Adds base_asset and quote_asset, computed from the symbol itself.

    The split is a pure function of the code, so report tables get it by
    expression instead of joining the dimension table: no join, no shuffle."""
    return df.withColumn("base_asset", base_asset(symbol)).withColumn(
        "quote_asset", quote_asset(symbol)
    )


def dim_symbol(fact: DataFrame) -> DataFrame:
    """One row per distinct non-null symbol, split naively into base and quote
    asset.  Codes compare exactly: ``abcdusdc`` and ``ABCDUSDC`` are two rows."""
    symbols = fact.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    return with_assets(symbols).select(*S.DIM_SYMBOL_COLUMNS)


def normalize_fact_symbols(fact: DataFrame) -> DataFrame:
    """Rewrites symbols into one canonical spelling (trimmed, upper case) so a
    pair never appears under two strings; every other column is unchanged.
    Applying it twice gives the same result as once."""
    return fact.withColumn("symbol", normalized_symbol("symbol")).select(*S.FACT_COLUMNS)


def tracked_symbol_list(tracked: DataFrame, fact: DataFrame) -> DataFrame:
    """Cleans the users' pair lists into one row per normalised pair: its
    sorted distinct lists, first entry time, number of entries (exact repeats
    counted) and whether any stored bar has that pair.

    Both sides are reduced to one row per pair before they meet, so the join
    moves per-pair aggregates, never bars."""
    entries = tracked.select(
        normalized_symbol("symbol").alias("symbol"), "list_name", "added_at"
    )
    per_pair = entries.groupBy("symbol").agg(
        F.sort_array(F.collect_set("list_name")).alias("lists"),
        F.min("added_at").alias("first_added_at"),
        F.count(F.lit(1)).alias("entries"),
    )
    with_bars = (
        fact.select(normalized_symbol("symbol").alias("symbol"))
        .distinct()
        .withColumn("has_bars", F.lit(True))
    )
    joined = per_pair.join(with_bars, "symbol", "left")
    return joined.select(
        "symbol",
        "lists",
        "first_added_at",
        "entries",
        F.coalesce(F.col("has_bars"), F.lit(False)).alias("has_bars"),
    )
