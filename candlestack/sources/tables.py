"""Readers of the input tables stored as Parquet under one folder, and the
writer jobs use to store bar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestack import schemas as S


# Prices and amounts rarely repeat: a dictionary of them takes much time and saves little space.
BAR_OPTIONS = {
    f"parquet.enable.dictionary#{c}": "false"
    for c in ("open", "high", "low", "close", "volume_base", "quote_asset_volume")
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_fact_klines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored bar table, in the fact column order."""
    return read_table(spark, base_dir, "fact_klines").select(*S.FACT_COLUMNS)


def read_kline_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw answers of the bar download service."""
    return read_table(spark, base_dir, "kline_pages").select(*S.KLINE_PAGES.fieldNames())


def read_tracked_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """The users' lists of followed pairs."""
    return read_table(spark, base_dir, "tracked_symbols").select(
        *S.TRACKED_SYMBOLS.fieldNames()
    )


def read_service_klines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the download service holds, as a table."""
    return read_table(spark, base_dir, "service_klines")


def sorted_for_scans(fact: DataFrame) -> DataFrame:
    """Bars sorted by symbol and time within each part, see :func:`write_fact_klines`."""
    return fact.sortWithinPartitions("symbol", "open_time_utc")


def write_fact_klines(fact: DataFrame, path: str) -> None:
    """Stores a bar table at ``path``, replacing earlier output.

    Rows are sorted by symbol and open time within each write task (a local
    sort, no shuffle), so every Parquet row group covers a narrow range of
    symbols and times.  Its min/max statistics then let the symbol and
    look-back filters that later jobs push into the scan skip whole row
    groups instead of reading them."""
    sorted_for_scans(fact).write.options(**BAR_OPTIONS).mode("overwrite").parquet(path)
