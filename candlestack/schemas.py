"""Schemas, defaults and published orders of the bar tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored bar table: one row per bar (a symbol's trading over one interval).
FACT_KLINES = T.StructType(
    [
        T.StructField("open_time_utc", T.TimestampType()),
        T.StructField("close_time_utc", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume_base", T.DoubleType()),
        T.StructField("quote_asset_volume", T.DoubleType()),
        T.StructField("trades_count", T.LongType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_KLINES.fields]

# Raw answers of the bar download service, one row per request.
KLINE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

TRACKED_SYMBOLS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# Column order of the published tables.
DIM_SYMBOL_COLUMNS = ["symbol", "base_asset", "quote_asset"]
DAILY_ROLLUP_COLUMNS = [
    "date", "symbol", "market", "interval",
    "close", "volume_base", "value_traded", "trades_count",
]
AGG_DAILY_COLUMNS = [
    "date", "symbol", "market", "interval",
    "close", "return_1d", "vol_7d", "max_dd_30d",
    "volume_base", "value_traded", "trades_count",
]
DATA_QUALITY_COLUMNS = [
    "symbol", "start_utc", "end_utc", "expected_hours",
    "present_unique_hours", "missing_hours", "duplicate_rows", "completeness_pct",
]
ANOMALY_COLUMNS = ["date", "symbol", "anomaly_type", "score", "metric", "metric_value"]

ANOMALY_EVENTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("metric", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
    ]
)

# Published sort orders, used only when a table is exported or previewed.
PUBLISHED_ORDER = {
    "dim_symbol": ["symbol"],
    "data_quality": ["symbol"],
    "agg_daily": ["symbol", "date"],
    "anomaly_events": ["date", "symbol", "anomaly_type"],
    "fact_klines": ["symbol", "open_time_utc"],
}

# Defaults of the original daily pipeline.
DEFAULT_MARKET = "SPOT"
DEFAULT_INTERVAL = "1h"
DEFAULT_DAYS_BACK = 180
DEFAULT_PAGE_LIMIT = 1000
DEFAULT_Z_THRESHOLD = 3.0
VOL_WINDOW, VOL_MIN_PERIODS = 7, 3
DRAWDOWN_WINDOW, DRAWDOWN_MIN_PERIODS = 30, 5

# Bar length of each interval label, in milliseconds.
INTERVAL_MS = {
    "1s": 1_000,
    "15m": 15 * 60_000,
    "1h": 3_600_000,
    "4h": 4 * 3_600_000,
    "1d": 24 * 3_600_000,
}

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
