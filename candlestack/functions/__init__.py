"""Column expressions shared by the operators."""

from candlestack.functions.columns import (
    base_asset,
    guarded_zscore,
    hour_start,
    hour_index,
    last_non_null_by,
    nan_to_null,
    normalized_symbol,
    quote_asset,
    rolling_with_min_count,
    utc_date,
    utc_millis,
)

__all__ = [
    "base_asset",
    "guarded_zscore",
    "hour_start",
    "hour_index",
    "last_non_null_by",
    "nan_to_null",
    "normalized_symbol",
    "quote_asset",
    "rolling_with_min_count",
    "utc_date",
    "utc_millis",
]
