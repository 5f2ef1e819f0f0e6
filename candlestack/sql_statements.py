"""DuckDB SQL stating what each query returns, for cross-checking the Spark jobs.

Every statement reads the input tables as views named ``fact_klines``,
``kline_pages``, ``tracked_symbols`` and ``service_klines`` and returns the same columns as the
query of the same name.  They are written independently of the Spark code,
as plain SQL, so that a disagreement points at a bug on one side.  Times
are bucketed on epoch microseconds so that the DuckDB time zone setting
does not matter.
"""

from __future__ import annotations

# -- shared building blocks ---------------------------------------------------

_BARS = """
bars AS (
    SELECT symbol, market, interval,
           CAST(to_timestamp(floor(epoch_us(open_time_utc) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS date,
           open_time_utc AS t,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume_base) THEN NULL ELSE volume_base END AS volume_base,
           trades_count
    FROM {source}
    WHERE open_time_utc IS NOT NULL
)"""

_ROLLUP = """
rollup AS (
    SELECT date, symbol, market, interval,
           first(close ORDER BY t DESC, close DESC) FILTER (WHERE close IS NOT NULL) AS close,
           coalesce(sum(volume_base), 0.0) AS volume_base,
           coalesce(sum(close * volume_base), 0.0) AS value_traded,
           CAST(sum(trades_count) AS BIGINT) AS trades_count
    FROM bars
    GROUP BY date, symbol, market, interval
)"""

_KPI = """
ret AS (
    SELECT *, close / nullif(lag(close) OVER w, 0) - 1 AS return_1d,
           close / nullif(max(close) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS drawdown
    FROM rollup
    WINDOW w AS (PARTITION BY {series} ORDER BY {order})
),
kpi AS (
    SELECT *,
           CASE WHEN count(return_1d) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) >= 3
                THEN stddev_samp(return_1d) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS vol_7d,
           CASE WHEN count(drawdown) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 5
                THEN min(drawdown) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS max_dd_30d
    FROM ret
    WINDOW w AS (PARTITION BY {series} ORDER BY {order})
)"""

_AGG_DAILY_COLS = (
    "date, symbol, market, interval, close, return_1d, vol_7d, max_dd_30d, "
    "volume_base, value_traded, trades_count"
)

_Z = """
z AS (
    SELECT *,
        coalesce((coalesce(return_1d, 0) - avg(coalesce(return_1d, 0)) OVER p)
                 / nullif(stddev_samp(coalesce(return_1d, 0)) OVER p, 0), 0) AS z_return,
        coalesce((coalesce(value_traded, 0) - avg(coalesce(value_traded, 0)) OVER p)
                 / nullif(stddev_samp(coalesce(value_traded, 0)) OVER p, 0), 0) AS z_value_traded
    FROM kpi
    WINDOW p AS (PARTITION BY symbol)
)"""

_EVENTS = """
events AS (
    SELECT date, symbol, 'RETURN_SPIKE' AS anomaly_type, round_even(abs(z_return), 3) + 0.0 AS score,
           'return_1d' AS metric, return_1d AS metric_value
    FROM z WHERE abs(z_return) >= {th}
    UNION ALL
    SELECT date, symbol, 'VOLUME_SPIKE', round_even(z_value_traded, 3) + 0.0,
           'value_traded', value_traded
    FROM z WHERE z_value_traded >= {th}
)"""

_LOOKBACK = """
lookback AS (
    SELECT * FROM fact_klines
    WHERE epoch_us(open_time_utc) BETWEEN {start_us} AND {end_us}
)"""

_LOOKBACK_END_US = 1767139200000000  # 2025-12-31 00:00 UTC
_LOOKBACK_START_US = _LOOKBACK_END_US - 180 * 86400000000


def _kpi_ctes(source: str = "fact_klines", series: str = "symbol",
              order: str = "date, market, interval") -> str:
    return "WITH " + ",".join(
        [_BARS.format(source=source), _ROLLUP, _KPI.format(series=series, order=order)]
    )


def _event_ctes(source: str = "fact_klines", th: float = 3.0) -> str:
    return _kpi_ctes(source) + "," + _Z + "," + _EVENTS.format(th=th)


def _hour_floor(ts: str) -> str:
    return f"to_timestamp(floor(epoch_us({ts}) / 3600000000) * 3600)"


def _hours_between(first: str, last: str) -> str:
    return (
        f"CAST(floor(epoch_us({last}) / 3600000000) - floor(epoch_us({first}) / 3600000000) + 1 AS BIGINT)"
    )


def _quality_sql(source: str) -> str:
    return f"""
SELECT symbol,
       {_hour_floor('min(open_time_utc)')} AS start_utc,
       {_hour_floor('max(open_time_utc)')} AS end_utc,
       {_hours_between('min(open_time_utc)', 'max(open_time_utc)')} AS expected_hours,
       CAST(count(DISTINCT open_time_utc) AS BIGINT) AS present_unique_hours,
       {_hours_between('min(open_time_utc)', 'max(open_time_utc)')} - count(DISTINCT open_time_utc) AS missing_hours,
       CAST(count(*) - count(DISTINCT open_time_utc) AS BIGINT) AS duplicate_rows,
       coalesce(round_even(count(DISTINCT open_time_utc)
                / {_hours_between('min(open_time_utc)', 'max(open_time_utc)')} * 100, 2), 0.0) AS completeness_pct
FROM {source}
GROUP BY symbol"""


_FACT_COLS = (
    "open_time_utc, close_time_utc, symbol, market, interval, open, high, low, close, "
    "volume_base, quote_asset_volume, trades_count"
)

# -- statements -------------------------------------------------------------------

DAILY_ROLLUP_SQL = (
    "WITH " + _BARS.format(source="fact_klines") + "," + _ROLLUP
    + " SELECT date, symbol, market, interval, close, volume_base, value_traded, trades_count FROM rollup"
)

AGG_DAILY_SQL = _kpi_ctes() + f" SELECT {_AGG_DAILY_COLS} FROM kpi"

AGG_DAILY_PER_SERIES_SQL = (
    _kpi_ctes(series="symbol, market, interval", order="date") + f" SELECT {_AGG_DAILY_COLS} FROM kpi"
)

RETURN_1D_SQL = _kpi_ctes() + " SELECT date, symbol, market, interval, return_1d FROM kpi"
VOL_7D_SQL = _kpi_ctes() + " SELECT date, symbol, market, interval, vol_7d FROM kpi"
DRAWDOWN_SQL = _kpi_ctes() + " SELECT date, symbol, market, interval, drawdown FROM kpi"
MAX_DD_30D_SQL = _kpi_ctes() + " SELECT date, symbol, market, interval, max_dd_30d FROM kpi"

LOOKBACK_AGG_DAILY_SQL = (
    _kpi_ctes(source="lookback").replace(
        "WITH ", "WITH " + _LOOKBACK.format(start_us=_LOOKBACK_START_US, end_us=_LOOKBACK_END_US) + ",", 1
    )
    + f" SELECT {_AGG_DAILY_COLS} FROM kpi"
)

ZSCORE_DAILY_SQL = (
    _kpi_ctes() + "," + _Z + " SELECT date, symbol, market, interval, z_return, z_value_traded FROM z"
)

ANOMALY_EVENTS_SQL = _event_ctes() + " SELECT * FROM events"
RETURN_SPIKES_SQL = _event_ctes() + " SELECT * FROM events WHERE anomaly_type = 'RETURN_SPIKE'"
VOLUME_SPIKES_SQL = _event_ctes() + " SELECT * FROM events WHERE anomaly_type = 'VOLUME_SPIKE'"

LOOKBACK_ANOMALY_EVENTS_SQL = (
    _event_ctes(source="lookback").replace(
        "WITH ", "WITH " + _LOOKBACK.format(start_us=_LOOKBACK_START_US, end_us=_LOOKBACK_END_US) + ",", 1
    )
    + " SELECT * FROM events"
)

ORDERED_PREVIEW_EVENTS_SQL = _event_ctes() + " SELECT * FROM events ORDER BY date, symbol, anomaly_type LIMIT 10"

ORDERED_PREVIEW_DAILY_SQL = (
    _kpi_ctes() + f" SELECT {_AGG_DAILY_COLS} FROM kpi ORDER BY symbol, date, market, interval LIMIT 3"
)

ANOMALY_THRESHOLD_SWEEP_SQL = (
    _kpi_ctes() + "," + _Z + """
SELECT CAST(t.z_thresh AS DOUBLE) AS z_thresh, k.anomaly_type,
       CAST(count(z.symbol) FILTER (WHERE (k.anomaly_type = 'RETURN_SPIKE' AND abs(z.z_return) >= t.z_thresh)
                                  OR (k.anomaly_type = 'VOLUME_SPIKE' AND z.z_value_traded >= t.z_thresh)) AS BIGINT) AS events
FROM (VALUES (2.0), (2.5), (3.0), (3.5), (4.0), (5.0)) t(z_thresh)
CROSS JOIN (VALUES ('RETURN_SPIKE'), ('VOLUME_SPIKE')) k(anomaly_type)
LEFT JOIN z ON true
GROUP BY t.z_thresh, k.anomaly_type"""
)

VALUE_TRADED_HOUR_SQL = f"""
SELECT {_FACT_COLS},
       CASE WHEN isnan(close) OR isnan(volume_base) THEN NULL ELSE close * volume_base END AS value_traded_hour
FROM fact_klines"""

FILTER_LOOKBACK_SQL = f"""
SELECT {_FACT_COLS} FROM fact_klines
WHERE epoch_us(open_time_utc) BETWEEN {_LOOKBACK_START_US} AND {_LOOKBACK_END_US}"""

FILTER_TRACKED_SYMBOLS_SQL = f"""
SELECT {_FACT_COLS} FROM fact_klines
WHERE symbol IN (SELECT symbol FROM tracked_symbols)"""

NORMALIZE_FACT_SYMBOLS_SQL = """
SELECT open_time_utc, close_time_utc, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
       market, interval, open, high, low, close, volume_base, quote_asset_volume, trades_count
FROM fact_klines"""

DIM_SYMBOL_SQL = """
SELECT symbol,
       CASE WHEN suffix(symbol, 'USDC') THEN replace(symbol, 'USDC', '')
            ELSE substr(symbol, 1, greatest(length(symbol) - 4, 0)) END AS base_asset,
       CASE WHEN suffix(symbol, 'USDC') THEN 'USDC' ELSE right(symbol, 4) END AS quote_asset
FROM (SELECT DISTINCT symbol FROM fact_klines WHERE symbol IS NOT NULL)"""

COVERAGE_SPAN_SQL = f"""
SELECT symbol,
       {_hour_floor('min(open_time_utc)')} AS start_utc,
       {_hour_floor('max(open_time_utc)')} AS end_utc,
       {_hours_between('min(open_time_utc)', 'max(open_time_utc)')} AS expected_hours
FROM fact_klines GROUP BY symbol"""

DUPLICATE_COUNTS_SQL = """
SELECT symbol, CAST(count(DISTINCT open_time_utc) AS BIGINT) AS present_unique_hours,
       CAST(count(*) - count(DISTINCT open_time_utc) AS BIGINT) AS duplicate_rows
FROM fact_klines GROUP BY symbol"""

DATA_QUALITY_SQL = _quality_sql("fact_klines")

LOOKBACK_DATA_QUALITY_SQL = (
    "WITH " + _LOOKBACK.format(start_us=_LOOKBACK_START_US, end_us=_LOOKBACK_END_US)
    + _quality_sql("lookback")
)

MISSING_BAR_RUNS_SQL = """
WITH h AS (
    SELECT DISTINCT symbol, CAST(floor(epoch_us(open_time_utc) / 3600000000) AS BIGINT) AS h
    FROM fact_klines WHERE open_time_utc IS NOT NULL
), g AS (
    SELECT symbol, h, lag(h) OVER (PARTITION BY symbol ORDER BY h) AS prev FROM h
)
SELECT symbol, to_timestamp((prev + 1) * 3600) AS gap_start_utc, to_timestamp((h - 1) * 3600) AS gap_end_utc,
       CAST(h - prev - 1 AS BIGINT) AS missing_hours
FROM g WHERE h - prev > 1"""

PLAN_GAP_REQUESTS_SQL = """
WITH h AS (
    SELECT DISTINCT symbol, CAST(floor(epoch_us(open_time_utc) / 3600000000) AS BIGINT) AS h
    FROM fact_klines WHERE open_time_utc IS NOT NULL
), g AS (
    SELECT symbol, h, lag(h) OVER (PARTITION BY symbol ORDER BY h) AS prev FROM h
), runs AS (
    SELECT symbol, (prev + 1) * 3600000 AS first_ms, h * 3600000 - 1 AS last_ms FROM g WHERE h - prev > 1
)
SELECT symbol, CAST(s AS BIGINT) AS slice_start_ms, CAST(least(s + 3600000000 - 1, last_ms) AS BIGINT) AS slice_end_ms
FROM runs, unnest(range(first_ms, last_ms + 1, 3600000000)) AS u(s)"""

PLAN_REQUEST_SLICES_SQL = """
WITH s AS (SELECT DISTINCT symbol FROM tracked_symbols WHERE list_name = 'core'),
b AS (SELECT 1767225600000 AS end_ms, 1767225600000 - 180 * CAST(86400000 AS BIGINT) AS start_ms)
SELECT symbol, CAST(x AS BIGINT) AS slice_start_ms, CAST(least(x + 3600000000 - 1, end_ms) AS BIGINT) AS slice_end_ms
FROM s, b, unnest(range(start_ms, end_ms + 1, 3600000000)) AS u(x)"""

TRACKED_SYMBOL_LIST_SQL = """
WITH e AS (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, list_name, added_at FROM tracked_symbols),
f AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM fact_klines)
SELECT e.symbol, list_sort(list_distinct(list(list_name))) AS lists, min(added_at) AS first_added_at,
       CAST(count(*) AS BIGINT) AS entries, bool_or(f.symbol IS NOT NULL) AS has_bars
FROM e LEFT JOIN f ON e.symbol = f.symbol
GROUP BY e.symbol"""

_KPIS = """,
latest AS (
    SELECT symbol, date, market, interval, close, return_1d, vol_7d, max_dd_30d,
           row_number() OVER (PARTITION BY symbol ORDER BY date DESC, market, interval) AS rn
    FROM kpi
)"""

REPORT_KPIS_SQL = (
    _kpi_ctes() + _KPIS
    + " SELECT symbol, date, market, interval, close, return_1d, vol_7d, max_dd_30d FROM latest WHERE rn = 1"
)

TRACKED_SYMBOL_KPIS_SQL = (
    _kpi_ctes() + _KPIS + """
SELECT t.symbol, t.list_name, t.symbol IN (SELECT symbol FROM fact_klines) AS has_bars,
       l.date, l.close, l.return_1d, l.vol_7d, l.max_dd_30d
FROM (SELECT DISTINCT symbol, list_name FROM tracked_symbols) t
LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l ON t.symbol = l.symbol"""
)

_ASSETS = """
       CASE WHEN suffix(symbol, 'USDC') THEN replace(symbol, 'USDC', '')
            ELSE substr(symbol, 1, greatest(length(symbol) - 4, 0)) END AS base_asset,
       CASE WHEN suffix(symbol, 'USDC') THEN 'USDC' ELSE right(symbol, 4) END AS quote_asset"""

REPORT_PRICES_SQL = (
    _kpi_ctes() + f" SELECT date, symbol, market, interval, {_ASSETS}, close FROM kpi"
)

REPORT_ACTIVITY_SQL = (
    _kpi_ctes() + f"""
SELECT date, quote_asset, sum(value_traded) AS value_traded, CAST(sum(trades_count) AS BIGINT) AS trades_count,
       CAST(count(DISTINCT symbol) AS BIGINT) AS symbols
FROM (SELECT *, {_ASSETS} FROM kpi) GROUP BY date, quote_asset"""
)

REPORT_RECENT_ANOMALIES_SQL = (
    _event_ctes() + """
SELECT s.symbol, CAST(count(e.symbol) AS BIGINT) AS events_30d
FROM (SELECT DISTINCT symbol FROM kpi) s
LEFT JOIN events e ON e.symbol = s.symbol
     AND e.date > (SELECT max(date) FROM kpi) - INTERVAL 30 DAY
     AND e.date <= (SELECT max(date) FROM kpi)
GROUP BY s.symbol"""
)

REPORT_EVENT_TABLE_SQL = (
    _event_ctes() + f"""
SELECT date, symbol, {_ASSETS}, anomaly_type, score, metric, metric_value
FROM events ORDER BY date DESC, symbol, anomaly_type"""
)

REPORT_ANOMALIES_BY_TYPE_SQL = (
    _event_ctes() + """
SELECT anomaly_type, CAST(count(*) AS BIGINT) AS events, count(*) / sum(count(*)) OVER () AS share
FROM events GROUP BY anomaly_type"""
)

REPORT_ANOMALY_TIMELINE_SQL = (
    _event_ctes() + " SELECT date, anomaly_type, CAST(count(*) AS BIGINT) AS events FROM events GROUP BY date, anomaly_type"
)

REPORT_QUALITY_SQL = f"""
WITH q AS ({_quality_sql('fact_klines')}),
r AS (
    SELECT symbol, false AS is_total, expected_hours, present_unique_hours, missing_hours, duplicate_rows FROM q
    UNION ALL
    SELECT NULL, true, sum(expected_hours), sum(present_unique_hours), sum(missing_hours), sum(duplicate_rows) FROM q
)
SELECT symbol, is_total, CAST(expected_hours AS BIGINT) AS expected_hours,
       CAST(present_unique_hours AS BIGINT) AS present_unique_hours, CAST(missing_hours AS BIGINT) AS missing_hours,
       CAST(duplicate_rows AS BIGINT) AS duplicate_rows,
       coalesce(round_even(present_unique_hours / nullif(expected_hours, 0) * 100, 2), 0.0) AS completeness_pct
FROM r"""

# Query name -> statement.
# -- raw pages ----------------------------------------------------------------------
# A page is valid when its status is 200 and its body is a JSON array of
# 12-field arrays: fields 0, 6 and 8 integers, fields 1-5, 7, 9 and 10 numbers
# or numeric strings.  The check reads DuckDB's JSON types of each field.

_NUMERIC_TEXT = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _field_ok(i: int) -> str:
    kind = f"json_type(e, '$[{i}]')"
    if i in (0, 6, 8):
        return f"{kind} IN ('UBIGINT', 'BIGINT')"
    return (
        f"({kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
        f" OR ({kind} = 'VARCHAR' AND regexp_full_match(e ->> '$[{i}]', '{_NUMERIC_TEXT}')))"
    )


_RECORD_OK = " AND ".join(
    ["json_type(e) = 'ARRAY'", "json_array_length(e) = 12"] + [_field_ok(i) for i in range(11)]
)

_PAGES = f"""
parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM kline_pages
), checked AS (
    SELECT *, coalesce(http_status = 200 AND j IS NOT NULL AND json_type(j) = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(json_extract(j, '$[*]'), lambda e: {_RECORD_OK})), true),
              false) AS valid
    FROM parsed
), recs AS (
    SELECT page_id, symbol, interval, fetched_at, unnest(json_extract(j, '$[*]')) AS e FROM checked WHERE valid
)"""

INGEST_COUNTS_PER_SYMBOL_SQL = f"""
WITH {_PAGES},
per_page AS (
    SELECT symbol, CAST(count(*) AS BIGINT) AS pages,
           CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid_pages,
           CAST(coalesce(sum(json_array_length(j)) FILTER (WHERE valid), 0) AS BIGINT) AS bars
    FROM checked GROUP BY symbol
), opens AS (
    SELECT symbol, CAST(count(DISTINCT CAST(e ->> '$[0]' AS BIGINT)) AS BIGINT) AS distinct_bars
    FROM recs GROUP BY symbol
)
SELECT p.symbol, pages, valid_pages, bars, coalesce(o.distinct_bars, 0) AS distinct_bars
FROM per_page p LEFT JOIN opens o ON p.symbol IS NOT DISTINCT FROM o.symbol"""

PAGE_DATA_QUALITY_SQL = (
    f"WITH {_PAGES}, page_bars AS ("
    "SELECT symbol, make_timestamp(CAST(e ->> '$[0]' AS BIGINT) * 1000) AS open_time_utc FROM recs)"
    + _quality_sql("page_bars")
)

NEXT_PAGE_CURSOR_SQL = f"""
WITH {_PAGES},
valid_pages AS (
    SELECT symbol, interval, page_id, fetched_at, end_ms, json_array_length(j) AS n,
           list_max(list_transform(json_extract(j, '$[*]'), lambda e: CAST(e ->> '$[0]' AS BIGINT))) AS last_open
    FROM checked WHERE valid
), series AS (
    SELECT symbol, interval, max(last_open) AS last_open_ms FROM valid_pages GROUP BY symbol, interval
), latest AS (
    SELECT symbol, interval, n, end_ms FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, interval ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM valid_pages) WHERE rn = 1
)
SELECT s.symbol, s.interval, CAST(last_open_ms AS BIGINT) AS last_open_ms,
       CAST(last_open_ms + 1 AS BIGINT) AS next_start_ms,
       (l.n < 1000 OR last_open_ms + 1 >= l.end_ms) AS complete
FROM series s JOIN latest l
  ON s.symbol IS NOT DISTINCT FROM l.symbol AND s.interval IS NOT DISTINCT FROM l.interval
WHERE last_open_ms IS NOT NULL"""


def _all_records(condition: str) -> str:
    return f"coalesce(list_bool_and(list_transform(json_extract(j, '$[*]'), lambda e: {condition})), true)"


_FIELDS_OK = " AND ".join(_field_ok(i) for i in range(11))

VALIDATE_KLINE_PAGES_SQL = f"""
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM kline_pages
), reasons AS (
    SELECT page_id, symbol, http_status,
           CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
                WHEN j IS NULL THEN 'not_json'
                WHEN json_type(j) <> 'ARRAY' OR NOT {_all_records("json_type(e) = 'ARRAY'")} THEN 'not_array'
                WHEN NOT {_all_records("json_array_length(e) = 12")} THEN 'width'
                WHEN NOT {_all_records(_FIELDS_OK)} THEN 'not_numeric'
           END AS reason
    FROM parsed
)
SELECT page_id, symbol, http_status, reason FROM reasons WHERE reason IS NOT NULL"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT symbol, reason, CAST(count(*) AS BIGINT) AS pages
FROM ({VALIDATE_KLINE_PAGES_SQL})
GROUP BY symbol, reason"""


def _ms_time(i: int) -> str:
    return f"make_timestamp(CAST(e ->> '$[{i}]' AS BIGINT) * 1000)"


def _double(i: int) -> str:
    return f"CAST(e ->> '$[{i}]' AS DOUBLE)"


_PAGE_BAR_COLUMNS = f"""{_ms_time(0)} AS open_time_utc, {_ms_time(6)} AS close_time_utc,
       symbol, 'SPOT' AS market, interval,
       {_double(1)} AS open, {_double(2)} AS high, {_double(3)} AS low, {_double(4)} AS close,
       {_double(5)} AS volume_base, {_double(7)} AS quote_asset_volume,
       CAST(e ->> '$[8]' AS BIGINT) AS trades_count"""

DECODE_KLINE_PAGES_SQL = f"""
WITH {_PAGES}
SELECT page_id, {_ms_time(0)} AS open_time_utc, {_ms_time(6)} AS close_time_utc,
       {_double(1)} AS open, {_double(2)} AS high, {_double(3)} AS low, {_double(4)} AS close,
       {_double(5)} AS volume_base, {_double(7)} AS quote_asset_volume,
       CAST(e ->> '$[8]' AS BIGINT) AS trades_count,
       {_double(9)} AS taker_buy_base_vol, {_double(10)} AS taker_buy_quote_vol
FROM recs"""

APPEND_PAGE_BARS_SQL = f"""
WITH {_PAGES}
SELECT {_FACT_COLS} FROM fact_klines
UNION ALL
SELECT {_PAGE_BAR_COLUMNS} FROM recs"""

UPSERT_KLINES_FROM_PAGES_SQL = f"""
WITH {_PAGES},
page_bars AS (
    SELECT {_PAGE_BAR_COLUMNS}, fetched_at, page_id FROM recs
), winners AS (
    SELECT {_FACT_COLS} FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, market, interval, open_time_utc
            ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM page_bars) WHERE rn = 1
)
SELECT {_FACT_COLS} FROM fact_klines f
WHERE NOT EXISTS (
    SELECT 1 FROM winners w
    WHERE w.symbol = f.symbol AND w.market = f.market AND w.interval = f.interval
      AND w.open_time_utc = f.open_time_utc)
UNION ALL
SELECT {_FACT_COLS} FROM winners"""


PAGE_BARS_SQL = f"""
WITH {_PAGES}
SELECT {_PAGE_BAR_COLUMNS} FROM recs"""

# The upsert as CTEs (pages, winners, merged), to put in front of other statements.
_MERGED = UPSERT_KLINES_FROM_PAGES_SQL.replace("WITH ", "", 1).replace(
    f"\nSELECT {_FACT_COLS} FROM fact_klines f",
    f",\nmerged AS (\nSELECT {_FACT_COLS} FROM fact_klines f",
    1,
) + ")"

AGG_DAILY_AFTER_UPSERT_SQL = (
    _kpi_ctes(source="merged").replace("WITH ", "WITH " + _MERGED + ",", 1)
    + f" SELECT {_AGG_DAILY_COLS} FROM kpi"
)

REFRESH_ANOMALIES_AFTER_UPSERT_SQL = (
    _event_ctes(source="merged").replace("WITH ", "WITH " + _MERGED + ",", 1)
    + " SELECT * FROM events"
)

REVISED_BARS_SQL = f"""
WITH {_MERGED}
SELECT f.symbol, f.market, f.interval, f.open_time_utc,
       f.close AS old_close, w.close AS new_close,
       f.volume_base AS old_volume_base, w.volume_base AS new_volume_base
FROM fact_klines f JOIN winners w
  ON w.symbol = f.symbol AND w.market = f.market AND w.interval = f.interval
 AND w.open_time_utc = f.open_time_utc
WHERE NOT (f.close_time_utc IS NOT DISTINCT FROM w.close_time_utc
       AND f.open IS NOT DISTINCT FROM w.open AND f.high IS NOT DISTINCT FROM w.high
       AND f.low IS NOT DISTINCT FROM w.low AND f.close IS NOT DISTINCT FROM w.close
       AND f.volume_base IS NOT DISTINCT FROM w.volume_base
       AND f.quote_asset_volume IS NOT DISTINCT FROM w.quote_asset_volume
       AND f.trades_count IS NOT DISTINCT FROM w.trades_count)"""


EXPORT_FACT_CSV_ROUNDTRIP_SQL = f"SELECT {_FACT_COLS} FROM fact_klines"

# Bar length of each interval label, in microseconds.
_INTERVAL_US = "CASE interval WHEN '1s' THEN 1000000 WHEN '15m' THEN 900000000 WHEN '1h' THEN 3600000000 " \
    "WHEN '4h' THEN 14400000000 WHEN '1d' THEN 86400000000 END"

VALIDATE_FACT_KLINES_SQL = f"""
WITH checked AS (
    SELECT *, {_INTERVAL_US} AS len FROM fact_klines
), reasons AS (
    SELECT {_FACT_COLS},
           CASE WHEN open_time_utc IS NULL OR close_time_utc IS NULL THEN 'null_time'
                WHEN len IS NULL THEN 'interval'
                WHEN epoch_us(open_time_utc) % len <> 0 THEN 'off_grid'
                WHEN epoch_us(close_time_utc) <> epoch_us(open_time_utc) + len - 1000 THEN 'close_time'
                WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                     OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN 'null_price'
                WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'zero_price'
                WHEN high < greatest(open, close) OR low > least(open, close) THEN 'range'
                WHEN volume_base IS NULL OR isnan(volume_base) OR volume_base < 0 THEN 'volume'
           END AS reason
    FROM checked
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""


def _kpi_set_counts(source: str) -> str:
    """Row counts of the four KPI tables over the bars of ``source``."""
    return f"""
SELECT 'dim_symbol' AS table_name, CAST((SELECT count(DISTINCT symbol) FROM {source}) AS BIGINT) AS rows
UNION ALL SELECT 'agg_daily', CAST((SELECT count(*) FROM kpi) AS BIGINT)
UNION ALL SELECT 'data_quality', CAST((SELECT count(*) FROM (SELECT DISTINCT symbol FROM {source})) AS BIGINT)
UNION ALL SELECT 'anomaly_events', CAST((SELECT count(*) FROM events) AS BIGINT)"""


BUILD_KPI_TABLES_SQL = _event_ctes() + _kpi_set_counts("fact_klines")

REFRESH_FROM_PAGES_SQL = (
    _event_ctes(source="page_bars").replace(
        "WITH ", f"WITH {_PAGES}, page_bars AS (SELECT {_PAGE_BAR_COLUMNS} FROM recs),", 1
    )
    + _kpi_set_counts("page_bars")
    + """
UNION ALL SELECT 'fact_klines', CAST((SELECT count(*) FROM page_bars) AS BIGINT)
UNION ALL SELECT 'quarantine', CAST((SELECT count(*) FROM checked WHERE NOT valid) AS BIGINT)"""
)


# -- pairs over time -------------------------------------------------------------
# One spelling per pair: no outer white space, upper case.
_SPELLED = r"upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g'))"

RETURN_SINCE_TRACKED_SQL = f"""
WITH entries AS (
    SELECT DISTINCT {_SPELLED} AS symbol, list_name, added_at FROM tracked_symbols
), closes AS (
    SELECT {_SPELLED} AS symbol, close_time_utc AS t, close FROM fact_klines
    WHERE close_time_utc IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
), known AS (
    SELECT e.symbol, list_name, added_at,
           max({{'t': t, 'c': close}}) FILTER (WHERE t <= added_at) AS entry, max({{'t': t, 'c': close}}) AS last
    FROM entries e LEFT JOIN closes b ON b.symbol = e.symbol
    GROUP BY e.symbol, list_name, added_at
)
SELECT symbol, list_name, added_at, entry.t AS entry_time_utc, entry.c AS entry_close,
       last.t AS last_time_utc, last.c AS last_close, last.c / nullif(entry.c, 0) - 1 AS return_since
FROM known"""

BAR_VERSIONS_SQL = f"""
WITH {_PAGES},
page_bars AS (
    SELECT {_PAGE_BAR_COLUMNS}, fetched_at, page_id FROM recs
), seen AS (
    SELECT * FROM page_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, interval, open_time_utc, fetched_at ORDER BY page_id DESC) = 1
), marked AS (
    SELECT *, row(close_time_utc, open, high, low, close, volume_base, quote_asset_volume, trades_count) AS v FROM seen
), changes AS (
    SELECT * FROM marked
    QUALIFY lag(v) OVER (PARTITION BY symbol, interval, open_time_utc ORDER BY fetched_at) IS DISTINCT FROM v
)
SELECT {_FACT_COLS}, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY symbol, interval, open_time_utc ORDER BY fetched_at)"""

REPAIR_STORED_BARS_SQL = VALIDATE_FACT_KLINES_SQL.replace(
    "FROM fact_klines", f"FROM (SELECT * REPLACE ({_SPELLED} AS symbol) FROM fact_klines)"
).replace("SELECT * FROM reasons WHERE reason IS NOT NULL", f""", spans AS (
    SELECT symbol, market, interval, min(open_time_utc) AS lo, max(open_time_utc) AS hi FROM reasons GROUP BY ALL
), held AS (
    SELECT * FROM (SELECT * REPLACE ({_SPELLED} AS symbol), 'SPOT' AS market FROM service_klines)
    QUALIFY row_number() OVER (PARTITION BY symbol, interval, open_time_utc ORDER BY bar_id DESC) = 1
), replacing AS (
    SELECT h.* FROM held h JOIN spans s USING (symbol, market, interval) WHERE h.open_time_utc BETWEEN lo AND hi
), candidates AS (
    SELECT {_FACT_COLS}, 1 AS source FROM replacing
    UNION ALL
    SELECT {_FACT_COLS}, 0 AS source FROM reasons WHERE reason IS NULL
)
SELECT {_FACT_COLS} FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY symbol, market, interval, open_time_utc
    ORDER BY source DESC, volume_base DESC, trades_count DESC NULLS LAST, close DESC, open DESC, high DESC, low DESC,
             CASE WHEN quote_asset_volume IS NULL THEN 0 WHEN isnan(quote_asset_volume) THEN 1 ELSE 2 END DESC,
             quote_asset_volume DESC) = 1""")

STREAM_SILENT_PAIRS_SQL = f"""
WITH last AS (
    SELECT {_SPELLED} AS symbol, max(close_time_utc) AS last_bar_utc FROM fact_klines
    WHERE close_time_utc IS NOT NULL GROUP BY 1
), newest AS (SELECT max(last_bar_utc) AS newest FROM last)
SELECT symbol, last_bar_utc,
       CAST(floor((epoch_us(newest) - epoch_us(last_bar_utc)) / 3600000000) AS BIGINT) AS silent_hours
FROM last, newest WHERE epoch_us(newest) - epoch_us(last_bar_utc) > 24 * 3600000000"""

VOLUME_PROFILE_SQL = """
WITH bars AS (
    SELECT symbol, market, interval, close, volume_base AS v FROM fact_klines
    WHERE close IS NOT NULL AND NOT isnan(close) AND volume_base > 0 AND NOT isnan(volume_base)
), up_to AS (
    SELECT symbol, market, interval, close, sum(v) OVER (PARTITION BY symbol, market, interval ORDER BY close) AS below,
           sum(v) OVER (PARTITION BY symbol, market, interval) AS total_volume
    FROM bars
)
SELECT symbol, market, interval, CAST(share AS DOUBLE) AS share, min(close) AS price, any_value(total_volume) AS total_volume
FROM up_to, unnest([0.05, 0.25, 0.5, 0.75, 0.95]) AS s(share)
WHERE below >= share * total_volume GROUP BY ALL"""

NEAREST_PAIRS_SQL = (
    _kpi_ctes(series="symbol, market, interval", order="date")
    + """, r AS (
    SELECT symbol, date, return_1d AS r FROM kpi WHERE return_1d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY market, interval) = 1
), pairs AS (
    SELECT a.symbol, b.symbol AS neighbour, corr(a.r, b.r) AS correlation, count(*) AS common_days
    FROM r a JOIN r b ON a.date = b.date AND a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol
    HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 6) DESC, neighbour) AS INTEGER) AS rank,
       neighbour, correlation, common_days
FROM pairs QUALIFY rank <= 5"""
)


_REPORTS = {
    "report_prices": REPORT_PRICES_SQL,
    "report_kpis": REPORT_KPIS_SQL,
    "report_activity": REPORT_ACTIVITY_SQL,
    "report_recent_anomalies": REPORT_RECENT_ANOMALIES_SQL,
    "report_event_table": REPORT_EVENT_TABLE_SQL,
    "report_anomalies_by_type": REPORT_ANOMALIES_BY_TYPE_SQL,
    "report_anomaly_timeline": REPORT_ANOMALY_TIMELINE_SQL,
    "report_quality": REPORT_QUALITY_SQL,
}

REFRESH_DASHBOARD_REPORTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS rows"
    for name, sql in _REPORTS.items()
)


STATEMENTS_BY_QUERY = {
    "daily_rollup": DAILY_ROLLUP_SQL,
    "agg_daily": AGG_DAILY_SQL,
    "agg_daily_per_series": AGG_DAILY_PER_SERIES_SQL,
    "return_1d": RETURN_1D_SQL,
    "vol_7d": VOL_7D_SQL,
    "drawdown": DRAWDOWN_SQL,
    "max_dd_30d": MAX_DD_30D_SQL,
    "lookback_agg_daily": LOOKBACK_AGG_DAILY_SQL,
    "zscore_daily": ZSCORE_DAILY_SQL,
    "anomaly_events": ANOMALY_EVENTS_SQL,
    "return_spikes": RETURN_SPIKES_SQL,
    "volume_spikes": VOLUME_SPIKES_SQL,
    "lookback_anomaly_events": LOOKBACK_ANOMALY_EVENTS_SQL,
    "ordered_preview_events": ORDERED_PREVIEW_EVENTS_SQL,
    "ordered_preview_daily": ORDERED_PREVIEW_DAILY_SQL,
    "anomaly_threshold_sweep": ANOMALY_THRESHOLD_SWEEP_SQL,
    "value_traded_hour": VALUE_TRADED_HOUR_SQL,
    "filter_lookback": FILTER_LOOKBACK_SQL,
    "filter_tracked_symbols": FILTER_TRACKED_SYMBOLS_SQL,
    "normalize_fact_symbols": NORMALIZE_FACT_SYMBOLS_SQL,
    "dim_symbol": DIM_SYMBOL_SQL,
    "coverage_span": COVERAGE_SPAN_SQL,
    "duplicate_counts": DUPLICATE_COUNTS_SQL,
    "data_quality": DATA_QUALITY_SQL,
    "lookback_data_quality": LOOKBACK_DATA_QUALITY_SQL,
    "missing_bar_runs": MISSING_BAR_RUNS_SQL,
    "plan_gap_requests": PLAN_GAP_REQUESTS_SQL,
    "plan_request_slices": PLAN_REQUEST_SLICES_SQL,
    "tracked_symbol_list": TRACKED_SYMBOL_LIST_SQL,
    "report_kpis": REPORT_KPIS_SQL,
    "tracked_symbol_kpis": TRACKED_SYMBOL_KPIS_SQL,
    "report_prices": REPORT_PRICES_SQL,
    "report_activity": REPORT_ACTIVITY_SQL,
    "report_recent_anomalies": REPORT_RECENT_ANOMALIES_SQL,
    "report_event_table": REPORT_EVENT_TABLE_SQL,
    "report_anomalies_by_type": REPORT_ANOMALIES_BY_TYPE_SQL,
    "report_anomaly_timeline": REPORT_ANOMALY_TIMELINE_SQL,
    "report_quality": REPORT_QUALITY_SQL,
    "ingest_counts_per_symbol": INGEST_COUNTS_PER_SYMBOL_SQL,
    "page_data_quality": PAGE_DATA_QUALITY_SQL,
    "next_page_cursor": NEXT_PAGE_CURSOR_SQL,
    "validate_kline_pages": VALIDATE_KLINE_PAGES_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "decode_kline_pages": DECODE_KLINE_PAGES_SQL,
    "append_page_bars": APPEND_PAGE_BARS_SQL,
    "upsert_klines_from_pages": UPSERT_KLINES_FROM_PAGES_SQL,
    "stream_upsert_klines": UPSERT_KLINES_FROM_PAGES_SQL,
    "ingest_kline_pages": PAGE_BARS_SQL,
    "stream_ingest_pages": PAGE_BARS_SQL,
    "agg_daily_after_upsert": AGG_DAILY_AFTER_UPSERT_SQL,
    "refresh_anomalies_after_upsert": REFRESH_ANOMALIES_AFTER_UPSERT_SQL,
    "incremental_anomaly_refresh": REFRESH_ANOMALIES_AFTER_UPSERT_SQL,
    "revised_bars": REVISED_BARS_SQL,
    "export_fact_csv_roundtrip": EXPORT_FACT_CSV_ROUNDTRIP_SQL,
    "validate_fact_klines": VALIDATE_FACT_KLINES_SQL,
    "build_kpi_tables": BUILD_KPI_TABLES_SQL,
    "export_dashboard_csv": BUILD_KPI_TABLES_SQL,
    "refresh_from_pages": REFRESH_FROM_PAGES_SQL,
    "refresh_dashboard_reports": REFRESH_DASHBOARD_REPORTS_SQL,
    # Streaming jobs end equal to the batch queries over everything received.
    "stream_daily_rollup": DAILY_ROLLUP_SQL,
    "daily_rollup_compaction": DAILY_ROLLUP_SQL,
    "stream_data_quality": DATA_QUALITY_SQL,
    "stream_anomaly_events": ANOMALY_EVENTS_SQL,
    "stream_report_kpis": REPORT_KPIS_SQL,
    "stream_silent_pairs": STREAM_SILENT_PAIRS_SQL,
    "return_since_tracked": RETURN_SINCE_TRACKED_SQL,
    "bar_versions": BAR_VERSIONS_SQL,
    "repair_stored_bars": REPAIR_STORED_BARS_SQL,
    "volume_profile": VOLUME_PROFILE_SQL,
    "nearest_pairs": NEAREST_PAIRS_SQL,
}
