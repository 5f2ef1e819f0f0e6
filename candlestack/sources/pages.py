"""Raw answers of the bar download service: validation and decoding.

A good answer is a JSON array of records, each an array of 12 fields: open
time (epoch ms), open, high, low, close, base volume, close time (epoch ms),
quote volume, trade count, taker-buy base volume, taker-buy quote volume and
an unused field.  Prices and volumes arrive as numeric strings or numbers.

A payload in the service's usual form is recognised by its text.  Any other is parsed
once into a VARIANT (``try_parse_json``), then checked with higher-order functions, all
inside the JVM.  A page is never
split from its records, so validation needs no shuffle.  An invalid page is
set aside with the first reason it fails instead of stopping the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack import schemas as S

RECORD_WIDTH = 12
# JSON text of a field as the parsed value prints it (canonical, no blanks):
# an integer number, or any number or quoted numeric string (optional sign,
# digits with an optional fraction, optional exponent).
# Eighteen digits fit a long, fifteen a time in milliseconds.
COUNT_JSON = r"-?[0-9]{1,18}"
TIME_JSON = r"-?[0-9]{1,15}"
NUMERIC_JSON = (
    r'(-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'
    r'|"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")'
)
# Open time, close time and trade count.
INTEGER_FIELDS = (0, 6, 8)
# A whole 12-field record: the 11 typed fields, then the unused one (any value).
RECORD_JSON = (
    r"^\["
    + ",".join({0: TIME_JSON, 6: TIME_JSON, 8: COUNT_JSON}.get(i, NUMERIC_JSON) for i in range(11))
    + r",.*\]$"
)
# A record as the service writes it, with the comma before the next one.  A payload that starts
# with two brackets and has only "[]" left without such records is valid.
_AMOUNT = r', ?"-?[0-9]++(?:[.][0-9]++)?(?:[eE][+-]?[0-9]++)?"'
_WHOLE = r"(?:0|[1-9][0-9]{0,14})"
USUAL_RECORD = (
    rf"\[{_WHOLE}(?:{_AMOUNT}){{5}}, ?{_WHOLE}{_AMOUNT}, ?{_WHOLE}(?:{_AMOUNT}){{3}}\]"
    r"(?:, ?(?=\[)|(?=\]\z))"
)
RECORDS_AS_TEXT = "array<array<string>>"

# Failure reasons, in the order they are tested.
REASONS = ("http_status", "not_json", "not_array", "width", "not_numeric")

# The parser stops after the first value, so a payload is parsed inside an array with a
# last element of its own: anything after the payload's value then shows.
_LAST = "end of answer"
_PARSED = f"""try_parse_json(concat('[', payload, ',"{_LAST}"]'))"""
_ONE_VALUE = (
    "size(try_variant_get(_v, '$', 'array<variant>')) = 2 "
    f"AND try_variant_get(_v, '$[1]', 'string') = '{_LAST}'"
)
_RECORDS = "try_variant_get(_v, '$[0]', 'array<variant>')"
_ROWS = f"transform({_RECORDS}, e -> try_variant_get(e, '$', 'array<variant>'))"


def _record_fields_ok(r):
    # One canonical print and one match per record, instead of one per field.  The print
    # drops the fraction of 5.0, so the types of integer fields are looked at, too.
    whole = [F.schema_of_variant(F.get(r, F.lit(i))) == "BIGINT" for i in INTEGER_FIELDS]
    return F.to_json(r).rlike(RECORD_JSON) & whole[0] & whole[1] & whole[2]


def spread_pages(pages: DataFrame, partitions: int) -> DataFrame:
    """Spreads pages over at least ``partitions`` tasks.

    A page is tens of kilobytes of JSON and costs far more to parse than to
    move, but file splits are cut by bytes: a few large files give a few
    tasks.  When the scan yields fewer splits than ``partitions``, one
    round-robin shuffle of the raw pages lets every core parse; otherwise the
    scan is left as it is."""
    if pages.rdd.getNumPartitions() >= partitions:
        return pages
    return pages.repartition(partitions)


def check_pages(pages: DataFrame) -> DataFrame:
    """Adds ``reason`` to every page: null for a valid page, else the first
    reason it fails.

    Reasons, first that applies: ``http_status`` (not 200, or missing), ``not_json``
    (empty or cut-off body, or text after it), ``not_array`` (not an array of arrays),
    ``width`` (a record without exactly 12 fields), ``not_numeric`` (fields
    0, 6, 8 not integers, or fields 1-5, 7, 9, 10 neither numbers nor numeric
    strings).  An empty array is valid and holds no bar.

    Payloads in the usual form are valid by their text, which takes a fraction of the time.
    Others are parsed once into a VARIANT, which keeps JSON types, so an
    integer, a decimal and a numeric string are told apart exactly.
    """
    usual = F.startswith("payload", F.lit("[[")) & (F.regexp_replace("payload", USUAL_RECORD, "") == "[]")
    told = pages.withColumn("_usual", F.coalesce(usual, F.lit(False)))
    parsed = told.withColumn("_v", F.when(~F.col("_usual"), F.expr(_PARSED)))
    with_rows = parsed.withColumn("_rows", F.expr(_ROWS))
    rows = "_rows"
    reason = (
        # A missing status is not 200 either.
        F.when(~F.coalesce(F.col("http_status") == 200, F.lit(False)), "http_status")
        .when(F.col("_usual"), None)
        .when(~F.coalesce(F.expr(_ONE_VALUE), F.lit(False)), "not_json")
        .when(
            F.expr(f"{rows} IS NULL OR NOT forall({rows}, r -> r IS NOT NULL)"), "not_array"
        )
        .when(F.expr(f"NOT forall({rows}, r -> size(r) = {RECORD_WIDTH})"), "width")
        .when(~F.forall(F.col(rows), _record_fields_ok), "not_numeric")
    )
    return with_rows.withColumn("reason", reason).drop("_usual", "_v", "_rows")


def invalid_rows(checked: DataFrame) -> DataFrame:
    """The invalid pages of a checked table (page_id, symbol, http_status,
    reason).

    Emitted by a generator rather than a filter: a filter on ``reason`` would
    be pushed below any earlier repartition and would inline the whole check,
    parsing each payload once per test; a generator keeps the check computed
    once, after the spread."""
    row = F.struct("page_id", "symbol", "http_status", "reason")
    return checked.select(F.inline(F.when(F.col("reason").isNotNull(), F.array(row))))


def invalid_pages(pages: DataFrame) -> DataFrame:
    """Every page that cannot be decoded, with the first reason it fails."""
    return invalid_rows(check_pages(pages))


def quarantine_summary(pages: DataFrame) -> DataFrame:
    """How many pages were set aside, per symbol and reason."""
    return invalid_pages(pages).groupBy("symbol", "reason").agg(
        F.count(F.lit(1)).alias("pages")
    )


def records(payload: str = "payload"):
    """The records of a valid page's payload, each field as its JSON text
    (numbers keep their digits; strings lose their quotes)."""
    return F.from_json(F.col(payload), RECORDS_AS_TEXT)


def _field(i: int, cast: str):
    return F.col("_r")[i].cast(cast)


def decode_pages(
    checked: DataFrame, keep: tuple[str, ...] = ("page_id",), place: str | None = None
) -> DataFrame:
    """One typed row per record of each valid checked page (see
    :func:`check_pages`), all numeric fields kept, plus the ``keep`` columns
    of its page and, in a column named ``place``, the record's number in it.
    Records repeated across pages are all kept.

    Valid pages are known to hold 12 numeric fields per record, so they are
    unpacked as text arrays and cast, which is cheaper than walking the
    typed VARIANT again."""
    # Invalid pages explode to nothing; no filter, so the check stays computed
    # once in the projection below this one (see invalid_rows).
    valid_records = F.when(F.col("reason").isNull(), records())
    if place:
        exploded = checked.select(*keep, F.posexplode(valid_records).alias(place, "_r"))
        keep = (*keep, place)
    else:
        exploded = checked.select(*keep, F.explode(valid_records).alias("_r"))
    return exploded.select(
        *keep,
        F.timestamp_millis(_field(0, "long")).alias("open_time_utc"),
        F.timestamp_millis(_field(6, "long")).alias("close_time_utc"),
        _field(1, "double").alias("open"),
        _field(2, "double").alias("high"),
        _field(3, "double").alias("low"),
        _field(4, "double").alias("close"),
        _field(5, "double").alias("volume_base"),
        _field(7, "double").alias("quote_asset_volume"),
        _field(8, "long").alias("trades_count"),
        _field(9, "double").alias("taker_buy_base_vol"),
        _field(10, "double").alias("taker_buy_quote_vol"),
    )


def decode_kline_pages(pages: DataFrame) -> DataFrame:
    """Decodes every valid page into one typed row per bar with its page id."""
    return decode_pages(check_pages(pages)).select(
        "page_id",
        "open_time_utc",
        "close_time_utc",
        "open",
        "high",
        "low",
        "close",
        "volume_base",
        "quote_asset_volume",
        "trades_count",
        "taker_buy_base_vol",
        "taker_buy_quote_vol",
    )


def fact_klines(decoded: DataFrame, market: str = S.DEFAULT_MARKET) -> DataFrame:
    """Tags decoded bars with market (symbol and interval come from the page
    that was requested) and keeps the 12 fact columns, dropping taker volumes
    and the unused field."""
    return decoded.withColumn("market", F.lit(market)).select(*S.FACT_COLUMNS)


def page_bars(pages: DataFrame, market: str = S.DEFAULT_MARKET) -> DataFrame:
    """Fact rows of all valid pages (repeats across pages kept)."""
    decoded = decode_pages(check_pages(pages), keep=("symbol", "interval"))
    return fact_klines(decoded, market)


def page_bars_with_fetch(
    pages: DataFrame, market: str = S.DEFAULT_MARKET, checked: bool = False
) -> DataFrame:
    """As :func:`page_bars`, keeping each bar's ``fetched_at`` and ``page_id``
    so that merges can let newer fetches win.  ``checked`` pages are known to be valid."""
    decoded = decode_pages(
        without_check(pages) if checked else check_pages(pages),
        keep=("page_id", "fetched_at", "symbol", "interval"),
    )
    return decoded.withColumn("market", F.lit(market)).select(
        *S.FACT_COLUMNS, "fetched_at", "page_id"
    )


def without_check(pages: DataFrame) -> DataFrame:
    """Pages known to be valid, in the form of :func:`check_pages`."""
    return pages.withColumn("reason", F.lit(None).cast("string"))


def ingest_counts_per_symbol(pages: DataFrame) -> DataFrame:
    """Per requested symbol: pages, valid pages, bars in valid pages (repeats
    counted) and distinct bar open times among them.

    Every page gives one row for itself and one for each of its bars, so a single
    pass over the pages and one aggregate give all counts."""
    valid = F.col("reason").isNull()
    times = F.when(valid, F.transform(records(), lambda r: r[0].cast("long")))
    page = F.struct(F.lit(None).cast("long").alias("open"), F.lit(1).alias("page"), valid.cast("int").alias("valid"))
    bars = F.transform(
        F.coalesce(times, F.array().cast("array<long>")),
        lambda t: F.struct(t.alias("open"), F.lit(0).alias("page"), F.lit(0).alias("valid")),
    )
    rows = check_pages(pages).select("symbol", F.inline(F.concat(F.array(page), bars)))
    return rows.groupBy("symbol").agg(
        F.sum("page").alias("pages"),
        F.sum("valid").alias("valid_pages"),
        F.count("open").alias("bars"),
        F.count_distinct("open").alias("distinct_bars"),
    )
