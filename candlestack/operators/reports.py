"""Dashboard report tables over the daily KPIs, events and quality report.

The dashboard has three pages: an overview (prices, KPI cards, activity,
recent anomalies), an anomalies page (event table, distribution by type,
timeline) and a quality page.  Each visual is one query here.

Base and quote assets are computed from the symbol by expression rather than
joined from the dimension table: none of these reports needs a join of two large
inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.functions import quote_asset
from candlestack.operators.anomalies import (
    RETURN_SPIKE,
    VOLUME_SPIKE,
    zscore_daily,
)
from candlestack.operators.quality import quality_summary
from candlestack.operators.symbols import with_assets

KPI_COLUMNS = ["symbol", "date", "market", "interval", "close", "return_1d", "vol_7d", "max_dd_30d"]


def report_prices(daily: DataFrame) -> DataFrame:
    """Daily close per symbol with its base and quote asset, for the price chart."""
    return with_assets(daily).select(
        "date", "symbol", "market", "interval", "base_asset", "quote_asset", "close"
    )


def report_kpis(daily: DataFrame) -> DataFrame:
    """Each symbol's latest daily row (greatest date, then first market and
    interval) with its close, return, volatility and maximum drawdown."""
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc(), "market", "interval")
    latest = daily.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
    return latest.select(*KPI_COLUMNS)


def report_activity(daily: DataFrame) -> DataFrame:
    """Turnover and trades per day and quote asset, so that different
    currencies are never added together; ``symbols`` counts contributors."""
    with_quote = daily.withColumn("quote_asset", quote_asset("symbol"))
    return with_quote.groupBy("date", "quote_asset").agg(
        F.sum("value_traded").alias("value_traded"),
        F.sum("trades_count").alias("trades_count"),
        F.count_distinct("symbol").alias("symbols"),
    )


def report_recent_anomalies(daily: DataFrame, z_thresh: float = S.DEFAULT_Z_THRESHOLD, days: int = 30) -> DataFrame:
    """Events per symbol over the ``days`` calendar days ending on the last
    daily date; 0 for quiet symbols.

    One pass over the scored daily rows gives each symbol's events and last date.  Only
    these few rows per symbol are then compared with the last date of all, so the bars
    are read and rolled up once."""
    fired = (F.abs("z_return") >= z_thresh).cast("int") + (F.col("z_value_traded") >= z_thresh).cast("int")
    per_symbol = zscore_daily(daily).groupBy("symbol").agg(
        F.max("date").alias("last"),
        F.collect_list(F.when(fired > 0, F.struct("date", fired.alias("n")))).alias("events"),
    )
    of_all = per_symbol.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0))))
    recent = F.filter("events", lambda e: e["date"] > F.date_sub("last", days))
    return of_all.select(
        "symbol", F.aggregate(recent, F.lit(0).cast("long"), lambda total, e: total + e["n"]).alias("events_30d")
    )


def report_event_table(events: DataFrame) -> DataFrame:
    """The event list with base and quote asset, newest first."""
    return (
        with_assets(events)
        .select(
            "date", "symbol", "base_asset", "quote_asset",
            "anomaly_type", "score", "metric", "metric_value",
        )
        .orderBy(F.col("date").desc(), "symbol", "anomaly_type")
    )


def report_anomalies_by_type(events: DataFrame) -> DataFrame:
    """Count and share of events per type; types without events give no row.

    One global aggregate computes both counts and the total in a single pass;
    the one-row result is unpivoted."""
    counts = events.agg(
        F.count_if(F.col("anomaly_type") == RETURN_SPIKE).alias("r"),
        F.count_if(F.col("anomaly_type") == VOLUME_SPIKE).alias("v"),
    )
    total = F.col("r") + F.col("v")
    rows = F.array(
        *[
            F.struct(
                F.lit(kind).alias("anomaly_type"),
                F.col(c).cast("long").alias("events"),
                F.try_divide(F.col(c), total).alias("share"),
            )
            for kind, c in ((RETURN_SPIKE, "r"), (VOLUME_SPIKE, "v"))
        ]
    )
    return counts.select(F.inline(rows)).where("events > 0")


def report_anomaly_timeline(events: DataFrame) -> DataFrame:
    """Number of events per date and type, for the timeline chart."""
    return events.groupBy("date", "anomaly_type").agg(F.count(F.lit(1)).alias("events"))


def report_quality(quality: DataFrame) -> DataFrame:
    """Completeness, missing hours and duplicates per symbol plus one overall row."""
    return quality_summary(quality)


def tracked_symbol_kpis(tracked: DataFrame, fact: DataFrame, kpis: DataFrame) -> DataFrame:
    """Latest KPIs for every distinct (symbol, list) entry, matched on the
    exact symbol string; listed pairs without bars keep a row with null KPIs
    and ``has_bars`` false.  Only per-symbol aggregates are joined."""
    entries = tracked.select("symbol", "list_name").distinct()
    stored = fact.select("symbol").distinct().withColumn("has_bars", F.lit(True))
    joined = entries.join(stored, "symbol", "left").join(
        kpis.select("symbol", "date", "close", "return_1d", "vol_7d", "max_dd_30d"),
        "symbol",
        "left",
    )
    return joined.select(
        "symbol",
        "list_name",
        F.coalesce(F.col("has_bars"), F.lit(False)).alias("has_bars"),
        "date", "close", "return_1d", "vol_7d", "max_dd_30d",
    )
