"""Z-score anomaly events on daily KPI rows.

Statistics cover each symbol's whole history, the scored day and later days
included, so new data rescores old days.  Nulls count as 0 before scoring;
a constant or one-row series scores 0.  With n rows no z-score can exceed
(n - 1) / sqrt(n), so nothing fires at 3.0 below 11 rows.

The z-score window is partitioned by symbol, which the daily KPI windows
already are: it adds no shuffle and no sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.functions import guarded_zscore

RETURN_SPIKE = "RETURN_SPIKE"
VOLUME_SPIKE = "VOLUME_SPIKE"
SWEEP_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0, 5.0)


def zscore_daily(daily: DataFrame) -> DataFrame:
    """Adds ``z_return`` (of return_1d) and ``z_value_traded`` to daily KPI rows."""
    p = Window.partitionBy("symbol")
    return daily.withColumn("z_return", guarded_zscore("return_1d", p)).withColumn(
        "z_value_traded", guarded_zscore("value_traded", p)
    )


def _event(kind: str, fires, score, metric: str, value):
    return F.struct(
        F.lit(kind).alias("anomaly_type"),
        fires.alias("fires"),
        F.bround(score, 3).alias("score"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("metric_value"),
    )


def _events_from_scored(scored: DataFrame, z_thresh: float, kinds: Sequence[str]) -> DataFrame:
    zr, zv = F.col("z_return"), F.col("z_value_traded")
    candidates = []
    if RETURN_SPIKE in kinds:
        # Both tails; the score is |z|, the value the unfilled return.
        candidates.append(
            _event(RETURN_SPIKE, F.abs(zr) >= z_thresh, F.abs(zr), "return_1d", F.col("return_1d"))
        )
    if VOLUME_SPIKE in kinds:
        # Upper tail only: low turnover is not an event.
        candidates.append(
            _event(VOLUME_SPIKE, zv >= z_thresh, zv, "value_traded", F.col("value_traded"))
        )
    exploded = scored.select("date", "symbol", F.inline(F.array(*candidates)))
    return exploded.where("fires").select(*S.ANOMALY_COLUMNS)


def anomaly_events(
    daily: DataFrame,
    z_thresh: float = S.DEFAULT_Z_THRESHOLD,
    kinds: Sequence[str] = (RETURN_SPIKE, VOLUME_SPIKE),
) -> DataFrame:
    """Return and turnover spikes per symbol and day from daily KPI rows.

    A day fires when |z(return_1d)| >= z_thresh (RETURN_SPIKE) or
    z(value_traded) >= z_thresh (VOLUME_SPIKE, upper tail only), comparing
    the unrounded z; the score is rounded half-even to 3 places.  A day can
    give both types.  ``VOLUME_SPIKE`` scores turnover, not base volume.
    """
    return _events_from_scored(zscore_daily(daily), z_thresh, kinds)


def return_spikes(daily: DataFrame, z_thresh: float = S.DEFAULT_Z_THRESHOLD) -> DataFrame:
    """Days whose return is extreme for the symbol, as RETURN_SPIKE events."""
    return anomaly_events(daily, z_thresh, kinds=(RETURN_SPIKE,))


def volume_spikes(daily: DataFrame, z_thresh: float = S.DEFAULT_Z_THRESHOLD) -> DataFrame:
    """Days whose turnover is extremely high for the symbol, as VOLUME_SPIKE events."""
    return anomaly_events(daily, z_thresh, kinds=(VOLUME_SPIKE,))


def threshold_sweep(daily: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Event counts per type at several thresholds, to choose a threshold.

    One global aggregate counts every (threshold, type) pair in a single pass
    over the scored days; the one-row result is then unpivoted, so every pair
    has a row even when it has no event.
    """
    scored = zscore_daily(daily)
    zr, zv = F.col("z_return"), F.col("z_value_traded")
    counts, labels = [], []
    for i, t in enumerate(thresholds):
        for kind, fires in ((RETURN_SPIKE, F.abs(zr) >= t), (VOLUME_SPIKE, zv >= t)):
            name = f"c{i}_{kind}"
            counts.append(F.count_if(fires).alias(name))
            labels.append((float(t), kind, name))
    one_row = scored.agg(*counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("z_thresh"),
                F.lit(kind).alias("anomaly_type"),
                F.coalesce(F.col(name), F.lit(0)).cast("long").alias("events"),
            )
            for t, kind, name in labels
        ]
    )
    return one_row.select(F.inline(rows))


def event_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Events that only one of two event tables has: ``added`` or ``removed``.

    An event is a date, symbol and type; one on both sides gives no row, whatever its score."""
    sides = before.select("date", "symbol", "anomaly_type", "score", F.lit("removed").alias("change")).unionByName(
        after.select("date", "symbol", "anomaly_type", "score", F.lit("added").alias("change"))
    )
    merged = sides.groupBy("date", "symbol", "anomaly_type").agg(
        F.min("change").alias("change"), F.max("change").alias("other"), F.max("score").alias("score")
    )
    return merged.where(F.col("change") == F.col("other")).select("date", "symbol", "anomaly_type", "change", "score")
