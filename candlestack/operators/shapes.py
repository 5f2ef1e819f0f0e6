"""Earlier days whose hourly prices ran like those of a given day.

A day's shape is its 24 hourly closes, centred and scaled to length 1, so that the product of
two shapes is their correlation.  Shapes are dealt into cells around sampled ones, and each is
compared only with the cells nearest to it.  Days that meet few earlier ones there, such as
those at the start of the history, are compared with all earlier days instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.functions.columns import utc_date
from candlestack.operators.bars import resample_hourly
from candlestack.sources.workspace import stored

SERIES = ["symbol", "market", "source_interval"]
# Digits in which equal shapes agree.
PLACES = 9
# There are as many cells as shapes in a cell, up to this many cells.
MOST_CELLS = 4_000
# Cells that a shape is compared with, and how many earlier shapes it must meet there.
PROBED = 16
LEAST_MET = 300
# Shapes that a task holds when all earlier ones are compared, and rows compared at once.
BLOCK = 20_000
ROWS_AT_ONCE = 1_000

BEST_DDL = "shape array<double>, likeness double, met bigint, match array<double>"


def day_shapes(fact: DataFrame) -> DataFrame:
    """Shape of each UTC date of a series that has a close in all 24 hours, not all equal."""
    hourly = resample_hourly(fact).where("close is not null")
    closes = F.transform(F.array_sort(F.collect_list(F.struct("open_time_utc", "close"))), lambda x: x["close"])
    days = hourly.groupBy(*SERIES, utc_date(F.col("open_time_utc")).alias("date")).agg(closes.alias("closes"))
    whole = days.where((F.size("closes") == 24) & (F.array_max("closes") > F.array_min("closes")))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    centred = whole.withColumn("mean", total(F.col("closes")) / 24).withColumn(
        "closes", F.transform("closes", lambda x: x - F.col("mean"))
    ).withColumn("length", F.sqrt(total(F.transform("closes", lambda x: x * x))))
    # Adding 0.0 turns -0.0 into 0.0, so that equal shapes are equal arrays.
    shape = F.transform("closes", lambda x: F.round(x / F.col("length"), PLACES) + 0.0)
    return centred.where("length > 0 and length < double('infinity')").select(*SERIES, "date", shape.alias("shape"))


def _nearest_cells(centres: np.ndarray) -> Column:
    """Numbers of the cells around the ``centres`` nearest to a shape, the nearest first."""
    probed = min(PROBED, len(centres))

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for i in range(0, len(batch), ROWS_AT_ONCE):
                likeness = np.stack(batch.iloc[i : i + ROWS_AT_ONCE]) @ centres.T
                found.extend(np.argsort(-likeness, axis=1, kind="stable")[:, :probed].astype(np.int32))
            yield pd.Series(found)

    return F.pandas_udf(nearest, "array<int>")("shape")


def best_earlier(rows: pd.DataFrame) -> pd.DataFrame:
    """For each shape that asks, the most alike of the others in the cell with an earlier date."""
    asking, others = rows[rows["asks"]], rows[~rows["asks"]].sort_values("date", kind="stable")
    met = np.searchsorted(others["date"].to_numpy(), asking["date"].to_numpy())
    asking, met = asking[met > 0], met[met > 0]
    if asking.empty:
        return pd.DataFrame({"shape": [], "likeness": [], "met": [], "match": []})
    known, place = np.stack(others["shape"]), np.arange(len(others))
    best, likeness = np.empty(len(asking), int), np.empty(len(asking))
    for i in range(0, len(asking), ROWS_AT_ONCE):
        part = slice(i, i + ROWS_AT_ONCE)
        products = np.stack(asking["shape"].iloc[part]) @ known.T
        products[place >= met[part, None]] = -np.inf
        best[part], likeness[part] = products.argmax(1), products.max(1)
    return pd.DataFrame({"shape": asking["shape"].to_numpy(), "likeness": likeness, "met": met,
                         "match": others["shape"].to_numpy()[best]})


def _search(asking: DataFrame, others: DataFrame) -> DataFrame:
    """The best match of each asking shape over all the cells it is in."""
    sides = [side.select("cell", "day", "shape", F.lit(asks).alias("asks"))
             for side, asks in ((asking, True), (others, False))]
    each = sides[0].unionByName(sides[1]).withColumnRenamed("day", "date").groupBy("cell").applyInPandas(
        best_earlier, BEST_DDL
    )
    return each.groupBy("shape").agg(
        F.max(F.struct("likeness", "match")).alias("best"), F.sum("met").alias("met")
    )


def repeated_shapes(fact: DataFrame) -> DataFrame:
    """Per whole day the earlier day, of any series, with the greatest ``likeness`` of hourly closes.

    Likeness is the correlation of the 24 closes.  The match is exact for days whose shape
    occurred before and for those that meet few earlier days in their cells; for others a day
    in a cell farther off may be slightly more alike.  Days with missing hours or one price
    throughout take no part, and days without an earlier one give no row.
    """
    days = stored(day_shapes(fact), "day-shapes")
    # Equal shapes are searched once, and only the first of them can be needed as a match.
    first = F.min(F.struct("date", *SERIES)).alias("first")
    shapes = days.groupBy("shape").agg(first).withColumn("day", F.unix_date("first.date"))
    shapes = stored(shapes, "distinct-shapes")
    n_cells = min(MOST_CELLS, int(shapes.count() ** 0.5) or 1)
    sampled = shapes.orderBy(F.xxhash64("shape"), "shape").limit(n_cells).select("shape").collect()
    centres = np.array([row["shape"] for row in sampled]).reshape(-1, 24)
    placed = stored(shapes.withColumn("cells", _nearest_cells(centres)), "shapes-in-cells")
    near = stored(
        _search(placed.withColumn("cell", F.explode("cells")), placed.withColumn("cell", F.get("cells", F.lit(0)))),
        "near-shapes",
    )

    enough = near.where(F.col("met") >= LEAST_MET)
    asking = stored(shapes.join(enough, "shape", "left_anti"), "early-shapes")
    last = asking.agg(F.max("day")).first()[0]
    earlier = shapes.where(F.col("day") < F.lit(last))
    n_blocks = -(-earlier.count() // BLOCK) or 1
    all_earlier = _search(
        asking.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))),
        earlier.withColumn("cell", F.pmod(F.xxhash64("shape"), F.lit(n_blocks)).cast("int")),
    )
    found = enough.unionByName(all_earlier).select("shape", "best")
    matches = found.join(shapes.select(F.col("shape").alias("match"), F.col("first").alias("matched")),
                         F.col("best.match") == F.col("match")).select("shape", "best.likeness", "matched")

    again = F.col("date") > F.col("first.date")
    rows = days.join(shapes.select("shape", "first"), "shape").join(matches, "shape", "left")
    match = F.when(again, F.col("first")).otherwise(F.col("matched"))
    return rows.select(
        *SERIES, "date", match.alias("match"), F.when(again, 1.0).otherwise(F.least("likeness", F.lit(1.0))).alias("likeness")
    ).where("match is not null").select(
        *SERIES, "date", *[F.col(f"match.{c}").alias(f"match_{c}") for c in (*SERIES, "date")], "likeness"
    )
