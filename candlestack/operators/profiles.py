"""Price levels below which given shares of a series' volume were traded.

An exact weighted quantile without sorting all bars of a series in one task: volumes are
summed per price, then per narrow price band.  Only bands are ranked over the whole
series, and only the prices of the band that holds a share are ranked within it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions import nan_to_null
from candlestack.sources.workspace import stored

SERIES = ["symbol", "market", "interval"]
SHARES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Bands per factor of e in price.
BANDS = 200


def price_band(price: str) -> Column:
    """A band number that never falls as the price rises."""
    c = F.col(price)
    # Logarithms of doubles lie within 750 of 0.
    size = F.floor(F.ln(F.abs(c)) * BANDS) + 1000 * BANDS
    return F.when(c > 0, size).when(c < 0, -size).otherwise(F.lit(0).cast("long"))


def volume_profile(fact: DataFrame, shares: Sequence[float] = SHARES) -> DataFrame:
    """Per symbol, market, interval and share: the least close at or below which at least that
    share of ``total_volume`` was traded.

    Bars without a close or a volume above 0 are left out; repeated bars count every time.
    """
    close, volume = nan_to_null("close"), nan_to_null("volume_base")
    bars = fact.select(*SERIES, close.alias("price"), volume.alias("volume")).where("price is not null and volume > 0")
    prices = stored(
        bars.groupBy(*SERIES, "price").agg(F.sum("volume").alias("volume")).withColumn("band", price_band("price")),
        "volume-by-price",
    )
    upwards = Window.partitionBy(*SERIES).orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bands = prices.groupBy(*SERIES, "band").agg(F.sum("volume").alias("of_band")).select(
        *SERIES, "band", (F.sum("of_band").over(upwards) - F.col("of_band")).alias("below"),
        F.sum("of_band").over(upwards).alias("up_to"),
    ).withColumn("total_volume", F.max("up_to").over(Window.partitionBy(*SERIES)))
    each = F.explode(F.array(*[F.lit(float(s)) for s in shares])).alias("share")
    wanted = bands.select("*", each).withColumn("wanted", F.col("share") * F.col("total_volume"))
    found = wanted.groupBy(*SERIES, "share").agg(
        F.min(F.when(F.col("up_to") >= F.col("wanted"), F.struct("band", "below", "wanted", "total_volume"))).alias("b")
    ).select(*SERIES, "share", "b.*")

    in_band = Window.partitionBy(*SERIES, "band").orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = prices.withColumn("inside", F.sum("volume").over(in_band))
    reached = F.col("below") + F.col("inside") >= F.col("wanted")
    # Sums in another order can miss the last price by a rounding error.
    price = F.coalesce(F.min(F.when(reached, F.col("price"))), F.max("price"))
    return found.join(ranked, [*SERIES, "band"]).groupBy(*SERIES, "share", "total_volume").agg(price.alias("price")).select(
        *SERIES, "share", "price", "total_volume"
    )
