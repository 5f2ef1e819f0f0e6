"""Every version of a bar that downloads returned, with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack import schemas as S
from candlestack.operators.bars import BAR_KEY
from candlestack.sources import pages as page_ops

VALUES = [c for c in S.FACT_COLUMNS if c not in BAR_KEY]


def bar_versions(pages: DataFrame, market: str = S.DEFAULT_MARKET) -> DataFrame:
    """The bars of all valid pages with ``version`` (from 1), ``valid_from`` and ``valid_to``.

    A page observes its bars when it is fetched; of several at one instant the greatest page
    id counts, and of repeats within a page the last.  An observation that equals the one
    before starts no version, and a value that comes back later is a new one.  The
    bars valid at an instant are those that a merge of all pages fetched until then takes.
    The last version has no ``valid_to``.
    """
    decoded = page_ops.decode_pages(
        page_ops.check_pages(pages), keep=("page_id", "fetched_at", "symbol", "interval"), place="place"
    ).withColumn("market", F.lit(market))
    seen = decoded.groupBy(*BAR_KEY, "fetched_at").agg(
        F.max_by(F.struct(*VALUES), F.struct("page_id", "place")).alias("values")
    )
    # A bar is seen by few pages, so these windows stay small whatever the pair.
    in_time = Window.partitionBy(*BAR_KEY).orderBy("fetched_at")
    before = F.lag(F.struct("values")).over(in_time)
    changes = seen.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.values").eqNullSafe(F.col("values"))
    )
    return changes.select(*BAR_KEY, "values.*", "fetched_at").select(
        *S.FACT_COLUMNS,
        F.row_number().over(in_time).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
    )


def valid_at(versions: DataFrame, instant) -> DataFrame:
    """The bar table as it was known at an instant (a column or literal)."""
    known = (F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))
    return versions.where(known).select(*S.FACT_COLUMNS)
