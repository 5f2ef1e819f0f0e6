"""What followed pairs gained or lost since users put them on a list.

Each list entry needs the last bar closed before it was made.  Bars are not matched with
entries one by one: the few instants at which a pair was listed cut its history into
sections, one aggregate keeps the last bar of every section, and an entry's bar is the
last one of the sections before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions import nan_to_null, normalized_symbol
from candlestack.operators.joins import join_small


def return_since_tracked(tracked: DataFrame, fact: DataFrame) -> DataFrame:
    """Per distinct symbol, list and time of entry: the last close known then, the last
    close of all, and the return between them.

    Symbols are normalised on both sides.  A bar counts from its close time on, all markets and
    intervals together; equal times go to the greater close, and bars without a time
    or close are ignored.  Columns are null where there is no such bar, and the return
    also where the first close is 0.
    """
    entries = tracked.select(normalized_symbol("symbol").alias("symbol"), "list_name", "added_at").distinct()
    listed = entries.groupBy("symbol").agg(F.sort_array(F.collect_set("added_at")).alias("instants"))
    bars = fact.select(
        normalized_symbol("symbol").alias("symbol"),
        F.struct(F.col("close_time_utc").alias("time"), nan_to_null("close").alias("close")).alias("bar"),
    ).where("bar.time is not null and bar.close is not null")
    # A bar belongs to the section that ends with the first entry at or after its close.
    section = F.size(F.filter("instants", lambda t: t < F.col("bar.time")))
    last = join_small(bars, listed, ["symbol"], "inner").groupBy("symbol", section.alias("section")).agg(
        F.max("bar").alias("bar")
    )
    in_order = Window.partitionBy("symbol").orderBy("section")
    sections = listed.select("symbol", F.posexplode(F.concat("instants", F.array(F.lit(None).cast("timestamp")))).alias("section", "added_at"))
    known = sections.join(last, ["symbol", "section"], "left").select(
        "symbol", "added_at",
        F.max("bar").over(in_order).alias("entry"),
        F.max("bar").over(Window.partitionBy("symbol")).alias("last"),
    )
    return entries.join(known.where("added_at is not null"), ["symbol", "added_at"], "left").select(
        "symbol", "list_name", "added_at",
        F.col("entry.time").alias("entry_time_utc"), F.col("entry.close").alias("entry_close"),
        F.col("last.time").alias("last_time_utc"), F.col("last.close").alias("last_close"),
        (F.try_divide("last.close", "entry.close") - 1).alias("return_since"),
    )
