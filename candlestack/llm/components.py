"""Groups of connected nodes in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.sources.workspace import stored


def smallest_connected(links: DataFrame) -> DataFrame:
    """Per linked node the smallest node it is connected to: ``node``, ``group``.

    ``links`` has two columns of one type that compares and is never null.  Each step takes
    the smallest group among a node's neighbours and then that group's own group, so
    chains shrink by halves; it ends when nothing changes.  Every step is stored.
    """
    a, b = links.columns
    both = stored(
        links.select(F.col(a).alias("node"), F.col(b).alias("other"))
        .unionByName(links.select(F.col(b).alias("node"), F.col(a).alias("other"))).distinct(), "links",
    )
    groups = stored(both.groupBy("node").agg(F.min("other").alias("other"))
                    .select("node", F.least("node", "other").alias("group")), "groups")
    while True:
        near = (
            both.join(groups.select(F.col("node").alias("other"), F.col("group").alias("others")), "other")
            .groupBy("node").agg(F.min("others").alias("others"))
        )
        nearest = groups.join(near, "node").select(
            "node", F.col("group").alias("before"), F.least("group", "others").alias("group")
        )
        beyond = groups.select(F.col("node").alias("group"), F.col("group").alias("groups_group"))
        step = stored(
            nearest.join(beyond, "group").select("node", "before", F.col("groups_group").alias("group")), "groups"
        )
        if step.where(F.col("before") != F.col("group")).isEmpty():
            return step.select("node", "group")
        groups = step.select("node", "group")
