"""Joins with a side that is usually small but has no bound."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from candlestack.sources.workspace import stored


def join_small(
    large: DataFrame, small: DataFrame, on: Sequence[str], how: str, null_safe: bool = False
) -> DataFrame:
    """Joins ``large`` with ``small``, which is stored first.

    Spark then knows its size in bytes and broadcasts it under
    ``spark.sql.autoBroadcastJoinThreshold``; above that both sides are shuffled.
    Nothing stays cached.

    With ``null_safe`` the keys match with ``<=>`` (null equals null); use it
    for semi and anti joins, whose output has only the columns of ``large``.
    """
    right = stored(small, "join")
    if not null_safe:
        return large.join(right, list(on), how)
    cond = reduce(lambda a, b: a & b, [large[c].eqNullSafe(right[c]) for c in on])
    return large.join(right, cond, how)
