"""Words of a text and hashes of neighbouring words, in SQL expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Everything in ASCII but digits and small letters parts words.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | Column) -> Column:
    """Words in order, A-Z as a-z; a null or empty text has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, CAPITALS, CAPITALS.lower()), GAPS), "")


def gram_hashes(words: Column, k: int) -> Column:
    """Hash of the k words from each position on; null where fewer than k are left."""
    def gram(word: Column, i: Column) -> Column:
        following = [F.get(words, i + n) for n in range(1, k)]
        return F.when(following[-1].isNotNull(), F.xxhash64(word, *following))

    return F.transform(words, gram)


def positioned_grams(rows: DataFrame, text: str, k: int) -> DataFrame:
    """One row for each position in ``text``, with ``position`` and ``gram`` in its place.

    A text without words gives one row of nulls.
    """
    split = rows.withColumn(text, words(text)).withColumn(text, gram_hashes(F.col(text), k))
    # Without ``outer``, Spark adds a filter on the array's size that splits the
    # text again for every word.
    others = [F.col(c) for c in rows.columns if c != text]
    return split.select(*others, F.posexplode_outer(text).alias("position", "gram"))
