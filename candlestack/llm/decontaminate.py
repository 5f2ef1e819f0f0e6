"""Benchmark decontamination by MinHash containment search.

A test item is short and a document may be long, so the documents that hold
most of an item aren't similar to it as a whole.  The search therefore asks
only for the item's side: of each item's word shingles, the few with the
smallest hashes are looked up among all shingles of all documents.  How many
depends on the item's size: more than the share that may be missing,
so that a document holding enough of the item holds one of them.  What is
found is then verified by counting the item's shingles in the document.

An item of fewer words than a shingle is one shingle as a whole, and the documents are
searched for runs of its length, too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.word_grams import positioned_grams, words
from candlestack.sources.workspace import stored

SHINGLE = 5
LEAST_CONTAINED = 0.8
# Items of fewer words stand in too many texts to tell anything.
SHORTEST_ITEM = 3


def _item_shingles(items: DataFrame, size: int) -> DataFrame:
    """One row per ``item``: its distinct shingles of ``size`` words, smallest hash first."""
    return (
        positioned_grams(items, "item_text", size).where("gram is not null")
        .groupBy("item").agg(F.sort_array(F.collect_set("gram")).alias("shingles"))
    )


def minima(least: float = LEAST_CONTAINED):
    """The smallest hashes of an item that are looked up.

    Items are partitioned by size, each partition up to twice the size of the one
    before.  An item of n shingles may miss (1 - least) * n of them; its partition's
    bound gives the number of hashes, one more than may be missing.
    """
    bound = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles"))))
    missing = F.floor(F.round((1 - least) * bound, 6))
    return F.slice("shingles", 1, (missing + 1).cast("int"))


def contained_items(
    docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINED,
    text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id",
) -> DataFrame:
    """Pairs of a document and an item of which it holds ``least`` of the shingles or more.

    Returns ``key``, ``item_key``, ``n_shingles`` of the item and ``containment``.  Words are
    compared without case and punctuation.  An item of fewer than ``SHINGLE`` words must stand in a
    document as a whole; one of fewer than ``SHORTEST_ITEM``, null or empty is never found.  Rows of one
    key count as one document or item with the shingles of all, but an item's short
    rows apart from the others.  An empty table on either side gives no rows.
    """
    size = F.least(F.size(words("item_text")), F.lit(SHINGLE)).alias("size")
    named = stored(
        items.select(F.col(item_key).alias("item"), F.col(item_text).alias("item_text")).select("*", size), "test-items"
    )
    sizes = {row["size"] for row in named.select("size").distinct().collect()} | {SHINGLE}
    found = [
        _contained(docs.select(F.col(key).alias("doc"), F.col(text).alias("doc_text")), named.where(F.col("size") == n).drop("size"), n, least)
        for n in sorted(sizes) if n >= SHORTEST_ITEM
    ]
    return reduce(DataFrame.unionByName, found).select(
        F.col("doc").alias(key), F.col("item").alias(item_key), "n_shingles", "containment"
    )


def _contained(docs: DataFrame, items: DataFrame, size: int, least: float) -> DataFrame:
    """:func:`contained_items` for shingles of one size."""
    shingles = stored(_item_shingles(items, size), "item-shingles")
    probes = shingles.select("item", F.explode(minima(least)).alias("probe"))
    grams = positioned_grams(docs, "doc_text", size)
    candidates = stored(
        grams.join(probes, F.col("gram") == F.col("probe")).select("doc", "item").distinct(), "candidates"
    )

    suspects = docs.join(
        candidates.select(F.col("doc").alias("suspect")).distinct(), F.col("doc").eqNullSafe(F.col("suspect")), "left_semi"
    )
    whole = shingles.select("item", F.size("shingles").cast("long").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    return (
        positioned_grams(suspects, "doc_text", size)
        .join(whole, F.col("gram") == F.col("shingle"))
        .groupBy("doc", "item", "n_shingles").agg(F.countDistinct("gram").alias("n_found"))
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
        .where(F.col("containment") >= least)
    )
