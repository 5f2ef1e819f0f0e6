"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a word budget.  A budget takes the source's documents in
whole passes as often as it can; what remains goes to a weighted sample
without replacement: each document draws an exponential key, divided by its
quality weight, and the smallest keys are taken until their words fill the
rest.  The draw depends on the document's id alone, so reruns agree.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm.flat_text import BEGINS_CHARACTER, IS_BLANK, slices
from candlestack.sources.workspace import stored

# A source's words are repeated at most this often.
MOST_PASSES = 3
# Source weights by rank, repeating.
WEIGHTS = (1, 2, 3)
# Documents sorted together; a source with more is cut into ranges of keys.
ROWS_PER_RANGE = 20_000
LEAST_QUALITY = 0.1
# Documents are counted in so many steps of quality, to cut ranges of equal size.
QUALITY_STEPS = 20


COUNTS_DDL = "struct<size: bigint, letters: bigint, characters: bigint>"


def word_counts(column: pa.Array) -> pa.Array:
    """Words, letters and all characters that aren't blanks; none in a null text."""
    is_letter = BEGINS_CHARACTER.copy()
    is_letter[:0x80] = False
    is_letter[ord("a") : ord("z") + 1] = is_letter[ord("A") : ord("Z") + 1] = True
    counts = [
        (texts.counts(texts.words[0]), texts.per_text(is_letter[texts.data]),
         texts.per_text((BEGINS_CHARACTER & ~IS_BLANK)[texts.data]))
        for texts in slices(column)
    ]
    return pa.StructArray.from_arrays(
        [pa.concat_arrays([pa.array([], pa.int64()), *[pa.array(part[i], pa.int64()) for part in counts]])
         for i in range(3)], ["size", "letters", "characters"],
    )


def source_targets(sized: DataFrame) -> DataFrame:
    """Per source its size and its target in words.

    Sources in order of their name, null last, weigh 1, 2, 3, repeating, and
    share all words by weight.  No target exceeds three times its source's size;
    the excess goes to the others by weight.  The table has a row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighted = totals.withColumn("weight", weights[(F.row_number().over(by_name) - 1) % len(WEIGHTS)])

    # Sources fill up in order of the share at which each reaches its limit.
    # One is full if the share left by those before it still reaches that.
    most = MOST_PASSES * F.col("source_size")
    whole = Window.partitionBy()
    filling = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)

    def left(total: str | Column, part: Column, window: Window) -> Column:
        return F.sum(total).over(whole) - F.coalesce(F.sum(part).over(window), F.lit(0))

    share = left("source_size", most, before) / left("weight", F.col("weight"), before)
    full = weighted.withColumn("full", share * F.col("weight") >= most)
    rest = F.try_divide(
        left("source_size", F.when(F.col("full"), most), whole),
        left("weight", F.when(F.col("full"), F.col("weight")), whole),
    )
    target = F.when(F.col("full"), most.cast("double")).otherwise(F.least(most, F.col("weight") * rest))
    return full.select("source", "source_size", target.alias("target"))


def key_ranges(sized: DataFrame) -> DataFrame:
    """``sized`` with the ``range`` of each document's key within its source, from 0.

    Ranges hold about ``ROWS_PER_RANGE`` documents each.  Keys of documents of quality q are
    below x with probability 1 - exp(-q x); added up over the documents of a source, that is
    how many keys to expect before x.
    """
    step = F.ceil(F.col("quality") * QUALITY_STEPS)
    steps = range(1, QUALITY_STEPS + 1)
    counts = sized.groupBy(F.col("source").alias("of")).agg(
        F.array(*[F.count_if(step == i).cast("double") for i in steps]).alias("n_docs")
    )
    before = sum(
        (F.get("n_docs", F.lit(i - 1)) * (1 - F.exp(-F.col("order") * ((i - 0.5) / QUALITY_STEPS))) for i in steps),
        F.lit(0.0),
    )
    return sized.join(counts, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "range", F.floor(before / ROWS_PER_RANGE)
    ).drop("of", "n_docs")


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Per document its ``key``, ``text_hash``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix holds the document, 0 to 3.  A document at
    the end of a budget is taken if at least half of it fits.

    A null source is a source of its own.  Null and empty texts have no words, so
    they use up no budget.  Rows with the same key draw the same number and
    follow each other by size.  An empty table gives no rows.
    """
    # A number in (0, 1) from the top 52 bits of a hash of the key.
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "key"), 12) + 0.5) / F.lit(2.0**52)
    quality = F.greatest(F.lit(LEAST_QUALITY), F.try_divide("counts.letters", "counts.characters"))
    counted = docs.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(source).alias("source"),
        F.arrow_udf(word_counts, COUNTS_DDL)(text).alias("counts")
    )
    sized = stored(
        counted.select("key", "text_hash", "source", "counts.size", quality.alias("quality"),
                       (-F.ln(drawn) / quality).alias("order")), "mixing"
    )
    targets = stored(source_targets(sized), "mixing-targets")

    # Keys sorted within a source: first by range, then within each range.
    ranged = key_ranges(sized).join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    )
    earlier = Window.partitionBy("in_source").orderBy("in_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranged.groupBy(F.col("source").alias("in_source"), F.col("range").alias("in_range"))
        .agg(F.sum("size").alias("words"))
        .select("in_source", "in_range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"))
    )
    within = (
        Window.partitionBy("source", "range").orderBy("order", "key", "size", "text_hash")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = ranged.join(
        ranges, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("range") == F.col("in_range"))
    ).withColumn("words_until", F.col("words_before") + F.sum("size").over(within))

    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sampled = F.col("words_until") - F.col("size") / 2 <= F.col("target") - passes * F.col("source_size")
    copies = F.least(F.lit(MOST_PASSES), passes + sampled.cast("int")).cast("int")
    return placed.select(
        F.col("key").alias(key), "text_hash", "size", "source_size", "target", copies.alias("copies")
    )


def keep_mixed(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The documents that the mix holds, with how often in ``copies``, which replaces a
    column of that name.  Rows with the same key and text get the same ``copies``."""
    held = mix(docs, text, source, key).where("copies > 0").groupBy("text_hash", F.col(key).alias("held")).agg(
        F.max("copies").alias("copies")
    )
    docs = docs.drop("copies")
    same = docs[key].eqNullSafe(held["held"]) & F.xxhash64(docs[text]).eqNullSafe(held["text_hash"])
    return docs.join(held, same).select(*[docs[f"`{c}`"] for c in docs.columns], held["copies"])
