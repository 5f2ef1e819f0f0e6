"""Phrases whose words belong together, from a weighted graph of word sequences.

An edge is a sequence of ``LONGEST`` words; it leads from the node of its first words to that
of its last ones and weighs as much as it is frequent.  Only edges are counted in the texts.  What
leaves a node, and the places where a piece ends in it, give the node's own count, and
so on down to single words.

Two things keep the graph small.  A pair of neighbouring words that is too rare for any
phrase parts a piece, as no phrase goes across it.  And what then stands between two
such cuts is one path without branches: equal paths are one row with a weight, so copies
and common passages cost no more than one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm.flat_text import FlatTexts, mixed, slices
from candlestack.sources.workspace import stored

LONGEST = 4
LEAST_FREQUENT = 30
# A phrase goes if a longer one has this share of its places (in percent).
COVERED = 80
BEST = 2000
SCALE = 2_000_000
NO_LANGUAGE = "und"

# Pairs of words are counted by a hash of so many bits.  Those frequent enough set a bit
# in a table of fixed size.  Where rare pairs share a hash or a bit with a frequent one,
# they part nothing, which only costs time.
HASH_BITS = 40
TABLE_BITS = 27

_PAIR = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_PARTS_PIECES = np.zeros(256, bool)
_PARTS_PIECES[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_PARTS_PIECES
_IN_WORD[[0x20, 0x09]] = False


def word_pairs(texts: FlatTexts, languages: np.ndarray) -> tuple[FlatTexts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts in small letters, starts and ends of their words, whether a word follows
    another in its piece, and a hash of each such pair and its language."""
    texts = FlatTexts(_LOWER[texts.data], texts.offsets)
    starts, ends = texts.runs(_IN_WORD[texts.data])
    pieces = np.append(0, np.cumsum(_PARTS_PIECES[texts.data]))[starts]
    text_of = np.repeat(np.arange(len(texts)), texts.counts(starts))
    follows = np.append(False, (pieces[1:] == pieces[:-1]) & (text_of[1:] == text_of[:-1]))[: len(starts)]
    words = mixed(texts.hashes(starts, ends) + languages[text_of])
    pairs = mixed(words[:-1] * _PAIR + words[1:])[follows[1:]] >> np.uint64(64 - HASH_BITS)
    return texts, starts, ends, follows, pairs


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[FlatTexts, np.ndarray, int]]:
    """Slices of the batch's texts, the hashes of their languages and the number of the first text."""
    languages, at = batch.column("language").to_numpy().view(np.uint64), 0
    for texts in slices(batch.column("text")):
        yield texts, languages[at : at + len(texts)], at
        at += len(texts)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [word_pairs(texts, languages)[-1] for texts, languages, _ in _parts(batch)]
        found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *pairs]), return_counts=True)
        yield pa.record_batch({"pair": pa.array(found.view(np.int64)), "n": pa.array(n)})


def frequent_pairs(rows: DataFrame, least: int) -> np.ndarray:
    """Table of bits for the pairs of words that occur ``least`` times or more."""
    counted = rows.mapInArrow(_count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    bit = F.col("pair").bitwiseAND((1 << TABLE_BITS) - 1)
    slots = counted.where(F.col("n") >= least).groupBy(F.shiftright(bit, 6).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pair & 63 as int))")).alias("bits")
    )
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    found = slots.toArrow()
    table[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def paths_of(texts: FlatTexts, languages: np.ndarray, table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words between two cuts, parted by one blank each, and the text of each such path."""
    texts, starts, ends, follows, pairs = word_pairs(texts, languages)
    bit = pairs & np.uint64((1 << TABLE_BITS) - 1)
    frequent = (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1)
    joined = follows.copy()
    joined[follows] = frequent.astype(bool)
    # Keep the words, and before each but a path's first one blank.
    texts.data[starts[joined] - 1] = 0x20
    step = np.zeros(len(texts.data) + 1, np.int8)
    step[starts - joined] += 1
    np.subtract.at(step, ends, 1)
    kept = np.cumsum(step[:-1], dtype=np.int8) > 0
    before = np.append(0, np.cumsum(kept))
    first = starts[~joined]
    edges = np.append(before[first], before[-1])
    paths = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(edges), pa.py_buffer(texts.data[kept]))
    return paths, np.searchsorted(texts.offsets, first, "right") - 1


def weighted_paths(rows: DataFrame, least: int) -> DataFrame:
    """Every path with how often it occurs: ``lang``, ``path``, ``n``."""
    context = rows.sparkSession.sparkContext
    table = context.broadcast(frequent_pairs(rows, least))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, languages, at in _parts(batch):
                paths, text_of = paths_of(texts, languages, table.value)
                found = pa.table({"lang": batch.column("lang").take(pa.array(text_of + at)), "path": paths.cast(pa.string())})
                yield from found.group_by(["lang", "path"]).aggregate([([], "count_all")]).rename_columns(
                    ["lang", "path", "n"]).combine_chunks().to_batches()

    found = rows.mapInArrow(cut, "lang string, path string, n bigint")
    return found.groupBy("lang", "path").agg(F.sum("n").alias("n"))


def _first(words: int) -> Column:
    return F.substring_index("phrase", " ", words)


def phrase_counts(rows: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Counts of the phrases of up to ``longest`` words that occur ``least`` times or more
    (``lang``, ``phrase``, ``size``, ``n``), and the number of words of each language (``lang``, ``n``)."""
    words = F.split("path", " ")
    edges = (
        weighted_paths(rows, least).select("lang", "n", words.alias("words"))
        .select("lang", "n", F.explode(F.transform("words", lambda _, i: F.slice("words", i + 1, longest))).alias("words"))
        .groupBy("lang", F.array_join("words", " ").alias("phrase"), F.size("words").alias("size"))
        .agg(F.sum("n").alias("n"))
    )
    edges = stored(edges, "phrase-edges")
    nodes, frequent = edges.where(F.col("size") == longest), []
    for size in range(longest, 0, -1):
        frequent.append(nodes.where(F.col("n") >= least).select("lang", "phrase", F.lit(size).alias("size"), "n"))
        if size > 1:
            # What leaves a node, and the pieces that end in it.
            shorter = nodes.select("lang", _first(size - 1).alias("phrase"), "n").unionByName(
                edges.where(F.col("size") == size - 1).select("lang", "phrase", "n")
            )
            nodes = stored(shorter.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase-nodes")
    totals = nodes.groupBy("lang").agg(F.sum("n").alias("n"))
    return stored(reduce(DataFrame.unionByName, frequent), "phrase-counts"), totals


def _joined(words: Column, start: int, length: int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def scored(counts: DataFrame, longest: int) -> DataFrame:
    """Phrases of two words or more with their weakest cut: ``l`` and ``r`` count the parts."""
    words = F.split("phrase", " ")
    cuts = F.array(*[
        F.when(F.col("size") > k, F.struct(
            F.lit(k).alias("k"), _first(k).alias("left"), _joined(words, k + 1, longest).alias("right")
        )) for k in range(1, longest)
    ])
    parts = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.explode(F.array_compact(cuts)).alias("cut"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    both = parts.select("lang", "phrase", "a", "cut.*").join(left, ["lang", "left"]).join(right, ["lang", "right"])
    score = F.expr(f"cast(a as decimal(19,0)) * {SCALE} div (cast(l as decimal(19,0)) + r)")
    return both.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.cast("long").alias("score"), "k", "l", "r")).alias("weakest")
    ).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def covered(counts: DataFrame, longest: int) -> DataFrame:
    """Phrases that longer ones hold, with the count of the most frequent: ``lang``, ``phrase``, ``longer``."""
    words = F.split("phrase", " ")
    inner = F.array(*[
        F.when(F.col("size") >= start + length, _joined(words, start + 1, length))
        for length in range(2, longest) for start in range(longest - length + 1)
    ])
    whole = F.array_remove(F.array_compact(inner), F.col("phrase"))
    return counts.where("size > 2").select("lang", "n", F.explode(whole).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("n").alias("longer")
    )


def best_of_each(phrases: DataFrame, best: int) -> DataFrame:
    """The first ``best`` phrases of each language with their ``rank``, found in parts first, so that no task ranks all."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    in_part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    few = phrases.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= best)
    overall = Window.partitionBy("lang").orderBy(*order)
    return few.withColumn("rank", F.row_number().over(overall)).where(F.col("rank") <= best)


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
    least: int = LEAST_FREQUENT, best: int = BEST,
) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has two to ``longest`` words and occurs ``a`` times, ``least`` or more, within pieces of
    text parted by punctuation or line breaks.  Its score sets ``a`` against the counts ``l`` and ``r`` of
    its two parts, at the cut where they hold together least.  ``n`` counts all words of the language.  A phrase
    goes if a longer one has ``COVERED`` percent of its places.  A null language counts as ``NO_LANGUAGE``; null and
    empty texts have no phrase; repeated rows count every time.
    """
    language = F.coalesce(F.col(lang), F.lit(NO_LANGUAGE))
    rows = docs.select(language.alias("lang"), F.xxhash64(language).alias("language"), F.col(text).alias("text"))
    counts, totals = phrase_counts(rows, longest, least)
    free = scored(counts, longest).join(covered(counts, longest), ["lang", "phrase"], "left").where(
        f"longer is null or 100 * cast(longer as decimal(19,0)) < {COVERED} * cast(a as decimal(19,0))"
    )
    return best_of_each(free, best).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
