"""Near-duplicate detection by Order MinHash.

Word shingles are labelled with their occurrence, so that each is unique in
its text.  A sketch is made of the few labelled shingles with the smallest
hashes, joined in text order: two texts agree in it if they share these
shingles and have them in the same order.  Texts that agree in one of many
sketches are compared by aligning their shingles within a band.

Texts with the same words are one node from the start.  In each group of texts with a
common sketch, all are compared with the few most central ones, those whose
sketches are the most common overall.  That connects most groups at once.  Where texts
with a common sketch are still apart, as in a family of forms that differ in more than
their template, an exact search follows: similar texts must share one of their rarest
shingles, so all texts that do are compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm.components import smallest_connected
from candlestack.llm.flat_text import FlatTexts, chained, mixed, slices
from candlestack.sources.workspace import stored

SHINGLE = 5
LEAST_SIMILAR = 0.8
SKETCHES = 24
SHINGLES_PER_SKETCH = 3
# Texts of a group that all others are compared with.
CENTRAL = 3

SKETCH_DDL = "struct<has_words: boolean, n_shingles: int, words_hash: bigint, sketches: array<bigint>>"

_HASH_BITS = 24
_OCCURRENCE = np.uint64(0xD1B54A32D192ED03)


def labelled_shingles(texts: FlatTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles with their occurrence in the text, the text of each,
    whether it is the first such in the text, and a hash of all words of each text."""
    starts, ends = texts.words
    words = texts.hashes(starts, ends)
    n_words = texts.counts(starts)
    text_of_word = np.repeat(np.arange(len(texts)), n_words)
    grams = chained(words, SHINGLE)
    inside = text_of_word[: len(grams)] == text_of_word[len(text_of_word) - len(grams) :]
    shingles, text_of = grams[inside], text_of_word[: len(grams)][inside]

    keys = shingles ^ mixed(text_of.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.flatnonzero(new)
    nth = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    occurrence = np.zeros(len(keys), np.uint64)
    occurrence[order] = nth.astype(np.uint64)

    # Each word weighs by its place, so the sum stands for the sequence.
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(np.cumsum(n_words) - n_words, n_words).astype(np.uint64)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mixed(words + place * _OCCURRENCE), out=total[1:])
    edges = np.concatenate([[0], np.cumsum(n_words)])
    whole = mixed(total[edges[1:]] - total[edges[:-1]] + n_words.astype(np.uint64))
    return mixed(shingles + occurrence * _OCCURRENCE), text_of, occurrence == 0, whole


def sketches(texts: FlatTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text whether it has words, its number of shingles, a hash of its words and its sketches."""
    shingles, text_of, _, whole = labelled_shingles(texts)
    counts = np.bincount(text_of, minlength=len(texts))
    has_words = texts.counts(texts.words[0]) > 0
    out = np.zeros((len(texts), SKETCHES), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return has_words, counts, whole, out
    first = (np.cumsum(counts) - counts)[some]
    # One sort per sketch: text, then hash, then position, all in one number.
    position_bits = np.uint64(int(len(shingles)).bit_length())
    head = text_of.astype(np.uint64) << np.uint64(_HASH_BITS)
    position = np.arange(len(shingles), dtype=np.uint64)
    taken = np.minimum(np.arange(SHINGLES_PER_SKETCH), counts[some][:, None] - 1)
    for i in range(SKETCHES):
        hashed = mixed(shingles ^ mixed(np.full(1, i + 1, np.uint64))) >> np.uint64(64 - _HASH_BITS)
        ordered = np.sort(((head | hashed) << position_bits) | position)
        smallest = ordered[first[:, None] + taken] & ((np.uint64(1) << position_bits) - np.uint64(1))
        in_text_order = shingles[np.sort(smallest, 1).astype(np.int64)]
        value = np.full(len(some), i + 1, np.uint64)
        for n in range(SHINGLES_PER_SKETCH):
            value = mixed(value + in_text_order[:, n])
        out[some, i] = value
    return has_words, counts, whole, out


def sketch_column(column: pa.Array) -> pa.Array:
    """Shingle count, words' hash and sketches of each text."""
    parts = [sketches(texts) for texts in slices(column)]
    has_words, counts, whole, values = (
        [np.concatenate(x) for x in zip(*parts, strict=True)] if parts
        else (np.zeros(0, bool), np.zeros(0, int), np.zeros(0, np.uint64), np.zeros((0, SKETCHES), np.uint64))
    )
    sizes = np.where(counts > 0, SKETCHES, 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[counts > 0].ravel().view(np.int64)))
    return pa.StructArray.from_arrays(
        [pa.array(has_words), pa.array(counts, pa.int32()), pa.array(whole.view(np.int64)), lists],
        ["has_words", "n_shingles", "words_hash", "sketches"],
    )


def aligned(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles that both sequences have in the same order, as a share of all.

    Only places up to the number of shingles apart that similar texts may lack are paired.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - LEAST_SIMILAR) / LEAST_SIMILAR * min(len(a), len(b))
    near = np.abs(at_a - at_b) <= band
    order = np.argsort(at_a[near])
    places = at_b[near][order]
    if len(places) and (np.diff(places) < 0).any():
        # As no shingle repeats, the longest common sequence is the longest rising one.
        ends: list[int] = []
        for place in places.tolist():
            i = bisect_left(ends, place)
            ends[i : i + 1] = [place]
        n = len(ends)
    else:
        n = len(places)
    return n / max(1, len(a) + len(b) - n)


def distinct_shingles(column: pa.Array) -> list[np.ndarray]:
    """The shingles of each text in order; a repeated one counts once."""
    values = []
    for texts in slices(column):
        shingles, text_of, first, _ = labelled_shingles(texts)
        shingles, text_of = shingles[first], text_of[first]
        values += np.split(shingles, np.searchsorted(text_of, np.arange(1, len(texts))))
    return values


def shingles_column(column: pa.Array) -> pa.Array:
    return pa.array([x.view(np.int64) for x in distinct_shingles(column)], pa.list_(pa.int64()))


def similarity_column(left: pa.Array, right: pa.Array) -> pa.Array:
    """Similarity of each pair of texts, from 0 to 1; a shingle counts once in a text."""
    sides = distinct_shingles(left), distinct_shingles(right)
    return pa.array([aligned(a, b) for a, b in zip(*sides, strict=True)], pa.float64())


def shingle_similarity_column(left: pa.Array, right: pa.Array) -> pa.Array:
    """As :func:`similarity_column`, from the texts' distinct shingles."""
    sides = ((x.values.to_numpy(zero_copy_only=False) for x in side) for side in (left, right))
    return pa.array([aligned(a, b) for a, b in zip(*sides, strict=True)], pa.float64())


def sketch_members(sketched: DataFrame) -> DataFrame:
    """Each ``id`` with its sketches that others have, too, and how many have it, ``n``."""
    members = sketched.select("id", F.explode("sketches").alias("sketch"))
    common = members.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(common, "sketch")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs to compare first: ``id`` and ``central``."""
    centrality = members.groupBy("id").agg(F.sum("n").alias("centrality"))
    by_centrality = Window.partitionBy("sketch").orderBy(F.desc("centrality"), "id")
    central = (
        members.join(centrality, "id").withColumn("nth", F.row_number().over(by_centrality))
        .where(F.col("nth") <= CENTRAL).select("sketch", F.col("id").alias("central"))
    )
    return members.join(central, "sketch").where(F.col("id") != F.col("central")).select("id", "central").distinct()


def still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts that have a sketch in common with one of another group: ``id``, ``group``."""
    # In smaller sets, every text has been compared with every other.
    grouped = (
        members.where(F.col("n") > CENTRAL + 1).join(groups, F.col("id") == F.col("node"), "left")
        .select("sketch", "id", F.coalesce("group", "id").alias("group"))
    )
    several = grouped.groupBy("sketch").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    return grouped.join(several.where("least != most"), "sketch", "left_semi").select("id", "group").distinct()


def pairs_by_rare_shingles(texts: DataFrame) -> DataFrame:
    """All pairs of texts in different groups that can be similar: ``id``, ``central`` and their groups.

    ``texts`` has one row per ``id``, with its ``group`` and ``shingles``.  With the shingles of all
    texts in one order, rare ones first, two texts have at most as many in common as follow
    on the first common one in either.  So that one stands early in both.
    """
    # A little less, so that rounding loses no pair.
    least = LEAST_SIMILAR - 1e-9
    of_both = least / (1 + least)
    each = texts.select("id", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = (
        each.groupBy("shingle", "group").agg(F.count("*").alias("n"))
        .groupBy("shingle").agg(F.sum("n").alias("n"), F.max_by("group", "n").alias("largest"), F.count("*").alias("n_groups"))
        .where("n_groups > 1")
    )
    # Shingles that one group alone has come before all others and need no row.
    from_end = Window.partitionBy("id").orderBy(F.desc("n"), "shingle")
    early = (
        each.join(common, "shingle").withColumn("rest", F.row_number().over(from_end))
        .where(F.col("rest") >= least * F.col("size"))
        .select("shingle", "id", "group", "size", "rest", (F.col("group") == F.col("largest")).alias("in_largest"))
    )
    early = stored(early, "rare-shingles")
    longer = early.select("shingle", *[F.col(c).alias(f"other_{c}") for c in early.columns if c != "shingle"])
    shorter = early.where(F.col("rest") >= 2 * of_both * F.col("size"))
    similar = (
        (F.col("size") <= F.col("other_size")) & (F.col("group") != F.col("other_group"))
        & (F.least("rest", "other_rest") >= of_both * (F.col("size") + F.col("other_size")))
    )
    # A shingle's largest group is never joined with itself.
    pairs = shorter.where("not in_largest").join(longer, "shingle").where(similar).unionByName(
        shorter.where("in_largest").join(longer.where("not other_in_largest"), "shingle").where(similar)
    )
    return pairs.select("id", F.col("other_id").alias("central"), "group", "other_group").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of ``docs`` its ``key``, ``text_hash``, ``group`` and ``group_hash``.

    A group's texts are connected by texts that share 0.8 of their five-word
    shingles in the same order.  It is named by the ``key`` and ``text_hash`` of its
    smallest row.  Texts of fewer than five words only match texts of the same words.
    Null, empty and blank texts match none and are named by themselves.  Rows with
    the same key and text are one.
    """
    sketch = F.arrow_udf(sketch_column, SKETCH_DDL)
    identity = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash")).alias("id")
    rows = stored(docs.select(identity, sketch(text).alias("s")).select("id", "s.*"), "sketches")
    same_words = ["n_shingles", "words_hash"]
    copies = rows.where("has_words").groupBy(*same_words).agg(
        F.min("id").alias("first"), F.first("sketches").alias("sketches")
    )
    copies = stored(copies, "distinct-texts")
    members = stored(sketch_members(copies.select(F.col("first").alias("id"), "sketches")), "sketch-members")
    texts = docs.select(identity, F.col(text).alias("text"))

    def links(pairs: DataFrame, texts: DataFrame, similarity: Callable[..., Column]) -> DataFrame:
        """The pairs whose texts (``id`` and ``text``, in whatever form) are similar."""
        # Pairs and texts grow together, so they are joined by a merge at any size.
        left = pairs.hint("merge").join(texts.select("id", F.col("text").alias("left")), "id")
        both = left.hint("merge").join(texts.select(F.col("id").alias("central"), F.col("text").alias("right")), "central")
        return both.where(similarity("left", "right") >= LEAST_SIMILAR).select(*pairs.columns)

    # Few texts are in a pair, so only these are moved and compared.
    pairs = stored(candidate_pairs(members), "candidate-pairs")
    in_pairs = stored(pairs.select(F.explode(F.array("id", "central")).alias("id")).distinct(), "texts-in-pairs")
    compared = stored(texts.join(in_pairs.hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "compared-texts")
    groups = smallest_connected(links(pairs, compared, F.arrow_udf(similarity_column, "double")))
    # Texts that are still apart have a sketch in common, so they are in a pair, too.
    apart = still_apart(members, groups)
    shingles = F.arrow_udf(shingles_column, "array<bigint>")("text").alias("shingles")
    apart = stored(apart.hint("merge").join(compared, "id").select("id", "group", shingles), "shingles")
    more = links(
        stored(pairs_by_rare_shingles(apart), "candidate-pairs"), apart.select("id", F.col("shingles").alias("text")),
        F.arrow_udf(shingle_similarity_column, "double"),
    )
    joined = smallest_connected(more.select("group", "other_group")).select(
        F.col("node").alias("group"), F.col("group").alias("whole")
    )

    named = (
        copies.join(groups, F.col("first") == F.col("node"), "left")
        .select(*same_words, F.coalesce("group", "first").alias("group")).join(joined, "group", "left")
        .select(*same_words, F.coalesce("whole", "group").alias("group"))
    )
    alone = rows.where(~F.col("has_words")).select("id", F.col("id").alias("group"))
    grouped = rows.where("has_words").join(named, same_words).select("id", "group").unionByName(alone)
    return grouped.select(
        F.col("id.key").alias(key), "id.text_hash", F.col("group.key").alias("group"),
        F.col("group.text_hash").alias("group_hash"),
    )


def families(groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """The members of groups with several texts: ``id`` and ``family``, both structs of key and text hash.

    ``groups`` is what :func:`near_duplicates` returns."""
    member = F.struct(F.col(key).alias("key"), "text_hash")
    family = F.struct(F.col("group").alias("key"), F.col("group_hash").alias("text_hash"))
    rows = stored(groups.select(member.alias("id"), family.alias("family")).distinct(), "families")
    several = rows.where("id != family").select("family").distinct()
    return rows.join(several, "family", "left_semi").select("id", "family")


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The smallest row of each group, with its columns unchanged.

    Of rows with the same key and text one stays; a document without words always stays.
    """
    groups = near_duplicates(docs, text, key)
    smallest = F.col(key).eqNullSafe(F.col("group")) & (F.col("text_hash") == F.col("group_hash"))
    firsts = groups.where(smallest).groupBy(F.col(key).alias("first_key"), F.col("text_hash").alias("first_hash")).agg(
        F.count("*").alias("n_rows")
    )
    firsts = stored(firsts, "first-of-group")

    def kept(which: str) -> DataFrame:
        some = firsts.where(which)
        same = docs[key].eqNullSafe(some["first_key"]) & (F.xxhash64(docs[text]) == some["first_hash"])
        return docs.join(some, same, "left_semi")

    return kept("n_rows = 1").unionByName(kept("n_rows > 1").dropDuplicates([key, text]))
