"""Removal of repeated runs of lines, found by winnowing.

A document is a sequence of line hashes.  Every window of two neighbouring pairs of lines is a run
of three; the smaller pair's hash is its fingerprint, and the line that the pair lacks
is added, so that equal keys mean equal runs.  Each key is matched with its own first occurrence.
Windows overlap, so matches of neighbouring windows extend each other both ways,
whichever earlier documents they are found in, and what they cover goes.  One or two
lines with ``LONG_RUN`` words have a key of their own.

So exactly those lines go that stand in a run of three lines, or of ``LONG_RUN`` words in one or two
lines, which stood before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.llm.flat_text import FlatTexts, mixed, slices
from candlestack.sources.workspace import stored

# One or two lines go, too, if they have so many words.
LONG_RUN = 50

RUNS_DDL = "array<struct<hash: bigint, at: int, n: int>>"
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_THIRD = np.uint64(0xD1B54A32D192ED03)


def full_lines(texts: FlatTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines that have a word, their text and their number of words."""
    starts, ends = texts.lines
    words, _ = texts.words
    n_words = np.searchsorted(words, ends) - np.searchsorted(words, starts)
    text_of = np.repeat(np.arange(len(texts)), texts.lines_per_text)
    full = n_words > 0
    return starts[full], ends[full], text_of[full], n_words[full]


def fingerprints(texts: FlatTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the runs that count as repeats: each one's text, first line, number of lines and hash."""
    starts, ends, text_of, n_words = full_lines(texts)
    lines = texts.hashes(starts, ends)
    place = np.arange(len(lines)) - np.searchsorted(text_of, text_of)
    joined = text_of[:-1] == text_of[1:]
    pairs = mixed(lines[:-1] * _PAIR + lines[1:])
    long_pair = joined & (n_words[:-1] + n_words[1:] >= LONG_RUN)
    first, second = pairs[:-1], pairs[1:]
    windows = np.where(first <= second, mixed(first + lines[2:] * _THIRD), mixed(second - lines[:-2] * _THIRD))
    found = [
        (np.flatnonzero(joined[:-1] & joined[1:]), windows, 3),
        (np.flatnonzero(long_pair), pairs, 2),
        (np.flatnonzero(n_words >= LONG_RUN), mixed(lines), 1),
    ]
    at = np.concatenate([x for x, _, _ in found])
    order = np.argsort(at, kind="stable")
    sizes = np.repeat([n for _, _, n in found], [len(x) for x, _, _ in found])
    hashes = np.concatenate([hashes[x] for x, hashes, _ in found])
    return text_of[at][order], place[at][order], sizes[order], hashes[order]


def runs_column(column: pa.Array) -> pa.Array:
    """Keys of each text with the run's first line and number of lines."""
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("n", pa.int32())]))
    parts = [pa.array([], kind)]
    for texts in slices(column):
        text_of, at, sizes, hashes = fingerprints(texts)
        edges = np.searchsorted(text_of, np.arange(len(texts) + 1))
        keys = pa.StructArray.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(at, pa.int32()), pa.array(sizes, pa.int32())], ["hash", "at", "n"])
        parts.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), keys).cast(kind))
    return pa.concat_arrays(parts)


def without_lines(column: pa.Array, removed: pa.Array) -> pa.Array:
    """Texts without the given lines and the blank ones between two of them."""
    out = []
    for text, gone in zip(column, removed, strict=True):
        if not gone.is_valid:
            out.append(text)
            continue
        gone, kept, n, last = set(gone.as_py()), [], -1, False
        for line in text.as_py().split("\n"):
            if line.strip(" \t\v\f\r"):
                n += 1
                last = n in gone
            if not last:
                kept.append(line)
        out.append("\n".join(kept))
    return pa.array(out, pa.string())


def _identity(text: str, key: str) -> Column:
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))


def repeated_lines(
    docs: DataFrame, text: str = "text", key: str = "doc_id", families: DataFrame | None = None
) -> DataFrame:
    """Lines to remove: ``id`` (a struct of the row's key and text hash) and ``removed``.

    ``removed`` numbers the lines with a word, from 0.  The first occurrence is that in the
    smallest id, then the smallest line; repeats inside a document count as well.  Documents without
    a repeat, null and empty texts give no row.  Rows with the same key and text are one.

    ``families`` (``id`` and ``family``, both such structs) names groups of documents that are copies
    as a whole.  Their members lose no lines to each other or themselves, and all lose the same ones to
    earlier families.
    """
    runs = F.arrow_udf(runs_column, RUNS_DDL)(text)
    rows = docs.select(_identity(text, key).alias("id"), runs.alias("runs")).where("size(runs) > 0")
    family = [] if families is None else ["family"]
    if families is not None:
        rows = rows.join(families.hint("merge"), "id", "left")
    rows = stored(rows, "line-runs")

    keys = rows.select("id", *family, F.inline("runs")).select("hash", "n", F.struct("id", "at", *family).alias("place"))
    first = keys.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    later = keys.join(first.where(F.col("first") != F.col("last")), "hash").where(F.col("place") != F.col("first"))
    if families is not None:
        same = F.coalesce(F.col("place.family") == F.col("first.family"), F.lit(False))
        later = later.where(~same)
    lines = F.sequence("place.at", F.col("place.at") + F.col("n") - 1)
    return later.select(F.col("place.id").alias("id"), F.explode(lines).alias("line")).groupBy("id").agg(
        F.collect_set("line").alias("removed")
    )


def _shorter(docs: DataFrame, text: str, key: str, families: DataFrame | None) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, its ``shorter`` text and its number of ``removed_lines``."""
    removed = stored(repeated_lines(docs, text, key, families), "repeated-lines")
    rows = docs.select(_identity(text, key).alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    # The repeats grow with the documents, so they are joined by a merge at any size.
    joined = rows.join(removed.hint("merge"), "id", "left")
    whole = F.col("row").getField(text)
    shorter = F.when(F.col("removed").isNotNull(), F.arrow_udf(without_lines, "string")(whole, "removed")).otherwise(whole)
    return joined.select("row", shorter.alias("shorter"), F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"))


def dedup_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with repeated runs of lines removed from ``text``.

    A first column ``removed_lines`` counts them and replaces one of that name.  All
    rows and other columns stay as they are."""
    found = _shorter(docs, text, key, None)
    return found.select("removed_lines", *[
        (F.col("shorter") if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns if c != "removed_lines"
    ])


def keep_other_lines(
    docs: DataFrame, families: DataFrame | None = None, text: str = "text", key: str = "doc_id", n_chars: str = "n_chars"
) -> DataFrame:
    """The documents without repeated runs of lines, with the columns of ``docs``.

    A document that has no other lines goes.  ``n_chars``, if there is such a column, is counted anew.
    See :func:`repeated_lines` for ``families``."""
    found = _shorter(docs, text, key, families).where(
        (F.col("removed_lines") == 0) | F.col("shorter").rlike(r"[^\x20\x09-\x0D]")
    )
    new = {text: F.col("shorter"), n_chars: F.length("shorter").cast("long")}
    return found.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
