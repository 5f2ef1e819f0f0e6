"""Quality rules: counts of words, symbols and repeats, and how far a text's
make-up lies from that of its language.

Two histograms describe a text: its characters by class (small letters,
capitals, digits, ...) and its words by whether they are one of the common
words of a few languages.  The references are the same histograms summed over
every document of a language, so nothing has to be labelled by hand.  A
text's divergence is the Jensen-Shannon distance (0 to 1) to the nearest
reference, for either histogram.  Every text is compared with all languages, so
its own label changes nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.flat_text import (
    BEGINS_CHARACTER, IS_BLANK, FlatTexts, chained, flat, mixed, repeated, slices,
)

# Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it with as was on be by this are from at or an not "
    "der die und das von zu mit den ist des im nicht ein eine dem auf sich für als auch "
    "le la les et des un une du en est que qui dans pour par sur pas au avec plus "
    "el los las y del que se por con para su al lo como no más una es o"
).split()

CLASSES = ("small", "capital", "digit", "blank", "sentence", "symbol", "other")
_CLASS_OF = np.full(256, CLASSES.index("symbol"), np.uint8)
_CLASS_OF[ord("a") : ord("z") + 1] = CLASSES.index("small")
_CLASS_OF[ord("A") : ord("Z") + 1] = CLASSES.index("capital")
_CLASS_OF[ord("0") : ord("9") + 1] = CLASSES.index("digit")
_CLASS_OF[IS_BLANK] = CLASSES.index("blank")
_CLASS_OF[list(b".,;:?'\"()-")] = CLASSES.index("sentence")
_CLASS_OF[0x80:] = CLASSES.index("other")

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True

# Shorter texts say too little about their distribution; only the counts judge them.
LEAST_WORDS = 50
# Largest distance to the nearest reference, for characters and for common words.
MOST_CHARACTER_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.45

REPEAT_WINDOW = 5

RULES_TYPE = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("character_distance", pa.float64()),
       ("word_distance", pa.float64()), ("kept", pa.bool_())]
)
RULES_DDL = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
    "n_repeat_words: bigint, base_failed: boolean, character_distance: double, "
    "word_distance: double, kept: boolean>"
)


def _common_hashes() -> np.ndarray:
    words = flat(pa.array(sorted(set(COMMON_WORDS))))
    return np.sort(words.hashes(words.offsets[:-1], words.offsets[1:]))


def histograms(texts: FlatTexts) -> tuple[np.ndarray, np.ndarray]:
    """Per text, characters by class and words by common word (the last bin: all others)."""
    kind = _CLASS_OF[texts.data]
    kind[~BEGINS_CHARACTER[texts.data]] = len(CLASSES)
    characters = np.stack([texts.per_text(kind == c) for c in range(len(CLASSES))], 1)
    known = _common_hashes()
    starts, ends = texts.words
    hashes = texts.hashes(starts, ends)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    at[known[at] != hashes] = len(known)
    text_of = np.repeat(np.arange(len(texts)), texts.counts(starts))
    bins = len(known) + 1
    words = np.bincount(text_of * bins + at, minlength=len(texts) * bins)
    return characters, words.reshape(-1, bins)


def repeat_counts(texts: FlatTexts) -> tuple[np.ndarray, np.ndarray]:
    """Per text, lines with a word that equal an earlier line, and words in a
    window of five that the text has twice or more."""
    salt = mixed(np.arange(1, len(texts) + 1, dtype=np.uint64))
    starts, ends = texts.words

    line_starts, line_ends = texts.lines
    text_of = np.repeat(np.arange(len(texts)), texts.lines_per_text)
    full = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends, text_of = line_starts[full], line_ends[full], text_of[full]
    keys = texts.hashes(line_starts, line_ends) ^ salt[text_of]
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    lines = np.bincount(text_of[again], minlength=len(texts))

    text_of = np.repeat(np.arange(len(texts)), texts.counts(starts))
    windows = chained(texts.hashes(starts, ends), REPEAT_WINDOW)
    inside = text_of[: len(windows)] == text_of[len(text_of) - len(windows) :]
    at = np.flatnonzero(inside)
    at = at[repeated(windows[at] ^ salt[text_of[at]])]
    edges = np.zeros(len(starts) + 1, np.int64)
    edges[at] += 1
    edges[at + REPEAT_WINDOW] -= 1
    words = np.bincount(text_of[np.cumsum(edges[:-1]) > 0], minlength=len(texts))
    return lines, words


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance to base 2 of each row's distribution from the reference's.

    There is one reference for all rows or one for each."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    q = reference / np.maximum(reference.sum(-1, keepdims=True), 1)
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        x = np.broadcast_to(x, middle.shape)
        ratio = np.divide(x, middle, out=np.ones_like(middle), where=x > 0)
        return (x * np.log2(ratio)).sum(1)

    return np.sqrt(np.maximum(0, (divergence(p) + divergence(q)) / 2))


def language_references(docs: DataFrame) -> DataFrame:
    """Both histograms summed over all documents of each language: ``lang``, ``counts``.

    Documents without a language count towards none.  Tasks hand on one row
    per language and batch, so only sums are shuffled.
    """
    n = len(CLASSES) + len(_common_hashes()) + 1

    def sums(batches):
        for batch in batches:
            texts, langs = batch.column("text"), batch.column("lang")
            done, totals = 0, {}
            for part in slices(texts):
                rows = np.hstack(histograms(part))
                codes = langs.slice(done, len(part)).dictionary_encode()
                of = codes.indices.to_numpy(zero_copy_only=False)
                for i, lang in enumerate(codes.dictionary.to_pylist()):
                    totals[lang] = totals.get(lang, 0) + rows[of == i].sum(0)
                done += len(part)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array(list(totals), pa.string()),
                 "counts": pa.array([x.tolist() for x in totals.values()], pa.list_(pa.int64()))}
            )

    return (
        docs.where("lang is not null").select("lang", "text")
        .mapInArrow(sums, "lang string, counts array<bigint>")
        .groupBy("lang").agg(F.array(*[F.sum(F.col("counts")[i]) for i in range(n)]).alias("counts"))
    )


def rules(references: list[list[int]]):
    """The column function that judges texts against the given references."""
    references = [np.array(x, float) for x in references]
    parts = slice(None, len(CLASSES)), slice(len(CLASSES), None)

    def distances(counts: np.ndarray, part: slice) -> np.ndarray:
        nearest = np.full(len(counts), np.inf)
        for reference in references:
            nearest = np.minimum(nearest, js_distance(counts, reference[part]))
        return np.where(np.isinf(nearest), 0, nearest)

    def judged(texts: FlatTexts) -> dict[str, np.ndarray]:
        starts, _ = texts.words
        n_words = texts.counts(starts)
        characters, words = histograms(texts)
        n_dup_lines, n_repeat_words = repeat_counts(texts)
        base_failed = (n_words < 10) | (100 * n_repeat_words > 20 * n_words)
        far = [distances(counts, part) for counts, part in zip((characters, words), parts, strict=True)]
        odd = (far[0] > MOST_CHARACTER_DISTANCE) | (far[1] > MOST_WORD_DISTANCE)
        return {
            "n_words": n_words,
            "word_chars": texts.per_text(BEGINS_CHARACTER[texts.data] & ~IS_BLANK[texts.data]),
            "n_symbols": texts.per_text(_IS_SYMBOL[texts.data]),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "character_distance": far[0],
            "word_distance": far[1],
            "kept": ~base_failed & ~((n_words >= LEAST_WORDS) & odd),
        }

    @F.arrow_udf(RULES_DDL)
    def judge(column: pa.Array) -> pa.Array:
        found = [judged(texts) for texts in slices(column)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([x[f.name] for x in found]) if found else [], f.type)
             for f in RULES_TYPE], fields=list(RULES_TYPE),
        )

    return judge


def judged_documents(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, and ``quality`` with every count, both distances
    and the verdict ``kept``.

    ``docs`` needs ``text`` and ``lang``; its documents give the references.  Null
    and empty texts count nothing and fail (fewer than ten words).  Texts under
    ``LEAST_WORDS`` words are judged by the counts alone.  Without any labelled
    language there is no reference and the counts decide.  Repeated rows are
    judged alike; other columns are not looked at.
    """
    # One row of some hundred numbers for each language.
    references = [row["counts"] for row in language_references(docs).collect()]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    # A language without a word, as of empty texts, is no reference.
    judge = rules([counts for counts in references if any(counts)])
    return docs.select(row).select("row", judge("row.text").alias("quality"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns unchanged."""
    return judged_documents(docs).where("quality.kept").select("row.*")
