"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a sample of a language;
the language that needs the fewest phrases is the likeliest.  A suffix
automaton of each sample finds the phrases in one pass, for many stretches of
text at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm.flat_text import FlatTexts, slices

# The sample of each language: so many different texts, and so many characters of each.
SAMPLE_TEXTS = 40
SAMPLE_CHARACTERS = 750
UNKNOWN = "und"

# Stretches of text that are parsed side by side.
STRETCH = 256

# Letters and the bytes of other alphabets have symbols of their own; all else is a gap.
# Symbol 0 marks the end of a stretch.
GAP = 1
_SYMBOL_OF = np.full(256, GAP, np.uint8)
_SYMBOL_OF[ord("a") : ord("z") + 1] = np.arange(2, 28)
_SYMBOL_OF[0x80:] = np.arange(28, 156)
N_SYMBOLS = 156

PREDICTION_DDL = "struct<lang: string, score: double>"


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions of the automaton that accepts every substring.

    Row 0 is the start; 0 stands for no transition.
    """
    following, link, length = [{}], [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state >= 0:
            reached = following[state][symbol]
            if length[reached] == length[state] + 1:
                link[new] = reached
            else:
                copy = len(following)
                following.append(dict(following[reached]))
                length.append(length[state] + 1)
                link.append(link[reached])
                link[reached] = link[new] = copy
                while state >= 0 and following[state].get(symbol) == reached:
                    following[state][symbol] = copy
                    state = link[state]
        last = new
    table = np.zeros((len(following), N_SYMBOLS), np.int32)
    for state, edges in enumerate(following):
        table[state, list(edges)] = list(edges.values())
    return table


@lru_cache(maxsize=2)
def _automata(samples: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All languages' transitions in one table over the symbols that occur, the
    number of each symbol in it, and the languages' first rows."""
    tables = [suffix_automaton(_SYMBOL_OF[np.frombuffer(s.lower().encode(), np.uint8)].tolist())
              for s in samples]
    used = np.unique(np.concatenate([np.flatnonzero(t.any(0)) for t in tables]))
    # Column 0 ends a stretch, column 1 is for symbols that no sample has.
    number = np.ones(N_SYMBOLS, np.uint8)
    number[used] = np.arange(2, len(used) + 2)
    number[0] = 0
    first = np.cumsum([0] + [len(t) for t in tables[:-1]])
    whole = np.zeros((sum(map(len, tables)), len(used) + 2), np.int32)
    for start, table in zip(first, tables, strict=True):
        part = table[:, used]
        whole[start : start + len(table), 2:] = np.where(part > 0, part + start, -1)
    whole[:, 1] = -1
    whole[:, 0] = np.arange(len(whole))
    return whole, number, first.astype(np.int32)


def phrase_counts(texts: FlatTexts, samples: tuple[str, ...]) -> np.ndarray:
    """Phrases that each text needs in each language; texts in lower case.

    Long texts are parsed in stretches, which adds at most one phrase each for every language."""
    table, number, first = _automata(samples)
    sizes = np.diff(texts.offsets)
    n_stretches = -(-sizes // STRETCH)
    text_of = np.repeat(np.arange(len(texts)), n_stretches)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(n_stretches) - n_stretches, n_stretches)
    starts = texts.offsets[text_of] + nth * STRETCH
    lengths = np.minimum(STRETCH, texts.offsets[text_of + 1] - starts)
    codes = np.append(number[_SYMBOL_OF[texts.data]], np.zeros(STRETCH, np.uint8))

    width = table.shape[1]
    table = table.ravel()
    start = first[:, None]
    state = np.repeat(start, len(starts), 1)
    phrases = np.zeros(state.shape, np.int32)
    for step in range(int(lengths.max(initial=0))):
        code = np.where(step < lengths, codes[starts + step], 0).astype(np.int32)
        reached = table[state * width + code]
        stuck = reached < 0
        phrases += stuck
        again = table[start * width + code]
        state = np.where(stuck, np.where(again < 0, start, again), reached)
    phrases += lengths > 0
    total = np.zeros((len(texts), len(first)), np.int64)
    np.add.at(total, text_of, phrases.T)
    return total


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, str]:
    """Some text of each language: parts of the ``SAMPLE_TEXTS`` different texts that come first by hash.

    The hash also sets where in its text a part begins, so openings that many texts share weigh no more than the rest.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("order"), F.col(text).alias("text"))
    different = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "order").distinct()
    first = Window.partitionBy("lang").orderBy("order")
    named = different.withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_TEXTS).drop("n")
    # The driver gets the samples themselves, which are larger than this table.
    start = 1 + F.pmod("order", F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1)
    part = F.substring("text", start.cast("int"), SAMPLE_CHARACTERS)
    chosen = rows.join(F.broadcast(named), ["lang", "order"]).groupBy("lang", "order").agg(F.min(part).alias("part"))
    joined = chosen.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_list("part")), "\n").alias("sample"))
    return {row["lang"]: row["sample"] for row in joined.orderBy("lang").collect()}


def language_column(samples: dict[str, str], text: str | Column = "text") -> Column:
    """A struct column with the language of each text and a score from 0 to 1.

    The score is 0 if the next language needs as few phrases and nears 1 if it
    needs many more; with one language to choose from it is 1.  Null texts, texts
    without a letter and any text when there are no samples get ``und`` and 0.
    On a tie the language that is first by name wins.
    """
    langs, parts = list(samples), tuple(samples.values())

    @F.arrow_udf(PREDICTION_DDL)
    def predict(column: pa.Array) -> pa.Array:
        column = pc.fill_null(column, "")
        has_letter = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False)
        if not langs:
            has_letter = np.zeros(len(column), bool)
        else:
            counts = np.concatenate(
                [np.zeros((0, len(langs)), np.int64),
                 *[phrase_counts(texts, parts) for texts in slices(pc.utf8_lower(column))]])
            best = counts.argmin(1)
            ranked = np.sort(counts, 1)
            score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(langs) > 1 else np.ones(len(column))
        names = [langs[best[i]] if found else UNKNOWN for i, found in enumerate(has_letter)]
        scores = [float(score[i]) if found else 0.0 for i, found in enumerate(has_letter)]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    return predict(text)
