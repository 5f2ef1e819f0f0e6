"""Token counts by a two-tier lookup, without shuffling words.

A text is cut at its blanks into pieces that the tokenizer never merges across.
The lengths of frequent pieces come from a small table that is broadcast to
all tasks; the rest are encoded once per worker and kept in its cache.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The tokenizer writes a blank as U+2581; a piece is some blanks and what follows them.
PIECE = re.compile("[ ▁]+[^ ▁]*")

# Texts whose pieces are counted to fill the broadcast table, and its size. Both
# only decide how often the tokenizer is called, never a count.
FREQUENT_FROM_TEXTS = 1000
FREQUENT_PIECES = 20_000
# Pieces a worker remembers, and the longest piece that is worth remembering.
CACHED_PIECES = 500_000
CACHED_LENGTH = 64


@lru_cache(maxsize=2)
def _processor(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def _worker_cache(file_name: str) -> dict[str, int]:
    return {}


def pieces(text: str) -> list[str]:
    """Parts of a text that are encoded apart; each starts with a blank that the
    tokenizer would put before a text of its own."""
    return PIECE.findall(" " + text) if text else []


def encoded_lengths(keys: list[str], processor: sentencepiece.SentencePieceProcessor) -> list[int]:
    # A lone leading blank is what the tokenizer adds itself. A piece of one
    # blank stands at the end of a text, where it is a token of its own.
    texts = [key[1:] or "▁" for key in keys]
    lengths = [len(ids) for ids in processor.encode(texts, num_threads=1)]
    blank = 1
    return [blank if len(key) == 1 else n for key, n in zip(keys, lengths, strict=True)]


def token_counts(
    texts: list[str], frequent: dict[str, int], cache: dict[str, int],
    processor: sentencepiece.SentencePieceProcessor,
) -> list[int]:
    counts = []
    for text in texts:
        total, missed = 0, []
        for key in pieces(text):
            n = frequent.get(key) or cache.get(key)
            if n:
                total += n
            else:
                missed.append(key)
        if missed:
            seen = Counter(missed)
            lengths = encoded_lengths(list(seen), processor)
            total += sum(n * length for n, length in zip(seen.values(), lengths, strict=True))
            if len(cache) > CACHED_PIECES:
                cache.clear()
            cache.update((k, n) for k, n in zip(seen, lengths, strict=True)
                         if len(k) <= CACHED_LENGTH)
        counts.append(total)
    return counts


def frequent_lengths(docs: DataFrame, model: str) -> dict[str, int]:
    """Token counts of the most frequent pieces of a few texts."""
    seen: Counter[str] = Counter()
    for row in docs.select("text").where("text != ''").limit(FREQUENT_FROM_TEXTS).toLocalIterator():
        seen.update(k for k in pieces(row["text"]) if len(k) <= CACHED_LENGTH)
    keys = [key for key, _ in seen.most_common(FREQUENT_PIECES)]
    return dict(zip(keys, encoded_lengths(keys, _processor(model)), strict=True)) if keys else {}


def token_count_column(docs: DataFrame, model: str, text: str | Column = "text") -> Column:
    """Tokens of each whole text under a sentencepiece model, without begin or end tokens.

    ``model`` is the path of the model file, which Spark ships to the executors.
    Null and empty texts have no token; repeated rows get the same count.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(model)
    name = model.rstrip("/").rpartition("/")[2]
    frequent = context.broadcast(frequent_lengths(docs, model))

    @F.arrow_udf("bigint")
    def count(column: pa.Array) -> pa.Array:
        texts = (value.as_py() or "" for value in column)
        counts = token_counts(texts, frequent.value, _worker_cache(name), _processor(SparkFiles.get(name)))
        return pa.array(counts, pa.int64())

    return count(text)
