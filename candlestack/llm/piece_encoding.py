"""SentencePiece encoding and decoding with numpy, many words at a time.

A text is cut before its blanks, where the tokenizer never merges.  The symbols of all
words that a worker meets for the first time lie in one flat array.  In each round, every
word merges the pair that comes first in the vocabulary, at all its places from the left
on; then the array is compacted.  Words without a pair left drop out.

The tokenizer itself merges one pair at a time.  The result can only differ where a word
has a pair twice and merging it makes a pair that comes no later in the vocabulary, as in
runs of blanks.  Such words are merged pair by pair, as are very long ones.
"""

from __future__ import annotations

import heapq
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLANK = "▁"
# Characters of words in each half of a worker's memory.
CACHED_CHARACTERS = 1 << 22
# Characters and tokens worked on at once; their arrays stay in the processor's cache.
CHARACTERS_AT_ONCE = 1 << 18
TOKENS_AT_ONCE = 1 << 18

# Longer stretches need so many rounds that merging pair by pair is faster.
LONG_STRETCH = 2000

_NEVER = np.iinfo(np.int64).max


class KeyTable:
    """Finds the places of many integers in a list of distinct ones at once, by hashing."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - max(4, int(len(keys) * 8).bit_length()))
        self.slots = np.full(1 << (64 - int(self.shift)), -1, np.int32)
        waiting, slot = np.arange(len(keys)), self._slot(keys)
        while len(waiting):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = waiting[free]
            left = self.slots[slot] != waiting
            waiting, slot = waiting[left], (slot[left] + 1) % len(self.slots)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each in the list, or -1."""
        slot = self._slot(wanted)
        at = self.slots[slot]
        other = np.flatnonzero((at >= 0) & (self.keys[at] != wanted))
        while len(other):
            slot[other] = (slot[other] + 1) % len(self.slots)
            at[other] = self.slots[slot[other]]
            other = other[(at[other] >= 0) & (self.keys[at[other]] != wanted[other])]
        return at


class PieceVocabulary:
    """Pieces of a BPE model and the pairs of symbols that merge into them.

    A symbol is a piece's id or, for a character that is no piece, ``n_ids`` plus its code point.
    """

    def __init__(self, path: str):
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(sp.get_piece_size())
        merged = {sp.id_to_piece(i): i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        if any(sp.is_unused(i) for i in ids) or not sp.is_byte(sp.piece_to_id("<0x00>")):
            raise ValueError("the model needs pieces for all bytes and may not have unused ones")
        self.n_ids = len(ids)
        self.n_symbols = self.n_ids + sys.maxunicode + 1
        self.symbol_of = np.arange(self.n_ids, self.n_symbols)
        for piece, i in merged.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        symbols = {c: int(self.symbol_of[ord(c)]) for piece in merged for c in piece} | merged

        order = {score: rank for rank, score in enumerate(sorted({sp.get_score(i) for i in merged.values()}, reverse=True))}
        pairs = sorted(
            (symbols[piece[:k]] * self.n_symbols + symbols[piece[k:]], symbol, order[sp.get_score(symbol)])
            for piece, symbol in merged.items() for k in range(1, len(piece))
            if piece[:k] in symbols and piece[k:] in symbols
        )
        self.pairs = {key: (rank, result) for key, result, rank in pairs}
        keys, self.results, self.ranks = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        self.places = KeyTable(keys)
        # Pieces that can merge on with a pair that comes no later than their own.
        own = np.full(self.n_symbols, -1)
        own[self.results] = self.ranks
        self.merges_on = np.zeros(self.n_symbols, bool)
        for side in (keys // self.n_symbols, keys % self.n_symbols):
            self.merges_on[side[self.ranks <= own[side]]] = True

        self.neighbours = KeyTable(np.unique([ord(a) << 32 | ord(b) for piece in merged for a, b in zip(piece, piece[1:])]))
        # Words part before blanks if no piece has one after another character.
        self.inner = any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in merged)
        self.word = re.compile("(?s).+" if self.inner else f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
        self.of_byte = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.uint32)
        self.ends = [np.array([i], "<u4").tobytes() for i in (sp.bos_id(), sp.eos_id())]
        self.seen: dict[str, bytes] = {}
        self.seen_before: dict[str, bytes] = {}
        self.n_seen = 0

        values = [self._text(i) for i in ids]
        self.text = np.frombuffer(b"".join(values), np.uint8)
        self.sizes = np.array([len(v) for v in values])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.begins_blank = np.array([sp.id_to_piece(i).startswith(BLANK) for i in ids])

    def words(self, text: str) -> list[str]:
        """The words of a normalised text."""
        if self.inner or BLANK * 2 in text or "\0" in text:
            return self.word.findall(text)
        # Without runs of blanks, cutting before each blank gives the same and is faster.
        words = text.replace(BLANK, "\0" + BLANK).split("\0")
        return words if words[0] else words[1:]

    def written(self, character: int) -> np.ndarray:
        """Ids of a character that is no piece: those of its bytes."""
        return self.of_byte[list(chr(character).encode())]

    def _text(self, i: int) -> bytes:
        sp = self.processor
        if sp.is_control(i):
            return b""
        if sp.is_unknown(i):
            return sp.decode([i]).encode()
        piece = sp.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if sp.is_byte(i) else piece.replace(BLANK, " ").encode()

    def parted(self, characters: np.ndarray) -> np.ndarray:
        """Flags the characters that follow one after which no piece has them."""
        characters = characters.astype(np.int64)
        return np.append(True, self.neighbours.places(characters[:-1] << 32 | characters[1:]) < 0)

    def found(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the list of pairs, or -1."""
        return self.places.places(left * self.n_symbols + right)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


def merged_in_rounds(v: PieceVocabulary, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merges the symbols of all words; ``word`` numbers each symbol's word, in order.

    Returns the symbols that are left, the word of each, and the words in which the order of
    merges could matter and which need :func:`merged_one_by_one`.
    """
    done_symbols, done_words, doubtful = [], [], []
    while len(symbols):
        pair = np.append(v.found(symbols[:-1], symbols[1:]), -1)
        pair[:-1][word[:-1] != word[1:]] = -1
        rank = np.where(pair >= 0, v.ranks[pair], _NEVER)
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        least = np.minimum.reduceat(rank, starts)
        sizes = np.diff(np.append(starts, len(word)))
        finished = np.repeat(least == _NEVER, sizes)
        done_symbols.append(symbols[finished])
        done_words.append(word[finished])

        # Of places that overlap, every other one merges, from the left on.
        chosen = (rank == np.repeat(least, sizes)) & ~finished
        places = np.flatnonzero(chosen)
        new_run = np.append(True, np.diff(places) > 1)[: len(places)]
        run_start = np.maximum.accumulate(np.where(new_run, places, 0))
        places = places[(places - run_start) % 2 == 0]
        symbols = symbols.copy()
        symbols[places] = v.results[pair[places]]
        again = np.append(False, word[places][1:] == word[places][:-1])[: len(places)]
        again[:-1] |= again[1:]
        doubtful.append(word[places[again & v.merges_on[symbols[places]]]])

        left = ~finished
        left[places + 1] = False
        symbols, word = symbols[left], word[left]
    if not done_symbols:
        return symbols, word, word
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order], np.unique(np.concatenate(doubtful))


def merged_one_by_one(v: PieceVocabulary, symbols: list[int]) -> list[int]:
    """Merges one word, always the first pair in the vocabulary at its leftmost place."""
    n = len(symbols)
    following, before = list(range(1, n + 1)), list(range(-1, n - 1))
    waiting: list[tuple[int, int, int, int, int]] = []

    def look(i: int) -> None:
        j = following[i] if i >= 0 else n
        merge = v.pairs.get(symbols[i] * v.n_symbols + symbols[j]) if j < n else None
        if merge:
            heapq.heappush(waiting, (merge[0], i, symbols[i], symbols[j], merge[1]))

    for i in range(n - 1):
        look(i)
    while waiting:
        _, i, left, right, result = heapq.heappop(waiting)
        j = following[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue
        symbols[i], symbols[j] = result, -1
        following[i] = following[j]
        if following[i] < n:
            before[following[i]] = i
        look(before[i])
        look(i)
    return [s for s in symbols if s >= 0]


def encoded_words(v: PieceVocabulary, words: list[str]) -> list[bytes]:
    """The ids of each word as little-endian unsigned 32-bit integers."""
    characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    first = v.symbol_of[characters]
    # Symbols only merge within a stretch whose neighbours stand together in some piece.
    starts = v.parted(characters)
    word_starts = np.cumsum(sizes) - sizes
    starts[word_starts] = True
    edges = np.append(np.flatnonzero(starts), len(characters))
    lengths = np.diff(edges)
    slow = np.flatnonzero(lengths > LONG_STRETCH)
    stretch = np.repeat(np.arange(len(lengths)), lengths)
    short = np.repeat(lengths <= LONG_STRETCH, lengths)
    symbols, stretch, doubtful = merged_in_rounds(v, first[short], stretch[short])
    slow = np.append(slow, doubtful)
    if len(slow):
        redone = [merged_one_by_one(v, first[edges[i] : edges[i + 1]].tolist()) for i in slow.tolist()]
        kept = ~np.isin(stretch, doubtful)
        symbols = np.concatenate([symbols[kept], np.fromiter(chain.from_iterable(redone), np.int64)])
        stretch = np.concatenate([stretch[kept], np.repeat(slow, [len(x) for x in redone])])
        order = np.argsort(stretch, kind="stable")
        symbols, stretch = symbols[order], stretch[order]
    of_word = np.searchsorted(word_starts, edges[stretch], "right") - 1

    ids = symbols.astype(np.uint32)
    counts = np.bincount(of_word, minlength=len(words))
    rest = symbols >= v.n_ids
    if rest.any():
        # Characters without a piece are written as their bytes.
        others = (symbols[rest] - v.n_ids).tolist()
        known = {c: v.written(c) for c in set(others)}
        written = [known[c] for c in others]
        lengths = np.ones(len(symbols), np.int64)
        lengths[rest] = [len(x) for x in written]
        ids, of_word = np.repeat(ids, lengths), np.repeat(of_word, lengths)
        ids[np.repeat(rest, lengths)] = np.concatenate(written)
        counts = np.bincount(of_word, minlength=len(words))
    data, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def encoded_texts(v: PieceVocabulary, texts: list[str]) -> list[bytes]:
    """The ids of each text between the begin and end id, as little-endian unsigned 32-bit integers."""
    parts = [v.words(text) for text in v.processor.normalize(texts)]
    missing = {word for words in parts for word in words if word not in v.seen}
    known = {word: v.seen_before[word] for word in missing if word in v.seen_before}
    if new := list(missing - known.keys()):
        known.update(zip(new, encoded_words(v, new), strict=True))
    v.seen.update(known)
    v.n_seen += sum(map(len, missing))
    begin, end = v.ends
    out = [b"".join([begin, *map(v.seen.__getitem__, words), end]) for words in parts]
    if v.n_seen > CACHED_CHARACTERS:
        # Words that come up again return from the older half, so the frequent ones stay.
        v.seen, v.seen_before, v.n_seen = {}, v.seen, 0
    return out


def decoded_texts(v: PieceVocabulary, ids: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Texts of the ids between each two ``edges``."""
    starts, sizes = v.starts[ids], v.sizes[ids]
    # The tokenizer puts a blank before a text of its own accord; its first piece loses it.
    text_of = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    seen = np.flatnonzero(sizes > 0)
    first = seen[np.append(True, text_of[seen][1:] != text_of[seen][:-1])[: len(seen)]]
    first = first[v.begins_blank[ids[first]]]
    starts[first] += 1
    sizes[first] -= 1
    ends = np.append(0, np.cumsum(sizes))
    data = v.text[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    texts = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(ends[edges]), pa.py_buffer(data))
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:  # ids of bytes that are no text
        return pa.array([v.processor.decode(ids[a:b].tolist()) for a, b in zip(edges, edges[1:])], pa.large_string())
    return texts


def _shipped(spark: SparkSession, model: str) -> str:
    spark.sparkContext.addFile(model)
    return model.rstrip("/").rpartition("/")[2]


def encoded_column(spark: SparkSession, model: str, text: str | Column = "text") -> Column:
    """Ids of each whole text, with begin and end id, under the BPE model in the file ``model``.

    Equal to what the tokenizer's own library gives.  Null and empty texts have
    the begin and the end id only.
    """
    name = _shipped(spark, model)

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        v, ids = vocabulary(SparkFiles.get(name)), []
        for batch in batches(column):
            ids += encoded_texts(v, batch)
        ends = np.cumsum([0, *[len(x) // 4 for x in ids]]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encode(text)


def batches(column: pa.Array) -> Iterator[list[str]]:
    """The column's texts in lists of about ``CHARACTERS_AT_ONCE``; null as an empty text."""
    batch, size = [], 0
    for value in column:
        batch.append(value.as_py() or "")
        size += len(batch[-1])
        if size >= CHARACTERS_AT_ONCE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def decoded_column(spark: SparkSession, model: str, ids: str | Column = "ids") -> Column:
    """Text of each array of ids, as the tokenizer's own library gives it; null for null.

    Ids may not be null or beyond the vocabulary."""
    name = _shipped(spark, model)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        v, texts = vocabulary(SparkFiles.get(name)), []
        valid = column.is_valid()
        edges = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)))
        values = column.flatten().to_numpy(zero_copy_only=False)
        start = 0
        while start < len(column):
            end = max(start + 1, int(np.searchsorted(edges, edges[start] + TOKENS_AT_ONCE, "right")) - 1)
            texts.append(decoded_texts(v, values[edges[start] : edges[end]], edges[start : end + 1] - edges[start]))
            start = end
        whole = pa.chunked_array(texts, pa.large_string()).cast(pa.string()).combine_chunks()
        return pc.if_else(valid, whole, None)

    return decode(ids)


def round_trip_column(spark: SparkSession, model: str, text: str | Column = "text") -> Column:
    """Each whole text's ``ids``, packed as by :func:`packed_column`, and the ``text`` decoded from them.

    Spark calls an encoding function again in every expression that uses its ids.  This one
    gives both at once, so each text is encoded once."""
    name = _shipped(spark, model)

    @F.arrow_udf("ids binary, text string")
    def round_trip(column: pa.Array) -> pa.Array:
        v, ids, texts = vocabulary(SparkFiles.get(name)), [], []
        for batch in batches(column):
            encoded = encoded_texts(v, batch)
            edges = np.cumsum([0, *[len(x) // 4 for x in encoded]])
            texts.append(decoded_texts(v, np.frombuffer(b"".join(encoded), "<i4"), edges))
            ids += encoded
        decoded = pa.chunked_array(texts, pa.large_string()).cast(pa.string()).combine_chunks()
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "text"])

    return round_trip(text)


def packed_column(ids: str | Column = "ids") -> Column:
    """Each array of ids as little-endian unsigned 32-bit integers in binary; null for null."""

    @F.arrow_udf("binary")
    def pack(column: pa.Array) -> pa.Array:
        return pa.array([
            x.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes() if x.is_valid else None for x in column
        ], pa.binary())

    return pack(ids)
