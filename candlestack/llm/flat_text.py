"""Texts of an Arrow column as one byte buffer, cut into words and lines with numpy.

Functions that run inside Spark tasks use it to look at every byte, word or
line of a batch at once.  A batch is worked off in slices of a few megabytes,
so memory stays bounded whatever the batch holds; only a single text longer
than a slice makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Blanks that part words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Bytes that begin a code point (all but UTF-8's continuation bytes).
BEGINS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit integer hash of each value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def chained(items: np.ndarray, k: int) -> np.ndarray:
    """Hash of every k neighbouring items; one fewer than k at the end are left out."""
    n = max(0, len(items) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = (out + items[i : i + n]) * np.uint64(_BASE)
    return mixed(out)


@dataclass
class FlatTexts:
    """Bytes of several texts, one after the other; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the byte flags each text has."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of flagged bytes; none crosses into the next text."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = self.offsets[:-1] < self.offsets[1:]
        borders = self.offsets[:-1][full], self.offsets[1:][full] - 1
        first[borders[0]] = inside[borders[0]]
        last[borders[1]] = inside[borders[1]]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~IS_BLANK[self.data])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all lines, parted by a line feed; a text without one is one line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        return starts, ends

    @cached_property
    def lines_per_text(self) -> np.ndarray:
        return self.per_text(self.data == 0x0A) + 1

    def counts(self, starts: np.ndarray) -> np.ndarray:
        """How many of the sorted, non-empty spans lie in each text."""
        return np.diff(np.searchsorted(starts, self.offsets))

    @cached_property
    def _prefix(self) -> np.ndarray:
        prefix = np.zeros(len(self.data) + 1, np.uint64)
        powers = _powers(_BASE, max(SLICE_BYTES, len(self.data)) + 1)
        np.cumsum(_BYTE_VALUES[self.data] * powers[: len(self.data)], out=prefix[1:])
        return prefix

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes of each span; the same in every process."""
        back = _powers(_INVERSE, max(SLICE_BYTES, len(self.data)) + 1)
        spans = (self._prefix[ends] - self._prefix[starts]) * back[starts]
        return mixed(spans + (ends - starts).astype(np.uint64))


def flat(column: pa.Array) -> FlatTexts:
    """The column's texts; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return FlatTexts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[FlatTexts]:
    """The column's texts in order, in slices of about ``most`` bytes."""
    whole = flat(column)
    start = 0
    while start < len(whole):
        end = int(np.searchsorted(whole.offsets, whole.offsets[start] + most, "right")) - 1
        end = min(max(end, start + 1), len(whole))
        at = whole.offsets[start : end + 1]
        yield FlatTexts(whole.data[at[0] : at[-1]], at - at[0])
        start = end


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys
