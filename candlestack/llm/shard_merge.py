"""Merging the Burrows-Wheeler transforms of several shards of text.

Each shard holds its suffixes in order, with the byte in front of each.  The
merge never looks at the shards' texts and never moves a shard's rows against
each other.  It refines an interleave: which shard gives the next row.  In each
round the shards hand out their bytes in their own order, and the interleave
sorted by these bytes is right for one more byte.  Neighbouring rows that agreed
before and have the same byte in front still agree, which gives the common
prefixes.  A row that agrees with no other needs no more rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Ends a text; UTF-8 has no such byte.
END = 0xFF

# The rows of a shard are in order of this many bytes.
ORDERED_BYTES = 64


@dataclass
class Shard:
    """Transform of some texts: per row the byte in front and where its suffix starts."""

    front: np.ndarray
    suffix: np.ndarray


def transform(data: np.ndarray) -> Shard:
    """The transform of texts that each end in ``END``, by doubling prefixes.

    Suffixes run on into the next text, and from the last one into the first."""
    n = len(data)
    following = np.resize(data, n + 7)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | following[i : i + n]
    width = 8
    while True:
        suffix = np.argsort(key)
        ordered = key[suffix]
        new = ordered[1:] != ordered[:-1]
        if width >= ORDERED_BYTES or new.all():
            return Shard(data[suffix - 1], suffix.astype(np.int32))
        rank = np.empty(n, np.uint64)
        rank[suffix] = np.cumsum(np.append(False, new))
        key = rank << np.uint64(32) | np.roll(rank, -width)
        width *= 2


def common_prefixes(shards: list[Shard], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that agree with another in their first ``length`` bytes, ``ORDERED_BYTES`` at most.

    Prefixes that run on into another text don't count.  Returns where the suffixes
    start, counting through all shards, and a number for each group that agrees;
    groups lie together."""
    sizes = np.array([len(s.front) for s in shards])
    base = np.cumsum(sizes) - sizes
    front = np.concatenate([s.front for s in shards])
    # The row of the suffix that is longer by the byte in front: rows with the same byte keep their order.
    longer = np.empty(len(front), np.int32)
    for b, s in zip(base, shards, strict=True):
        longer[b + np.argsort(s.front, kind="stable")] = np.arange(b, b + len(s.front))
    waiting = np.arange(len(front), dtype=np.int32)
    interleave = np.repeat(np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), sizes)
    group = np.zeros(len(front), np.int32)
    turns = waiting
    is_waiting = np.zeros(len(front), bool)
    for _ in range(length):
        if not len(waiting):
            break
        # Each shard's rows hand out their bytes at the places where it has its turn.
        byte = np.empty(len(waiting), np.uint8)
        byte[turns] = front[waiting]
        order = np.argsort(byte, kind="stable")
        byte, interleave, group = byte[order], interleave[order], group[order]
        new = np.append(True, (byte[1:] != byte[:-1]) | (group[1:] != group[:-1]))
        together = ~(new & np.append(new[1:], True)) & (byte != END)
        is_waiting[longer[waiting]] = True
        rows = np.flatnonzero(is_waiting)
        is_waiting[rows] = False
        turns = np.argsort(interleave, kind="stable")
        agree = together[turns]
        waiting, turns = rows[agree], (np.cumsum(together, dtype=np.int32) - 1)[turns[agree]]
        interleave, group = interleave[together], np.cumsum(new, dtype=np.int32)[together]
    rows = np.empty(len(waiting), np.int64)
    rows[turns] = waiting
    suffix = np.concatenate([s.suffix + b for s, b in zip(shards, base, strict=True)])
    return suffix[rows], group
