"""Secret scan: assignments, access keys and hex strings by pattern, and any
other random string by how badly a tokenizer compresses it.

A byte-pair vocabulary covers words and names in few tokens; a random key of
the same length needs far more.  Strings with few characters per token are
reported, unless they are digests that the text names as such, UUIDs, plain
numbers or words joined by marks.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
LEAST_ASSIGNED = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Strings that the tokenizer test looks at.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# A label right before a digest, such as "sha256:" or "commit ".
DIGEST_LABEL = re.compile(r"(md5|sha-?[0-9]+|digest|checksum|commit|integrity|etag)\W{0,4}\Z", re.I)
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
MOST_CHARS_PER_TOKEN = 2.0

KINDS = ("assign", "access", "hex", "random")
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"

# How the vocabulary's library splits text before merging bytes.
SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@lru_cache(maxsize=2)
def _encoding(file_name: str) -> tiktoken.Encoding:
    with open(SparkFiles.get(file_name), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding(file_name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(text: str, start: int, end: int, encoding: tiktoken.Encoding) -> bool:
    """Whether the string text[start:end] looks like key material."""
    string = text[start:end]
    mixed = any(c.isdigit() for c in string) and any(c.isalpha() for c in string)
    if not mixed or UUID.fullmatch(string):
        return False
    if len(string) in DIGEST_LENGTHS and not string.strip("0123456789abcdefABCDEF"):
        if DIGEST_LABEL.search(text, max(0, start - 16), start):
            return False
    return len(string) <= MOST_CHARS_PER_TOKEN * len(encoding.encode_ordinary(string))


def secret_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each finding in code points, in order of start, then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    taken = sorted((start, end) for start, _, end in found)
    starts = [start for start, _ in taken]
    reached = [0, *accumulate((end for _, end in taken), max)]
    for m in CANDIDATE.finditer(text):
        # How far the findings reach that begin before the candidate's end.
        overlaps = reached[bisect_left(starts, m.end())] > m.start()
        if not overlaps and is_random(text, m.start(), m.end(), encoding):
            found.append((m.start(), 3, m.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def secrets_column(docs: DataFrame, vocabulary: str, text: str | Column = "text") -> Column:
    """All findings of each text as an array of (kind, start, end).

    ``vocabulary`` is the path of a tiktoken rank file, which Spark ships to
    the executors.  Null and empty texts have no finding; repeated rows get
    the same ones.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rpartition("/")[2]

    @F.arrow_udf(SPANS_DDL)
    def scan(column: pa.Array) -> pa.Array:
        encoding = _encoding(name)
        return pa.array(
            [[{"kind": kind, "start": start, "end": end}
              for start, end, kind in secret_spans(value.as_py() or "", encoding)]
             for value in column], SPANS,
        )

    return scan(text)
