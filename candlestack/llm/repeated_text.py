"""Removal of byte strings that an earlier document has, at any position.

Every string of 50 bytes is assigned to an anchor, the 24 bytes in it with the
smallest hash; equal strings have equal anchors.  Anchors that one document
alone has are out.  Around the others, the texts are cut into segments and
dealt out by anchor, so that equal strings meet in one task.  There,
shards of segments are put in suffix order and merged, which
gives the groups of equal strings and the smallest document of each.
An anchor that very many documents have, each with other text around it, would
fill one task; its strings are dealt out one by one, by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.flat_text import FlatTexts, slices
from candlestack.llm.shard_merge import END, common_prefixes, transform

LENGTH = 50
ANCHOR = 24

# Bytes of text whose anchors are compared in one task.
TASK_BYTES = 16 << 20
# Bytes of segments in suffix order at a time, and merged at a time.
SHARD_BYTES = 1 << 17
MERGE_BYTES = 1 << 20
# An anchor with more bytes of segments than this is hot.
HOT_BYTES = 4 << 20

RUN_FIELDS = {"doc": np.int64, "row": np.int32, "anchor": np.int32, "start": np.int32, "strings": np.int32}
SPAN_FIELDS = {"doc": np.int64, "row": np.int32, "begin": np.int32, "end": np.int32}
SPANS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
SPANS_DDL = "array<struct<begin: int, end: int>>"
RUNS_DDL = "bucket int, " + ", ".join(f"{name} binary" for name in RUN_FIELDS)
DEALT_SPANS_DDL = "bucket int, " + ", ".join(f"{name} binary" for name in SPAN_FIELDS)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    n = 1
    while 2 * n <= width:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    return np.minimum(values[: len(values) - (width - n)], values[width - n :])


def anchored_runs(texts: FlatTexts) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: anchor, text, first string's start, number."""
    n = len(texts.data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, np.int64))
    at = np.arange(len(texts.data) - ANCHOR + 1)
    anchors = _sliding_min(texts.hashes(at, at + ANCHOR), LENGTH - ANCHOR + 1)
    text_of = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    inside = text_of[:n] == text_of[LENGTH - 1 :]
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]))
    new[1:] |= text_of[1:n] != text_of[: n - 1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, n))
    first, size = first[inside[first]], size[inside[first]]
    return anchors[first], text_of[first], first - texts.offsets[text_of[first]], size


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The values between each two edges, compressed: first the lowest byte of each, then the next."""
    planes = [values[a:b].view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
              for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.array([zstandard.compress(x, 1) for x in planes], pa.binary())


def _unpacked(column: pa.ChunkedArray | list, kind: type) -> np.ndarray:
    """The values of all rows, one after the other."""
    rows = column if isinstance(column, list) else column.to_pylist()
    size = np.dtype(kind).itemsize
    planes = [np.frombuffer(zstandard.decompress(x), np.uint8).reshape(size, -1).T for x in rows]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, size), np.uint8), *planes])).view(kind).ravel()


def _dealt(bucket: np.ndarray, fields: dict[str, np.ndarray], kinds: dict[str, type] = RUN_FIELDS) -> pa.RecordBatch:
    """One row per bucket; each field's values of it as bytes."""
    order = np.argsort(bucket, kind="stable")
    ordered = bucket[order]
    cuts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    edges = np.append(cuts, len(order))
    columns = [pa.array(ordered[cuts], pa.int32())]
    for name, kind in kinds.items():
        columns.append(_packed(fields[name].astype(kind)[order], edges))
    return pa.RecordBatch.from_arrays(columns, ["bucket", *kinds])


def _gathered(table: pa.Table, kinds: dict[str, type] = RUN_FIELDS) -> dict[str, np.ndarray]:
    """The fields of all rows, one after the other."""
    return {name: _unpacked(table[name], kind) for name, kind in kinds.items()}


def _by_anchor(table: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Runs sorted by anchor, and where each anchor begins."""
    runs = _gathered(table)
    order = np.argsort(runs["anchor"], kind="stable")
    runs = {name: values[order] for name, values in runs.items()}
    return runs, np.flatnonzero(np.append(True, runs["anchor"][1:] != runs["anchor"][:-1]))


def shared_runs(table: pa.Table) -> pa.Table:
    """The runs whose anchor another document has as well, and whether it is hot."""
    runs, first = _by_anchor(table)
    sizes = np.diff(np.append(first, len(runs["doc"])))
    shared = np.repeat(np.minimum.reduceat(runs["doc"], first) < np.maximum.reduceat(runs["doc"], first), sizes)
    hot = np.repeat(np.add.reduceat(runs["strings"] + np.int64(LENGTH), first) > HOT_BYTES, sizes)[shared]
    runs = {name: values[shared] for name, values in runs.items()}
    bucket = np.full(len(runs["doc"]), table["bucket"][0].as_py(), np.int32)
    return pa.table({"bucket": bucket, **runs, "hot": hot})


def _bucket_and_anchor(hashes: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The task that strings with these hashes go to, and their number there."""
    return (hashes % np.uint64(n_buckets)).astype(np.int32), (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def cut_segments(batches: Iterator[pa.RecordBatch], n_buckets: int) -> Iterator[pa.RecordBatch]:
    """The bytes of every shared run, by bucket; runs of hot anchors string by string."""
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text")):
            places = batch.column("places").slice(done, len(texts))
            text_of = np.repeat(np.arange(len(texts)), places.value_lengths().to_numpy())
            fields = (x.to_numpy(zero_copy_only=False) for x in places.flatten().flatten())
            bucket, anchor, start, strings, hot = fields
            if hot.any():
                times = np.where(hot, strings, 1)
                run = np.repeat(np.arange(len(times)), times)
                nth = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
                text_of, bucket, anchor, hot = text_of[run], bucket[run], anchor[run], hot[run]
                start, strings = start[run] + nth.astype(np.int32), np.where(hot, np.int32(1), strings[run])
                begins = texts.offsets[text_of[hot]] + start[hot]
                bucket[hot], anchor[hot] = _bucket_and_anchor(texts.hashes(begins, begins + LENGTH), n_buckets)
            order = np.argsort(bucket, kind="stable")
            rows = done + text_of[order]
            done += len(texts)
            fields = {"doc": batch.column("doc").to_numpy()[rows], "row": batch.column("row").to_numpy()[rows],
                      "anchor": anchor[order], "start": start[order], "strings": strings[order]}
            dealt = _dealt(bucket[order], fields)
            size = strings[order].astype(np.int64) + LENGTH - 1
            until = np.append(0, np.cumsum(size))
            begins = texts.offsets[text_of[order]] + start[order]
            segments = texts.data[np.repeat(begins - until[:-1], size) + np.arange(until[-1])]
            edges = np.searchsorted(bucket[order], dealt.column("bucket").to_numpy())
            yield dealt.append_column("segments", _packed(segments, until[np.append(edges, len(order))]))


def _repeated_strings(data: np.ndarray, begins: np.ndarray, strings: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Flags the strings of all segments, one after the other, that a segment of a smaller document has."""
    size = strings + LENGTH
    ends = np.cumsum(size)
    text = np.full(ends[-1], END, np.uint8)
    place = np.arange(ends[-1]) - np.repeat(ends - size, size)
    owner = np.repeat(np.arange(len(size)), size)
    body = place < np.repeat(size - 1, size)
    text[body] = data[(np.repeat(begins, size) + place)[body]]
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1], SHARD_BYTES)))
    shards = [transform(part) for part in np.split(text, (ends - size)[cuts[cuts > 0]])]
    suffix, group = common_prefixes(shards, LENGTH)
    whole = place[suffix] < strings[owner[suffix]]
    suffix, group = suffix[whole], group[whole]
    flags = np.zeros(ends[-1], bool)
    if len(suffix):
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        smallest = np.minimum.reduceat(doc[owner[suffix]], first)
        smallest = np.repeat(smallest, np.diff(np.append(first, len(group))))
        flags[suffix[smallest < doc[owner[suffix]]]] = True
    return flags[place < np.repeat(strings, size)]


def repeats(table: pa.Table) -> pa.Table:
    """Per document the spans of bytes to remove from it, those that touch as one."""
    data = _unpacked(table["segments"], np.uint8)
    runs = _gathered(table)
    size = runs["strings"].astype(np.int64) + LENGTH - 1
    until = np.append(0, np.cumsum(size))
    # Segments that are equal as a whole are compared once, as their smallest document's.
    hashes = np.concatenate([np.zeros(0, np.uint64), *_segment_hashes(data, until)])
    order = np.lexsort((runs["doc"], hashes, runs["anchor"]))
    anchor, hashes, doc = runs["anchor"][order], hashes[order], runs["doc"][order]
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new = new_anchor | np.append(True, hashes[1:] != hashes[:-1])
    kind = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    later = doc > doc[first][kind]

    strings = runs["strings"][order].astype(np.int64)
    alone = new_anchor[first] & np.append(new_anchor[first][1:], True)
    compared = np.flatnonzero(~alone)
    flagged: dict[int, np.ndarray] = {}
    start = 0
    anchors = np.cumsum(new_anchor[first])[compared]
    total = np.cumsum(strings[first[compared]] + LENGTH)
    while start < len(compared):
        end = int(np.searchsorted(total, (total[start - 1] if start else 0) + MERGE_BYTES))
        end = int(np.searchsorted(anchors, anchors[min(end, len(anchors) - 1)], "right"))
        some = first[compared[start:end]]
        flags = _repeated_strings(data, until[order[some]], strings[some], doc[some])
        edges = np.cumsum(strings[some])[:-1]
        flagged |= {int(k): f for k, f in zip(compared[start:end], np.split(flags, edges), strict=True) if f.any()}
        start = end

    spans = [np.stack([order[later], runs["start"][order[later]], runs["start"][order[later]] + size[order[later]]], 1)]
    partly = np.flatnonzero(~later & np.isin(kind, np.fromiter(flagged, np.int64, len(flagged))))
    for i in partly:
        f = np.flatnonzero(np.diff(np.concatenate([[False], flagged[int(kind[i])], [False]]).astype(np.int8)))
        begin = runs["start"][order[i]]
        spans.append(np.stack([np.full(len(f) // 2, order[i]), begin + f[::2], begin + f[1::2] + LENGTH - 1], 1))
    run, begin, end = np.concatenate(spans).T
    return _spans_by_document(runs["doc"][run], runs["row"][run], begin, end)


def _spans_by_document(doc: np.ndarray, row: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Table:
    """One row per document with its spans; spans that overlap or touch are merged."""
    order = np.lexsort((begin, row, doc))
    doc, row, begin, end = doc[order], row[order], begin[order], end[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (row[1:] != row[:-1]))[: len(doc)]
    # Numbering documents in the upper half makes the furthest end so far one running maximum.
    upper = np.cumsum(new) << 32
    furthest = np.maximum.accumulate(upper + end)
    apart = new | np.append(True, (upper + begin)[1:] > furthest[:-1])[: len(doc)]
    first = np.flatnonzero(apart)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    found = pa.StructArray.from_arrays(
        [pa.array(begin[first], pa.int32()), pa.array(furthest[last] - upper[last], pa.int32())], ["begin", "end"]
    )
    documents = np.flatnonzero(new)
    edges = np.append(np.searchsorted(first, documents), len(first))
    return pa.table({"doc": doc[documents], "row": row[documents],
                     "spans": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), found)})


def dealt_spans(found: pa.Table, n_buckets: int) -> pa.Table:
    """The spans that :func:`repeats` found, dealt out by document: one row per bucket, however many documents."""
    spans = found["spans"].combine_chunks()
    of = np.repeat(np.arange(len(found)), spans.value_lengths().to_numpy())
    doc, row = found["doc"].to_numpy()[of], found["row"].to_numpy()[of]
    begin, end = (x.to_numpy() for x in spans.flatten().flatten())
    mixed = (doc.astype(np.uint64) * np.uint64(31) + row.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    bucket = (mixed >> np.uint64(32)) % np.uint64(n_buckets)
    fields = {"doc": doc, "row": row, "begin": begin, "end": end}
    return pa.Table.from_batches([_dealt(bucket, fields, SPAN_FIELDS)])


def gathered_spans(table: pa.Table) -> pa.Table:
    """One row per document with the spans that all tasks found in it."""
    return _spans_by_document(**_gathered(table, SPAN_FIELDS))


def _segment_hashes(data: np.ndarray, until: np.ndarray) -> Iterator[np.ndarray]:
    """Hash of every segment, some megabytes at a time."""
    start = 0
    while start < len(until) - 1:
        end = max(start + 1, int(np.searchsorted(until, until[start] + MERGE_BYTES, "right")) - 1)
        edges = until[start : end + 1] - until[start]
        yield FlatTexts(data[until[start] : until[end]], edges).hashes(edges[:-1], edges[1:])
        start = end


def merged_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text's bytes outside all spans, and the spans merged."""
    kept, merged = [], []
    for text, found in zip(texts.cast(pa.binary()).to_pylist(), spans, strict=True):
        if not found.is_valid:
            kept.append(text)
            merged.append([])
            continue
        begin, end = (found.values.field(i).to_numpy() for i in (0, 1))
        change = np.zeros(len(text) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, end, -1)
        gone = np.cumsum(change[:-1]) > 0
        kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        merged.append([{"begin": b, "end": e} for b, e in edges.reshape(-1, 2).tolist()])
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(merged, SPANS)], ["kept", "spans"]
    )


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row its integer ``key``, ``n_bytes``, the ``kept`` bytes and the removed ``spans``.

    A byte goes if a string of 50 bytes around it also starts in a document with a smaller
    key.  Repeats inside a document stay, as do those between rows of the same key.  A
    null text is empty, and a null key smaller than all others.  An empty table gives no rows.
    """
    least = -(2**63)
    texts = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(least)).alias("doc"),
        F.hash(text).alias("row"), F.coalesce(text, F.lit("")).alias("text"),
    )
    # A copy of a whole text goes entirely and has nothing that its original lacks.
    named = texts.select("doc", "row", F.md5(F.col("text").cast("binary")).alias("digest"))
    originals = named.groupBy("digest").agg(F.min("doc").alias("original"))
    copies = named.join(originals, "digest").where("original < doc").select("doc", "row", F.lit(True).alias("copy"))
    texts = texts.join(copies.distinct(), ["doc", "row"], "left")
    first = texts.where("copy is null")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_buckets = -(-total // TASK_BYTES) or 1

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column("text")):
                anchor, text_of, start, strings = anchored_runs(part)
                rows = done + text_of
                done += len(part)
                bucket, anchor = _bucket_and_anchor(anchor, n_buckets)
                yield _dealt(bucket, {
                    "doc": batch.column("doc").to_numpy()[rows], "row": batch.column("row").to_numpy()[rows],
                    "anchor": anchor, "start": start, "strings": strings,
                })

    places = (
        first.mapInArrow(find_anchors, RUNS_DDL)
        .groupBy("bucket").applyInArrow(
            shared_runs, "bucket int, doc bigint, row int, anchor int, start int, strings int, hot boolean")
        .groupBy("doc", "row")
        .agg(F.collect_list(F.struct("bucket", "anchor", "start", "strings", "hot")).alias("places"))
    )
    spans = (
        first.join(places, ["doc", "row"])
        .mapInArrow(lambda batches: cut_segments(batches, n_buckets), RUNS_DDL + ", segments binary")
        .groupBy("bucket").applyInArrow(lambda found: dealt_spans(repeats(found), n_buckets), DEALT_SPANS_DDL)
        .groupBy("bucket").applyInArrow(gathered_spans, f"doc bigint, row int, spans {SPANS_DDL}")
    )
    merged = F.arrow_udf(merged_spans, f"struct<kept: binary, spans: {SPANS_DDL}>")
    size = F.octet_length("text")
    whole = F.array(F.struct(F.lit(0).alias("begin"), size.alias("end")))
    removed = F.when(F.col("copy") & (size >= LENGTH), whole).otherwise(F.col("spans"))
    joined = texts.join(spans, ["doc", "row"], "left").select("doc", "text", merged("text", removed).alias("merged"))
    return joined.select(
        F.nullif("doc", F.lit(least)).alias(key), F.octet_length("text").cast("long").alias("n_bytes"), "merged.*"
    )
