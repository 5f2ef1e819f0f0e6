"""Operators that compare texts with each other, against plain versions of the same rules."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlestack.llm import decontaminate, flat_text, line_dedup, mixing, near_duplicates, repeated_text, shard_merge
from candlestack.llm.components import smallest_connected
from tests.llm.corpus import changed, documents, odd_texts, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_are_connected(spark):
    texts = odd_texts()
    for seed in range(12):
        base = prose(seed, 200)
        texts += [base, changed(base, 90), changed(base, 60), changed(base, 12), base]
    docs = documents(spark, texts)
    group = {r.doc_id: r.group for r in near_duplicates.near_duplicates(docs).collect()}
    found = defaultdict(set)
    for a, b in combinations(range(len(texts)), 2):
        x, y = shingles(texts[a]), shingles(texts[b])
        if x and len(x & y) >= 0.8 * len(x | y):
            assert group[a] == group[b], (a, b)
            found[a].add(b), found[b].add(a)
    for i, g in group.items():
        if shingles(texts[i]) and not found[i]:
            assert g == i
    assert [group[i] for i in (0, 1, 2, 8, 9)] == [0, 1, 2, 8, 8]
    kept = near_duplicates.keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    # Texts without words match nothing, but a row that is there twice counts once.
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_near_duplicates_within_a_family_of_forms(spark):
    form, texts = prose(1, 170, per_line=200), []
    for i in range(150):
        entry = prose(1000 + i, 17, per_line=20)
        texts += [f"{form} {entry} {prose(2000 + 2 * i + k, 16, per_line=20)}" for k in range(2)]
    group = {r.doc_id: r.group for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    for i in range(0, len(texts), 2):
        x, y, z = (shingles(texts[k]) for k in (i, i + 1, i - 1))
        assert len(x & y) >= 0.8 * len(x | y) and len(x & z) < 0.8 * len(x | z)
    assert group == {i: i - i % 2 for i in range(len(texts))}


def test_connected_groups_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30)], "a int, b int")
    groups = {r.node: r.group for r in smallest_connected(links).collect()}
    assert groups == {**dict.fromkeys(range(21), 0), 30: 30, 40: 30}


def removed_plainly(texts):
    first, out = {}, []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], i) != i:
                gone[p : p + 50] = True
        out.append(bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


def test_repeated_strings_are_removed(spark):
    shared = prose(1, 14)
    texts = [*odd_texts(), prose(2, 80) + shared, prose(3, 60) + shared[:49] + "!", shared[5:] + prose(4, 40),
             "x" + shared, "ß" * 70, "a" * 80, prose(2, 80)]
    rows = repeated_text.remove_repeats(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: bytes(r.kept) for r in rows} == dict(enumerate(removed_plainly(texts)))
    for r in rows:
        assert sum(s.end - s.begin for s in r.spans) == r.n_bytes - len(r.kept)
    assert repeated_text.remove_repeats(documents(spark, texts).where("false")).count() == 0


def test_strings_of_an_anchor_in_very_many_texts():
    # One phrase in all texts, each with other text around it; two of the texts agree further.
    phrase, texts = prose(1, 5), [prose(i, 9) for i in range(10, 50)]
    texts = [t[:60] + phrase + t[60:] for t in [*texts, texts[3]]]
    flat = flat_text.flat(pa.array(texts))
    anchor, text_of, start, strings = repeated_text.anchored_runs(flat)
    removed = {}
    for hot in (False, True):
        places = [[] for _ in texts]
        for a, t, s, n in zip((anchor >> np.uint64(40)).tolist(), text_of.tolist(), start.tolist(), strings.tolist(), strict=True):
            places[t].append({"bucket": a % 3, "anchor": a, "start": s, "strings": n, "hot": hot})
        kinds = [("bucket", pa.int32()), ("anchor", pa.int32()), ("start", pa.int32()), ("strings", pa.int32()), ("hot", pa.bool_())]
        batch = pa.RecordBatch.from_pydict({
            "doc": pa.array(range(len(texts)), pa.int64()), "row": pa.array([0] * len(texts), pa.int32()),
            "text": texts, "places": pa.array(places, pa.list_(pa.struct(kinds)))})
        cut = pa.Table.from_batches(repeated_text.cut_segments([batch], 3))
        gone = set()
        for bucket in set(cut["bucket"].to_pylist()):
            found = repeated_text.repeats(cut.filter(pc.equal(cut["bucket"], bucket))).to_pylist()
            # However many strings a document repeats, it has one row.
            assert len({row["doc"] for row in found}) == len(found)
            gone |= {(row["doc"], at) for row in found for span in row["spans"] for at in range(span["begin"], span["end"])}
        removed[hot] = gone
    kept = [bytes(b for at, b in enumerate(t.encode()) if (i, at) not in removed[True]) for i, t in enumerate(texts)]
    assert removed[True] == removed[False]
    assert kept == removed_plainly(texts)


def test_spans_are_dealt_out_in_few_rows():
    # Made-up spans: two tasks found some in the same documents.
    def found(begin, end, documents):
        spans = pa.array([[{"begin": begin, "end": end}]] * documents, repeated_text.SPANS)
        return pa.table({"doc": np.arange(documents) - 5, "row": np.full(documents, -7, np.int32), "spans": spans})

    parts = [repeated_text.dealt_spans(found(*span, 1000), 4) for span in ((0, 60), (50, 110), (200, 250))]
    assert [len(part) for part in parts] == [4, 4, 4]
    assert len(repeated_text.dealt_spans(found(0, 60, 0), 4)) == 0
    dealt, rows = pa.concat_tables(parts), []
    for bucket in range(4):
        rows += repeated_text.gathered_spans(dealt.filter(pc.equal(dealt["bucket"], bucket))).to_pylist()
    assert sorted(r["doc"] for r in rows) == list(range(-5, 995))
    assert all(r["row"] == -7 and r["spans"] == [{"begin": 0, "end": 110}, {"begin": 200, "end": 250}] for r in rows)


def test_a_shard_is_in_suffix_order():
    shard = shard_merge.transform(np.frombuffer(b"abcabcab\xff", np.uint8))
    assert [b"abcabcab\xff"[at:] for at in shard.suffix] == sorted(b"abcabcab\xff"[at:] for at in range(9))
    suffix, group = shard_merge.common_prefixes([shard, shard], 8)
    assert sorted(suffix.tolist()) == [0, 9] and len(set(group.tolist())) == 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.text("ab", min_size=1, max_size=12), min_size=1, max_size=4), min_size=1, max_size=4), st.integers(1, 5))
def test_merged_shards_give_common_prefixes(parts, length):
    shards = [np.frombuffer(b"".join(t.encode() + b"\xff" for t in texts), np.uint8) for texts in parts]
    suffix, group = shard_merge.common_prefixes([shard_merge.transform(s) for s in shards], length)
    data = b"".join(s.tobytes() for s in shards)
    whole = defaultdict(set)
    for at, g in zip(suffix.tolist(), group.tolist(), strict=True):
        if b"\xff" not in data[at : at + length]:
            whole[g].add(at)
    plain = defaultdict(set)
    for at in range(len(data) - length + 1):
        if b"\xff" not in data[at : at + length]:
            plain[data[at : at + length]].add(at)
    assert sorted(map(sorted, whole.values())) == sorted(sorted(x) for x in plain.values() if len(x) > 1)


def test_repeated_lines(spark):
    a, b, c = "first line here\n\nsecond line\nthird one", "only in b", prose(7, 60, per_line=60)
    texts = [f"{a}\nown text", f"start\n{a}\nend", f"{b}\nsecond line", c, f"{b} too\n{c}", "x\nx\nx\nx", *odd_texts()]
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], "start\nend", texts[2], c, f"{b} too", "x"]
    assert [rows[i].removed_lines for i in range(6)] == [0, 3, 0, 0, 1, 3]
    assert all(rows[i].text == texts[i] for i in range(6, len(texts)) if i != 12)
    assert line_dedup.dedup_lines(documents(spark, []).where("false")).count() == 0


def plain_line_dedup(texts: list[str]) -> list[str]:
    """Looks up every run of one to three lines that counts as a repeat."""
    seen, out = set(), []
    for text in texts:
        lines = text.split("\n")
        gone = set()
        for i in range(len(lines)):
            for n in (1, 2, 3):
                run = tuple(lines[i : i + n])
                if len(run) == n and (n == 3 or len(" ".join(run).split()) >= line_dedup.LONG_RUN):
                    gone |= set(range(i, i + n)) if run in seen else set()
                    seen.add(run)
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def test_line_dedup_equals_a_plain_search(spark):
    rng = random.Random(11)
    lines = [f"line {i}" for i in range(12)] + [prose(i, n, per_line=n) for i, n in enumerate((20, 31, 48, 50, 70))]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 14))) for _ in range(300)]
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == plain_line_dedup(texts)


def test_families_lose_lines_only_to_others(spark):
    shared = "one shared line\nanother shared line\na third shared line"
    own = "own a\nown b\nown c\nown d"
    texts = [f"x\n{shared}", f"{own}\n{shared}\nend", f"{own}\n{shared}\nnew end", f"{own}\nz"]
    docs = documents(spark, texts).withColumn("removed_lines", F.lit(7)).withColumn("a.b", F.lit(8))
    ids = docs.where("doc_id in (1, 2)").select(F.struct(F.col("doc_id").alias("key"), F.xxhash64("text").alias("text_hash")).alias("id"))
    families = ids.crossJoin(ids.where("id.key = 1").withColumnRenamed("id", "family"))
    kept = line_dedup.keep_other_lines(docs, families)
    assert kept.columns == docs.columns
    assert {r.doc_id: (r.text, r.removed_lines, r["a.b"]) for r in kept.collect()} == {
        0: (texts[0], 7, 8), 1: (f"{own}\nend", 7, 8), 2: (f"{own}\nnew end", 7, 8), 3: ("z", 7, 8)}


def test_short_test_items_stand_as_a_whole(spark):
    texts = ["We know that Three little words are here", "three words little", "four of these words", None]
    items = spark.createDataFrame([(1, "three little words"), (2, "of these"), (3, "Four of THESE words!")], "item_id int, text string")
    found = decontaminate.contained_items(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.containment) for r in found} == {(0, 1, 1.0), (2, 3, 1.0)}


def test_two_repeated_lines_of_fifty_words(spark):
    passages = [prose(100 + i, 50, per_line=25 + i % 3) for i in range(40)]
    texts = [f"start {n} {i}\n{p}\nend {n} {i}" for n in range(2) for i, p in enumerate(passages)]
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(40)] == texts[:40]
    assert [rows[40 + i].text for i in range(40)] == [f"start 1 {i}\nend 1 {i}" for i in range(40)]


def test_test_items_in_long_documents(spark):
    items = {i: prose(100 + i, 12 + 9 * i) for i in range(8)}
    texts = [prose(i, 900) + " " + (items[i].upper() if i % 2 else changed(items[i], 40)) + " " + prose(50 + i, 500) for i in range(8)]
    texts += [items[7][: len(items[7]) // 2], *odd_texts()]
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, "too few")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontaminate.contained_items(documents(spark, texts), benchmark).collect()}
    words = lambda t: " ".join(re.findall(r"[0-9a-z]+", (t or "").lower()))
    expected = {}
    for i, text in enumerate(texts):
        for k, item in items.items():
            x = shingles(words(item))
            share = len(x & shingles(words(text))) / len(x)
            if share >= 0.8:
                expected[i, k] = share
    assert found == expected and len(found) >= 7


def test_targets_and_copies_of_a_mix(spark):
    texts = [prose(i, 20 + i % 50) for i in range(600)] + odd_texts()
    sources = ["big"] * 500 + ["mid"] * 80 + [None] * 20 + ["tiny"] * 10
    docs = documents(spark, texts, sources=sources)
    rows = mixing.mix(docs).collect()
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs).collect()))
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        s = sources[r.doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and 0 <= r.copies <= 3
        size[s] += r.size
        taken[s] += r.size * r.copies
        target[s] = r.target
    weight = {"big": 1, "mid": 2, "tiny": 3, None: 1}
    full, share = set(), 0.0
    while True:
        rest = [s for s in weight if s not in full]
        share = (sum(size.values()) - sum(3 * size[s] for s in full)) / sum(weight[s] for s in rest)
        over = {s for s in rest if weight[s] * share > 3 * size[s]}
        if not over:
            break
        full |= over
    for s in weight:
        assert abs(target[s] - (3 * size[s] if s in full else weight[s] * share)) < 1e-6 * target[s]
    assert all(abs(taken[s] - target[s]) <= 70 for s in ("big", "mid", None))
    assert mixing.mix(docs.where("false")).count() == 0


def test_ranges_of_a_mix_are_even_and_in_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 500)
    drawn = "-ln((shiftrightunsigned(xxhash64(id), 12) + 0.5) / pow(2D, 52))"
    for quality in ("0.1D", "0.7D", "if(id % 3 = 0, 0.15D, 0.95D)"):
        sized = spark.range(20_000).selectExpr("if(id % 4 = 0, null, 's') source", f"{quality} quality", f"{drawn} / {quality} `order`")
        ranges = mixing.key_ranges(sized).groupBy("source", "range").agg(
            F.count("*").alias("n"), F.min("order").alias("first"), F.max("order").alias("last")).collect()
        assert max(r.n for r in ranges) <= 1000
        assert sum(r.n for r in ranges) == 20_000
        for source in (None, "s"):
            parts = sorted((r.range, r.first, r.last) for r in ranges if r.source == source)
            assert all(a[2] <= b[1] for a, b in zip(parts, parts[1:]))


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    texts = [prose(i, 150) for i in range(60)]
    item = prose(500, 40)
    texts += ["junk", texts[3], changed(texts[4], 80), prose(70, 100) + "\n" + item, *odd_texts()]
    documents(spark, texts, langs=["en"] * len(texts)).selectExpr(
        "doc_id", "text", "lang", "source", "cast(length(text) as long) n_chars"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    kept = {r.doc_id for r in docs.collect()}
    assert set(range(60)) <= kept and not kept & {60, 61, 62, 63, 64, 65, 66}
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in mixed.collect()} <= kept
