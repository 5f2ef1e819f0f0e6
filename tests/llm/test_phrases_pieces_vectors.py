"""Phrases, tokenizer round trips and whitened vectors against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from candlestack.llm import phrase_graph, piece_encoding, queries, whitening
from tests.llm.corpus import documents, odd_texts
from tests.test_plans import plan_text

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def plain_collocations(rows, longest, least, best):
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, totals, found = Counter(), Counter(), defaultdict(list)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(small)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, words), a in phrases.items():
        for inner in {words[i:j] for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {words}:
            longer[lang, inner] = max(longer[lang, inner], a)
    for (lang, words), a in phrases.items():
        if 100 * longer[lang, words] >= 80 * a:
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, all_found in found.items()
        for i, (score, a, phrase, l, r) in enumerate(sorted(all_found)[:best])
    }


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choice(["Red ", "fox ", "ran\t", "home ", " by", " the  ", "sea, ", ". ", "\n", "É "]) for _ in range(60))
        for _ in range(150)
    ]
    texts += ["the red fox ran home"] * 40 + odd_texts()
    langs = [[None, "en", "de"][i % 3] for i in range(len(texts))]
    docs = documents(spark, texts, langs)
    for longest, least, best in ((4, 30, 2000), (3, 5, 7), (2, 1, 50)):
        found = phrase_graph.collocations(docs, longest=longest, least=least, best=best).collect()
        assert {tuple(row) for row in found} == plain_collocations(list(zip(texts, langs)), longest, least, best)
        assert found


def test_collocations_of_nothing(spark):
    assert phrase_graph.collocations(documents(spark, [None, "", " ,, "])).count() == 0
    assert phrase_graph.collocations(documents(spark, ["a"]).limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_equal_those_of_the_library(spark, tokenizer):
    rng = random.Random(3)
    letters = "aeiou tnrsdiAB▁\n\t0=19ßé漢字𐍈"
    texts = odd_texts() + ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(400)]
    texts += ["  two  blanks ", "▁", " " * 500 + "x", "ab" * 3000, "didididi", "<s></s><0x41>", "thequickbrownfox" * 300]
    ids = documents(spark, texts).select("doc_id", piece_encoding.encoded_column(spark, MODEL).alias("ids"))
    rows = ids.select(
        "doc_id", "ids", piece_encoding.decoded_column(spark, MODEL).alias("text"),
        piece_encoding.packed_column().alias("packed"),
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        wanted = tokenizer.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.ids == wanted
        assert row.text == tokenizer.decode(wanted)
        assert row.packed == np.array(wanted, "<u4").tobytes()


def test_round_trips_encode_each_text_once(spark, tokenizer, tmp_path):
    texts = [*odd_texts(), None, "", "  two  blanks ", "漢字 𐍈 <s>"]
    documents(spark, texts).write.parquet(f"file:{tmp_path}/documents.parquet")
    found = queries.text_round_trip(spark, f"file:{tmp_path}")
    evaluated = re.findall(r"^Arguments: \[(.*pythonUDF.*)", plan_text(found), re.MULTILINE)
    assert len(evaluated) == 1 and evaluated[0].count("(text#") == 1
    for row in found.collect():
        wanted = tokenizer.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(wanted)
        assert row.ids_sha256 == hashlib.sha256(np.array(wanted, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(tokenizer.decode(wanted).encode()).hexdigest()


def test_words_merge_alike_in_rounds_and_one_by_one():
    v = piece_encoding.vocabulary(MODEL)
    for word in ("▁international", "▁misunderstandings", "▁aaaaaaa", "▁Straßenbahnhaltestelle"):
        symbols = v.symbol_of[[ord(c) for c in word]]
        merged, _, doubtful = piece_encoding.merged_in_rounds(v, symbols, np.zeros(len(symbols), int))
        if not len(doubtful):
            assert merged.tolist() == piece_encoding.merged_one_by_one(v, symbols.tolist())


def test_any_ids_decode_as_by_the_library(spark, tokenizer):
    rng = random.Random(8)
    lists = [[], [1, 2], [0, 264], [200, 201, 264], [35, 264], [2, 1, 28705, 28705]]
    lists += [[rng.randrange(tokenizer.get_piece_size()) for _ in range(20)] for _ in range(50)]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate([*lists, None])], "n int, ids array<int>")
    found = {r.n: r.text for r in rows.select("n", piece_encoding.decoded_column(spark, MODEL).alias("text")).collect()}
    assert found == {i: tokenizer.decode(x) for i, x in enumerate(lists)} | {len(lists): None}


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(rows)], "vec_id int, embedding array<double>, n int, key string")


def test_whitened_vectors_are_white_and_equal_numpy(spark):
    rng = np.random.default_rng(4)
    good = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 0.3
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12, [1.0, 2.0]]
    rows = whitening.whiten(vectors(spark, [*good.tolist(), *odd, good[0].tolist()]), components=5).collect()
    fit = np.floor(np.vstack([good, good[:1]]) * 1024) + 100_000
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    wanted = (fit - fit.mean(0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    deviations = ((len(fit) * fit - fit.sum(0)) ** 2).sum(1)
    assert len(rows) == 301 * 5
    for row in rows:
        i = row.vec_id if row.vec_id < 300 else 300
        assert abs(abs(row.whitened) - abs(wanted[i, row.component - 1])) < 1e-9
        assert int(row.exact_deviation) == int(deviations[i])
        assert row.n == 301 and row.identity_error < 1e-9
        assert abs(row.explained - values[::-1][row.component - 1] / values.sum()) < 1e-9


def test_whitening_of_vectors_that_do_not_vary(spark):
    rows = whitening.whiten(vectors(spark, [[1.0, 2.0, 3.0], [1.0, 2.0, 4.0]])).orderBy("vec_id", "component").collect()
    assert [(r.component, r.whitened is None, round(r.explained, 6)) for r in rows[:3]] == [(1, False, 1), (2, True, 0), (3, True, 0)]
    alone = whitening.whiten(vectors(spark, [[1.0, 2.0]])).collect()
    assert [(r.whitened, r.identity_error, r.exact_deviation) for r in alone] == [(None, None, 0)] * 2
    assert whitening.whiten(vectors(spark, [None, []])).count() == 0
