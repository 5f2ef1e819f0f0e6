"""Small invented documents for the corpus operators' tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, id int, `text hash` string, position int"
WORDS = {
    "en": "the river and old stone house by green hills where people walk with dogs every morning".split(),
    "de": "der fluss und das alte steinhaus bei grünen hügeln wo leute jeden morgen spazieren gehen".split(),
}


def prose(seed: int, n_words: int, lang: str = "en", per_line: int = 9) -> str:
    """Sentences of words made from those of a language, different for every seed."""
    rng = random.Random(seed)
    made = [rng.choice(WORDS[lang]) + (rng.choice(WORDS[lang])[:3] if rng.random() < 0.6 else "") for _ in range(n_words)]
    return "\n".join(" ".join(made[i : i + per_line]) + "." for i in range(0, n_words, per_line))


def changed(text: str, every: int) -> str:
    """The text with a new word in place of every so many."""
    words = text.split(" ")
    words[every // 2 :: every] = [f"new{i}" for i in range(len(words[every // 2 :: every]))]
    return " ".join(words)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one very long and some repeated texts."""
    return [None, "", " \n\t ", "x", "ß" * 70, "a" * 300, prose(900, 30_000), "\x00 zero", "same words here", "same words here"]


def documents(spark, texts, langs=None, sources=None):
    """One row per text, with other columns whose names the operators use inside."""
    n = len(texts)
    langs, sources = langs or [None] * n, sources or ["s"] * n
    rows = [(i, t, langs[i], sources[i], 7, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
