"""Named queries that apply the corpus operators to the ``documents`` table.

Each takes a session and the folder holding the tables as Parquet, works on
every document's whole text and returns one row per document unless it says
otherwise.  Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm import (
    decontaminate, language_id, license_scan, line_dedup, mixing, near_duplicates, phrase_graph,
    piece_encoding, quality, repeated_text, secret_scan, token_lengths, whitening,
)
from candlestack.llm.word_grams import words
from candlestack.sources.tables import read_table

MOST_TOKENS = 4096


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repeat counts, distances from the languages, and the verdict."""
    last = ["character_distance", "word_distance"]
    rows = quality.judged_documents(_documents(spark, data_dir)).select("row.doc_id", "quality.*")
    return rows.select(*[c for c in rows.columns if c not in last], *last)


def _spans(found: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _count(found: str, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def text_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings per kind, a digest of those found by pattern, and all spans."""
    docs = _documents(spark, data_dir)
    found = secret_scan.secrets_column(docs, _tokenizer("byte_bpe_50k.tiktoken"))
    rows = docs.select("doc_id", found.alias("found"))
    by_pattern = F.filter("found", lambda s: s["kind"] != "random")
    return rows.select(
        "doc_id",
        *[_count("found", kind) for kind in secret_scan.KINDS],
        F.sha2(_spans(by_pattern), 256).alias("base_sha256"),
        _spans(F.col("found")).alias("spans"),
    )


def text_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens, and whether a text exceeds a context of ``MOST_TOKENS``."""
    docs = _documents(spark, data_dir)
    tokens = token_lengths.token_count_column(docs, _tokenizer("piece_bpe_32k.model"))
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.mix(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each text, learnt from the labelled documents outside a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _documents(spark, data_dir)
    samples = language_id.language_samples(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), language_id.language_column(samples).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and how much of it."""
    return decontaminate.contained_items(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def text_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of each text: how many, where, and their labels."""
    docs = _documents(spark, data_dir)
    places = license_scan.scan(docs)
    phrase = F.col("exact")
    found = places.groupBy(F.col("doc_id").alias("found_in"), F.col("text_hash").alias("found_hash")).agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("found").alias("score"),
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.size(words("text")).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_in")) & (F.col("hash") == F.col("found_hash"))
    return rows.join(found, same, "left").select(
        "doc_id", "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest document."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir)).select("doc_id", "group")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines removed from each document as later repeats, and a digest of what is left."""
    return line_dedup.dedup_lines(_documents(spark, data_dir)).select(
        "doc_id", F.col("removed_lines").cast("long"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("kept_bytes"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because an earlier one has them, and a digest of the rest."""
    rows = repeated_text.remove_repeats(_documents(spark, data_dir))
    return rows.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrase_graph.collocations(_documents(spark, data_dir)).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each text with digests of their ids and of the text decoded from them."""
    model = _tokenizer("piece_bpe_32k.model")
    both = _documents(spark, data_dir).select("doc_id", piece_encoding.round_trip_column(spark, model).alias("both"))
    return both.select(
        "doc_id", (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.ids", 256).alias("ids_sha256"), F.sha2("both.text", 256).alias("decoded_sha256"),
    )


def white_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of each embedding, whitened; one row for each."""
    # The exact deviation outgrows a long with some millions of vectors; then only the last column has it.
    return whitening.whiten(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", "component", "n", F.expr("try_cast(exact_deviation as bigint)").alias("deviation"),
        "whitened", "explained", "identity_error", "exact_deviation",
    )
