"""License scan by diagonal voting.

Every pair of neighbouring words in a text is joined with its places in the
license notices.  A notice that stands in a text gives many pairs the same
offset between both places, so pairs vote for offsets.  Offsets next to each
other are merged, since a word more or less shifts the rest of a notice, and a
notice counts as found if enough of it lies close together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlestack.llm.word_grams import positioned_grams, words

# Found only word by word, at every place.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Found with a few words changed, too.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met"
    ),
    "cc": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "gpl-notice": "This work is licensed under the GNU General Public License, version",
    "gpl-program": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation"
    ),
    "mit": "Released under the MIT License",
    "mit-permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction"
    ),
}

# The word that tells a short notice from those of other licenses.  In such a notice any one
# other word may differ.
NAMING_WORDS = {"apache-2.0": "apache", "cc-by-nc": "nc", "mit": "mit"}

GRAM = 2
# Share of a notice's pairs that one offset needs to count, and that all need together.
LEAST_VOTES = 0.2
LEAST_FOUND = 0.8
# Offsets this far apart at most belong to one place.
MOST_SHIFT = 3


def _grams(spark: SparkSession, texts: Mapping[str, str], exact: bool, naming: Mapping[str, str]) -> DataFrame:
    """Places of all word pairs in the given texts, of which there are few.

    ``names`` marks the pairs with the notice's naming word; null if it has none."""
    rows = F.array(*[
        F.struct(F.lit(k).alias("label"), F.lit(v).alias("notice"), F.lit(naming.get(k)).cast("string").alias("naming"))
        for k, v in texts.items()
    ])
    listed = spark.range(1).select(F.inline(rows)).withColumn("named_at", F.array_position(words("notice"), F.col("naming")) - 1)
    grams = positioned_grams(listed, "notice", GRAM).where("gram is not null")
    n_grams = F.count("*").over(Window.partitionBy("label"))
    names = F.col("position").between(F.col("named_at") - 1, F.col("named_at"))
    return grams.select("label", F.lit(exact).alias("exact"), n_grams.cast("int").alias("n_grams"), names.alias("names"),
                        F.col("position").alias("place"), F.col("gram").alias("notice_gram"))


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id",
         phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
         naming: Mapping[str, str] = NAMING_WORDS) -> DataFrame:
    """Places of phrases and notices: ``key``, ``text_hash``, ``label``, ``exact``, ``start``, ``found``.

    ``start`` is the word, from 0, where a phrase or notice begins, and ``found``
    the share of its word pairs that are there, always 1 for phrases (``exact``).  A notice
    counts from a share of ``LEAST_FOUND`` on; one with a word in ``naming`` also if that
    word is there and no more than one other differs.  Phrases and notices need two words or more.  Texts with neither, null and empty ones give no
    rows.  Repeated rows with the same key and text count as one.
    """
    spark = docs.sparkSession
    wanted = _grams(spark, phrases, True, {}).unionByName(_grams(spark, notices, False, naming))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    # The phrases and notices are literals in the code, so their table is always small.
    hits = positioned_grams(rows, "text", GRAM).join(
        F.broadcast(wanted), F.col("gram") == F.col("notice_gram")
    )
    votes = (
        hits.groupBy("key", "text_hash", "label", "exact", "n_grams",
                     (F.col("position") - F.col("place")).alias("offset"))
        .agg(F.collect_set("place").alias("places"), F.bool_or("names").alias("named"))
        .where(F.when(F.col("exact"), F.size("places") == F.col("n_grams"))
               .otherwise(F.size("places") >= LEAST_VOTES * F.col("n_grams")))
    )
    in_text = Window.partitionBy("key", "text_hash", "label").orderBy("offset")
    apart = F.col("exact") | (F.col("offset") - F.lag("offset").over(in_text) > MOST_SHIFT)
    merged = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("nth", F.sum("apart").over(in_text))
        .groupBy("key", "text_hash", "label", "exact", "n_grams", "nth")
        .agg(F.min("offset").alias("start"), F.bool_or("named").alias("named"),
             F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
        .withColumn("found", F.size("places") / F.col("n_grams"))
    )
    # One differing word takes two neighbouring pairs at most.
    missing = F.array_except(F.sequence(F.lit(0), F.col("n_grams") - 1), "places")
    one_word = F.array_max(missing) - F.array_min(missing) <= 1
    enough = (F.col("found") >= LEAST_FOUND) | (F.col("named") & one_word)
    return merged.where(enough).select(
        F.col("key").alias(key), "text_hash", "label", "exact", F.greatest("start", F.lit(0)).alias("start"), "found"
    )
