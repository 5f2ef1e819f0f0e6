"""A training corpus from raw documents, in five stages.

Each stage reads what the one before it wrote:

1. documents of poor or odd text go;
2. runs of lines that stood in an earlier document go, but not those of its near copies;
3. of each group of near copies one document stays;
4. documents that hold a test item of the ``benchmark`` table go;
5. sources are mixed to their target weights: ``copies`` says how often the
   mix holds a document, and those it doesn't hold go.

Run it with ``run(spark, folder)`` on a folder that holds ``documents`` and
``benchmark`` as Parquet.  Stage outputs lie in the folder that
``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm import decontaminate, line_dedup, mixing, near_duplicates, quality
from candlestack.sources.tables import read_table
from candlestack.sources.workspace import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one has; one that has no
    other lines goes.

    Near copies of one document lose no lines to each other.  What is left of them would
    look like a text of its own, and the next stage removes them whole."""
    families = near_duplicates.families(near_duplicates.near_duplicates(docs))
    return line_dedup.keep_other_lines(docs, families)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no test item."""
    leaks = decontaminate.contained_items(docs, read_table(spark, data_dir, "benchmark"))
    found = stored(leaks.select(F.col("doc_id").alias("leaking")).distinct(), "leaking-documents")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["leaking"]), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix, with ``copies``."""
    return mixing.keep_mixed(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_test_items),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one keeps."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
