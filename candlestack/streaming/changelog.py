"""Idempotent changelog sinks for streaming aggregates.

A stateful streaming aggregate in ``update`` mode emits, per micro-batch,
the groups whose value changed.  Each batch is written to its own folder
``batch_id=<n>``, replacing that folder, so a batch that Spark re-runs after
a failure or restart overwrites its own output instead of adding to it.
Progress lives in the query's checkpoint, so a restart neither loses nor
repeats input.  The current table is the newest version of every key.

The changelog grows by one folder per micro-batch, and so would the work of
every reader.  Compaction folds all batches written so far into one
published table with one row per key and records the last batch it folded;
readers then take that table plus only the later batch folders, which the
``batch_id`` partition filter prunes at listing time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from candlestack.sources.table_set import latest_version, publish_tables, read_published

BATCH_COLUMN = "batch_id"
COMPACTED = "current"
FOLDED = "folded_through"


def batch_writer(sink_dir: str, reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """foreachBatch function writing each micro-batch, reduced, to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{sink_dir}/{BATCH_COLUMN}={batch_id}")

    return write


def read_batches(spark: SparkSession, sink_dir: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`batch_writer`, with their batch id; an empty
    table of ``schema`` when nothing was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(sink_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def latest_per_key(
    changes: DataFrame, keys: Sequence[str], keep_batch: bool = False
) -> DataFrame:
    """The row of the newest batch for every key (the current table), with
    its batch id when ``keep_batch``."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    if keep_batch:
        values.append(BATCH_COLUMN)
    newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
    return changes.groupBy(*keys).agg(newest).select(*keys, "_row.*")


def newest_rows(
    spark: SparkSession,
    sink_dir: str,
    keys: Sequence[str],
    schema: T.StructType,
    compact_root: str | None = None,
    keep_batch: bool = False,
) -> DataFrame:
    """The current table: the newest row per key over the compacted table
    under ``compact_root`` (when one is published) and the batches written
    after it; over all batches otherwise."""
    changes = read_batches(spark, sink_dir, schema)
    if compact_root and latest_version(spark, compact_root) is not None:
        through = read_published(spark, compact_root, FOLDED).first()[0]
        base = read_published(spark, compact_root, COMPACTED)
        if through is not None:
            changes = changes.where(F.col(BATCH_COLUMN) > F.lit(through))
        changes = base.unionByName(changes)
    return latest_per_key(changes, keys, keep_batch)


def compact_changelog(
    spark: SparkSession,
    sink_dir: str,
    keys: Sequence[str],
    schema: T.StructType,
    compact_root: str,
) -> str:
    """Folds every batch written so far (and the previous compaction) into
    one table with the newest row per key, published under ``compact_root``
    with the last folded batch id.  Run it while the stream is stopped or
    between its runs.  Returns the published version."""
    current = newest_rows(spark, sink_dir, keys, schema, compact_root, keep_batch=True)
    builders = {
        COMPACTED: lambda _: current,
        FOLDED: lambda done: done[COMPACTED].agg(
            F.max(BATCH_COLUMN).cast("long").alias("through")
        ),
    }
    version, _ = publish_tables(spark, compact_root, builders)
    return version
