"""Publishing several tables together, so readers never see old and new mixed.

Each run writes its tables under a new version folder, then appends one row
to a commit log.  A reader takes the newest committed version.  A run that
stops before its commit leaves only an uncommitted folder, which readers
ignore: a rerun simply publishes a complete new version.  Each Spark write
is itself atomic through the output committer, so a commit row is either
there in full or not at all.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.sources.tables import BAR_OPTIONS

COMMITS = "_commits"


def _commit(spark: SparkSession, root: str, version: str, tables: list[str]) -> None:
    row = [(version, time.time_ns(), tables)]
    log = spark.createDataFrame(row, "version string, committed_ns long, tables array<string>")
    log.coalesce(1).write.mode("append").json(f"{root}/{COMMITS}")


def publish_tables(
    spark: SparkSession,
    root: str,
    builders: Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]],
) -> tuple[str, dict[str, DataFrame]]:
    """Writes each table as Parquet under a new version of ``root``, in order,
    then commits the version.  Each builder gets the tables written so far
    (read back from storage, so later tables start from stored data with a
    short lineage) and returns its DataFrame.  Returns the version and the
    written tables."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    written: dict[str, DataFrame] = {}
    for name, build in builders.items():
        path = f"{root}/v={version}/{name}"
        build(written).write.options(**BAR_OPTIONS).mode("errorifexists").parquet(path)
        written[name] = spark.read.parquet(path)
    _commit(spark, root, version, list(builders))
    return version, written


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, or None."""
    try:
        log = spark.read.schema("version string, committed_ns long").json(f"{root}/{COMMITS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = log.agg(F.max_by("version", F.struct("committed_ns", "version"))).first()
    return row[0] if row else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest committed version under ``root``."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed tables under {root}")
    return spark.read.parquet(f"{root}/v={version}/{name}")
