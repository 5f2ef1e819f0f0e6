"""The shared folder where jobs write intermediate and output tables.

On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
executor can reach; it is read from the session, never invented.  Only a
local-mode session without that setting (tests, a laptop) gets a fresh
scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; jobs need a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="candlestack-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes the rows once and reads them back.

    A lost executor then costs no earlier step again, and Spark knows the
    table's size in bytes when it picks how to join it.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
