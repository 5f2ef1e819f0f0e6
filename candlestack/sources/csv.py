"""CSV export and import of the bar and report tables.

Output is a folder of part files with a header and no index column.  Values
round-trip exactly: strings keep blanks, quotes and line breaks, timestamps keep every microsecond, doubles print with
Java's shortest round-trip form, NaN and infinities keep their names and a
null is an empty field.  Reading always uses an explicit schema and fails
on any malformed line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlestack import schemas as S

# Timestamps with microseconds and a numeric UTC offset: 2025-08-14 16:00:00.000000+00:00
FACT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"
# Report timestamps to the second, as the dashboard expects: 2025-08-14 16:00:00+00:00
REPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"
DATE_FORMAT = "yyyy-MM-dd"
# Stands for an empty string while reading, where a null is an empty field.
EMPTY_STRING = "\u0001empty\u0001"


def export_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] | None = None,
    timestamp_format: str = REPORT_TIMESTAMP_FORMAT,
) -> None:
    """Writes ``df`` as a CSV folder with a header, replacing earlier output.

    With ``order_by`` the rows are range-partitioned and sorted, so reading
    the part files in name order gives the published order without funnelling
    the table through one task."""
    out = df.orderBy(*order_by) if order_by else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("timeZone", "UTC")
        .option("timestampFormat", timestamp_format)
        .option("dateFormat", DATE_FORMAT)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    timestamp_format: str = REPORT_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Reads a CSV folder written by :func:`export_csv` with its schema,
    failing fast on any line that does not fit it."""
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timeZone", "UTC")
        .option("timestampFormat", timestamp_format)
        .option("dateFormat", DATE_FORMAT)
        .option("positiveInf", "Infinity")
        .option("negativeInf", "-Infinity")
        .option("escape", '"')
        .option("multiLine", True)
        .option("emptyValue", EMPTY_STRING)
        .csv(path)
    )
    # Only text can be an empty string.
    texts = {f.name for f in schema.fields if f.dataType == T.StringType()}
    return rows.select(
        *[F.when(F.col(c) == EMPTY_STRING, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c)
          for c in rows.columns]
    )


def export_fact_csv(fact: DataFrame, path: str) -> None:
    """Writes the bar table as CSV, keeping microseconds."""
    export_csv(fact.select(*S.FACT_COLUMNS), path, timestamp_format=FACT_TIMESTAMP_FORMAT)


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a bar table CSV folder with the fact schema."""
    return read_csv(spark, path, S.FACT_KLINES, timestamp_format=FACT_TIMESTAMP_FORMAT)
