"""Every query with a SQL statement gives the same rows in Spark and DuckDB.

Runs on the smallest sample, on the sample with nulls, repeats and repeated
keys, and on the 0.01 sample.  Floating results are compared to a relative
1e-9, since the two engines sum in different orders.
"""

from __future__ import annotations

import pytest

from candlestack import queries as Q
from candlestack.sql_statements import STATEMENTS_BY_QUERY
from tests.frames import assert_same_rows, duck_connection, duck_rows, spark_rows

ORDERED = {"ordered_preview_daily", "ordered_preview_events", "report_event_table"}
FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS_BY_QUERY))
def test_query_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    df = getattr(Q, name)(spark, path)
    cols, expected = duck_rows(duck_connection(path), STATEMENTS_BY_QUERY[name])
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, ordered=name in ORDERED)
