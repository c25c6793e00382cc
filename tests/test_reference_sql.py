"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from ripple.plans import jobs
from ripple.plans.sql import reference_sql
from ripple.sources.tables import SCHEMAS, table_path

from table_helpers import assert_same_rows

SQL = reference_sql()


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    actual = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(sf001, SQL[name])
    assert_same_rows(actual, expected)
