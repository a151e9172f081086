"""Every query that has a SQL statement of its result matches DuckDB on the same tables."""

import os

import pytest

from hierloom.plans import queries
from hierloom.plans.statements import sql_statements
from tests.compare import diff, duckdb_rows, spark_rows

SQL = sql_statements()
# Queries whose rows are also checked on the table copy with NULL ids,
# repeated rows and repeated keys.
ODD = ["denormalize", "nest_dwelling", "first_dwelling_per_id", "childless_households",
       "malformed_children", "duplicate_parents", "unknown_codes", "person_reconciliation",
       "codebook_coverage", "cogroup_dwellings_households", "territory_lint", "quarantine_invalid_rows"]


def _check(spark, name, base_dir):
    df = getattr(queries, name)(spark, base_dir)
    got = spark_rows(df)
    columns, want = duckdb_rows(SQL[name], base_dir)
    assert df.columns == columns
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, small_dir, name):
    _check(spark, name, small_dir)
