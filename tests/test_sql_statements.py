"""Tests comparing each query that has a SQL statement with DuckDB's result on the sample data."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from tablewright.queries import discover_queries
from tablewright.queries.sql import render_statement, list_statement_names


@pytest.fixture(scope="module")
def folder(sample_root):
    return sample_root / "sf0.01"


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for table in folder.glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        yield connection


def collect_normalized_rows(table: pa.Table) -> Counter:
    """Return the rows as a multiset, rounding floats to ignore precision noise. Text, including JSON, is unchanged."""
    return Counter(
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


@pytest.mark.parametrize(
    "name", sorted(list_statement_names() & discover_queries().keys())
)
def test_query_matches_duckdb_result(spark, folder, database, name):
    spark_result = discover_queries()[name](spark, str(folder)).toArrow()
    duckdb_result = pa.table(database.sql(render_statement(name))).cast(
        spark_result.schema
    )
    actual = collect_normalized_rows(spark_result)
    expected = collect_normalized_rows(duckdb_result)
    assert expected
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
