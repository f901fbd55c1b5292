"""Comparing a result with DuckDB's answer over the documents of a folder."""

import duckdb
from pyspark.sql import DataFrame

from tests.support import to_multiset


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)
