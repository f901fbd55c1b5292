"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.schemas import SOURCE_TABLES

Rows = list[dict]

ADDRESS_CSV_HEADER = "id,customer_id,address,city,province,created_at"

# Force the query plans used for large tables: no broadcast joins, and many tasks.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "8192",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named source table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_TABLES[name].struct))


def make_source_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), SOURCE_TABLES[name].struct
    )


def write_exports(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every source table as a Parquet file. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=100)
    return str(data_dir)


def read_export(data_dir: str, name: str) -> Rows:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_address_file(
    landing_dir: Path, suffix: str, *records: str, header: str = ADDRESS_CSV_HEADER
) -> str:
    """Write an address CSV file and return its name."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"customer_address_{suffix}.csv"
    (landing_dir / file_name).write_bytes(
        "".join(f"{line}\n" for line in (header, *records)).encode()
    )
    return file_name


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples with rounded floats. `columns` selects from DataFrames only."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
