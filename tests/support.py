"""Helpers shared by the tests."""

from __future__ import annotations

import io
import math
import os
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patentloom.model import TABLE_SPECS, Tables

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def data_dir(scale: str) -> str:
    """Return the directory of the sample dataset for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples, padding short rows with nulls."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from literal rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_warehouse_dfs(
    spark: SparkSession, **rows: Iterable[Sequence]
) -> dict[str, DataFrame]:
    """Create warehouse DataFrames from literal rows, keyed by table name."""
    return {name: make_df(spark, TABLE_SPECS[name].schema, rows[name]) for name in rows}


def make_tables(spark: SparkSession, **rows: Iterable[Sequence]) -> Tables:
    """Create a Tables instance from literal rows; unspecified tables are empty."""
    return Tables.of(spark, make_warehouse_dfs(spark, **rows))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return sorted(collect_rows(df), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that a DataFrame's column names and rows match the result of a DuckDB query."""
    expected = connect_duckdb(folder).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Hashable, Callable[[], object]]
) -> dict[Hashable, Future]:
    """Run tasks concurrently, as small Spark jobs mostly wait. Errors are captured per future."""
    with ThreadPoolExecutor(8) as pool:
        return {
            key: pool.submit(inheritable_thread_target(spark)(task))
            for key, task in tasks.items()
        }


def run_queries_on_folders(
    spark: SparkSession, folders: Mapping[str, str], *queries: Callable
) -> Callable:
    """Run every query on every folder and return a function mapping (query, folder) to rows."""

    def run_query(query: Callable, folder: str) -> list:
        return query(spark, folder).collect()

    tasks = {
        args: partial(run_query, *args) for args in product(queries, folders.values())
    }
    futures = run_concurrently(spark, tasks)
    return lambda query, folder: futures[query, folder].result()


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    """Return the bytes of a ZIP archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


@contextmanager
def session_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _sort_key(row: Sequence) -> list[tuple]:
    return [
        (
            value is not None,
            repr(value) if isinstance(value, list) else value or type(value)(),
        )
        for value in (
            round(cell, 6) if isinstance(cell, float) else cell for cell in row
        )
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
