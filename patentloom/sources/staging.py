"""Staging area that stores cleaned tables as CSV between the clean and load steps."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model import REQUIRED_TABLES, STAGED_TABLES, TABLE_SPECS
from patentloom.runtime import files
from patentloom.runtime.parallelism import run_concurrently
from patentloom.sources.commits import CommitLog
from patentloom.sources.csv_files import read_csv, write_csv
from patentloom.sources.feeds import MissingColumnError

log = logging.getLogger(__name__)


def write_staged(
    spark: SparkSession, tables: Mapping[str, DataFrame], staging_dir: str
) -> str:
    """Atomically replace the staged tables and return the directory containing ``clean_<table>``."""
    with CommitLog(spark, staging_dir).commit() as commit_dir:
        run_concurrently(
            spark,
            tables,
            lambda name: write_csv(tables[name], f"{commit_dir}/clean_{name}"),
        )
    return commit_dir


def read_staged(spark: SparkSession, staging_dir: str) -> dict[str, DataFrame]:
    """Return the staged tables by name, with columns resolved by header and cast to the schema.

    ``staging_dir`` is either an output location of :func:`write_staged` or a plain directory of
    externally produced ``clean_<table>.csv`` files.
    """
    input_dir = CommitLog(spark, staging_dir).latest() or staging_dir
    entries = set(files.list_names(spark, input_dir))
    paths = {
        name: f"{input_dir}/{entry}"
        for name in STAGED_TABLES
        for entry in (f"clean_{name}.csv", f"clean_{name}")
        if entry in entries
    }
    return run_concurrently(
        spark, paths, lambda name: _cast_to_schema(read_csv(spark, paths[name]), name)
    )


def log_missing_tables(staged_tables: Mapping[str, DataFrame]) -> None:
    """Log missing required tables at WARNING level and missing classifications at INFO level."""
    for name in STAGED_TABLES:
        if name not in staged_tables:
            level = logging.WARNING if name in REQUIRED_TABLES else logging.INFO
            log.log(level, "clean_%s is not staged, so %s will be empty", name, name)


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    schema = TABLE_SPECS[name].schema
    if missing := [column for column in schema.names if column not in df.columns]:
        raise MissingColumnError(f"clean_{name} lacks {', '.join(missing)}")
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
