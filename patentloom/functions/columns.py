"""Temporary column helpers for DataFrames with arbitrary column names."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(prefix: str, *dfs: DataFrame) -> str:
    """Return a column name that does not collide with any column in the given DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    candidates = (f"_{prefix}{suffix}" for suffix in itertools.count())
    return next(name for name in candidates if name not in existing_names)


def deterministic_row_hash(df: DataFrame) -> Column:
    """Return a row hash for salting keys that is stable across task retries.

    ``rand()``, float sums and collected arrays can change on retry, so they cannot be used. The
    input partition id distinguishes identical rows in different partitions.
    """
    stable_cols = (
        name for name, dtype in df.dtypes if dtype in ("string", "int", "bigint")
    )
    return F.hash(
        F.spark_partition_id(),
        *(f"`{name.replace('`', '``')}`" for name in stable_cols),
    )
