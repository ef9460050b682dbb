"""Unions and row counts across multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_counts(dfs: Mapping[str, DataFrame], *group_cols: str) -> DataFrame:
    """Return one row-count column per named DataFrame, per group or as a single row."""
    tagged = (
        df.select(*group_cols, F.lit(name).alias("_of")) for name, df in dfs.items()
    )
    counts = (F.count_if(F.col("_of") == name).alias(name) for name in dfs)
    return union_all(tagged).groupBy(*group_cols).agg(*counts)
