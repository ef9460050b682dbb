"""Approximate queries that use mergeable sketches at the cost of a small, known error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators.analytics import estimates
from patentloom.runtime.scratch import new_scratch_path
from patentloom.sources.commits import CommitLog
from patentloom.sources.datasets import open_tables


def approx_active_inventors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an inventor sketch per year and section, then estimate distinct counts from them."""
    with CommitLog(
        spark, output_dir or new_scratch_path(spark, "sketches")
    ).commit() as commit_dir:
        estimates.active_inventor_sketches(open_tables(spark, data_dir)).write.parquet(
            commit_dir
        )
    return estimates.estimate_active_inventors(spark.read.parquet(commit_dir))


def approx_portfolio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of patents per inventor in each country."""
    return estimates.portfolio_quantiles(open_tables(spark, data_dir))
