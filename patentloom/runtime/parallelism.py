"""Concurrency and partitioning helpers for making full use of the cluster's cores."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from patentloom.runtime.sizes import has_full_scan_parallelism

MAX_CONCURRENT_ACTIONS = 8

ROWS_PER_FIXED_PARTITION = 50_000
MIN_FIXED_PARTITIONS = 8

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run one independent Spark action per item concurrently and return the results keyed by item.

    If an action fails, its exception is raised after all other actions have finished.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(copy_context().run, inherit_job_group(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage whose input size does not reflect its cost."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` before expensive per-row work if it would otherwise leave cores idle.

    A large input already uses all cores, so it is returned without a shuffle.
    """
    if has_full_scan_parallelism(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_deterministically(
    df: DataFrame, key: str, estimated_rows: int
) -> DataFrame:
    """Repartition and sort each partition by a unique key, giving the same layout on any cluster.

    MLlib's seeded sampling depends on the partitioning and row order of its input.
    """
    num_partitions = max(
        MIN_FIXED_PARTITIONS, estimated_rows // ROWS_PER_FIXED_PARTITION
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
