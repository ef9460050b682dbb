"""Helpers for Catalyst's DataFrame size estimates, which PySpark does not expose."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from patentloom.runtime.scratch import materialize


def is_small(frame: DataFrame) -> bool:
    """Return whether the total input size of ``frame`` is within the broadcast threshold."""
    return _input_bytes(frame) <= _sql_conf(frame).autoBroadcastJoinThreshold()


def will_be_broadcast(frame: DataFrame) -> bool:
    """Return whether the optimizer estimates ``frame`` to be small enough to broadcast."""
    result_bytes = _estimated_bytes(frame._jdf.queryExecution().optimizedPlan())
    return result_bytes <= _sql_conf(frame).autoBroadcastJoinThreshold()


def has_full_scan_parallelism(frame: DataFrame) -> bool:
    """Return whether ``frame`` scans enough files or bytes to give every core a partition."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    has_enough_bytes = (
        _input_bytes(frame) >= num_cores * _sql_conf(frame).filesMaxPartitionBytes()
    )
    return has_enough_bytes or len(frame.inputFiles()) >= num_cores


def is_parquet_table(frame: DataFrame) -> bool:
    """Return whether ``frame`` is a plain Parquet scan, so materializing it would save no work."""
    is_scan = frame._jdf.queryExecution().analyzed().children().isEmpty()
    paths = frame.inputFiles() if is_scan else []
    return bool(paths) and all(path.endswith(".parquet") for path in paths)


def materialize_for_size_stats(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary of a large table to give the planner accurate size statistics.

    If the summary is small enough to broadcast, joining it back avoids shuffling the large table.
    """
    return summary_df if is_small(summary_df) else materialize(summary_df)


def _input_bytes(frame: DataFrame) -> int:
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimated_bytes(leaves.apply(index)) for index in range(leaves.size()))


def _estimated_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _sql_conf(frame: DataFrame) -> JavaObject:
    return frame.sparkSession._jsparkSession.sessionState().conf()
