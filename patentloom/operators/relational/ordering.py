"""Row numbering, prefix sums and lag over a sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.runtime.parallelism import task_count
from patentloom.runtime.scratch import materialize

_PARTITION_COL = "_slice"
_ROW_INDEX_COL = "_place"


def first_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int | None
) -> DataFrame:
    """Sort by ``order_by`` and return the first ``n`` rows, or all rows if ``n`` is ``None``."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if n is None else sorted_df.limit(n)


def to_single_partition(df: DataFrame) -> DataFrame:
    """Coalesce a small, already sorted DataFrame to one partition, preserving row order."""
    indexed = df.withColumn(_ROW_INDEX_COL, F.monotonically_increasing_id())
    return indexed.coalesce(1).sortWithinPartitions(_ROW_INDEX_COL).drop(_ROW_INDEX_COL)


def with_position(df: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` column to a small, already sorted DataFrame.

    Runs in a single task; use :func:`number_rows` for tables that grow with the data.
    """
    position = (F.monotonically_increasing_id() + 1).cast("int")
    return to_single_partition(df).select(position.alias("position"), "*")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort into evenly sized range partitions, and add each row's partition id and row index.

    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    index_cols = {
        _PARTITION_COL: F.spark_partition_id(),
        _ROW_INDEX_COL: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(index_cols))


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers in parallel, at any scale. ``order_by`` should have no ties."""
    partitioned = _range_partition_and_sort(df, order_by)
    partition_stats = partitioned.groupBy(_PARTITION_COL).agg(
        F.count("*").alias("size"), F.max(_ROW_INDEX_COL).alias("last")
    )
    cumulative_count = F.sum("size").over(Window.orderBy(_PARTITION_COL))
    partition_offsets = partition_stats.select(
        _PARTITION_COL, (cumulative_count - F.col("last")).alias("_shift")
    )
    row_number = F.col(_ROW_INDEX_COL) + F.col("_shift")
    return partitioned.join(F.broadcast(partition_offsets), _PARTITION_COL).select(
        *df.columns, row_number.alias(output_col)
    )


def with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], size_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size_col`` in sort order, computed in parallel.

    Only one total per partition is broadcast. Rows tied on ``order_by`` should be interchangeable.
    """
    partitioned = _range_partition_and_sort(df, order_by)
    partition_totals = partitioned.groupBy(_PARTITION_COL).agg(
        F.sum(size_col).alias("total")
    )
    preceding_total = F.sum("total").over(Window.orderBy(_PARTITION_COL)) - F.col(
        "total"
    )
    partition_offsets = partition_totals.select(
        _PARTITION_COL, preceding_total.alias("_shift")
    )
    local_offset = F.sum(size_col).over(
        Window.partitionBy(_PARTITION_COL).orderBy(_ROW_INDEX_COL)
    ) - F.col(size_col)
    repartitioned = partitioned.repartitionById(
        task_count(df.sparkSession), _PARTITION_COL
    )
    return repartitioned.join(F.broadcast(partition_offsets), _PARTITION_COL).select(
        *df.columns, (local_offset + F.col("_shift")).alias(output_col)
    )


def with_previous(df: DataFrame, group_col: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of the preceding row of the same group, or null.

    A large group spans several partitions. Each partition receives the last row of the previous
    one, so no task has to sort a whole group as a plain ``lag`` would.
    """
    partitioned = _range_partition_and_sort(df, [group_col, *order_by])
    row_struct = F.struct(*df.columns)
    last_rows = partitioned.groupBy(_PARTITION_COL).agg(
        F.max_by(row_struct, _ROW_INDEX_COL).alias("last")
    )
    boundary_rows = last_rows.select(
        _PARTITION_COL,
        F.lag("last").over(Window.orderBy(_PARTITION_COL)).alias("_handed"),
    )
    local_lag = F.lag(row_struct).over(
        Window.partitionBy(_PARTITION_COL, group_col).orderBy(_ROW_INDEX_COL)
    )
    boundary_lag = F.when(
        F.col("_handed")[group_col].eqNullSafe(F.col(group_col)), F.col("_handed")
    )
    return partitioned.join(F.broadcast(boundary_rows), _PARTITION_COL).select(
        *df.columns, F.coalesce(local_lag, boundary_lag).alias("previous")
    )
