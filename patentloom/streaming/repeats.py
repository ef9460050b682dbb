"""Helpers for streaming deduplication.

On a stream, ``dropDuplicates`` shuffles every duplicate of a row to the same task. An update-mode
aggregation combines duplicates map-side first, and its state can track when each key was first
seen. A batch is identified by its timestamp, which Spark records in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL_TIME_COLUMN = "arrival"


def with_arrival_time(df: DataFrame) -> DataFrame:
    """Add the timestamp of each row's micro-batch."""
    return df.withColumn(ARRIVAL_TIME_COLUMN, F.current_timestamp())


def is_new(condition: Column | None = None) -> Column:
    """Return an aggregate that is true if the group's first (matching) row is in this batch."""
    arrival = (
        F.col(ARRIVAL_TIME_COLUMN)
        if condition is None
        else F.when(condition, F.col(ARRIVAL_TIME_COLUMN))
    )
    return F.min(arrival) == F.max(ARRIVAL_TIME_COLUMN)
