"""Deduplication and top-k selection within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.columns import deterministic_row_hash
from patentloom.runtime.parallelism import task_count


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``. Null keys compare equal.

    Unlike ``dropDuplicates``, the choice is deterministic. Each task partially aggregates its rows
    before the shuffle, so heavily repeated keys do not cause skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    deduped_df = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), order_by).alias("_first")
    )
    return deduped_df.select(
        *(name if name in keys else f"_first.{name}" for name in df.columns)
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    A large group is never shuffled in full to one partition. For ``k`` up to
    ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle. Above
    that, groups are salted and each salt bucket is limited first.
    """
    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        bucket_rank = F.row_number().over(
            Window.partitionBy(*group_cols, "_part").orderBy(*order_by)
        )
        salted_df = df.withColumn(
            "_part", F.pmod(deterministic_row_hash(df), F.lit(task_count(spark)))
        )
        df = (
            salted_df.withColumn("rank", bucket_rank)
            .filter(F.col("rank") <= k)
            .drop("_part")
        )
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
