"""Salted joins of aggregates back to their source rows, without a separate pass to detect skew.

Each row gets one of 64 salts. During aggregation, a 64-bit mask records the salts present in each
group, and the aggregate row is replicated only for those. A hot key is thus split into 64 buckets,
which adaptive query execution can split further, while a single-row group is not replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64


def with_salt(df: DataFrame, unique_col: str) -> DataFrame:
    """Add a ``salt`` by hashing a column that distinguishes the rows within a group."""
    return df.withColumn("salt", F.pmod(F.hash(unique_col), F.lit(NUM_SALTS)))


def salt_bitmask() -> Column:
    """Return the ``salts`` aggregate, a bitmask of the salts present in the group."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def join_salted(
    salted_df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join rows from :func:`with_salt` to a summary that includes :func:`salt_bitmask`."""
    used_salts = F.expr(
        f"filter(sequence(0, {NUM_SALTS - 1}), salt -> getbit(salts, salt) = 1)"
    )
    replicated_df = summary_df.withColumn("salt", F.explode(used_salts))
    return salted_df.join(replicated_df, [*join_keys, "salt"]).drop("salt", "salts")
