"""Exact stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.draws import uniform
from patentloom.operators.relational.joins import skew_join
from patentloom.runtime.sizes import materialize_for_size_stats
from patentloom.settings import DEFAULT_SEED

# The range of random sort keys is split into bands of about this many rows per stratum.
ROWS_PER_BAND = 10_000


def stratified_sample(
    rows: DataFrame,
    stratum_col: str,
    key: str,
    max_rows: int | None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample an equal quota per stratum, without replacement, if the input exceeds ``max_rows``.

    The quota is ``max_rows // num_strata`` but at least 1. A smaller stratum is kept whole and its
    unused quota is not redistributed. Rows with a null stratum are dropped; ``key`` must be unique.

    Each row gets a random sort key derived from ``key``, and the lowest in each stratum are
    selected. Only the narrow band that contains the threshold is sorted, never a whole stratum.
    """
    rows = rows.filter(F.col(stratum_col).isNotNull())
    if max_rows is None:
        return rows
    stratum_sizes = rows.groupBy(stratum_col).count()
    num_strata, total_rows, max_stratum_size = stratum_sizes.agg(
        F.count("*"), F.sum("count"), F.max("count")
    ).first()
    if not num_strata or total_rows <= max_rows:
        return rows

    sort_key = F.struct(
        uniform(seed, "sample", key).alias("draw"), F.col(key).alias("key")
    )
    keyed_rows = rows.withColumn("_ticket", sort_key)
    thresholds = _sampling_thresholds(
        keyed_rows.select(stratum_col, "_ticket"),
        stratum_col,
        place=max(1, max_rows // num_strata),
        bands=max_stratum_size // ROWS_PER_BAND + 1,
    )
    is_sampled = F.col("_last").isNull() | (F.col("_ticket") <= F.col("_last"))
    return (
        skew_join(
            keyed_rows, materialize_for_size_stats(thresholds), stratum_col, "left"
        )
        .filter(is_sampled)
        .select(*rows.columns)
    )


def _sampling_thresholds(
    sort_keys: DataFrame, stratum_col: str, place: int, bands: int
) -> DataFrame:
    """Return the ``place``-th lowest sort key, as ``_last``, of each stratum with enough rows."""
    banded = sort_keys.withColumn("_band", F.floor(F.col("_ticket.draw") * bands))
    preceding_count = F.sum("count").over(
        Window.partitionBy(stratum_col).orderBy("_band")
    ) - F.col("count")
    threshold_bands = (
        banded.groupBy(stratum_col, "_band")
        .count()
        .withColumn("_wanted", place - preceding_count)
        .filter(F.col("_wanted").between(1, F.col("count")))
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy(stratum_col, "_band").orderBy("_ticket")
    )
    return (
        banded.join(materialize_for_size_stats(threshold_bands), [stratum_col, "_band"])
        .withColumn("_place", rank_in_band)
        .filter(F.col("_place") == F.col("_wanted"))
        .select(stratum_col, F.col("_ticket").alias("_last"))
    )
