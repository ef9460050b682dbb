"""Pairwise operations within groups, split into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.runtime.scratch import materialize
from patentloom.runtime.sizes import materialize_for_size_stats

BLOCK_SIZE = 256


def blocks(
    df: DataFrame, group_col: str, item_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Pack each group's distinct items into ``items`` arrays of at most about ``block_size``."""
    assigned = _assign_blocks(df, group_col, item_col, block_size)
    return (
        assigned.groupBy(group_col, "_own")
        .agg(F.collect_list(item_col).alias("items"))
        .drop("_own")
    )


def build_pair_tiles(
    df: DataFrame,
    group_col: str,
    item_col: str,
    block_size: int = BLOCK_SIZE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pack each group's distinct items into tiles so that exactly one row covers each pair.

    A small group is one ``diagonal`` row, which covers the pairs within ``left``. A large group
    is hashed into blocks of about ``block_size`` items: each block is a diagonal row, and each
    pair of blocks is a row that covers the cross product of ``left`` and ``right``. Rows are
    distributed across all tasks. If ``carry`` is given, each item becomes a struct of the item
    and those columns.
    """
    assigned = _assign_blocks(df, group_col, item_col, block_size)
    if carry:
        assigned = assigned.withColumn(item_col, F.struct(item_col, *carry))
    assigned = assigned.withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    )
    is_left = F.col("_own") <= F.col("_other")
    tile_key = [
        F.least("_own", "_other").alias("_low"),
        F.greatest("_own", "_other").alias("_high"),
    ]
    tiles = assigned.groupBy(group_col, *tile_key).agg(
        F.collect_list(F.when(is_left, F.col(item_col))).alias("left"),
        F.collect_list(F.when(~is_left, F.col(item_col))).alias("right"),
    )
    return tiles.select(
        "left", "right", (F.col("_low") == F.col("_high")).alias("diagonal")
    )


def arrays_to_tiles(df: DataFrame, items_col: str) -> DataFrame:
    """Build tiles from a column that holds each group as a short array of distinct items."""
    empty_array = F.slice(items_col, 1, 0)
    return df.select(
        F.col(items_col).alias("left"),
        empty_array.alias("right"),
        F.lit(True).alias("diagonal"),
    )


def count_cooccurrences(tiles: DataFrame) -> DataFrame:
    """Count the tiled groups in which each pair of items co-occurs.

    Returns ``a < b``, the number of groups with both (``joint``), and with each (``with_a``,
    ``with_b``). Groups with the same items are first merged into one weighted row, and pairs are
    aggregated map-side, which avoids shuffling one row per pair and group.
    """
    sorted_sides = (F.sort_array(side).alias(side) for side in ("left", "right"))
    # Diagonal tiles also pair each item with itself, which counts the groups that contain it.
    left_suffix = F.slice("left", F.col("index") + 1, F.size("left"))
    paired_items = F.when(F.col("diagonal"), left_suffix).otherwise(F.col("right"))
    counts = materialize(
        tiles.groupBy(*sorted_sides, "diagonal")
        .count()
        .select("*", F.posexplode("left").alias("index", "one"))
        .select("count", "one", F.explode(paired_items).alias("other"))
        .groupBy(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
        .agg(F.sum("count").alias("joint"))
    )
    pairs = counts.filter("a < b")
    totals = counts.filter("a = b").drop("b")
    for join_key in ("a", "b"):
        pairs = skew_join(
            pairs,
            totals.toDF(join_key, f"with_{join_key}"),
            join_key,
            hot=HotKeys(counts, join_key),
        )
    return pairs.select("a", "b", "joint", "with_a", "with_b")


def _assign_blocks(
    df: DataFrame, group_col: str, item_col: str, block_size: int
) -> DataFrame:
    """Add the group's block count (``_blocks``) and the item's hashed block index (``_own``)."""
    large_groups = materialize_for_size_stats(
        df.groupBy(group_col).count().filter(F.col("count") > block_size)
    )
    num_blocks = F.coalesce(F.ceil(F.col("count") / block_size), F.lit(1))
    hot_keys = HotKeys(large_groups, group_col, weight=F.col("count"))
    return skew_join(df, large_groups, group_col, "left", hot_keys).withColumns(
        {"_blocks": num_blocks, "_own": F.pmod(F.xxhash64(item_col), num_blocks)}
    )
