"""Tests for the generic relational operators on skewed data."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patentloom.operators.relational import joins, sampling
from patentloom.operators.relational.components import connected_components
from patentloom.operators.relational.dedup import keep_first, top_per_group
from patentloom.operators.relational.joins import (
    HotKeys,
    join_many_to_many,
    left_join_many,
    skew_join,
)
from patentloom.operators.relational.ordering import (
    number_rows,
    with_offsets,
    with_previous,
)
from patentloom.operators.relational.pairs import count_cooccurrences, build_pair_tiles
from patentloom.operators.relational.sampling import stratified_sample
from patentloom.runtime.sizes import is_small
from tests import brute_force
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and a sixth have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 500 END")
    return spark.range(6_000, numPartitions=24).select(
        key.alias("key"), F.when(key != 0, F.col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_builtin_join(spark, as_if_large, skewed, how):
    dimension_df = make_df(
        spark, "key int, name string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    assert collect_sorted_rows(
        skew_join(skewed, dimension_df, "key", how)
    ) == collect_sorted_rows(skewed.join(dimension_df, "key", how))


def test_skew_join_spreads_hot_key_across_partitions(spark, as_if_large, skewed):
    joined_df = skew_join(skewed, spark.range(500).toDF("key"), "key", "left")
    partition_sizes = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 6_000 / 4


def test_many_to_many_join_handles_skew_on_both_sides(spark, as_if_large, skewed):
    right_df = spark.range(60).selectExpr(
        "if(id < 20, 0, id % 5) AS key", "id AS other"
    )
    joined_df = join_many_to_many(
        skewed, right_df, "key", HotKeys(skewed, "key"), HotKeys(right_df, "key")
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key")
    )
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count") / F.sum("count")).first()[0] < 1 / 4


def test_salted_left_join_adds_no_spurious_null_rows(spark, as_if_large, skewed):
    right_df = make_df(
        spark, "key bigint, other int", [(0, 1), (0, 1), (2, 2), (None, 3)]
    )
    upstream_df = right_df.union(make_df(spark, "key bigint, other int", [(4, 0)]))
    joined_df = left_join_many(
        skewed, right_df, "key", HotKeys(skewed, "key"), HotKeys(upstream_df, "key")
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key", "left")
    )


def test_is_small_requires_known_input_size(spark):
    assert is_small(spark.range(1_000))
    assert not is_small(spark.range(10**9).filter("id < 5"))
    assert not is_small(spark.createDataFrame([(1,)], "id int"))


def test_keep_first_returns_entire_first_row_per_key(spark):
    df = make_df(
        spark,
        "at int, key string, value string",
        [(2, None, "late"), (1, None), (3, "k", "x")],
    )
    assert collect_sorted_rows(keep_first(df, ["key"], "at")) == [
        (1, None, None),
        (3, "k", "x"),
    ]


def test_number_rows_matches_global_row_number(spark, as_if_large):
    df = spark.range(3_000).selectExpr("id", "if(id % 2 = 0, 0, id % 7) AS tier")
    order_by = [F.desc("tier"), "id"]
    expected_df = df.withColumn("n", F.row_number().over(Window.orderBy(*order_by)))
    assert collect_sorted_rows(number_rows(df, order_by, "n")) == collect_sorted_rows(
        expected_df
    )


def test_with_previous_matches_lag_across_partitions(spark, as_if_large):
    df = spark.range(3_000).selectExpr("id", "if(id % 2 = 0, 5, id % 11) AS owner")
    actual_df = with_previous(df, "owner", ["id"]).select("id", "previous.id")
    expected_df = df.select(
        "id", F.lag("id").over(Window.partitionBy("owner").orderBy("id"))
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_cooccurrence_counts_are_exact_for_large_groups(spark):
    rng = random.Random(2)
    groups = [
        sorted(rng.sample(range(60), size)) for size in [55, 40, 9, 1, *[2, 3] * 30]
    ] * 2
    members_df = make_df(
        spark,
        "g int, item int",
        [(g, i) for g, items in enumerate(groups) for i in items],
    )
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    item_counts = Counter(item for items in groups for item in items)
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
    )
    assert (
        collect_sorted_rows(
            count_cooccurrences(build_pair_tiles(members_df, "g", "item", block_size=4))
        )
        == expected
    )


def test_pair_tiles_split_large_groups(spark):
    members_df = spark.range(2_000).selectExpr("0 AS g", "id AS item")
    assert (
        build_pair_tiles(members_df, "g", "item", 100)
        .agg(F.max(F.size("left")))
        .first()[0]
        < 150
    )


def test_connected_components_handles_long_chain_star_and_isolated_nodes(
    spark, as_if_large
):
    chain_edges = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(300)]
    edges = (
        chain_edges
        + [("hub", f"a{n}") for n in range(200)]
        + [("x", "x"), ("y", "z"), ("z", "y")]
    )
    nodes = {node for edge in edges for node in edge} | {"alone"}
    actual_df = connected_components(
        make_df(spark, "id string", [(node,) for node in nodes]),
        "id",
        make_df(spark, "a string, b string", edges),
    )
    assert dict(actual_df.collect()) == brute_force.components(nodes, edges)


def make_strata_df(spark, *sizes):
    rows = [
        (year, f"{year}-{n:05d}")
        for year, size in enumerate(sizes)
        for n in range(size)
    ]
    return make_df(spark, "year int, id string", [*rows, (None, "undated")])


@pytest.mark.parametrize(
    ("cap", "sizes"),
    [(9, [3, 3, 1]), (2, [1, 1, 1]), (20, [6, 6, 1]), (21, [10, 10, 1])],
)
def test_stratified_sample_uses_equal_quotas_without_reallocation(spark, cap, sizes):
    sample_df = stratified_sample(make_strata_df(spark, 10, 10, 1), "year", "id", cap)
    assert collect_sorted_rows(sample_df.groupBy("year").count()) == list(
        enumerate(sizes)
    )


def test_stratified_sample_is_uniform_and_depends_only_on_seed(spark, monkeypatch):
    df = make_strata_df(spark, 6_000, 1_000, 20)
    sample = collect_sorted_rows(stratified_sample(df, "year", "id", 3_000))
    assert Counter(year for year, _ in sample) == {0: 1_000, 1: 1_000, 2: 20}
    assert abs(sum(key < "0-03000" for _, key in sample) - 500) <= 3 * math.sqrt(1_000)

    monkeypatch.setattr(sampling, "ROWS_PER_BAND", 7)
    assert (
        collect_sorted_rows(stratified_sample(df.repartition(5), "year", "id", 3_000))
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(df, "year", "id", 3_000, seed=1))
        != sample
    )


def test_with_offsets_computes_exclusive_prefix_sum(spark, as_if_large):
    df = spark.range(2_000).select("id", (F.col("id") % 5).alias("size"))
    actual_df = with_offsets(df, [F.desc("id")], "size", "start").drop("size")
    assert collect_sorted_rows(actual_df) == [
        (n, sum(x % 5 for x in range(n + 1, 2_000))) for n in range(2_000)
    ]


def test_top_per_group_handles_large_limit(spark):
    df = spark.range(30_000).withColumn("group", F.col("id") % 2)
    top_df = top_per_group(df, ["group"], ["id"], 1_500)
    assert collect_sorted_rows(top_df) == [(n, n % 2, n // 2 + 1) for n in range(3_000)]


@pytest.mark.parametrize("most_listed", [0, 10])
def test_key_filters_match_semi_and_anti_joins(
    spark, as_if_large, skewed, monkeypatch, most_listed
):
    monkeypatch.setattr(joins, "MOST_LISTED_KEYS", most_listed)
    monkeypatch.setattr(joins, "KEY_FILTER_WORDS", 1)
    keys_df = make_df(spark, "key bigint", [(0,), (2,), (2,), (None,), (-1,)])
    for filter_fn, how in (
        (joins.with_keys, "left_semi"),
        (joins.without_keys, "left_anti"),
    ):
        assert collect_sorted_rows(filter_fn(skewed, keys_df)) == collect_sorted_rows(
            skewed.join(keys_df, "key", how)[skewed.columns]
        )
