"""Joins that preserve parallelism under key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.columns import deterministic_row_hash, unique_column_name
from patentloom.runtime.parallelism import task_count
from patentloom.runtime.scratch import materialize
from patentloom.runtime.sizes import is_small, will_be_broadcast

# Only the most frequent keys are salted. Adaptive query execution handles any milder skew.
MOST_HOT_KEYS = 100
# Salt buckets are sized so that this many add up to the average number of rows per task.
PARTS_PER_TASK = 4
# Maximum number of keys to inline as literals in a filter, which avoids a join.
MOST_LISTED_KEYS = 1_000
# Size, in 64-bit words, of the bitset filter used when a key set is too large to broadcast.
KEY_FILTER_WORDS = 1 << 20


class HotKeys:
    """Keys that account for a large share of a table's rows, detected lazily in one pass.

    Args:
        rows: The table, or a cheaper one with a similar key distribution.
        keys: The key columns.
        weight: The row count of each key, if ``rows`` is already aggregated to one row per key.
    """

    def __init__(
        self, rows: DataFrame, *keys: str, weight: Column | None = None
    ) -> None:
        self._rows = rows
        self._keys = keys
        self._weight = weight

    @cached_property
    def parts(self) -> Column | None:
        """The number of salt buckets for a row's key (1 unless hot), or ``None`` if no key is hot."""
        digest = F.xxhash64(*(F.col(key).cast("string") for key in self._keys))
        total_buckets = PARTS_PER_TASK * task_count(self._rows.sparkSession)
        map_entries = [
            f"{key}L, {math.ceil(share * total_buckets)}"
            for key, share in self._largest_shares(digest).collect()
            if share * total_buckets > 1
        ]
        if not map_entries:
            return None
        return F.coalesce(F.expr(f"map({', '.join(map_entries)})")[digest], F.lit(1))

    def _largest_shares(self, digest: Column) -> DataFrame:
        if self._weight is not None:
            share = self._weight / self._rows.agg(F.sum(self._weight)).scalar()
            top_keys = self._rows.orderBy(self._weight.desc()).limit(MOST_HOT_KEYS)
            return top_keys.select(digest, share)
        summary = self._rows.select(digest.alias("key")).agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k(key, {MOST_HOT_KEYS})").alias("top"),
        )
        return summary.select("total", F.inline("top")).selectExpr(
            "item", "count / total"
        )


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` without sending all rows of a hot key to one task.

    Uses a plain join if ``facts`` is small or Spark will broadcast the dimension. Otherwise, rows
    with hot keys are salted, and only the dimension rows for those keys are replicated.

    Args:
        facts: The potentially skewed side, with any number of rows per key.
        dimension: The side with few rows per key.
        on: Join key column names, the same on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        hot: Optional hot keys, useful when shared by several joins or cheaper to detect upstream
            of ``facts``. They affect only performance, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_small(facts) or will_be_broadcast(dimension):
        return facts.join(dimension, join_keys, how)
    facts, dimension, salt_cols = _salt_hot_keys(
        facts, dimension, hot or HotKeys(facts, *join_keys), "salt"
    )
    return facts.join(dimension, join_keys + salt_cols, how).drop(*salt_cols)


def sparse_skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a :func:`skew_join` optimised for low match rates; most unmatched rows skip the shuffle.

    Both sides are read several times, so they should be cheap to compute.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_small(facts) or will_be_broadcast(dimension):
        return skew_join(facts, dimension, join_keys, how)
    candidates, unmatched_df = _split_by_bitset(facts, dimension.select(*join_keys))
    joined_df = skew_join(candidates, dimension, join_keys, how, hot)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep all rows that match ``keys`` without shuffling them. May include false positives."""
    if is_small(rows):
        return rows
    if will_be_broadcast(keys):
        return rows.join(keys, keys.columns, "left_semi").select(rows.columns)
    return _split_by_bitset(rows, keys)[0]


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to a comparatively small set of ``keys``.

    If the keys are too large to broadcast, they are hashed into a bitset of bounded size, and only
    the rows that pass this filter are materialized and shuffled.
    """
    candidates = rows
    if not is_small(rows) and not will_be_broadcast(keys):
        candidates = materialize(prefilter_by_keys(rows, keys))
    return skew_join(candidates, keys, keys.columns, "left_semi").select(rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to ``keys``, optimised for a small or empty key set."""
    digest = F.xxhash64(*keys.columns)
    key_json = F.to_json(F.struct(*keys.columns))
    collected_keys = keys.dropna().select(digest, key_json).take(MOST_LISTED_KEYS + 1)
    if len(collected_keys) > MOST_LISTED_KEYS:
        return skew_join(rows, keys, keys.columns, "left_anti").select(rows.columns)
    if not collected_keys:
        return rows
    # The hash check short-circuits the much more expensive JSON comparison for nearly all rows.
    digests, json_values = zip(*collected_keys, strict=True)
    return rows.filter(~(digest.isin(*digests) & key_json.isin(*json_values)))


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: str, left_hot: HotKeys, right_hot: HotKeys
) -> DataFrame:
    """Inner join two tables that may have hot keys on either or both sides."""
    if is_small(left) and is_small(right):
        return left.join(right, on)
    return _salted_join(left, right, on, "inner", left_hot, right_hot)


def left_join_many(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_hot: HotKeys | None,
    right_hot: HotKeys,
) -> DataFrame:
    """Left join two tables, also handling right-side hot keys, which Spark itself cannot split.

    Pass ``None`` for ``left_hot`` if the keys of ``left`` are unique.
    """
    if is_small(left) and is_small(right):
        return left.join(right, on, "left")
    right = right.filter(F.col(on).isNotNull())
    if right_hot.parts is None:
        return _salted_join(left, right, on, "left", left_hot, right_hot)
    # Emit a null-padded row only when a key has no match at all, not for each unmatched salt bucket.
    is_hot = right_hot.parts > 1
    flagged_right = right.withColumn("_matched", F.lit(True))
    joined_df = _salted_join(left, flagged_right, on, "left", left_hot, right_hot)
    matched_keys = F.broadcast(right.filter(is_hot).select(on).distinct())
    unmatched_df = left.filter(is_hot).join(matched_keys, on, "left_anti")
    filtered_df = joined_df.filter(F.col("_matched") | ~is_hot).drop("_matched")
    return filtered_df.unionByName(unmatched_df, allowMissingColumns=True)


def _split_by_bitset(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a broadcast key bitset."""
    word_col = unique_column_name("word", rows)
    bits_col = unique_column_name("bits", rows)
    digest = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(digest, 6), F.lit(KEY_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), digest.bitwiseAND(63).cast("int")
    )
    bitset = F.broadcast(
        keys.groupBy(word_index.alias(word_col)).agg(F.bit_or(bit_mask).alias(bits_col))
    )
    joined_df = rows.withColumn(word_col, word_index).join(bitset, word_col, "left")
    might_match = F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).drop(word_col, bits_col), joined_df.filter(
        ~might_match
    ).drop(word_col, bits_col)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str,
    left_hot: HotKeys | None,
    right_hot: HotKeys,
) -> DataFrame:
    left, right, left_salt = _salt_hot_keys(left, right, left_hot, "left_salt")
    right, left, right_salt = _salt_hot_keys(right, left, right_hot, "right_salt")
    return left.join(right, [on, *left_salt, *right_salt], how).drop(
        *left_salt, *right_salt
    )


def _salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, hot: HotKeys | None, salt_col: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the skewed side's hot keys and replicate the other side's rows for each salt value."""
    if hot is None or hot.parts is None:
        return skewed_df, other_df, []
    salt_col = unique_column_name(salt_col, skewed_df, other_df)
    salt = F.pmod(deterministic_row_hash(skewed_df), hot.parts)
    all_salts = F.explode(F.sequence(F.lit(0), hot.parts - 1))
    return (
        skewed_df.withColumn(salt_col, salt),
        other_df.withColumn(salt_col, all_salts),
        [salt_col],
    )
