"""Distributed suffix array and LCP array construction, and repeat detection across sequences.

All sequences share one global ``position`` index, with at least one unused position between any
two. An unused position acts as a sentinel: it terminates any suffix that reaches it and sorts
before all symbols.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.llm.salting import join_salted, with_salt, salt_bitmask
from patentloom.operators.relational.ordering import number_rows
from patentloom.runtime.parallelism import task_count
from patentloom.runtime.scratch import materialize

# Block sizing: the cap on suffixes per initial block, the target number of blocks per task, and
# the number of blocks whose unresolved suffixes are merged into one block in the next round.
LARGEST_BLOCK = 1 << 18
BLOCKS_PER_TASK = 8
BLOCKS_MERGED = 4096

_UNBOUNDED = np.iinfo(np.int64).max


def suffix_array(symbols_df: DataFrame) -> DataFrame:
    """Sort suffixes by prefix doubling with discarding (Dementiev et al., 2008).

    Pass ``k`` assigns each tied suffix a lexicographic name for its first ``2**k`` symbols, derived
    from its latest name and the names of the suffix ``2**(k - 1)`` positions ahead. Names preserve
    order, so a suffix's list of names is its sort key. A resolved suffix is discarded from the loop
    once no tied suffix depends on it.

    Args:
        symbols_df: One row per ``sequence``, ``position`` and ``symbol``. A symbol that occurs only
            once cannot be part of a repeat, so its position is treated as unused.

    Returns:
        A DataFrame with ``sequence``, ``position``, ``names``, ``occurrences`` (the count of the
        first symbol across all sequences) and a 1-based ``rank``. Ties are broken by position.
    """
    ranked_symbols_df = _rank_by_keys(symbols_df, ["symbol"], least_copies=2)
    level_df = materialize(
        ranked_symbols_df.select(
            "sequence",
            "position",
            F.array("name").alias("names"),
            F.col("copies").alias("occurrences"),
            F.lit(True).alias("tied"),
        )
    )
    resolved_dfs = [level_df.limit(0)]
    prefix_length = 1
    while not level_df.filter("tied").isEmpty():
        level_df = materialize(_double_prefixes(level_df, prefix_length))
        prefix_length *= 2
        resolved_dfs.append(
            level_df.filter(
                ~F.col("tied") & (F.size("names") == prefix_length.bit_length())
            )
        )
    sort_keys_df = reduce(DataFrame.unionByName, resolved_dfs).drop("tied")
    return number_rows(sort_keys_df, ["names", "position"], "rank")


def with_lcp(suffixes_df: DataFrame) -> DataFrame:
    """Compute each :func:`suffix_array` row's longest common prefix (``lcp``) with its predecessor.

    A pair of adjacent suffixes is reducible if advancing both by one position gives another
    adjacent pair, since both matches then end at the same position. Only irreducible pairs are
    compared symbol by symbol, which takes O(n log n) comparisons in total
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors_df = suffixes_df.select(
        (F.col("rank") + 1).alias("rank"),
        F.col("position").alias("other"),
        F.col("names").alias("other_names"),
    )
    # Every name but the last represents a full prefix, so the longest matching one bounds the LCP.
    name_matches = F.zip_with(
        F.slice("names", 1, F.size("names") - 1), "other_names", lambda a, b: a == b
    )
    match_count = F.coalesce(
        F.array_size(F.filter(name_matches, lambda is_match: is_match)), F.lit(0)
    )
    sequence_window = Window.partitionBy("sequence").orderBy(F.desc("position"))
    continues_match = (
        F.lag("position").over(sequence_window) == F.col("position") + 1
    ) & (F.lag("other").over(sequence_window) == F.col("other") + 1)
    pairs_df = materialize(
        suffixes_df.join(predecessors_df, "rank", "left")
        .withColumn("at_least", F.floor(F.pow(2, match_count - 1)))
        .withColumn(
            "reducible",
            F.coalesce(continues_match & (F.col("at_least") > 0), F.lit(False)),
        )
        .withColumn("symbol", F.col("names")[0])
        .drop("names", "other_names")
    )
    irreducible_end = F.when(
        ~F.col("reducible"), F.col("position") + F.coalesce("matched", "at_least")
    )
    match_end = F.last(irreducible_end, ignorenulls=True).over(sequence_window)
    return pairs_df.join(
        _compare_irreducible_pairs(pairs_df), "position", "left"
    ).select(
        "sequence", "position", "rank", (match_end - F.col("position")).alias("lcp")
    )


def longest_earlier_repeats(
    suffixes_df: DataFrame, block_size: int | None = None
) -> DataFrame:
    """Find each :func:`suffix_array` row's longest prefix that also occurs at an earlier position.

    Its length, ``repeat``, is the depth of the deepest LCP interval containing both the suffix and
    an earlier one. Tasks scan the intervals in blocks of consecutive ranks. When an interval
    crosses a block boundary, only its earliest suffix is passed on to a larger block, so an
    interval never has to be collected in one task.
    """
    suffix_count = suffixes_df.count()
    balanced_size = (
        suffix_count // (BLOCKS_PER_TASK * task_count(suffixes_df.sparkSession)) + 1
    )
    ranks_per_block = block_size or min(balanced_size, LARGEST_BLOCK)
    pending_df = with_lcp(suffixes_df).withColumns(
        {
            "lcp_after": F.lit(_UNBOUNDED),
            "repeat": F.lit(0).cast("long"),
            "open": F.lit(True),
        }
    )
    resolved_dfs = []
    while True:
        blocks = pending_df.withColumn(
            "block", F.expr(f"(rank - 1) div {ranks_per_block}")
        ).groupBy("block")
        matched_df = materialize(
            blocks.applyInArrow(_match_within_block, pending_df.schema.toNullable())
        )
        if ranks_per_block >= suffix_count:
            result_df = reduce(DataFrame.unionByName, resolved_dfs, matched_df)
            return result_df.select("sequence", "position", "repeat")
        resolved_dfs.append(matched_df.filter("NOT open"))
        pending_df = matched_df.filter("open")
        ranks_per_block = ranks_per_block * BLOCKS_MERGED


def _rank_by_keys(
    rows: DataFrame, keys: Sequence[str], least_copies: int = 1
) -> DataFrame:
    """Add an order-preserving id (``name``) and a row count (``copies``) for each distinct key."""
    rows = with_salt(rows, "position")
    names_df = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("copies"), salt_bitmask())
        .filter(F.col("copies") >= least_copies)
        .orderBy(*keys)
        .withColumn("name", F.monotonically_increasing_id())
    )
    return join_salted(rows, names_df, keys)


def _double_prefixes(level_df: DataFrame, prefix_length: int) -> DataFrame:
    """Rank tied suffixes by ``2 * prefix_length`` symbols, keeping the suffixes they depend on."""
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    lookahead = sequence_window.rangeBetween(prefix_length, prefix_length)
    lookbehind = sequence_window.rangeBetween(-prefix_length, -prefix_length)
    with_neighbours_df = level_df.withColumns(
        {
            "own": F.element_at("names", -1),
            "ahead": F.coalesce(
                F.first("names").over(lookahead), F.array().cast("array<long>")
            ),
            "ahead_tied": F.coalesce(F.first("tied").over(lookahead), F.lit(False)),
            "looked_at": F.first("tied").over(lookbehind),
        }
    )
    refined_df = _rank_by_keys(
        with_neighbours_df.filter("tied"), ["own", "ahead"]
    ).withColumns(
        {
            "names": F.array_append("names", F.col("name")),
            "tied": (F.col("copies") > 1) & F.col("ahead_tied"),
        }
    )
    referenced_df = with_neighbours_df.filter("looked_at AND NOT tied")
    return refined_df.select(level_df.columns).unionByName(
        referenced_df.select(level_df.columns)
    )


def _compare_irreducible_pairs(pairs_df: DataFrame) -> DataFrame:
    """Compute the exact LCP (``matched``) of irreducible pairs whose names only give bounds."""
    symbols_df = pairs_df.select("position", "symbol")
    offsets = F.explode(F.sequence("at_least", 2 * F.col("at_least") - 1))
    return (
        pairs_df.filter("at_least > 1 AND NOT reducible")
        .select("position", "other", offsets.alias("offset"))
        .withColumns(
            {"here": F.expr("position + offset"), "there": F.expr("other + offset")}
        )
        .join(symbols_df.toDF("here", "symbol_here"), "here", "left")
        .join(symbols_df.toDF("there", "symbol_there"), "there", "left")
        .filter("(symbol_here = symbol_there) IS NOT TRUE")
        .groupBy("position")
        .agg(F.min("offset").alias("matched"))
    )


def _match_within_block(block: pa.Table) -> pa.Table:
    """Find repeats within a block, and flag suffixes needed in the next round as ``open``."""
    block = block.drop_columns("block").sort_by("rank")
    columns = {name: block[name].to_numpy().copy() for name in block.column_names}
    # lcps[i] is the LCP of rows i - 1 and i; the first and last entries cross the block boundaries.
    lcps = np.minimum(
        np.append(columns["lcp"], _UNBOUNDED),
        np.append(_UNBOUNDED, columns["lcp_after"]),
    )
    preceding_lcp = _lcp_with_earlier_suffix(columns["position"], lcps[:-1])
    following_lcp = _lcp_with_earlier_suffix(columns["position"][::-1], lcps[:0:-1])[
        ::-1
    ]
    columns["repeat"] = np.maximum.reduce(
        [columns["repeat"], preceding_lcp, following_lcp]
    )

    prev_block_lcp = np.minimum.accumulate(lcps[:-1])
    next_block_lcp = np.minimum.accumulate(lcps[:0:-1])[::-1]
    columns["open"] = columns["repeat"] < np.maximum(prev_block_lcp, next_block_lcp)
    # Always keep one row open so this block's minimum LCP still limits matches that span it.
    columns["open"][columns["position"].argmin()] = True
    open_indices = np.flatnonzero(columns["open"])
    gap_lcps = np.minimum.reduceat(lcps, np.append(0, open_indices + 1))
    columns["lcp"][open_indices], columns["lcp_after"][open_indices] = (
        gap_lcps[:-1],
        gap_lcps[1:],
    )
    return pa.table(columns)


def _lcp_with_earlier_suffix(positions: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding entry that has a smaller position."""
    match_lengths, stack = [], []
    for position, lcp in zip(positions.tolist(), lcps.tolist(), strict=True):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        match_lengths.append(lcp if stack else 0)
        stack.append((position, match_lengths[-1]))
    return np.array(match_lengths, np.int64)
