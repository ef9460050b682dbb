"""Tests for source mixing: target allocation, sampling, permutations and the resulting mixtures."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from patentloom.llm import mixing, queries
from patentloom.llm.mixing import Mixture, MixtureConfig
from patentloom.llm.mixing_draws import (
    compute_capped_targets,
    sample_source_counts,
    permute,
)
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, collect_sorted_rows


def count_words(text):
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def reference_capped_allocation(sizes, weights, budget_ratio=1.5):
    """Cap targets at twice the source size and redistribute the excess until convergence."""
    capped = set()
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                2 * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_matches_standard_mixture(usage, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_capped_allocation(
        sizes, {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    )
    expected = [
        (doc_id, count_words(text), sizes[s], float(targets[s]))
        for doc_id, text, s in rows
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    for row in usage:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        0 <= targets[source] - sampled_words[source] + 1e-6 < 1 for source in sizes
    )


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert compute_capped_targets([10, 40, 150, 0], [3, 1, 1, 5], 1.5, 2) == [
        20,
        80,
        200,
        0,
    ]
    assert compute_capped_targets([10, 40], [1, 0], 1.5, 2) == [20, 0]


def test_sampled_counts_are_multinomial_and_within_quotas():
    rng = np.random.default_rng(1)
    quotas = np.array([600_000, 300_000, 100_000])
    counts = np.array([sample_source_counts(rng, 100, quotas) for _ in range(3_000)])
    assert counts.mean(axis=0) == pytest.approx([60, 30, 10], rel=0.03)
    assert counts.var(axis=0) == pytest.approx([24, 21, 9], rel=0.15)
    assert sample_source_counts(rng, 100, np.array([40, 0, 3])).tolist() == [40, 0, 3]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_each_key_produces_valid_permutation(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 16 or permutations[0] != permutations[1] != list(range(size))


def test_query_matches_reference_on_sample_data(spark):
    rows = brute_force.read_table(data_dir("sf0.001"), "documents")
    usage = queries.source_mix(spark, data_dir("sf0.001")).collect()
    assert_matches_standard_mixture(
        usage, [(r["doc_id"], r["text"], r["source"]) for r in rows]
    )


def test_block_contents_match_reported_usage(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_FAN_OUT", 4)
    rng = random.Random(1)
    rows = [
        (
            n,
            " ".join(f"{n}:{word}" for word in range(rng.randint(1, 40))),
            "aabc"[n % 4],
        )
        for n in range(90)
    ]
    config = MixtureConfig(1.2, block_words=16, shard_blocks=10)
    weights = {"a": 1, "b": 1}
    mixture = Mixture(documents(spark, rows), weights, config)
    usage = collect_sorted_rows(mixture.usage())
    blocks = mixture.blocks().collect()
    assert usage == collect_sorted_rows(
        Mixture(documents(spark, rows[::-1]), weights, config).usage()
    )

    block_words = [
        " ".join(passage.text for passage in block.passages).split() for block in blocks
    ]
    assert sorted((b.shard, b.slot) for b in blocks) == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    assert sum(len(block) != 16 for block in block_words) <= 4
    word_counts = Counter(word for block in block_words for word in block)
    assert max(word_counts.values()) == 2
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == Counter({row[0]: row[4] for row in usage})
    assert (
        Counter(" ".join(row.text for row in mixture.documents().collect()).split())
        == word_counts
    )
    assert sum(block.source == "a" for block in blocks if block.shard < 6) in range(
        18, 43
    )
    assert word_counts.total() == sum(
        map(math.floor, {row[5]: row[3] for row in usage}.values())
    )


def test_edge_case_rows(spark, as_if_large):
    rows = [
        (n, text, [None, "é", "Z"][n % 3]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, "no id", "a"), (20, None, "empty"), (21, "long " * 300_000, "😀")]
    rows += [(22, "a repeated row", "a")] * 40
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixture = queries.build_standard_mixture(docs_df)
    usage = mixture.usage().collect()
    mixed_rows = mixture.documents().collect()
    assert_matches_standard_mixture(usage, rows)
    assert_columns_preserved(mixed_rows)
    assert sum(count_words(row.text) for row in mixed_rows) == sum(
        row.taken for row in usage
    )
    assert [row.text for row in mixed_rows if row.doc_id == 4] == [
        EDGE_CASE_TEXTS[4]
    ] * 2


def test_slots_use_sort_merge_join_instead_of_broadcast(spark):
    usage_df = Mixture(documents(spark, [(1, "x y", "a")]), {"a": 1}).usage()
    plan = usage_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+Join) \[number#\w+, block#", plan) == ["SortMergeJoin"]


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        Mixture(documents(spark, [(1, "x", "a"), (2, "y", "b")]), {})


def test_empty_input(spark):
    mixture = queries.build_standard_mixture(documents(spark, []))
    assert mixture.usage().collect() == mixture.blocks().collect() == []
