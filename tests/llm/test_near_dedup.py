"""Tests for ProbMinHash and near-duplicate clustering against an all-pairs reference."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from patentloom.llm import near_dedup, queries
from patentloom.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from patentloom.llm.near_tiles import SimilarityConfig
from patentloom.llm.probminhash import (
    jaccard_upper_bound,
    probability_jaccard,
    sketches,
    weighted_shingles,
)
from tests import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    load_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir


def compute_shingle_weights(text, size=5):
    words = text.lower().split()
    counts = Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        shared_count
        / sum(
            n * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), n in weight_pair_counts.items()
        )
        for (x_i, y_i), shared_count in weight_pair_counts.items()
        if x_i and y_i
    )


def expected_clusters(texts):
    weights = {doc_id: compute_shingle_weights(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if not weights[a].keys().isdisjoint(weights[b])
        and reference_probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
    ]
    cluster_ids = brute_force.components(texts, edges)
    sizes = Counter(cluster_ids.values())
    return [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"changed{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "texts",
    [
        ["a b c d", "c d e f g"],
        ["a " * 500 + "b c", "a b b b b c d"],
        ["only", "ONLY"],
        ["one", "other"],
        [
            generate_text(random.Random(1), 3_000),
            generate_text(random.Random(1), 2_000),
        ],
    ],
    ids=["sets", "weights", "equal", "disjoint", "long"],
)
def test_register_match_rate_estimates_jaccard_similarity(texts):
    shingles = weighted_shingles(pa.array(texts), size=1)
    expected = reference_probability_jaccard(
        *(compute_shingle_weights(text, size=1) for text in texts)
    )
    assert probability_jaccard(shingles.of(0), shingles.of(1)) == pytest.approx(
        expected
    )
    assert jaccard_upper_bound(shingles, np.array([[0, 1]]))[0] >= expected - 1e-12
    left_sketch, right_sketch = sketches(shingles, registers=4_096)
    assert (left_sketch == right_sketch).mean() == pytest.approx(expected, abs=0.03)


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = pa.array(
        [
            generate_text(random.Random(num_words), num_words)
            for num_words in (0, 3, 40, 900)
        ]
    )
    batch_sketches = sketches(weighted_shingles(texts, 5), 192)
    for i, sketch in enumerate(batch_sketches):
        assert (
            sketches(weighted_shingles(texts[i : i + 1], 5), 192)[0] == sketch
        ).all()


def test_query_matches_reference_on_sample_data(spark):
    actual = queries.near_dedup(spark, data_dir("sf0.001")).collect()
    assert_same_rows(actual, expected_clusters(load_texts()))


def test_skewed_buckets_preserve_cluster_connectivity(spark, monkeypatch):
    rng = random.Random(2)
    original = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 100)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = (
        [apply_random_edits(rng, original, 1 + n % 5) for n in range(200)]
        + [original] * 50
        + edit_chain
    )
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)
    ]
    texts = dict(enumerate(rng.sample(texts, len(texts))))

    edge_counts = []
    real_connected_components = near_dedup.connected_components

    def spy_connected_components(nodes, key, edges):
        edge_counts.append(edges.count())
        return real_connected_components(nodes, key, edges)

    monkeypatch.setattr(near_dedup, "connected_components", spy_connected_components)
    clusters_df = find_near_duplicate_clusters(
        documents(spark, texts.items()), SimilarityConfig(chunk_size=6)
    )
    assert_same_rows(clusters_df.collect(), expected_clusters(texts))
    assert sum(edge_counts) < 5 * len(texts)


def test_edge_case_rows(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 200_000)
    text = generate_text(rng, 50)
    expected = [
        (1, None),
        (4, "too short"),
        (6, "too short too"),
        (7, long_text),
        (9, text),
    ]
    expected += [(9, "the same id with another text"), (None, "no id")]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, "Too  short"),
        (8, f"{long_text} more"),
        (9, text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*duplicates, (None, text), *expected])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    rows = deduped_df.collect()
    assert_columns_preserved(rows)
    assert_same_rows([row[:2] for row in rows], expected)


def test_empty_input(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).collect() == []
