"""Tests for collision-counting LSH nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from patentloom.llm import queries
from patentloom.llm.collision_index import CollisionIndex, LshConfig
from patentloom.llm.neighbours import nearest_by_inner_product
from tests import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import data_dir, make_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(rows, vectors, k):
    """Validate the ranks and scores of the result rows and return recall@k."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(neighbours) and len(neighbours) == k
        exact_top_k = [
            n
            for n in np.argsort(-vectors @ vectors[query_id], kind="stable")
            if n != query_id
        ][:k]
        hits += len({vec_id for _, vec_id in neighbours} & set(exact_top_k))
    return hits / (k * len(neighbours_by_query))


def test_recall_on_sample_data(spark):
    table = brute_force.read_table(data_dir("sf0.1"), "embeddings")
    vectors = np.array(
        [row["embedding"] for row in sorted(table, key=lambda row: row["vec_id"])]
    )
    rows = queries.nearest_neighbours(spark, data_dir("sf0.1")).collect()
    assert {row.query_id for row in rows} == set(range(0, len(vectors), 20))
    assert validate_and_compute_recall(rows, vectors, 20) >= 0.95


def test_recall_across_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1_500, 24)) * rng.lognormal(size=(1_500, 1))).astype(
        "f4"
    )
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    rows = nearest_by_inner_product(
        vectors_df, vectors_df.filter("vec_id < 50"), 10, shard_size=200
    ).collect()
    assert (
        len(rows) == 500
        and validate_and_compute_recall(rows, vectors.astype("f8"), 10) >= 0.95
    )


@pytest.mark.parametrize(("spread", "most_verified"), [(0.2, 0.03), (100.0, 0.5)])
def test_verifies_only_candidates_with_high_collision_counts(spread, most_verified):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 32)).repeat(60, axis=0)
    vectors += spread * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(vectors, LshConfig())
    query_vectors = vectors[::60]
    results = index.search(query_vectors, np.zeros((len(query_vectors), 2), int), k=10)
    exact_top_k = np.argsort(-query_vectors @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, rows)
                for expected, (rows, _) in zip(exact_top_k, results, strict=True)
            ]
        )
        >= 0.95
    )
    assert index.verified < most_verified * len(query_vectors) * len(vectors)


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (4, [2, 5]),
        (3, [2, 5]),
        (2, [-3]),
        (5, [0, 1, 9]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows = [*valid_rows, (None, [7, 7]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
    result_df = nearest_by_inner_product(
        vectors_df, vectors_df.filter("vec_id NOT BETWEEN 2 AND 5")
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 5, 0.0),
        (1, 4, 2, -3.0),
    ]


def test_breaks_ties_by_lowest_id(spark):
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, [(n, [0.1, 0.7, 0.3]) for n in range(600)]
    )
    result_df = nearest_by_inner_product(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, shard_size=250
    )
    assert collect_sorted_rows(result_df.select("rank", "vec_id")) == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_empty_inputs(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    single_row_df = make_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    assert nearest_by_inner_product(empty_df, single_row_df).collect() == []
    assert nearest_by_inner_product(single_row_df, empty_df).collect() == []
