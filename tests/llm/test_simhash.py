"""Tests for SimHash fingerprints and block-table Hamming search against brute-force references."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from patentloom.llm import simhash
from patentloom.llm.simhash import HammingSearch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

SPARK_HASH_SEED = 42


def to_signed_int64(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    votes = [0] * 64
    terms = re.split(
        rf"[\s{re.escape(string.punctuation)}]+", (text or "").lower(), flags=re.ASCII
    )
    for term, count in Counter(terms).items():
        length = min(len(term), 15)
        packed = xxhash.xxh64_intdigest(term.encode(), SPARK_HASH_SEED) & ~15 | length
        signs = xxhash.xxh64_intdigest(packed.to_bytes(8, "little"), SPARK_HASH_SEED)
        for bit in range(64):
            votes[bit] += int(length * (1 + math.log(count))) * (
                1 if signs >> bit & 1 else -1
            )
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_edge_case_fingerprints_match_reference(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(random.Random(1), 200_000),
                "echo " * 1_000 + "end",
            ]
        )
    )
    rows += [(None, "no id"), (4, "an id again")]
    result_df = simhash.compute_fingerprints(
        with_conflicting_columns(documents(spark, rows * 2))
    )
    assert_same_rows(
        result_df.drop("sha256").collect(),
        [(doc_id, reference_simhash(text)) for doc_id, text in rows],
    )
    assert reference_simhash("") == 0


def test_small_edit_has_small_hamming_distance(spark):
    rng = random.Random(2)
    text = generate_text(rng, 2_000)
    rows = enumerate([text, f"{text.upper()}, appended.", generate_text(rng, 200)])
    fingerprints = dict(
        simhash.compute_fingerprints(documents(spark, rows)).drop("sha256").collect()
    )
    assert distance(fingerprints[0], fingerprints[1]) <= 3
    assert distance(fingerprints[0], fingerprints[2]) > 16


@pytest.mark.parametrize(
    "search", [HammingSearch(chunk_size=8), HammingSearch(5, key_blocks=1)]
)
def test_finds_each_pair_within_radius_exactly_once(spark, search):
    rng = random.Random(3)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(400)
    )
    fingerprints = [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]
    fingerprints_df = make_df(spark, "doc_id long, value long", enumerate(fingerprints))
    fingerprints_df = with_conflicting_columns(fingerprints_df).withColumn(
        "fingerprint", fingerprints_df["value"]
    )

    pairs = [
        (a, b, distance(a, b)) for a, b in combinations(sorted(set(fingerprints)), 2)
    ]
    expected_pairs = [pair for pair in pairs if pair[2] <= search.radius]
    assert_same_rows(
        simhash.find_near_duplicate_pairs(fingerprints_df, search).collect(),
        expected_pairs,
    )

    rows = simhash.with_near_duplicate_stats(fingerprints_df, search).collect()
    assert len(rows) == len(fingerprints)
    assert_columns_preserved(rows, "fingerprint")
    for row in rows:
        ids_in_radius = [
            n
            for n, x in enumerate(fingerprints)
            if distance(x, row.fingerprint) <= search.radius
        ]
        assert (row.n_near, row.first_near_id) == (
            len(ids_in_radius) - 1,
            ids_in_radius[0],
        )


def test_plan_has_no_python_udfs_or_cross_joins(spark, capsys):
    simhash.with_near_duplicate_stats(
        simhash.compute_fingerprints(documents(spark, [(1, "a")]))
    ).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_empty_input(spark):
    assert (
        simhash.with_near_duplicate_stats(
            simhash.compute_fingerprints(documents(spark, []))
        ).collect()
        == []
    )
