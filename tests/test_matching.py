"""Tests for company name grouping and inventor entity resolution. All names are fictional."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from patentloom.operators.matching import company_names, identities
from patentloom.queries import networks as queries
from tests import brute_force
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    collect_sorted_rows,
    run_queries_on_folders,
    make_tables,
)


@pytest.fixture(scope="module")
def result_of(spark, folders):
    return run_queries_on_folders(
        spark, folders, queries.company_name_groups, queries.repair_inventor_identities
    )


def expected_groups(companies, links):
    def normalise_name(name):
        words = re.findall(r"[^\W_]+", (name or "").lower())
        return " ".join(word for word in words if word not in company_names.LEGAL_FORMS)

    def is_match(a, b):
        return a == b != "" or (
            min(len(a), len(b)) >= 10 and brute_force.within_one_edit(a, b)
        )

    names = {company_id: normalise_name(name) for company_id, name in companies}
    matches = [
        (a, b) for a, b in combinations(names, 2) if is_match(names[a], names[b])
    ]
    group_ids = brute_force.components(names, matches)
    sizes = Counter(group_ids.values())
    patents = defaultdict(set)
    for patent_id, company_id in links:
        patents[group_ids.get(company_id)] |= {patent_id} - {None}
    return [
        (
            company_id,
            names[company_id],
            group_id,
            sizes[group_id],
            len(patents[group_id]),
        )
        for company_id, group_id in group_ids.items()
    ]


def test_company_groups_match_brute_force(result_of, folder):
    companies, links = (
        [tuple(row.values()) for row in brute_force.read_table(folder, name)]
        for name in ("companies", "patent_company")
    )
    actual = result_of(queries.company_name_groups, folder)
    assert_same_rows(actual, expected_groups(companies, links))


def test_fuzzy_matching_handles_all_edit_types_at_name_boundaries(spark, as_if_large):
    names = [
        "abcdefghij",
        "Xbcdefghij",
        "xbcdefghi𝛽",
        "xbcdefghi𝛽z",
        "qxbcdefghi𝛽z",
        "abcdefghi",
    ]
    names += ["klmnopqrst", "klmnopqrts", "lmnopqrstu", "klmno pqrst", "klmnópqrst AG"]
    names += ["Velk, Inc.", "VELK", "Velks", "Co.", "", None]
    companies = [(f"C{i:02d}", name) for i, name in enumerate(names)]
    actual_df = company_names.company_name_groups(
        make_tables(spark, companies=companies)
    )
    assert_same_rows(actual_df.collect(), expected_groups(companies, []))


def run_entity_resolution(spark, patents, **options):
    """Resolve inventors for patents given as (owners, team) pairs, duplicating every input row."""
    mentions = [
        (f"P{n}", *member) for n, (_, team) in enumerate(patents) for member in team
    ]
    owners = [
        (f"P{n}", owner)
        for n, (owner_ids, _) in enumerate(patents)
        for owner in owner_ids
    ]
    locations = [
        (f"L{n}", code)
        for n, code in enumerate(["US", "DE", "JP", "NA", "KR", "FR"] * 20)
    ]

    def make_numbered_df(columns, rows):
        schema = ", ".join(
            ["row_no int", *(f"{name} string" for name in columns.split())]
        )
        return make_df(
            spark, schema, [(row_no, *row) for row_no, row in enumerate(rows * 2)]
        )

    return identities.resolve_people(
        make_numbered_df(
            "patent_id inventor_id first_name last_name location_id", mentions
        ),
        make_numbered_df("location_id country", locations),
        make_numbered_df("patent_id company_id", owners),
        **options,
    )


def test_inventor_ids_are_split_and_merged_based_on_evidence(spark):
    # Each patent is (owner, team); each member is (inventor ID, first name, last name, location ID).
    patents = [
        *[
            ("C1", [("many", "Kel", "Dorn", f"L{n}"), ("a", "Ada", "Vey", "L0")])
            for n in range(3)
        ],
        *[
            ("C2", [("many", "K.", "DORN", f"L{n}"), ("b", "Bo", "Rusk", "L3")])
            for n in range(3, 6)
        ],
        ("C3", [("x1", "Ola", "Tren", "L1")]),
        ("C3", [("x2", " OLA", "tren ", "L1")]),
        ("C4", [("x3", "Ola", "Tren", "L2")]),
        ("C5", [("x3", "O.", None, "L4")]),
        ("C5", [("two", "Ina", "Solm", "L1")]),
        ("C5", [("two", "Ina", "Solm", "L1")]),
        (
            "C6",
            [
                ("two", "Per", "Ulk", "L2"),
                ("n1", None, None, "L2"),
                ("n2", "", " ", "L2"),
            ],
        ),
    ]
    resolved_df = run_entity_resolution(
        spark, [([owner], team) for owner, team in patents]
    )
    assert collect_sorted_rows(identities.identity_repairs(resolved_df)) == [
        ("a", "a", "Ada Vey", "kept", 3, 3),
        ("b", "b", "Bo Rusk", "kept", 3, 3),
        ("many", "many#P0", "Kel Dorn", "split", 3, 3),
        ("many", "many#P3", "Kel Dorn", "split", 3, 3),
        ("n1", "n1", "", "kept", 1, 1),
        ("n2", "n2", "", "kept", 1, 1),
        ("two", "two", "Ina Solm", "split", 2, 2),
        ("two", "two#per ulk", "Per Ulk", "split", 1, 1),
        ("x1", "x1", "Ola Tren", "merged", 1, 2),
        ("x2", "x1", "Ola Tren", "merged", 1, 2),
        ("x3", "x3", "Ola Tren", "kept", 2, 2),
    ]


@pytest.mark.parametrize(("step", "team_limit"), [(1, 128), (-1, 2)])
def test_resolution_uses_all_owners_and_co_inventors_in_any_order(
    spark, step, team_limit
):
    def make_co_inventors(*ids):
        return [(inventor_id, "Only", f"Sur{inventor_id}", None) for inventor_id in ids]

    patents = [
        (["C1"], [*make_co_inventors("a", "shared", "b"), ("x1", "Ola", "Tren", "L1")]),
        (["C1"], [*make_co_inventors("shared"), ("x2", "Ola", "Tren", "L2")]),
        (["C1"], [*make_co_inventors("c", "d"), ("x3", "Ola", "Tren", "L3")]),
        (["C2", "C3"], [("y1", "Per", "Ini", "L1")]),
        (["C4", "C3"], [("y2", "P.", "Ini", "L1")]),
        (["C5"], [("z1", "Jan", "Ulk", "L1")]),
        (["C5"], [("z2", "Jo", "Ulk", "L1")]),
        (["C5"], [("z3", "J.", "Ulk", "L1")]),
    ]
    patents = [(owners[::step], team[::step]) for owners, team in patents]
    remapped_df = run_entity_resolution(spark, patents, team_limit=team_limit).filter(
        "inventor_id != person_id"
    )
    assert collect_sorted_rows(remapped_df.select("inventor_id", "person_id")) == [
        ("x2", "x1"),
        ("y2", "y1"),
    ]


def test_resolution_recovers_ground_truth_identities(spark):
    """Check pairwise precision and recall on 40 synthetic teams.

    In each team, one member shares an ID with same-named inventors in other teams, and another
    member has two IDs.
    """
    rng = random.Random(5)
    patents = []
    ground_truth = {}
    for team in range(40):
        names = [
            ("Kel", "Dorn"),
            *((rng.choice(["Ada", "Bo"]), f"Vey{suffix}") for suffix in "abcd"),
        ]
        ids = [
            ["merged"],
            [f"{team}.1", f"{team}.1b"],
            *([f"{team}.{i}"] for i in (2, 3, 4)),
        ]
        for _ in range(8):
            members = []
            for i in rng.sample(range(5), 3):
                first_name = names[i][0][: rng.choice([1, 9, 9, 9])]
                location_id = f"L{team if rng.random() < 0.7 else rng.randrange(120)}"
                members.append(
                    (rng.choice(ids[i]), first_name, names[i][1], location_id)
                )
                ground_truth[f"P{len(patents)}", members[-1][0]] = (team, i)
            patents.append(([f"C{team % 25}"], members))

    predicted = {
        (row[0], row[1]): row.person_id
        for row in run_entity_resolution(spark, patents).collect()
    }
    pairs = combinations(ground_truth, 2)
    confusion_matrix = Counter(
        (ground_truth[a] == ground_truth[b], predicted[a] == predicted[b])
        for a, b in pairs
    )
    true_positives = confusion_matrix[True, True]
    assert true_positives / (true_positives + confusion_matrix[False, True]) > 0.9
    assert true_positives / (true_positives + confusion_matrix[True, False]) > 0.95


def test_repair_accounts_for_every_mention(result_of, folder):
    mentions = {
        (row["patent_id"].strip(), row["inventor_id"])
        for row in brute_force.read_table(folder, "raw_inventor")
        if row["inventor_id"] is not None and (row["patent_id"] or "").strip()
    }
    counts_before = Counter(inventor_id for _, inventor_id in mentions)
    repairs = result_of(queries.repair_inventor_identities, folder)
    counts_after = Counter()
    for row in repairs:
        counts_after[row.inventor_id] += row.patents
    assert counts_after == counts_before

    if folder == data_dir("sf0.01"):
        ((most_frequent_id, _),) = counts_before.most_common(1)
        assert all(
            "split" in row.action
            for row in repairs
            if row.inventor_id == most_frequent_id
        )
        assert sum(row.action == "kept" for row in repairs) > 0.98 * len(counts_before)


def test_same_name_inventors_at_different_companies_are_not_compared(
    spark, monkeypatch
):
    compared_ids = []
    original_compare = identities._by_first_name

    def spy_compare(evidence_df):
        compared_ids.extend(row.part for row in evidence_df.collect())
        return original_compare(evidence_df)

    monkeypatch.setattr(identities, "_by_first_name", spy_compare)
    patents = [([f"C{max(n, 1)}"], [(f"I{n}", "Ada", "Vey", "L0")]) for n in range(30)]
    remapped_df = run_entity_resolution(spark, patents).filter(
        "inventor_id != person_id"
    )
    assert collect_sorted_rows(remapped_df.select("inventor_id", "person_id")) == [
        ("I1", "I0")
    ]
    assert set(compared_ids) == {"I0", "I1"}
