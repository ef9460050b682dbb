"""Tests for the co-inventor graph jobs against brute-force versions that enumerate all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.dataset as ds
import pytest

from patentloom.operators import facts
from patentloom.operators.graph import communities, influence, networks
from patentloom.operators.graph.coinventors import CoInventorGraph
from patentloom.queries import networks as queries
from patentloom.queries.leaders import top_inventors
from patentloom.runtime import scratch
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_queries_on_folders,
    make_tables,
)
from tests.test_plans import capture_explain_output


@pytest.fixture(scope="module")
def result_of(spark, folders):
    return run_queries_on_folders(
        spark,
        folders,
        queries.inventor_networks,
        queries.inventor_influence,
        queries.collaboration_distance,
        queries.inventor_communities,
    )


def load_reference_graph(folder):
    inventors = [
        row["inventor_id"] for row in brute_force.read_table(folder, "inventors")
    ]
    links = [
        tuple(row.values()) for row in brute_force.read_table(folder, "patent_inventor")
    ]
    return inventors, brute_force.joint_patents(links, inventors)


def expected_components(inventors, adjacency):
    return brute_force.components(
        inventors, ((a, b) for a in adjacency for b in adjacency[a])
    )


def assert_valid_communities(rows, adjacency):
    community_ids = {row.inventor_id: row.community_id for row in rows}
    component_ids = expected_components(adjacency, adjacency)
    sizes = Counter(community_ids.values())
    assert len(rows) == len(adjacency) and community_ids.keys() == adjacency.keys()
    for row in rows:
        assert community_ids[row.community_id] == row.community_id <= row.inventor_id
        assert component_ids[row.community_id] == component_ids[row.inventor_id]
        assert row.community_size == sizes[row.community_id]
    return community_ids


def test_networks_match_connected_components(result_of, folder):
    component_ids = expected_components(*load_reference_graph(folder))
    sizes = Counter(component_ids.values())
    expected = [
        (inventor, network, sizes[network])
        for inventor, network in component_ids.items()
    ]
    assert_same_rows(result_of(queries.inventor_networks, folder), expected)


def test_influence_matches_pagerank(result_of, folder):
    _, adjacency = load_reference_graph(folder)
    expected = [
        (node, len(adjacency[node]), rank)
        for node, rank in brute_force.page_rank(adjacency, 20).items()
    ]
    assert_same_rows(result_of(queries.inventor_influence, folder), expected)


def test_collaboration_distance_matches_brute_force(spark, result_of, folder):
    inventors, adjacency = load_reference_graph(folder)
    leaders = [row.inventor_id for row in top_inventors(spark, folder).collect()]
    nearest = brute_force.nearest_leaders(adjacency, leaders)
    expected = [(node, *nearest.get(node, (None, None))) for node in inventors]
    assert_same_rows(result_of(queries.collaboration_distance, folder), expected)


def test_collaboration_distance_on_path_graph(spark, monkeypatch):
    monkeypatch.setattr(networks, "_LEVELS_PER_TABLE", 3)
    ids = [f"I{i:02d}" for i in range(15)]
    links = [(f"P{i}", node) for i in range(14) for node in ids[i : i + 2]]
    tables = make_tables(
        spark, inventors=[(node,) for node in ids], patent_inventor=links
    )
    leaders_df = make_df(spark, "inventor_id string", [("I14",), ("I00",)])
    expected = [
        (node, min(i, 14 - i), "I00" if i <= 7 else "I14") for i, node in enumerate(ids)
    ]
    assert (
        collect_sorted_rows(networks.collaboration_distance(tables, leaders_df))
        == expected
    )


def test_communities_are_valid_with_high_modularity(result_of, folder):
    _, adjacency = load_reference_graph(folder)
    community_ids = assert_valid_communities(
        result_of(queries.inventor_communities, folder), adjacency
    )
    if len(adjacency) >= 1_000:
        assert brute_force.modularity(adjacency, community_ids) > 0.75


class TestWithCrowds:
    """Overlapping teams above the size limit give the same results without pairwise expansion."""

    @pytest.fixture(scope="class")
    @staticmethod
    def links():
        rng = random.Random(7)
        ids = [f"I{i:02d}" for i in range(70)]
        teams = [ids[:30], ids[:30], ids[20:45], ids[::7], ids[60:]]
        teams += [rng.sample(ids[:55], rng.randint(1, 5)) for _ in range(45)]
        return [(f"P{i}", node) for i, team in enumerate(teams) for node in team]

    @pytest.fixture
    def joint(self, links):
        return brute_force.joint_patents(links, (node for _, node in links))

    @pytest.fixture
    def graph(self, spark, as_if_large, links):
        tables = make_tables(
            spark, inventors={(node,) for _, node in links}, patent_inventor=links
        )
        return CoInventorGraph(facts.team_members(tables), team_limit=5)

    def test_top_collaborators_match_brute_force(self, graph, joint):
        expected = [
            (node, rank, *collaborator, len(neighbours))
            for node, neighbours in joint.items()
            for rank, collaborator in enumerate(
                sorted(neighbours.items(), key=lambda item: (-item[1], item[0]))[:3], 1
            )
        ]
        assert_same_rows(graph.top_collaborators().collect(), expected)
        assert graph.edges.count() < sum(map(len, joint.values())) / 4

    def test_influence_matches_pagerank(self, graph, joint):
        ranks = brute_force.page_rank(joint, 3)
        expected = [(node, len(joint[node]), rank) for node, rank in ranks.items()]
        assert_same_rows(
            influence.inventor_influence(graph, iterations=3).collect(), expected
        )

    def test_label_links_counts_edges_between_labels(self, spark, graph, joint):
        labels = {node: f"L{int(node[1:]) % 6}" for node in joint}
        edge_counts = Counter(
            (labels[src], labels[dst]) for src in joint for dst in joint[src]
        )
        actual_df = graph.label_links(
            make_df(spark, "inventor_id string, label string", labels.items())
        )
        assert_same_rows(
            actual_df.collect(),
            [(a, b, n) for (a, b), n in edge_counts.items() if a != b],
        )

    def test_communities_are_deterministic(self, graph, joint):
        first, second = (
            communities.inventor_communities(graph, tolerance=0.3).collect()
            for _ in range(2)
        )
        assert assert_valid_communities(first, joint) == assert_valid_communities(
            second, joint
        )


def make_graph_from_teams(spark, teams):
    links = [(node, f"P{i}") for i, team in enumerate(teams) for node in team]
    return CoInventorGraph(make_df(spark, "inventor_id long, patent_id string", links))


@pytest.mark.parametrize("size", [128, 129, 300])
def test_large_teams_form_communities_at_and_above_team_limit(spark, size):
    large_teams = [range(team * size, (team + 1) * size) for team in range(6)]
    teams = [*large_teams, *zip(*large_teams, strict=True)]
    links = [(i, node) for i, team in enumerate(teams) for node in team]
    adjacency = brute_force.joint_patents(links, range(6 * size))
    actual = communities.inventor_communities(
        make_graph_from_teams(spark, teams)
    ).collect()
    community_ids = assert_valid_communities(actual, adjacency)
    assert len(set(community_ids.values())) == 6
    assert brute_force.modularity(adjacency, community_ids) > 0.75


@pytest.mark.parametrize("size", [128, 129])
def test_merges_non_dominant_communities_within_a_team(spark, size):
    graph = make_graph_from_teams(spark, [range(size), range(80, 200)])
    degrees = dict(graph.degrees().collect())
    rows = [(node, degree, min(node // 40, 2)) for node, degree in degrees.items()]
    labels_df = make_df(spark, "inventor_id long, neighbours long, label long", rows)
    merged_df = communities._merge_communities(labels_df, graph, sum(degrees.values()))
    assert dict(merged_df.select("inventor_id", "label").collect()) == {
        node: 0 if node < 80 else 2 for node in range(200)
    }


def test_overlapping_large_teams_are_exact_without_materialising_pairs(
    spark, monkeypatch
):
    nodes = range(1_024)
    teams = [[node for node in nodes if node >> bit & 1] for bit in range(10)]
    stored_row_counts = []
    original_store = scratch._store

    def spy_store(*args):
        df = original_store(*args)
        paths = [file.removeprefix("file://") for file in df.inputFiles()]
        stored_row_counts.append(ds.dataset(paths).count_rows())
        return df

    monkeypatch.setattr(scratch, "_store", spy_store)
    expected = []
    for node in nodes:
        ranked = sorted(
            (-(node & x).bit_count(), x) for x in nodes if x != node and x & node
        )
        expected += [
            (node, n, x, -neg_count, len(ranked))
            for n, (neg_count, x) in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(
        make_graph_from_teams(spark, teams).top_collaborators().collect(), expected
    )
    assert max(stored_row_counts) <= sum(map(len, teams))


@pytest.mark.parametrize("hubs", [0, 1])
def test_label_reassignment_shuffles_by_label_only_for_hubs(spark, as_if_large, hubs):
    teams = [range(start, start + 3) for start in range(0, 300, 3)]
    graph = make_graph_from_teams(
        spark, teams + [(-1, team[0]) for team in teams] * hubs
    )
    degrees = dict(graph.degrees().collect())
    rows = [(node, degree, node // 3) for node, degree in degrees.items()]
    labels_df = make_df(spark, "inventor_id long, neighbours long, label long", rows)
    reassigned_df = communities._reassign_labels(
        labels_df, graph, sum(degrees.values()), seed=1, sweep=0
    )
    shuffles = [
        line
        for line in capture_explain_output(reassigned_df).splitlines()
        if "hashpartitioning" in line
    ]
    assert (
        sum("label#" in line or "community#" in line for line in shuffles) == 2 * hubs
    )
    actual = collect_sorted_rows(reassigned_df.select(labels_df.columns))
    assert actual[hubs:] == sorted(rows)[hubs:]
    assert [row[:2] for row in actual] == sorted(degrees.items())
