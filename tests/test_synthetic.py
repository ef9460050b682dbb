"""Tests for the shape, distribution and determinism of synthetic tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from patentloom.operators import name_pools, synthetic
from patentloom.queries import synthetic as queries
from patentloom.queries.cleaning import clean_locations
from patentloom.sources.datasets import open_tables
from tests.support import data_dir, collect_sorted_rows


def assert_count_close(actual, expected):
    assert abs(actual - expected) <= 4 * math.sqrt(expected) + 1


def test_name_pools_have_expected_sizes_and_no_duplicates():
    pools = [pool for name, pool in vars(name_pools).items() if name.isupper()]
    assert (
        [len(set(pool)) for pool in pools]
        == [len(pool) for pool in pools]
        == [
            44,
            41,
            37,
            17,
            8,
        ]
    )


def test_inventor_countries_match_location_distribution(spark):
    input_dir = data_dir("sf0.1")
    inventors = collect_sorted_rows(queries.synth_inventors(spark, input_dir))
    inventor_count = open_tables(spark, input_dir).inventors.count()
    assert [row[0] for row in inventors] == [
        f"INV{number:07d}" for number in range(inventor_count)
    ]

    locations_df = clean_locations(spark, input_dir)
    locations_per_country = Counter(row.country for row in locations_df.collect())
    inventors_per_country = Counter(r[2] for r in inventors)
    for country in locations_per_country | inventors_per_country:
        assert_count_close(
            inventors_per_country[country],
            inventor_count
            * locations_per_country[country]
            / locations_per_country.total(),
        )
    first_name_counts = Counter(row[1].split(" ")[0] for row in inventors)
    for name in name_pools.FIRST_NAMES:
        assert_count_close(first_name_counts[name], inventor_count / 44)
    assert (
        collect_sorted_rows(
            synthetic.synth_inventors(locations_df.repartition(3), inventor_count)
        )
        == inventors
    )


def test_inventor_country_defaults_to_us_without_locations(spark, empty_dir):
    assert collect_sorted_rows(
        queries.synth_inventors(spark, empty_dir).groupBy("country").count()
    ) == [("US", 5_000)]


def test_high_probability_company_names_are_sampled_first(spark, empty_dir):
    companies = collect_sorted_rows(queries.synth_companies(spark, empty_dir))
    assert [row[0] for row in companies] == [
        f"CMP{number:06d}" for number in range(800)
    ]
    names = {name for _, name in companies}
    assert len(names) == 800
    assert names >= set(name_pools.COMPANY_BASES)
    assert (
        250 < sum(name.startswith(name_pools.COMPANY_PREFIXES) for name in names) < 400
    )


def test_company_names_get_numeric_suffix_when_pool_is_exhausted(spark):
    pool_size = synthetic.NUM_POSSIBLE_COMPANY_NAMES
    names = [
        name
        for _, name in collect_sorted_rows(
            synthetic.synth_companies(spark, 2 * pool_size + 5)
        )
    ]
    assert len(set(names)) == len(names)
    assert [name[-1].isdigit() for name in names] == [False] * pool_size + [True] * (
        pool_size + 5
    )


@pytest.mark.parametrize(
    ("draw", "query", "entities", "exponent", "chances"),
    [
        (
            synthetic.synth_inventor_links,
            queries.synth_inventor_links,
            "inventors",
            0.8,
            (0, 5, 5, 5),
        ),
        (
            synthetic.synth_company_links,
            queries.synth_company_links,
            "companies",
            0.7,
            (1, 9, 5, 0),
        ),
    ],
)
def test_links_follow_zipf_distribution(
    spark, draw, query, entities, exponent, chances
):
    tables = open_tables(spark, data_dir("sf0.1"))
    links = collect_sorted_rows(query(spark, data_dir("sf0.1")))
    patent_count = tables.patents.count()
    entity_ids = sorted(row[0] for row in tables[entities].collect())
    assert len(set(links)) == len(links)
    assert {entity_id for _, entity_id in links} <= set(entity_ids)

    weights = [rank**-exponent for rank in range(1, len(entity_ids) + 1)]
    total_weight = sum(weights)
    probabilities = [weight / total_weight for weight in weights]
    patents_by_draw_count = [patent_count * fifteenths / 15 for fifteenths in chances]
    links_per_entity = Counter(entity_id for _, entity_id in links)
    for entity_id, p in zip(entity_ids[:10], probabilities, strict=False):
        expected_link_count = sum(
            count * (1 - (1 - p) ** draws)
            for draws, count in enumerate(patents_by_draw_count)
        )
        assert_count_close(links_per_entity[entity_id], expected_link_count)

    pair_collision_prob, triple_collision_prob = (
        sum(p**power for p in probabilities) for power in (2, 3)
    )
    patents_by_link_count = Counter(
        Counter(patent_id for patent_id, _ in links).values()
    )
    assert_count_close(
        patent_count - patents_by_link_count.total(), patents_by_draw_count[0]
    )
    assert_count_close(
        patents_by_link_count[1],
        patents_by_draw_count[1]
        + patents_by_draw_count[2] * pair_collision_prob
        + patents_by_draw_count[3] * triple_collision_prob,
    )
    assert_count_close(
        patents_by_link_count[3],
        patents_by_draw_count[3]
        * (1 - 3 * pair_collision_prob + 2 * triple_collision_prob),
    )

    assert (
        collect_sorted_rows(
            draw(tables.patents.repartition(5), tables[entities].repartition(3))
        )
        == links
    )
    assert draw(tables.patents, tables[entities].limit(0)).isEmpty()
