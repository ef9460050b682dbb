"""Tests for cases where the result depends on the order of the cleaning steps."""

from __future__ import annotations

import pytest

from patentloom.operators import cleaning, entities, rejects
from patentloom.settings import YearWindow
from tests.support import make_df, collect_sorted_rows

PATENT_FEED_SCHEMA = "row_no int, patent_id string, patent_date string, patent_title string, patent_abstract string"
LINK_FEED_SCHEMA = (
    "row_no bigint, patent_id string, inventor_id string, location_id string"
)
NAME_FEED_SCHEMA = (
    "row_no bigint, inventor_id string, first_name string, last_name string"
)
OWNER_FEED_SCHEMA = (
    "row_no bigint, patent_id string, company_id string, organization string"
)
LOCATION_FEED_SCHEMA = "row_no bigint, location_id string, country string"


@pytest.fixture
def patents(spark):
    return make_df(spark, "patent_id string", [("1",), ("2",), ("3",)])


def test_year_window_filter_runs_before_deduplication(spark):
    records = make_df(
        spark,
        PATENT_FEED_SCHEMA,
        [
            (1, "7", "2019-12-31", "old"),
            (2, "\t7 ", "2020-01-01", " kept "),
            (3, "7", "2024-12-31", "new"),
        ],
    )
    assert collect_sorted_rows(cleaning.clean_patents(records).drop("filing_date")) == [
        ("7", "kept", "", 2020)
    ]
    assert collect_sorted_rows(
        rejects.patent_rejects(records).select("patent_title", "reason", "kept_row_no")
    ) == [
        ("new", "duplicate", 2),
        ("old", "out_of_window", None),
    ]
    assert (
        cleaning.clean_patents(records, YearWindow(2019, 2024)).first().title == "old"
    )


def test_drops_null_sections_before_deduplication_and_invalid_sections_after(
    spark, patents
):
    records = make_df(
        spark,
        "row_no bigint, patent_id string, section_code string, subclass string",
        [
            (1, "1", "Z", "H04L"),
            (2, "1", "H", "H04L"),
            (3, "2", None, None),
            (4, "2", " g ", None),
            (5, "2", "A", None),
            (6, " 3", "A", "A01B"),
        ],
    )
    assert collect_sorted_rows(cleaning.clean_cpc(records, patents)) == [
        ("2", "G", None)
    ]


def test_drops_null_company_names_before_deduplication_and_blank_names_after(
    spark, patents
):
    records = make_df(
        spark,
        OWNER_FEED_SCHEMA,
        [
            (1, "1", "C1", None),
            (2, "9", "C1", " Orvane "),
            (3, "1", "C2", " "),
            (4, "2", "C2", "Velk"),
        ],
    )
    companies, links = entities.clean_companies(records, records, patents)
    assert collect_sorted_rows(companies) == [("C1", "Orvane")]
    assert collect_sorted_rows(links) == [("1", "C1"), ("1", "C2"), ("2", "C2")]


def test_assigns_most_frequent_country_to_each_inventor(spark, patents):
    locations = [
        (1, "us", "fr"),
        (2, "us", " us "),
        (3, "us", " "),
        (4, "de", "DE"),
        (5, None, "JP"),
    ]
    links = [
        ("1", "A", "us"),
        ("2", "A", "us"),
        ("3", "A", "de"),
        ("1", "B", "us"),
        ("2", "B", "de"),
    ]
    links += [("1", "C", None), ("1", "C", "de")]
    names = [
        (1, "A", "jean-luc", "o'NEIL"),
        (2, "B", None, "KIM"),
        (3, "C"),
        (4, "C", "Late", "Name"),
    ]
    inventors, patent_inventor = entities.clean_inventors(
        make_df(spark, NAME_FEED_SCHEMA, names),
        make_df(
            spark,
            LINK_FEED_SCHEMA,
            [(row_no, *link) for row_no, link in enumerate(links)],
        ),
        patents,
        cleaning.clean_locations(make_df(spark, LOCATION_FEED_SCHEMA, locations)),
    )
    assert collect_sorted_rows(inventors) == [
        ("A", "Jean-Luc O'Neil", "US"),
        ("B", "Kim", "DE"),
        ("C", "", ""),
    ]
    assert patent_inventor.count() == 6


def test_feeds_from_mismatched_releases_raise_no_match_error(spark, patents):
    owners = make_df(spark, OWNER_FEED_SCHEMA, [(1, "9", "C1", "Orvane")])
    with pytest.raises(entities.NoMatchError):
        entities.clean_companies(owners, owners, patents)
    names = make_df(spark, NAME_FEED_SCHEMA, [(1, "A", "x", "y")])
    links = make_df(spark, LINK_FEED_SCHEMA, [(1, "1", "B")])
    with pytest.raises(entities.NoMatchError):
        entities.clean_inventors(
            names, links, patents, make_df(spark, LOCATION_FEED_SCHEMA, [])
        )


def test_rejects_empty_year_window():
    with pytest.raises(ValueError, match="empty"):
        YearWindow(2024, 2020)
