"""Test queries against hand-computed results on synthetic data with ties, nulls and duplicates."""

from __future__ import annotations

from datetime import date

import pytest

from patentloom.operators import facts, quality, rejects
from patentloom.operators.analytics import (
    dashboard,
    details,
    geography,
    technology,
    trends,
)
from patentloom.operators.text import keywords
from patentloom.operators.text.corpus import text_corpus
from patentloom.operators.text.tfidf import Tfidf, TfidfOptions
from tests.support import assert_same_rows, make_df, collect_rows, make_tables


@pytest.fixture(scope="module")
def tables(spark):
    return make_tables(
        spark,
        patents=[
            ("1", "hinge", None, date(2020, 1, 1), 2020),
            ("2", "hinge", None, date(2021, 1, 1), 2021),
            ("10", "valve valve", None, date(2021, 1, 1), 2021),
            ("3", "rotor", "", date(2023, 1, 11), 2023),
            ("4", None, None, None, None),
        ],
        inventors=[
            ("a", "Ada", "US"),
            ("b", "Bo", "US"),
            ("c", "", "DE"),
            ("d", None, ""),
        ]
        + [("idle", "Ida", "JP")],
        companies=[("X", "Orvane"), ("Y", None)],
        patent_inventor=[
            ("1", "a"),
            ("1", "a"),
            ("1", "b"),
            ("1", "c"),
            ("1", "d"),
            ("2", "a"),
        ]
        + [
            ("10", "a"),
            ("3", "a"),
            ("3", "ghost"),
            ("4", "c"),
            (None, "a"),
            (None, "a"),
        ],
        patent_company=[
            ("1", "X"),
            ("1", "X"),
            ("2", "X"),
            ("10", "Y"),
            ("3", "X"),
            ("3", "Y"),
        ]
        + [("4", None)],
        patent_cpc=[
            ("1", "A", "A1"),
            ("1", "H", "H1"),
            ("2", "H", "H1"),
            ("2", "Z", "H1"),
        ]
        + [("10", "A", "A1"), ("3", "H", None), ("3", "H", None), ("99", None, "")],
    )


def test_country_year_trend(tables):
    expected = [
        ("DE", 2020, 1, 1 / 3, None),
        ("US", 2020, 1, 2 / 3, None),
        ("US", 2021, 2, 2.0, 1.0),
        ("US", 2023, 1, 1.0, None),
    ]
    assert_same_rows(trends.country_year_trend(tables).collect(), expected)


def test_patent_count_cube(spark, tables):
    counts_by_year_section = {
        (None, None): {None: 5, "US": 4, "DE": 2},
        (None, "A"): {None: 2, "US": 2, "DE": 1},
        (None, "H"): {None: 3, "US": 3, "DE": 1},
        **{
            (2020, section): {None: 1, "US": 1, "DE": 1} for section in (None, "A", "H")
        },
        (2021, None): {None: 2, "US": 2},
        **{(2021, section): {None: 1, "US": 1} for section in ("A", "H")},
        **{(2023, section): {None: 1, "US": 1} for section in (None, "H")},
    }
    assert_same_rows(
        trends.patent_count_cube(tables).collect(),
        [
            (year, country, section, count)
            for (year, section), country_counts in counts_by_year_section.items()
            for country, count in country_counts.items()
        ],
    )
    assert collect_rows(trends.patent_count_cube(make_tables(spark))) == [
        (None, None, None, 0)
    ]


def test_country_specialisation(tables):
    expected = [
        ("DE", "A", 1, 1 / 2, 7 / 6),
        ("DE", "H", 1, 1 / 2, 7 / 8),
        ("US", "A", 2, 2 / 5, 14 / 15),
        ("US", "H", 3, 3 / 5, 21 / 20),
    ]
    assert_same_rows(geography.country_specialisation(tables).collect(), expected)


def test_country_collaboration(tables):
    assert collect_rows(geography.country_collaboration(tables)) == [
        ("DE", "US", 1, 1 / 5)
    ]


def test_company_technology_profile(tables):
    expected = [
        ("X", "Orvane", 3, 1, 0, 0, 0, 0, 0, 0, 3, 0, "H"),
        ("Y", None, 2, 1, 0, 0, 0, 0, 0, 0, 1, 0, "A"),
    ]
    assert_same_rows(technology.company_technology_profile(tables).collect(), expected)


def test_subclass_concentration(tables):
    expected = [("A1", 2, 2, "X", 0.5, 0.5), ("H1", 1, 2, "X", 1.0, 1.0)]
    assert_same_rows(technology.subclass_concentration(tables).collect(), expected)


def test_subclass_cooccurrence(tables):
    assert collect_rows(technology.subclass_cooccurrence(tables)) == [
        ("A1", "H1", 1, 3 / 4)
    ]


def test_cpc_section_trend(tables):
    assert collect_rows(technology.cpc_section_trend(tables).drop("description")) == [
        (2020, "A", 1),
        (2020, "H", 1),
        (2021, "A", 1),
        (2021, "H", 1),
        (2023, "H", 1),
    ]


def test_find_inventor_moves(tables):
    move_date = date(2021, 1, 1)
    expected = [
        ("a", "10", move_date, "X", "Y", 366),
        ("a", "2", move_date, "Y", "X", 0),
    ]
    assert_same_rows(details.find_inventor_moves(tables).collect(), expected)


def test_build_patent_profiles(tables):
    expected = [
        ("1", 2020, ["a", "b", "c", "d"], ["DE", "US"], ["X"], ["A1", "H1"]),
        ("10", 2021, ["a"], ["US"], ["Y"], ["A1"]),
        ("2", 2021, ["a"], ["US"], ["X"], ["H1"]),
        ("3", 2023, ["a"], ["US"], ["X", "Y"], []),
        ("4", None, ["c"], ["DE"], [], []),
    ]
    assert_same_rows(
        details.build_patent_profiles(tables).drop("title").collect(), expected
    )


def test_recent_patents(tables):
    patent_ids = [row.patent_id for row in details.recent_patents(tables).collect()]
    assert patent_ids == ["3", "10", "2", "1", "4"]


def test_emerging_terms(tables):
    actual_df = keywords.emerging_terms(text_corpus(tables.patents), min_df=1)
    expected = [(2021, 1, "valve", 1, 0, 4 / 3), (2021, 2, "hinge", 1, 1, 2 / 3)]
    assert_same_rows(actual_df.collect(), expected)


def test_section_keywords(tables):
    model = Tfidf(text_corpus(tables.patents), TfidfOptions(min_documents=1))
    expected = [
        ("A", 1, "hinge", 1 / 2, 2),
        ("A", 2, "valve", 1 / 2, 2),
        ("H", 1, "hinge", 2 / 3, 3),
        ("H", 2, "rotor", 1 / 3, 3),
    ]
    actual_df = keywords.section_keywords(model, facts.patent_sections(tables))
    assert_same_rows(actual_df.collect(), expected)


def test_get_filter_options(tables):
    expected = [("year", "2020", 1), ("year", "2021", 2), ("year", "2023", 3)]
    expected += [("country", "DE", 1), ("country", "US", 2)]
    assert_same_rows(dashboard.get_filter_options(tables).collect(), expected)


def test_warehouse_kpis(tables):
    assert collect_rows(dashboard.warehouse_kpis(tables)) == [
        (5, 5, 2, 12, 7, 8, 2020, 2023)
    ]


def test_detail_panels(tables):
    expected = [
        ("company_averages", 1, "X", "Orvane", None, 3, 3, 1.0),
        ("company_averages", 2, "Y", None, None, 2, 2, 1.0),
        ("map", 1, "US", "USA", None, 4, None, None),
        ("map", 2, "DE", "DEU", None, 2, None, None),
        ("section_trend", 1, "A", "Human Necessities", 2020, 1, None, None),
        ("section_trend", 2, "H", "Electricity", 2020, 1, None, None),
        ("section_trend", 3, "A", "Human Necessities", 2021, 1, None, None),
        ("section_trend", 4, "H", "Electricity", 2021, 1, None, None),
        ("section_trend", 5, "H", "Electricity", 2023, 1, None, None),
    ]
    assert_same_rows(dashboard.detail_panels(tables).collect(), expected)


def test_find_duplicate_keys(tables):
    expected = [
        ("patent_company", "1", "X", 2),
        ("patent_cpc", "2", "H1", 2),
        ("patent_inventor", "1", "a", 2),
    ]
    assert_same_rows(quality.find_duplicate_keys(tables).collect(), expected)


def test_count_missing_values(tables):
    expected = [
        ("companies", "name", 2, 1, 0),
        ("inventors", "name", 5, 1, 1),
        ("patent_company", "company_id", 7, 1, 0),
        ("patent_company", "patent_id", 7, 0, 0),
        ("patent_cpc", "patent_id", 8, 0, 0),
        ("patent_cpc", "section_code", 8, 1, 0),
        ("patent_inventor", "inventor_id", 12, 0, 0),
        ("patent_inventor", "patent_id", 12, 2, 0),
    ]
    assert_same_rows(quality.count_missing_values(tables).collect(), expected)


def test_find_orphan_keys(tables):
    expected = [
        ("patent_cpc", "patent_id", "99", 1),
        ("patent_cpc", "section_code", "Z", 1),
        ("patent_inventor", "inventor_id", "ghost", 1),
    ]
    assert_same_rows(quality.find_orphan_keys(tables).collect(), expected)


def test_link_and_class_rejects(spark, tables):
    rows = [
        (5, "1", "A", "A1"),
        (2, "1", "z", "A1"),
        (7, "1", None, "B1"),
        (8, "2", " h", None),
    ]
    rows += [(9, "2", "H", None), (1, " 1", "A", "A1"), (3, None, None, None)]
    schema = "row_no long, patent_id string, section_code string, subclass string"
    records_df = make_df(spark, schema, rows)

    def collect_reasons(rejected_df):
        return {
            row.row_no: (row.reason, row.kept_row_no) for row in rejected_df.collect()
        }

    common_reasons = {
        1: ("other_patent", None),
        3: ("other_patent", None),
        5: ("duplicate", 2),
    }
    link_reasons = {8: ("incomplete", None), 9: ("incomplete", None)}
    class_reasons = {
        2: ("bad_section", None),
        7: ("incomplete", None),
        9: ("duplicate", 8),
    }
    assert (
        collect_reasons(rejects.link_rejects(records_df, tables.patents, "subclass"))
        == common_reasons | link_reasons
    )
    assert (
        collect_reasons(rejects.class_rejects(records_df, tables.patents))
        == common_reasons | class_reasons
    )
