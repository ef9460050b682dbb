"""Tests for analytics and reports, using a warehouse small enough to verify by hand."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from patentloom.operators.analytics import (
    details,
    geography,
    leaderboards,
    rankings,
    technology,
)
from patentloom.plans import report
from patentloom.plans.statements import run_statements
from patentloom.queries.leaders import COUNTRY_COUNTS_SQL
from patentloom.queries.trends import country_map_iso3
from tests.support import (
    assert_matches_sql,
    data_dir,
    make_df,
    collect_rows,
    collect_sorted_rows,
    make_tables,
)


@pytest.fixture(scope="module")
def tables(spark):
    years = {"10": 2020, "9": 2020, "D100": 2021, "RE5": 2022, "11": None}
    return make_tables(
        spark,
        patents=[
            (patent_id, None, None, None, year) for patent_id, year in years.items()
        ],
        inventors=[
            ("I1", "Ann Lee", "US"),
            ("I2", "Ann Lee", "US"),
            ("I3", "Bo Kim", "DE"),
            ("I4", "Cy Ray", None),
            ("I5", "Di Fox", "FR"),
        ],
        companies=[("C1", 'Orvane, "Ltd"'), ("C2", None), ("C3", "Velk")],
        patent_inventor=[
            ("10", "I1"),
            ("10", "I2"),
            ("10", "I3"),
            ("9", "I1"),
            ("D100", "I3"),
            ("11", "I4"),
        ],
        patent_company=[
            ("10", "C1"),
            ("10", "C2"),
            ("9", "C1"),
            ("RE5", "C1"),
            ("11", "C2"),
        ],
        patent_cpc=[
            ("10", "H", "H01L"),
            ("10", "H", "H02S"),
            ("10", "Y"),
            ("9", "H"),
            ("11", "G"),
        ],
    )


def test_inventors_with_same_name_are_counted_separately(tables):
    top_inventors = leaderboards.top_inventors(tables, n=None).select(
        "inventor_id", "patent_count"
    )
    assert collect_rows(top_inventors) == [("I1", 2), ("I3", 2), ("I2", 1), ("I4", 1)]


def test_co_inventors_from_one_country_count_once(tables):
    shares = leaderboards.with_country_share(leaderboards.top_countries(tables))
    assert collect_rows(shares) == [("DE", 2, 0.5), ("US", 2, 0.5)]


def test_averages_cover_active_years_only(tables):
    averages = leaderboards.company_yearly_average(tables).drop("company")
    assert collect_rows(averages) == [("C1", 2, 3, 1.5), ("C2", 1, 1, 1.0)]
    assert leaderboards.company_yearly_average(tables, min_years=2).count() == 1


def test_patent_details_limit_applies_to_joined_rows(tables):
    limited_df = details.patent_details(tables, n=5).select(
        "patent_id", "inventor_id", "company_id"
    )
    assert collect_rows(limited_df) == [
        ("RE5", None, "C1"),
        ("D100", "I3", None),
        ("10", "I1", "C1"),
        ("10", "I1", "C2"),
        ("10", "I2", "C1"),
    ]
    assert details.patent_details(tables).count() == 10


def test_filtered_ranking_preserves_global_ranks(tables):
    expected = [
        ("DE", "Bo Kim", 2, 1, 1, 1),
        ("US", "Ann Lee", 2, 1, 1, 2),
        ("US", "Ann Lee", 1, 2, 2, 3),
    ]
    assert collect_rows(rankings.inventor_rank_by_country(tables, n=2)) == expected[:2]
    assert collect_rows(rankings.country_leaderboard(tables, "US")) == expected[1:]
    assert collect_rows(rankings.country_leaderboard(tables, n=1)) == expected[:2]


def test_patent_counts_once_per_cpc_section(tables):
    shares = technology.cpc_section_share(tables).select("label", "total", "share")
    assert collect_rows(shares)[:2] == [
        ("H Electricity", 4, 0.5),
        ("G Physics", 4, 0.25),
    ]


def test_maps_country_codes_to_iso3(spark):
    codes = make_df(
        spark, "country string", [("us",), ("NA",), ("XX",), ("SU",), (None,)]
    )
    actual = dict(geography.with_iso3(codes).collect())
    assert actual == {"us": "USA", "NA": "NAM", "XX": None, "SU": None, None: None}
    assert geography.iso_countries(spark).select("iso3").distinct().count() == 249


def test_country_map_includes_every_country(spark):
    countries = country_map_iso3(spark, data_dir("sf0.01"))
    assert_matches_sql(countries.drop("iso3"), COUNTRY_COUNTS_SQL, data_dir("sf0.01"))
    assert collect_sorted_rows(countries.filter("iso3 IS NULL").select("country")) == [
        ("SU",),
        ("XX",),
    ]


def test_runs_arbitrary_named_sql_statements(tables):
    statements = {
        "late": "SELECT count(*) FROM patents WHERE year > :year",
        "all": "FROM cpc_sections",
    }
    results = run_statements(tables, statements, {"year": 2020})
    assert (results["late"].first()[0], results["all"].count()) == (2, 9)
    with pytest.raises(ValueError, match="no statements"):
        run_statements(tables, {})


def test_export_overwrites_previous_reports_and_skips_missing_results(
    spark, tables, tmp_path
):
    results = report.compute_results(
        tables, ["top_countries", "company_yearly_average"]
    )
    report.export_reports(spark, results, tmp_path)
    del results["top_countries"]
    paths = report.export_reports(spark, results, tmp_path)

    assert Path(paths["companies_avg_per_year"]).read_text().splitlines() == [
        "company_id,company,years_active,total_patents,avg_patents_per_year",
        'C1,"Orvane, ""Ltd""",2,3,1.50',
        "C2,,1,1,1.00",
    ]
    assert {
        row.report for row in report.read_reports(spark, tmp_path).collect()
    } == set(paths)


def test_summary_preserves_nulls_and_empty_arrays(spark, tmp_path):
    tables = make_tables(
        spark, patents=[("1",)], companies=[("C1",)], patent_company=[("1", "C1")]
    )
    generated_at = datetime(2026, 5, 4, 16, 42, 6, 999, timezone(timedelta(hours=2)))
    summary = report.build_summary(tables, report.compute_results(tables), generated_at)
    assert json.loads(Path(report.write_summary(summary, tmp_path)).read_text()) == {
        "generated_at": "2026-05-04T14:42:06+00:00",
        "total_patents": 1,
        "top_inventors": [],
        "top_companies": [{"name": None, "patents": 1}],
        "top_countries": [],
        "patents_per_year": [],
    }


def test_skips_charts_without_data(spark, tmp_path):
    tables = make_tables(spark, patents=[("1", None, None, None, 2020)])
    folder = report.write_charts(
        report.chart_series(report.compute_results(tables)), tmp_path
    )
    assert [path.name for path in Path(folder).glob("chart=*")] == ["chart=trend"]
