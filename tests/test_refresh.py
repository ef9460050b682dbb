"""Tests for each cleaning mode and the end-to-end refresh from zip archives to reports."""

from __future__ import annotations

import math
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest

from patentloom.model import Tables
from patentloom.operators import quality
from patentloom.plans import refresh, report
from patentloom.plans.clean import build_tables
from patentloom.queries import archives, cleaning
from patentloom.queries import refresh as queries
from patentloom.queries.reporting import SUMMARY_REPORT_JSON_SQL
from patentloom.settings import Settings
from patentloom.sources import feeds
from patentloom.sources.datasets import DataFolder
from tests.support import (
    assert_same_rows,
    data_dir,
    connect_duckdb,
    collect_sorted_rows,
)

SMALL_SETTINGS = Settings(max_patents=12, synthetic_inventors=20, synthetic_companies=5)


def assert_link_count_close(link_count, patent_count, links_per_patent):
    assert abs(
        link_count - links_per_patent * patent_count
    ) <= 0.02 * patent_count + 5 * math.sqrt(patent_count)


def compute_summary_with_sql(spark, input_dir, scratch_dir):
    """Compute the expected summary by running the cleaning and report SQL on archive records."""
    archives.read_patent_archives(spark, input_dir).write.parquet(
        f"{scratch_dir}/grants.parquet"
    )
    archives.conform_feed_columns(spark, input_dir).write.parquet(
        f"{scratch_dir}/others.parquet"
    )
    row_no_expr = "archive_id * 1000000000 + record_no AS row_no"
    conn = connect_duckdb(scratch_dir)
    conn.execute(f"""
        CREATE TABLE raw_patent AS SELECT {row_no_expr}, * FROM grants;
        CREATE TABLE feeds AS SELECT {row_no_expr}, feed, patent_id, inventor_id, location_id,
            company_id AS assignee_id, country AS disambig_country,
            first_name AS disambig_inventor_name_first, last_name AS disambig_inventor_name_last,
            organization AS disambig_assignee_organization,
            section_code AS cpc_section, subclass AS cpc_subclass
        FROM others;
        CREATE TABLE raw_location AS FROM feeds WHERE feed LIKE 'g_location%';
        CREATE TABLE raw_assignee AS FROM feeds WHERE feed LIKE 'g_assignee%';
        CREATE TABLE raw_cpc AS FROM feeds WHERE feed LIKE 'g_cpc%';
        CREATE TABLE raw_inventor AS FROM feeds WHERE feed LIKE 'g_inventor%';
        UPDATE raw_inventor SET row_no = row_no + 1000000000000000 WHERE feed LIKE '%not%';
        CREATE TABLE patents AS {cleaning.CLEAN_PATENTS_SQL};
        CREATE TABLE companies AS {cleaning.CLEAN_COMPANIES_SQL};
        CREATE TABLE inventors AS SELECT inventor_id, name, nullif(country, '') AS country
        FROM ({cleaning.CLEAN_INVENTORS_SQL}) WHERE name <> '';
        CREATE TABLE patent_inventor AS {cleaning.INVENTOR_LINKS_SQL};
        CREATE TABLE patent_company AS {cleaning.COMPANY_LINKS_SQL}""")
    return conn.sql(SUMMARY_REPORT_JSON_SQL).fetchall()


def test_full_refresh_builds_reports_after_failed_run(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    workspace_dir = str(tmp_path / "workspace")
    with patch.object(report, "write_summary", side_effect=OSError), pytest.raises(
        OSError
    ):
        queries.full_refresh_from_archives(spark, input_dir, workspace_dir)
    summary_df = queries.full_refresh_from_archives(spark, input_dir, workspace_dir)
    assert_same_rows(
        summary_df.collect(), compute_summary_with_sql(spark, input_dir, tmp_path)
    )

    workspace = refresh.Workspace(spark, workspace_dir)
    assert len(workspace.landing.log.folders()) == 1
    assert (
        report.read_reports(spark, workspace.reports_dir).filter("position = 0").count()
        == 6
    )
    assert (
        report.read_charts(spark, workspace.charts_dir).filter("position = 1").count()
        == 5
    )


def test_default_mode(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    yearly_counts = queries.full_refresh_default_mode(
        spark, input_dir, str(tmp_path)
    ).collect()
    expected = connect_duckdb(input_dir).sql(f"""
        SELECT year, count(DISTINCT patent_id), 5000, 800, count(section_code)
        FROM ({cleaning.CLEAN_PATENTS_SQL}) LEFT JOIN ({cleaning.CLEAN_CPC_SQL}) USING (patent_id)
        GROUP BY year""")
    assert_same_rows(
        [(*row[:4], row.cpc_links) for row in yearly_counts], expected.fetchall()
    )
    for row in yearly_counts:
        assert_link_count_close(row.inventor_links, row.patents, 2)
        assert_link_count_close(row.company_links, row.patents, 19 / 15)
    assert len(list(tmp_path.glob("staging/*/clean_*"))) == 6


def test_mixed_modes_preserve_real_table_counts(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    real_counts = {
        row[0]: row[1]
        for row in connect_duckdb(input_dir)
        .sql(queries.CLEAN_AND_STAGE_FEEDS_SQL)
        .fetchall()
    }
    real_companies_row, real_inventors_row = collect_sorted_rows(
        queries.clean_and_stage_mixed_modes(spark, input_dir, str(tmp_path))
    )
    patent_count = real_counts["patents"]
    assert real_inventors_row[:5] == (
        "real_inventors",
        patent_count,
        real_counts["inventors"],
        800,
        real_counts["patent_inventor"],
    )
    assert real_companies_row[:5] == (
        "real_companies",
        patent_count,
        5_000,
        real_counts["companies"],
        real_counts["patent_company"],
    )
    assert_link_count_close(real_inventors_row[5], patent_count, 19 / 15)
    assert_link_count_close(real_companies_row[5], patent_count, 2)
    assert len(list(Path(tmp_path).glob("*/*/clean_*"))) == 10


def test_capped_build_is_consistent_and_deterministic(spark, awkward_dir):
    source = DataFolder(spark, awkward_dir).feed_if_landed
    first_build, second_build = (
        build_tables(spark, source, SMALL_SETTINGS).tables for _ in range(2)
    )
    yearly_counts = collect_sorted_rows(
        cleaning.clean_patents(spark, awkward_dir).groupBy("year").count()
    )
    capped_counts = [
        (year, min(count, SMALL_SETTINGS.max_patents // len(yearly_counts)))
        for year, count in yearly_counts
    ]
    assert (
        collect_sorted_rows(first_build["patents"].groupBy("year").count())
        == capped_counts
        != yearly_counts
    )
    assert (
        quality.count_violations(Tables.of(spark, first_build))
        .filter("violations > 0")
        .isEmpty()
    )
    assert all(
        collect_sorted_rows(first_build[name])
        == collect_sorted_rows(second_build[name])
        for name in first_build
    )


def test_reads_only_feeds_required_by_mode(spark, awkward_dir):
    requested_feeds = set()

    def read_feed_except_cpc(feed):
        requested_feeds.add(feed)
        return (
            None if feed == feeds.CLASSES else DataFolder(spark, awkward_dir).feed(feed)
        )

    cpc_df = build_tables(
        spark, read_feed_except_cpc, replace(SMALL_SETTINGS, real_companies=True)
    ).tables["patent_cpc"]
    assert requested_feeds == set(feeds.FEEDS) - {
        feeds.INVENTOR_LINKS,
        feeds.INVENTOR_NAMES,
    }
    assert cpc_df.isEmpty() and cpc_df.columns == [
        "patent_id",
        "section_code",
        "subclass",
    ]


def test_missing_patent_feed_raises(spark, tmp_path):
    with pytest.raises(feeds.MissingFeedError, match="g_patent"):
        build_tables(spark, DataFolder(spark, tmp_path).feed_if_landed)


def test_sampling_is_opt_in_and_reports_dropped_rows(spark, awkward_dir, caplog):
    assert Settings().max_patents is None
    cleaned = build_tables(
        spark, DataFolder(spark, awkward_dir).feed_if_landed, SMALL_SETTINGS
    )
    total_count = cleaning.clean_patents(spark, awkward_dir).count()
    dropped_count = total_count - cleaned.tables["patents"].count()
    assert cleaned.dropped_rows["patents"] == dropped_count > 0
    assert f"sampled away {dropped_count} of {total_count} patents" in caplog.text
