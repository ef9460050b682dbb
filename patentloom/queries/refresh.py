"""Queries that run the cleaning step or the full batch pipeline and summarize the output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.relational.joins import skew_join
from patentloom.operators.relational.sets import row_counts, union_all
from patentloom.plans import report
from patentloom.plans.clean import clean_and_stage
from patentloom.plans.refresh import (
    Workspace,
    refresh_from_archives,
    refresh_from_feeds,
)
from patentloom.queries import cleaning
from patentloom.runtime.parallelism import run_concurrently
from patentloom.runtime.scratch import new_scratch_path
from patentloom.settings import REAL_DATA_SETTINGS, PREVIEW_SETTINGS, Settings
from patentloom.sources.datasets import DataFolder, open_tables
from patentloom.sources.staging import read_staged, write_staged


def full_refresh_from_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = REAL_DATA_SETTINGS,
) -> DataFrame:
    """Run the full pipeline from zipped feeds to reports and return the new summary's entries."""
    workspace = Workspace(spark, output_dir or new_scratch_path(spark, "refresh"))
    refresh_from_archives(
        workspace, DataFolder(spark, data_dir).read("raw_archive"), settings
    )
    return report.read_summary(spark, workspace.summary_dir)


def full_refresh_default_mode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = PREVIEW_SETTINGS,
) -> DataFrame:
    """Refresh with sampled patents and synthetic entities; return warehouse row counts by year."""
    workspace = Workspace(spark, output_dir or new_scratch_path(spark, "refresh"))
    refresh_from_feeds(workspace, DataFolder(spark, data_dir).feed_if_landed, settings)

    tables = workspace.warehouse.tables()
    years = tables.patents.select("patent_id", "year")
    links = {
        "inventor_links": skew_join(tables.patent_inventor, years, "patent_id"),
        "company_links": skew_join(tables.patent_company, years, "patent_id"),
        "cpc_links": skew_join(tables.patent_cpc, years, "patent_id"),
    }
    entity_counts = (
        tables[name].agg(F.count("*")).scalar().alias(name)
        for name in ("inventors", "companies")
    )
    return row_counts({"patents": years, **links}, "year").select(
        "year", "patents", *entity_counts, *links
    )


def clean_and_stage_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage six tables with real entities and return written and dropped row counts per table."""
    staging_dir = output_dir or new_scratch_path(spark, "staging")
    read_feed = DataFolder(spark, data_dir).feed_if_landed
    dropped_counts = clean_and_stage(spark, read_feed, staging_dir, REAL_DATA_SETTINGS)
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(dropped_counts[name]).cast("bigint").alias("dropped_rows"),
        )
        for name, df in read_staged(spark, staging_dir).items()
    )


CLEAN_AND_STAGE_FEEDS_SQL = f"""
WITH people AS ({cleaning.CLEAN_INVENTORS_SQL}), firms AS ({cleaning.CLEAN_COMPANIES_SQL})
SELECT 'patents' AS table_name, count(*) AS row_count, 0::BIGINT AS dropped_rows
FROM ({cleaning.CLEAN_PATENTS_SQL})
UNION ALL SELECT 'companies', count(*), 0 FROM firms
UNION ALL SELECT 'patent_cpc', count(*), 0 FROM ({cleaning.CLEAN_CPC_SQL})
UNION ALL SELECT 'inventors', count(*) FILTER (name <> ''), count(*) FILTER (name = '') FROM people
UNION ALL SELECT 'patent_inventor', count(*) FILTER (name <> ''), count(*) FILTER (name = '')
FROM ({cleaning.INVENTOR_LINKS_SQL}) JOIN people USING (inventor_id)
UNION ALL SELECT 'patent_company', count(name), count(*) - count(name)
FROM ({cleaning.COMPANY_LINKS_SQL}) LEFT JOIN firms USING (company_id)"""


def clean_and_stage_mixed_modes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage in ``real_inventors`` and ``real_companies`` modes and return row counts for each."""
    base_dir = output_dir or new_scratch_path(spark, "staging")
    read_feed = DataFolder(spark, data_dir).feed_if_landed
    settings = Settings(classifications=False)
    real_and_synthetic_links = {
        "real_inventors": ("patent_inventor", "patent_company"),
        "real_companies": ("patent_company", "patent_inventor"),
    }

    def stage_and_count(mode: str) -> DataFrame:
        clean_and_stage(
            spark, read_feed, f"{base_dir}/{mode}", replace(settings, **{mode: True})
        )
        staged = read_staged(spark, f"{base_dir}/{mode}")
        real_df, synthetic_df = (
            staged.pop(name) for name in real_and_synthetic_links[mode]
        )
        counts = row_counts(
            {**staged, "real_links": real_df, "synthetic_links": synthetic_df}
        )
        return counts.select(F.lit(mode).alias("mode"), "*")

    return union_all(
        run_concurrently(spark, real_and_synthetic_links, stage_and_count).values()
    )


def staged_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the patents with ``abstract`` as the last column and read them back by column name."""
    staging_dir = output_dir or new_scratch_path(spark, "staging")
    patents = open_tables(spark, data_dir).patents
    reordered_df = patents.select(
        "patent_id", "title", "filing_date", "year", "abstract"
    )
    write_staged(spark, {"patents": reordered_df}, staging_dir)
    return read_staged(spark, staging_dir)["patents"]


STAGED_CSV_ROUND_TRIP_SQL = """
SELECT nullif(patent_id, '') AS patent_id, nullif(title, '') AS title,
    nullif(abstract, '') AS abstract, filing_date, year
FROM patents"""
