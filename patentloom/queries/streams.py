"""Streaming jobs that use the files in a data folder as their source.

Each job processes all available input and returns its stored table. Rerunning a job with the same
``output_dir`` resumes it and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentloom.plans.landing import LandingZone
from patentloom.queries import cleaning, leaders, technology
from patentloom.runtime.scratch import new_scratch_path
from patentloom.sources import feeds
from patentloom.sources.datasets import DataFolder
from patentloom.streaming.companies import StreamingCompanyCounts
from patentloom.streaming.ingest import ingest_archives
from patentloom.streaming.inventors import StreamingInventorCountries
from patentloom.streaming.patents import StreamingPatents, StreamingWeeklyGrants
from patentloom.streaming.sections import StreamingSectionTrend


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each archive exactly once and return the running totals per feed."""
    zone = LandingZone(spark, output_dir or new_scratch_path(spark, "landing"))
    ingest_archives(DataFolder(spark, data_dir).stream("raw_archive"), zone).catch_up()
    return zone.feed_totals()


def stream_clean_patents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the cleaned patents table from the stream of raw records."""
    patents = StreamingPatents(
        spark, output_dir or new_scratch_path(spark, "live-patents")
    )
    patents.follow(DataFolder(spark, data_dir).stream("raw_patent")).catch_up()
    return patents.read()


STREAM_CLEAN_PATENTS_SQL = cleaning.CLEAN_PATENTS_SQL


def stream_weekly_grants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the record and distinct patent counts per grant week."""
    grants = StreamingWeeklyGrants(
        spark, output_dir or new_scratch_path(spark, "live-weeks")
    )
    grants.follow(DataFolder(spark, data_dir).stream("raw_patent")).catch_up()
    return grants.read()


STREAM_WEEKLY_GRANTS_SQL = f"""
SELECT date_trunc('week', granted)::DATE AS week_start,
    count(*) AS records, count(DISTINCT id) AS patent_count
FROM ({cleaning.DATED_RECORDS_SQL}) WHERE granted IS NOT NULL AND id <> '' GROUP BY ALL"""


def stream_cpc_section_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the counts per section and year from separate patent and CPC streams."""
    folder = DataFolder(spark, data_dir)
    trend = StreamingSectionTrend(
        spark, output_dir or new_scratch_path(spark, "live-sections")
    )
    trend.follow(folder.stream("patents"), folder.stream("patent_cpc")).catch_up()
    return trend.read()


STREAM_CPC_SECTION_TREND_SQL = f"""
SELECT year, section_code, patent_count FROM ({technology.CPC_SECTION_TREND_SQL})"""


def stream_company_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the company leaderboard from the stream of ownership links."""
    folder = DataFolder(spark, data_dir)
    counts = StreamingCompanyCounts(
        spark, output_dir or new_scratch_path(spark, "live-companies")
    )
    counts.follow(folder.stream("patent_company")).catch_up()
    return counts.leaderboard(folder.read("companies"))


STREAM_COMPANY_COUNTS_SQL = f"""
SELECT *, rank() OVER (ORDER BY patent_count DESC) AS company_rank
FROM ({leaders.COMPANY_COUNTS_SQL})"""


def stream_inventor_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each inventor's most frequent country from the inventor stream."""
    records = DataFolder(spark, data_dir).stream("raw_inventor")
    links = feeds.conform_columns(records, *feeds.INVENTOR_LINKS.columns)
    countries = StreamingInventorCountries(
        spark, output_dir or new_scratch_path(spark, "live-countries")
    )
    countries.follow(links, cleaning.clean_locations(spark, data_dir)).catch_up()
    return countries.read()


STREAM_INVENTOR_COUNTRY_SQL = f"""
SELECT inventor_id, country, country_links
FROM ({cleaning.modal_country_sql(cleaning.inventor_links_sql("FROM raw_inventor"))})"""
