"""Leaderboard and ranking queries over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators.analytics import leaderboards, rankings
from patentloom.sources.datasets import open_tables

INVENTOR_COUNTS_SQL = """
SELECT inventor_id, name AS inventor, country, count(DISTINCT patent_id) AS patent_count
FROM inventors JOIN patent_inventor USING (inventor_id) GROUP BY ALL HAVING patent_count > 0
ORDER BY patent_count DESC, inventor NULLS FIRST, inventor_id"""

COMPANY_COUNTS_SQL = """
SELECT company_id, name AS company, count(DISTINCT patent_id) AS patent_count
FROM companies JOIN patent_company USING (company_id) GROUP BY ALL HAVING patent_count > 0
ORDER BY patent_count DESC, company NULLS FIRST, company_id"""

PATENT_COUNTRIES_SQL = """
SELECT DISTINCT patent_id, country FROM inventors JOIN patent_inventor USING (inventor_id)
WHERE patent_id IS NOT NULL AND country <> ''"""

COUNTRY_COUNTS_SQL = f"""
SELECT country, count(*) AS patent_count FROM ({PATENT_COUNTRIES_SQL})
GROUP BY country ORDER BY patent_count DESC, country"""


def top_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inventors by patent count."""
    return leaderboards.top_inventors(open_tables(spark, data_dir))


TOP_INVENTORS_SQL = f"{INVENTOR_COUNTS_SQL} LIMIT 10"


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies by patent count."""
    return leaderboards.top_companies(open_tables(spark, data_dir))


TOP_COMPANIES_SQL = f"{COMPANY_COUNTS_SQL} LIMIT 10"


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 inventor countries by patent count."""
    return leaderboards.top_countries(open_tables(spark, data_dir))


TOP_COUNTRIES_SQL = f"{COUNTRY_COUNTS_SQL} LIMIT 15"


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries, each with its share of their combined patent count."""
    return leaderboards.with_country_share(top_countries(spark, data_dir))


COUNTRY_SHARE_SQL = f"""
SELECT country, patent_count, ((20000 * patent_count + total) // (2 * total)) / 10000 AS share
FROM (SELECT *, sum(patent_count) OVER () AS total FROM ({TOP_COUNTRIES_SQL}))
ORDER BY patent_count DESC, country"""


def company_yearly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies by average patents per year, excluding years with no patents."""
    return leaderboards.company_yearly_average(open_tables(spark, data_dir))


COMPANY_YEARLY_AVERAGE_SQL = """
SELECT company_id, name AS company, count(DISTINCT year) AS years_active,
    count(DISTINCT patent_id) AS total_patents,
    ((200 * total_patents + years_active) // (2 * years_active)) / 100 AS avg_patents_per_year
FROM companies JOIN patent_company USING (company_id) JOIN patents USING (patent_id)
WHERE year IS NOT NULL GROUP BY company_id, name
ORDER BY avg_patents_per_year DESC, total_patents DESC, company_id LIMIT 10"""


def inventor_rank_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country rank and global row number of each inventor with a country and patent."""
    return rankings.inventor_rank_by_country(open_tables(spark, data_dir))


INVENTOR_RANK_BY_COUNTRY_SQL = f"""
SELECT country, inventor, patent_count,
    rank() OVER in_country AS country_rank, dense_rank() OVER in_country AS country_dense_rank,
    row_number() OVER (ORDER BY patent_count DESC, country, inventor_id) AS global_row
FROM ({INVENTOR_COUNTS_SQL}) WHERE country <> ''
WINDOW in_country AS (PARTITION BY country ORDER BY patent_count DESC)
ORDER BY country, global_row"""


def country_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 inventors per country, with their global row numbers."""
    return rankings.country_leaderboard(open_tables(spark, data_dir))


COUNTRY_LEADERBOARD_SQL = f"""
SELECT * FROM ({INVENTOR_RANK_BY_COUNTRY_SQL})
QUALIFY row_number() OVER (PARTITION BY country ORDER BY global_row) <= 50
ORDER BY country, global_row"""
