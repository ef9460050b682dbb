"""Queries about patent volume by year and by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators.analytics import geography, trends
from patentloom.queries.leaders import PATENT_COUNTRIES_SQL
from patentloom.queries.technology import PATENT_SECTIONS_SQL
from patentloom.settings import DEFAULT_WINDOW, YearWindow
from patentloom.sources.datasets import open_tables


def patents_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count granted patents per year."""
    return trends.patents_per_year(open_tables(spark, data_dir))


PATENTS_PER_YEAR_SQL = """
SELECT year, count(year) AS patent_count FROM patents GROUP BY ALL HAVING patent_count > 0
ORDER BY year"""


def trend_in_range(
    spark: SparkSession, data_dir: str, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count granted patents per year within the given year range."""
    return trends.patents_per_year(open_tables(spark, data_dir), window)


TREND_IN_RANGE_SQL = (
    f"SELECT * FROM ({PATENTS_PER_YEAR_SQL}) WHERE year BETWEEN 2020 AND 2024"
)


def country_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly whole and fractional patent counts per country, with year-over-year growth."""
    return trends.country_year_trend(open_tables(spark, data_dir))


COUNTRY_YEAR_TREND_SQL = """
WITH yearly AS (
    SELECT country, year, count(DISTINCT patent_id) AS patent_count, sum(part) AS fractional_count
    FROM (
        SELECT *, 1 / count(*) OVER (PARTITION BY patent_id) AS part
        FROM (SELECT DISTINCT * FROM patent_inventor)
        JOIN inventors USING (inventor_id) JOIN patents USING (patent_id)
        WHERE country <> '' AND year IS NOT NULL
    ) GROUP BY ALL
)
SELECT this.*, this.patent_count / earlier.patent_count - 1 AS growth
FROM yearly this
LEFT JOIN yearly earlier ON earlier.country = this.country AND earlier.year = this.year - 1"""


def patent_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patents over a cube of year, country and section, including all subtotals."""
    return trends.patent_count_cube(open_tables(spark, data_dir))


PATENT_COUNT_CUBE_SQL = f"""
SELECT year, country, section_code, count(DISTINCT patent_id) AS patent_count
FROM patents LEFT JOIN ({PATENT_COUNTRIES_SQL}) USING (patent_id)
LEFT JOIN ({PATENT_SECTIONS_SQL}) USING (patent_id)
GROUP BY CUBE (year, country, section_code)
HAVING grouping(year, country, section_code)
    = 4 * (year IS NULL)::INT + 2 * (country IS NULL)::INT + (section_code IS NULL)::INT"""


def country_map_iso3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's patent count and ISO alpha-3 code for a world map."""
    return geography.country_map(open_tables(spark, data_dir))


def country_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CPC section's share within a country relative to its global share."""
    return geography.country_specialisation(open_tables(spark, data_dir))


COUNTRY_SPECIALISATION_SQL = f"""
SELECT *, patent_count / sum(patent_count) OVER (PARTITION BY country) AS section_share,
    section_share * sum(patent_count) OVER ()
        / sum(patent_count) OVER (PARTITION BY section_code) AS specialisation
FROM (
    SELECT country, section_code, count(*) AS patent_count
    FROM ({PATENT_COUNTRIES_SQL}) JOIN ({PATENT_SECTIONS_SQL}) USING (patent_id) GROUP BY ALL
)"""


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joint patent count and Jaccard similarity for each pair of inventor countries."""
    return geography.country_collaboration(open_tables(spark, data_dir))


COUNTRY_COLLABORATION_SQL = f"""
WITH origins AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS size FROM ({PATENT_COUNTRIES_SQL})
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS joint_patents,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM origins a JOIN origins b ON a.patent_id = b.patent_id AND a.country < b.country
GROUP BY a.country, b.country, a.size, b.size"""
