"""Patent-level detail queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators.analytics import details
from patentloom.runtime.scratch import new_scratch_path
from patentloom.sources.commits import CommitLog
from patentloom.sources.datasets import open_tables

_PATENT_INVENTORS_SQL = (
    "(SELECT DISTINCT * FROM patent_inventor JOIN inventors USING (inventor_id))"
)
_PATENT_COMPANIES_SQL = (
    "(SELECT DISTINCT * FROM patent_company JOIN companies USING (company_id))"
)


def recent_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 500 patents from the most recent years."""
    return details.recent_patents(open_tables(spark, data_dir))


RECENT_PATENTS_SQL = """
SELECT patent_id, title, year, filing_date
FROM patents ORDER BY year DESC NULLS LAST, patent_id LIMIT 500"""


def patent_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every patent, with one row per combination of its inventors and assignees."""
    return details.patent_details(open_tables(spark, data_dir))


PATENT_DETAILS_SQL = f"""
SELECT patent_id, title, year, people.name AS inventor, country, firms.name AS company,
    inventor_id, company_id
FROM patents
LEFT JOIN {_PATENT_INVENTORS_SQL} people USING (patent_id) LEFT JOIN {_PATENT_COMPANIES_SQL} firms USING (patent_id)
ORDER BY year DESC NULLS LAST, patent_id, inventor_id, company_id"""


def patent_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one nested record per patent as JSON Lines and return the written records."""
    profiles = details.build_patent_profiles(open_tables(spark, data_dir))
    with CommitLog(
        spark, output_dir or new_scratch_path(spark, "profiles")
    ).commit() as commit_dir:
        profiles.write.json(commit_dir, ignoreNullFields=False)
    return spark.read.schema(profiles.schema).json(commit_dir)


PATENT_PROFILES_SQL = f"""
SELECT patent_id, title, year,
    ARRAY(SELECT inventor_id FROM {_PATENT_INVENTORS_SQL} WHERE patent_id = p.patent_id ORDER BY 1)
        AS inventor_ids,
    ARRAY(SELECT DISTINCT country FROM {_PATENT_INVENTORS_SQL}
        WHERE patent_id = p.patent_id AND country <> '' ORDER BY 1) AS countries,
    ARRAY(SELECT company_id FROM {_PATENT_COMPANIES_SQL} WHERE patent_id = p.patent_id ORDER BY 1) AS company_ids,
    ARRAY(SELECT DISTINCT subclass FROM patent_cpc
        WHERE patent_id = p.patent_id AND subclass <> '' ORDER BY 1) AS subclasses
FROM patents p"""


def inventor_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer inventors' moves between companies from the assignees of their patents."""
    return details.find_inventor_moves(open_tables(spark, data_dir))


INVENTOR_MOVES_SQL = f"""
SELECT inventor_id, patent_id, filing_date AS moved_on,
    lag(company_id) OVER career AS from_company_id, company_id AS to_company_id,
    (filing_date - lag(filing_date) OVER career)::INT AS gap_days
FROM patents JOIN {_PATENT_INVENTORS_SQL} USING (patent_id)
JOIN (SELECT * FROM {_PATENT_COMPANIES_SQL} QUALIFY count(*) OVER (PARTITION BY patent_id) = 1) USING (patent_id)
WHERE filing_date IS NOT NULL
WINDOW career AS (PARTITION BY inventor_id ORDER BY filing_date, patent_id)
QUALIFY from_company_id <> to_company_id"""
