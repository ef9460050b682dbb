"""Data quality checks to run on the staged tables before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators import quality
from patentloom.sources.datasets import open_tables


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys with their row counts."""
    return quality.find_duplicate_keys(open_tables(spark, data_dir))


CHECK_PRIMARY_KEYS_SQL = """
SELECT table_name, key_1, key_2, count(*) AS n
FROM (
    SELECT 'patents' AS table_name, patent_id AS key_1, NULL::TEXT AS key_2 FROM patents
    UNION ALL SELECT 'inventors', inventor_id, NULL FROM inventors
    UNION ALL SELECT 'companies', company_id, NULL FROM companies
    UNION ALL SELECT 'patent_inventor', * FROM patent_inventor WHERE inventor_id IS NOT NULL
    UNION ALL SELECT 'patent_company', * FROM patent_company WHERE company_id IS NOT NULL
    UNION ALL SELECT 'patent_cpc', patent_id, subclass FROM patent_cpc WHERE subclass IS NOT NULL
)
WHERE key_1 IS NOT NULL GROUP BY ALL HAVING n > 1"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and empty strings in each required column."""
    return quality.count_missing_values(open_tables(spark, data_dir))


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
    count(*) - count({column}) AS null_rows, count(*) FILTER ({column} = '') AS empty_rows
FROM {table}"""
    for table, column in [
        ("inventors", "name"),
        ("companies", "name"),
        ("patent_inventor", "patent_id"),
        ("patent_inventor", "inventor_id"),
        ("patent_company", "patent_id"),
        ("patent_company", "company_id"),
        ("patent_cpc", "patent_id"),
        ("patent_cpc", "section_code"),
    ]
)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys (ids and section codes) in the link tables."""
    return quality.find_orphan_keys(open_tables(spark, data_dir))


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_value, count(*) AS n
FROM {table} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, parent in [
        ("patent_inventor", "patent_id", "patents"),
        ("patent_inventor", "inventor_id", "inventors"),
        ("patent_company", "patent_id", "patents"),
        ("patent_company", "company_id", "companies"),
        ("patent_cpc", "patent_id", "patents"),
        (
            "patent_cpc",
            "section_code",
            "(SELECT unnest(split('ABCDEFGHY', '')) AS section_code)",
        ),
    ]
)
