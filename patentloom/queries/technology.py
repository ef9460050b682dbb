"""Queries about CPC technology sections and subclasses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentloom.model import CPC_SECTIONS
from patentloom.operators.analytics import technology
from patentloom.sources.datasets import open_tables

SECTIONS_SQL = f"""
SELECT * FROM (VALUES {", ".join(map(str, CPC_SECTIONS.items()))}) t(section_code, description)"""

PATENT_SECTIONS_SQL = f"""
SELECT DISTINCT patent_id, section_code, description
FROM patent_cpc JOIN ({SECTIONS_SQL}) USING (section_code) WHERE patent_id IS NOT NULL"""

PATENT_SUBCLASSES_SQL = """
SELECT DISTINCT patent_id, subclass FROM patent_cpc WHERE patent_id IS NOT NULL AND subclass <> ''
"""


def cpc_section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per CPC section."""
    return technology.cpc_section_counts(open_tables(spark, data_dir))


CPC_SECTION_COUNTS_SQL = f"""
SELECT section_code, description, count(*) AS patent_count FROM ({PATENT_SECTIONS_SQL})
GROUP BY ALL ORDER BY patent_count DESC, section_code"""


def cpc_section_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CPC section's patent count and share of the total."""
    return technology.cpc_section_share(open_tables(spark, data_dir))


CPC_SECTION_SHARE_SQL = f"""
SELECT *, section_code || ' ' || description AS label,
    (sum(patent_count) OVER ())::BIGINT AS total, patent_count / total AS share
FROM ({CPC_SECTION_COUNTS_SQL}) ORDER BY patent_count DESC, section_code"""


def cpc_section_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per year and CPC section."""
    return technology.cpc_section_trend(open_tables(spark, data_dir))


CPC_SECTION_TREND_SQL = f"""
SELECT year, section_code, description, count(*) AS patent_count
FROM ({PATENT_SECTIONS_SQL}) JOIN patents USING (patent_id) WHERE year IS NOT NULL
GROUP BY ALL ORDER BY year, patent_count DESC, section_code"""


def company_technology_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each company's patent counts by the nine CPC sections and add its main section."""
    return technology.company_technology_profile(open_tables(spark, data_dir))


_SECTION_COLUMNS = ", ".join(
    f"count(*) FILTER (section_code = '{code}') AS section_{code.lower()}"
    for code in CPC_SECTIONS
)

COMPANY_TECHNOLOGY_PROFILE_SQL = f"""
SELECT company_id, name AS company, count(DISTINCT patent_id) AS classified_patents,
    {_SECTION_COLUMNS}, first(section_code ORDER BY held DESC, section_code) AS main_section
FROM (
    SELECT *, count(*) OVER (PARTITION BY company_id, section_code) AS held
    FROM companies JOIN (SELECT DISTINCT * FROM patent_company) USING (company_id)
    JOIN ({PATENT_SECTIONS_SQL}) USING (patent_id)
) GROUP BY company_id, name"""


def subclass_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top company and ownership concentration (Herfindahl index) per subclass."""
    return technology.subclass_concentration(open_tables(spark, data_dir))


SUBCLASS_CONCENTRATION_SQL = f"""
SELECT subclass, count(*) AS owners, sum(holding)::BIGINT AS total,
    first(company_id ORDER BY holding DESC, company_id) AS leader_id,
    max(share) AS leader_share, sum(share * share) AS concentration
FROM (
    SELECT subclass, company_id, count(DISTINCT patent_id) AS holding,
        holding / sum(holding) OVER (PARTITION BY subclass) AS share
    FROM companies JOIN patent_company USING (company_id)
    JOIN ({PATENT_SUBCLASSES_SQL}) USING (patent_id)
    GROUP BY subclass, company_id
) GROUP BY subclass"""


def subclass_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patent count and lift for each pair of co-occurring subclasses."""
    return technology.subclass_cooccurrence(open_tables(spark, data_dir))


SUBCLASS_COOCCURRENCE_SQL = f"""
WITH classes AS (
    SELECT *, count(*) OVER (PARTITION BY subclass) AS size FROM ({PATENT_SUBCLASSES_SQL})
)
SELECT a.subclass AS subclass_a, b.subclass AS subclass_b, count(*) AS joint_patents,
    count(*) * (SELECT count(DISTINCT patent_id) FROM classes) / (a.size * b.size) AS lift
FROM classes a JOIN classes b ON a.patent_id = b.patent_id AND a.subclass < b.subclass
GROUP BY a.subclass, b.subclass, a.size, b.size"""
