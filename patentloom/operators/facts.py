"""Per-patent facts derived from the link tables.

Inputs do not need to be validated: duplicate links count once, and links with a null or unknown
id are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.strings import is_non_empty
from patentloom.model import SECTION_CODES, Tables
from patentloom.operators.relational.joins import HotKeys, join_many_to_many, skew_join


def patent_counts(links: DataFrame, *keys: str) -> DataFrame:
    """Count distinct patents per key as ``patent_count``, omitting keys with no patents."""
    valid_links = links.select("patent_id", *keys).filter(
        F.col("patent_id").isNotNull()
    )
    return valid_links.groupBy(*keys).agg(
        F.count_distinct("patent_id").alias("patent_count")
    )


def filter_valid_links(
    links: DataFrame, entities: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Return distinct links that match ``entities`` on ``key``, with the given entity columns."""
    non_null_links = links.filter(F.col("patent_id").isNotNull())
    return skew_join(non_null_links, entities.select(key, *attributes), key).distinct()


def team_members(tables: Tables) -> DataFrame:
    """Return ``inventor_id, patent_id`` for each known inventor of each patent."""
    return filter_valid_links(tables.patent_inventor, tables.inventors, "inventor_id")


def inventors_with_country(tables: Tables) -> DataFrame:
    """Return inventors with a non-empty country."""
    return tables.inventors.filter(is_non_empty("country"))


def located_links(tables: Tables) -> DataFrame:
    """Return ``inventor_id, patent_id, country`` links with a known country, keeping duplicates."""
    links = tables.patent_inventor.filter(F.col("patent_id").isNotNull())
    return skew_join(
        links,
        inventors_with_country(tables).select("inventor_id", "country"),
        "inventor_id",
    )


def patent_countries(tables: Tables) -> DataFrame:
    """Collect distinct ``countries`` per ``patent_id``; arrays hold at most a few hundred codes."""
    by_patent = located_links(tables).groupBy("patent_id")
    return by_patent.agg(F.collect_set("country").alias("countries"))


def patent_years(tables: Tables) -> DataFrame:
    """Return ``patent_id, year`` for patents with a non-null year."""
    return tables.patents.filter(F.col("year").isNotNull()).select("patent_id", "year")


def valid_sections(patent_cpc: DataFrame) -> DataFrame:
    """Return ``patent_id, section_code`` for rows with an id and one of the nine CPC sections."""
    is_valid = F.col("patent_id").isNotNull() & F.col("section_code").isin(
        *SECTION_CODES
    )
    return patent_cpc.filter(is_valid).select("patent_id", "section_code")


def patent_sections(tables: Tables) -> DataFrame:
    """Return ``patent_id`` and the sorted, distinct ``sections`` of each classified patent."""
    # A bitmask allows hash aggregation; ``collect_set`` would fall back to sort-based aggregation.
    section_bit = F.expr(
        f"shiftleft(1, instr('{''.join(SECTION_CODES)}', section_code) - 1)"
    )
    by_patent = valid_sections(tables.patent_cpc).groupBy("patent_id")
    bitmasks = by_patent.agg(F.bit_or(section_bit).alias("bits"))
    codes = [
        F.when(F.col("bits").bitwiseAND(1 << index) != 0, code)
        for index, code in enumerate(SECTION_CODES)
    ]
    return bitmasks.select(
        "patent_id", F.split(F.concat_ws(",", *codes), ",").alias("sections")
    )


def patent_subclasses(tables: Tables) -> DataFrame:
    """Return distinct pairs of ``patent_id`` and non-empty ``subclass``, regardless of section."""
    valid_cpc = tables.patent_cpc.filter(
        F.col("patent_id").isNotNull() & is_non_empty("subclass")
    )
    return valid_cpc.select("patent_id", "subclass").distinct()


def holdings(tables: Tables, subclasses: DataFrame) -> DataFrame:
    """Count patents as ``holding`` for each known company and subclass in ``subclasses``."""
    company_subclasses = join_many_to_many(
        filter_valid_links(tables.patent_company, tables.companies, "company_id"),
        subclasses,
        "patent_id",
        HotKeys(tables.patent_company, "patent_id"),
        HotKeys(tables.patent_cpc, "patent_id"),
    )
    return company_subclasses.groupBy("company_id", "subclass").agg(
        F.count("*").alias("holding")
    )
