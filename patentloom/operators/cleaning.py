"""Cleaning of the patent, location and classification feeds.

Every input has its feed's fixed column names and ``row_no``, the source order. The order of
filtering and deduplication determines which duplicate is kept, so each function documents it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.dates import parse_iso_date
from patentloom.functions.strings import (
    is_non_empty,
    normalize_code,
    null_as_empty,
    strip,
)
from patentloom.model import SECTION_CODES
from patentloom.operators.relational.dedup import keep_first
from patentloom.operators.relational.joins import skew_join
from patentloom.settings import DEFAULT_WINDOW, YearWindow


def filter_year_window(
    records: DataFrame,
    window: YearWindow = DEFAULT_WINDOW,
    date_column: str = "patent_date",
) -> DataFrame:
    """Filter to records dated within the window, adding ``filing_date`` and ``year``.

    Records without a strictly valid ``yyyy-MM-dd`` date are dropped instead of failing the job.
    """
    raw_date = F.col(date_column)
    parsed_date = parse_iso_date(raw_date)
    # ISO dates sort lexicographically, so filter the raw string to let pushdown skip row groups.
    in_window = raw_date.between(
        f"{window.first:04d}-01-01", f"{window.last:04d}-12-31"
    )
    return records.filter(in_window & parsed_date.isNotNull()).withColumns(
        {"filing_date": parsed_date, "year": F.year(parsed_date)}
    )


def clean_patent_records(
    records: DataFrame, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return normalized patent records with an id and a date in the window, keeping duplicates."""
    normalized = filter_year_window(records, window).select(
        "row_no",
        strip("patent_id").alias("patent_id"),
        strip(null_as_empty("patent_title")).alias("title"),
        strip(null_as_empty("patent_abstract")).alias("abstract"),
        "filing_date",
        "year",
    )
    return normalized.filter(is_non_empty("patent_id"))


def clean_patents(records: DataFrame, window: YearWindow = DEFAULT_WINDOW) -> DataFrame:
    """Build the patents table from the first valid record for each id.

    Records with an invalid or out-of-window date are dropped before deduplication.
    """
    return keep_first(
        clean_patent_records(records, window), ["patent_id"], "row_no"
    ).drop("row_no")


def filter_by_patents(records: DataFrame, patents: DataFrame) -> DataFrame:
    """Filter to records whose raw ``patent_id`` has an exact match in ``patents``."""
    return skew_join(records, patents.select("patent_id"), "patent_id", "left_semi")


def clean_locations(records: DataFrame) -> DataFrame:
    """Return ``row_no, location_id, country`` where id and country are set, keeping duplicates."""
    locations = records.select(
        "row_no", "location_id", normalize_code("country").alias("country")
    )
    return locations.filter(F.col("location_id").isNotNull() & is_non_empty("country"))


def get_latest_location_countries(locations: DataFrame) -> DataFrame:
    """Return the latest ``country`` per cleaned location, treating later records as corrections."""
    return locations.groupBy("location_id").agg(
        F.max_by("country", "row_no").alias("country")
    )


def clean_cpc(records: DataFrame, patents: DataFrame) -> DataFrame:
    """Build the CPC classification table for ``patents``."""
    return first_classes(filter_by_patents(records, patents))


def first_classes(records: DataFrame) -> DataFrame:
    """Return the first non-null section for each patent and subclass, if it is valid.

    Null sections are dropped before deduplication and invalid ones after, so an invalid first
    section drops the pair even if a later record is valid.
    """
    with_section = records.filter(F.col("section_code").isNotNull())
    deduplicated = keep_first(with_section, ["patent_id", "subclass"], "row_no")
    return deduplicated.select(
        "patent_id", normalize_code("section_code").alias("section_code"), "subclass"
    ).filter(F.col("section_code").isin(*SECTION_CODES))
