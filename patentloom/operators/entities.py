"""Inventor, company and patent link tables built from the real source feeds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.strings import (
    is_non_empty,
    concat_with_space,
    null_as_empty,
    strip,
    title_case,
)
from patentloom.operators.cleaning import (
    get_latest_location_countries,
    filter_by_patents,
)
from patentloom.operators.relational.dedup import keep_first
from patentloom.operators.relational.joins import skew_join
from patentloom.runtime.scratch import materialize


class NoMatchError(ValueError):
    """Raised when no name record matches a link, meaning the feeds are from different releases."""


class LinkedEntities(NamedTuple):
    """A table of inventors or companies, and the table that links them to patents."""

    entities: DataFrame
    links: DataFrame


def inventor_links(records: DataFrame, patents: DataFrame) -> DataFrame:
    """Return ``patent_id, inventor_id, location_id`` for each inventor link of ``patents``."""
    return first_inventor_links(filter_by_patents(records, patents)).drop("row_no")


def first_inventor_links(records: DataFrame) -> DataFrame:
    """Keep the first record per non-null patent and inventor id, even if it has no location."""
    key_columns = ["patent_id", "inventor_id"]
    return keep_first(records.dropna(subset=key_columns), key_columns, "row_no")


def inventor_names(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked inventor's title-cased ``name`` (may be empty) from their first record."""
    deduplicated = keep_first(
        records.dropna(subset="inventor_id"), ["inventor_id"], "row_no"
    )
    name = title_case(strip(concat_with_space("first_name", "last_name")))
    return deduplicated.join(
        links.select("inventor_id").distinct(), "inventor_id"
    ).select("inventor_id", name.alias("name"))


def modal_country(country_counts: DataFrame) -> DataFrame:
    """Return each inventor's most frequent country, breaking ties alphabetically.

    The input has columns ``inventor_id, country, links``. In the result, ``country_links`` is that
    country's link count and ``located_links`` is the inventor's total across countries.
    """
    return country_counts.groupBy("inventor_id").agg(
        F.min_by("country", F.struct(-F.col("links"), "country")).alias("country"),
        F.max("links").alias("country_links"),
        F.sum("links").alias("located_links"),
    )


def inventor_modal_country(links: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each inventor's most frequent country across links with a known location."""
    link_locations = links.select("inventor_id", "location_id")
    joined = skew_join(
        link_locations, get_latest_location_countries(locations), "location_id"
    )
    return modal_country(
        joined.groupBy("inventor_id", "country").agg(F.count("*").alias("links"))
    )


def clean_inventors(
    name_records: DataFrame,
    link_records: DataFrame,
    patents: DataFrame,
    locations: DataFrame,
) -> LinkedEntities:
    """Build the inventor and link tables for ``patents``.

    Each inventor gets a name and their most frequent country; either is empty if unknown.

    Raises:
        NoMatchError: If no linked inventor has a name record.
    """
    links = materialize(inventor_links(link_records, patents))
    inventors = materialize(
        inventor_names(name_records, links)
        .join(inventor_modal_country(links, locations), "inventor_id", "left")
        .select("inventor_id", "name", null_as_empty("country").alias("country"))
    )
    if inventors.isEmpty():
        raise NoMatchError(
            "no inventor name record matches a link of a retained patent"
        )
    return LinkedEntities(inventors, links.select("patent_id", "inventor_id"))


def company_links(records: DataFrame, patents: DataFrame) -> DataFrame:
    """Return the ``patent_id, company_id`` links of ``patents``, including unnamed companies."""
    return distinct_company_links(
        filter_by_patents(records.select("patent_id", "company_id"), patents)
    )


def distinct_company_links(records: DataFrame) -> DataFrame:
    """Return distinct ``patent_id, company_id`` pairs where neither id is null."""
    return records.select("patent_id", "company_id").dropna().distinct()


def clean_companies(
    name_records: DataFrame, link_records: DataFrame, patents: DataFrame
) -> LinkedEntities:
    """Build the company and link tables for ``patents``; unnamed companies appear only in links.

    The name is the company's first non-null ``organization``. If that value is blank, the company
    is dropped even if a later record has a name.

    Raises:
        NoMatchError: If no linked company has a name record.
    """
    links = materialize(company_links(link_records, patents))
    row_no_if_named = F.when(F.col("organization").isNotNull(), F.col("row_no"))
    companies = materialize(
        name_records.groupBy("company_id")
        .agg(strip(F.min_by("organization", row_no_if_named)).alias("name"))
        .join(links.select("company_id").distinct(), "company_id")
    )
    if companies.isEmpty():
        raise NoMatchError("no company name record matches a link of a retained patent")
    return LinkedEntities(companies.filter(is_non_empty("name")), links)
