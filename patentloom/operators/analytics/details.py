"""Patent-level views that join patents to their related entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.strings import empty_as_null
from patentloom.model import Tables
from patentloom.operators import facts
from patentloom.operators.cleaning import filter_by_patents
from patentloom.operators.relational.joins import HotKeys, left_join_many, skew_join
from patentloom.operators.relational.ordering import first_rows, with_previous
from patentloom.operators.relational.sets import union_all


def _newest_first() -> list[Column]:
    return [F.desc("year"), F.asc("patent_id")]


def recent_patents(tables: Tables, n: int | None = 500) -> DataFrame:
    """Return the latest ``n`` patents, ordered by year descending, then lexicographically by id."""
    patents = tables.patents.select("patent_id", "title", "year", "filing_date")
    return first_rows(patents, _newest_first(), n)


def patent_details(tables: Tables, n: int | None = None) -> DataFrame:
    """Return one row per combination of patent, inventor and owner.

    Missing inventors or owners are null. If ``n`` is set, return only ``n`` rows, newest first.
    """
    patents = tables.patents.select("patent_id", "title", "year")
    inventor_links = tables.patent_inventor
    company_links = tables.patent_company
    if n is not None:
        # Each patent produces at least one row, so the limit can be pushed below the joins.
        patents = first_rows(patents, _newest_first(), n)
        inventor_links = filter_by_patents(inventor_links, patents)
        company_links = filter_by_patents(company_links, patents)

    inventors = facts.filter_valid_links(
        inventor_links, tables.inventors, "inventor_id", "name", "country"
    )
    companies = facts.filter_valid_links(
        company_links, tables.companies, "company_id", "name"
    )
    companies = companies.withColumnRenamed("name", "company")
    company_hot_keys = HotKeys(tables.patent_company, "patent_id")
    inventor_hot_keys = HotKeys(tables.patent_inventor, "patent_id")
    with_companies = left_join_many(
        patents, companies, "patent_id", None, company_hot_keys
    )
    details = left_join_many(
        with_companies, inventors, "patent_id", company_hot_keys, inventor_hot_keys
    )
    details = details.withColumnRenamed("name", "inventor").select(
        "patent_id",
        "title",
        "year",
        "inventor",
        "country",
        "company",
        "inventor_id",
        "company_id",
    )
    if n is None:
        return details
    return first_rows(details, [*_newest_first(), "inventor_id", "company_id"], n)


def build_patent_profiles(tables: Tables) -> DataFrame:
    """Return one row per patent with sorted arrays of inventors, countries, owners and subclasses.

    The three link tables are unioned rather than joined to avoid join fan-out.
    """
    exprs = {
        "inventor_ids": F.col("inventor_id"),
        "countries": empty_as_null("country"),
        "company_ids": F.col("company_id"),
        "subclasses": empty_as_null("subclass"),
    }
    links = union_all(
        [
            skew_join(
                tables.patent_inventor, tables.inventors.drop("name"), "inventor_id"
            ),
            skew_join(
                tables.patent_company, tables.companies.drop("name"), "company_id"
            ),
            tables.patent_cpc.drop("section_code"),
        ]
    )
    aggregated = links.groupBy("patent_id").agg(
        *(F.sort_array(F.collect_set(expr)).alias(name) for name, expr in exprs.items())
    )
    return tables.patents.join(aggregated, "patent_id", "left").select(
        "patent_id",
        "title",
        "year",
        *(F.coalesce(name, F.array()).alias(name) for name in exprs),
    )


def find_inventor_moves(tables: Tables) -> DataFrame:
    """Return one row per change of owner between an inventor's consecutive patents.

    Only dated patents with exactly one known owner are used to infer the employer.
    """
    sole_owners = (
        skew_join(
            tables.patent_company, tables.companies.select("company_id"), "company_id"
        )
        .groupBy("patent_id")
        .agg(
            F.min("company_id").alias("company_id"),
            F.max("company_id").alias("last_owner"),
        )
        .filter(F.col("company_id") == F.col("last_owner"))
    )
    eligible_patents = (
        tables.patents.filter(F.col("filing_date").isNotNull())
        .join(sole_owners, "patent_id")
        .select("patent_id", "filing_date", "company_id")
    )
    inventor_history = skew_join(
        facts.team_members(tables),
        eligible_patents,
        "patent_id",
        hot=HotKeys(tables.patent_inventor, "patent_id"),
    )
    lagged = with_previous(
        inventor_history, "inventor_id", ["filing_date", "patent_id"]
    )
    return lagged.filter(F.col("previous.company_id") != F.col("company_id")).select(
        "inventor_id",
        "patent_id",
        F.col("filing_date").alias("moved_on"),
        F.col("previous.company_id").alias("from_company_id"),
        F.col("company_id").alias("to_company_id"),
        F.datediff("filing_date", "previous.filing_date").alias("gap_days"),
    )
