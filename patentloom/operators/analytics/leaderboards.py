"""Top inventors, companies and countries by patent count.

Uses whole counting: a patent counts once for each of its inventors, owners and countries. Every
sort breaks all ties, so the top ``n`` rows are deterministic; ``n=None`` returns all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.arithmetic import exact_ratio
from patentloom.model import Tables
from patentloom.operators import facts
from patentloom.operators.relational.joins import skew_join
from patentloom.operators.relational.ordering import first_rows


def inventor_counts(tables: Tables) -> DataFrame:
    """Return the ``patent_count`` of each inventor with at least one patent, unsorted."""
    counts = facts.patent_counts(tables.patent_inventor, "inventor_id")
    return counts.join(tables.inventors, "inventor_id").select(
        "inventor_id", F.col("name").alias("inventor"), "country", "patent_count"
    )


def top_inventors(tables: Tables, n: int | None = 10) -> DataFrame:
    """Return the top ``n`` inventors by patent count. Inventors sharing a name are not merged."""
    return leading_inventors(inventor_counts(tables), n)


def leading_inventors(counted: DataFrame, n: int | None = 10) -> DataFrame:
    """Return :func:`top_inventors` from precomputed :func:`inventor_counts`."""
    return first_rows(counted, [F.desc("patent_count"), "inventor", "inventor_id"], n)


def top_companies(tables: Tables, n: int | None = 10) -> DataFrame:
    """Return the top ``n`` companies by number of patents owned."""
    counts = facts.patent_counts(tables.patent_company, "company_id")
    companies = counts.join(tables.companies, "company_id").select(
        "company_id", F.col("name").alias("company"), "patent_count"
    )
    return first_rows(companies, [F.desc("patent_count"), "company", "company_id"], n)


def country_counts(tables: Tables) -> DataFrame:
    """Return the number of patents with an inventor from each country, unsorted."""
    return facts.patent_counts(facts.located_links(tables), "country")


def top_countries(tables: Tables, n: int | None = 15) -> DataFrame:
    """Return the top ``n`` countries by patent count. Co-inventors from one country count once."""
    return first_rows(country_counts(tables), [F.desc("patent_count"), "country"], n)


def with_country_share(countries: DataFrame) -> DataFrame:
    """Add each country's ``share`` of the input's total patent count, to 4 decimal places."""
    total = F.sum("patent_count").over(Window.partitionBy())
    share = exact_ratio(F.col("patent_count"), total, 4)
    return countries.withColumn("share", share).orderBy(
        F.desc("patent_count"), "country"
    )


def company_yearly_average(
    tables: Tables, n: int | None = 10, min_years: int = 1
) -> DataFrame:
    """Return the top ``n`` companies by average patents per year, excluding years with none."""
    dated_links = skew_join(
        tables.patent_company, facts.patent_years(tables), "patent_id"
    )
    activity = (
        facts.patent_counts(dated_links, "company_id", "year")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("years_active"),
            F.sum("patent_count").alias("total_patents"),
        )
        .filter(F.col("years_active") >= min_years)
    )
    averages = activity.join(tables.companies, "company_id").select(
        "company_id",
        F.col("name").alias("company"),
        "years_active",
        "total_patents",
        exact_ratio(F.col("total_patents"), F.col("years_active"), 2).alias(
            "avg_patents_per_year"
        ),
    )
    order = [F.desc("avg_patents_per_year"), F.desc("total_patents"), "company_id"]
    return first_rows(averages, order, n)
