"""Yearly patent volume trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.model import Tables
from patentloom.operators import facts
from patentloom.settings import YearWindow


def patents_per_year(tables: Tables, window: YearWindow | None = None) -> DataFrame:
    """Count patents per year, in year order, optionally within ``window``. Omit empty years."""
    patents = facts.patent_years(tables)
    if window:
        patents = patents.filter(F.col("year").between(window.first, window.last))
    return (
        patents.groupBy("year").agg(F.count("*").alias("patent_count")).orderBy("year")
    )


def country_year_trend(tables: Tables) -> DataFrame:
    """Count patents per country and year, with ``growth`` over the previous calendar year.

    ``patent_count`` counts a patent once for each of its countries. ``fractional_count`` weights
    it by each country's share of its inventors, so it sums to the number of patents.
    """
    inventor_share = F.col("heads") / F.sum("heads").over(
        Window.partitionBy("patent_id")
    )
    yearly_counts = (
        facts.located_links(tables)
        .groupBy("patent_id", "country")
        .agg(F.count_distinct("inventor_id").alias("heads"))
        .withColumn("share", inventor_share)
        .join(facts.patent_years(tables), "patent_id")
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("patent_count"), F.sum("share").alias("fractional_count")
        )
    )
    previous_year_window = (
        Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    )
    previous_count = F.first("patent_count").over(previous_year_window)
    return yearly_counts.withColumn(
        "growth", F.col("patent_count") / previous_count - 1
    )


def patent_count_cube(tables: Tables) -> DataFrame:
    """Build a cube of distinct patent counts by year, country and section; null marks a subtotal.

    A patent can have several countries and sections, so counts are not additive. Exploding each
    patent to one row per cube cell replaces all eight distinct counts with one plain count.
    """

    def explode_with_subtotal(values: Column) -> Column:
        return F.explode(
            F.array_union(F.coalesce(values, F.array()), F.array(F.lit(None)))
        )

    # Ensure the grand total row exists even when the input is empty.
    placeholder_row = tables.spark.sql("SELECT string(NULL) AS patent_id")
    return (
        tables.patents.select("patent_id", "year")
        .join(facts.patent_countries(tables), "patent_id", "left")
        .join(facts.patent_sections(tables), "patent_id", "left")
        .withColumn("year", explode_with_subtotal(F.array("year")))
        .withColumn("country", explode_with_subtotal(F.col("countries")))
        .withColumn("section_code", explode_with_subtotal(F.col("sections")))
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("year", "country", "section_code")
        .agg(F.count("patent_id").alias("patent_count"))
    )
