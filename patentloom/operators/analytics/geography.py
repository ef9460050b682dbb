"""Country-level analytics: map data, technology specialisation and collaboration."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.model import Tables
from patentloom.operators import facts
from patentloom.operators.analytics.leaderboards import country_counts
from patentloom.operators.relational.pairs import count_cooccurrences, arrays_to_tiles


@cache
def iso_countries(spark: SparkSession) -> DataFrame:
    """Return the 249 assigned ISO 3166-1 codes as ``iso2, iso3``, from the JVM's locale data."""
    locale = spark._jvm.java.util.Locale
    rows = ", ".join(
        f"('{code}', '{locale('', code).getISO3Country()}')"
        for code in locale.getISOCountries()
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS countries(iso2, iso3)")


def with_iso3(df: DataFrame, column: str = "country") -> DataFrame:
    """Add ``iso3`` by case-insensitive lookup of a two-letter code. Unassigned codes get null."""
    codes = F.broadcast(iso_countries(df.sparkSession))
    return df.join(codes, F.upper(column) == F.col("iso2"), "left").drop("iso2")


def country_map(tables: Tables) -> DataFrame:
    """Return patent counts per country, with the three-letter ISO code used by world maps."""
    return with_iso3(country_counts(tables)).select("country", "iso3", "patent_count")


def country_specialisation(tables: Tables) -> DataFrame:
    """Compute each section's share of a country's patents and its ratio to the worldwide share."""
    counts = (
        facts.patent_countries(tables)
        .join(facts.patent_sections(tables), "patent_id")
        .withColumn("country", F.explode("countries"))
        .withColumn("section_code", F.explode("sections"))
        .groupBy("country", "section_code")
        .agg(F.count("*").alias("patent_count"))
    )
    total = F.sum("patent_count")
    section_share = F.col("patent_count") / total.over(Window.partitionBy("country"))
    world_share = total.over(Window.partitionBy("section_code")) / total.over(
        Window.partitionBy()
    )
    return counts.withColumns(
        {"section_share": section_share, "specialisation": section_share / world_share}
    )


def country_collaboration(tables: Tables) -> DataFrame:
    """Count joint patents per country pair. ``overlap`` is the Jaccard index of their patents."""
    countries = arrays_to_tiles(facts.patent_countries(tables), "countries")
    union_count = F.col("with_a") + F.col("with_b") - F.col("joint")
    return count_cooccurrences(countries).select(
        F.col("a").alias("country_a"),
        F.col("b").alias("country_b"),
        F.col("joint").alias("joint_patents"),
        (F.col("joint") / union_count).alias("overlap"),
    )
