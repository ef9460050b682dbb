"""Patent distribution and ownership by CPC section and subclass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.model import SECTION_CODES, Tables
from patentloom.operators import facts
from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.operators.relational.pairs import count_cooccurrences, build_pair_tiles


def cpc_section_counts(tables: Tables) -> DataFrame:
    """Count patents per section, sorted descending. A patent counts in each of its sections."""
    counts = facts.patent_counts(
        facts.valid_sections(tables.patent_cpc), "section_code"
    )
    return (
        counts.join(F.broadcast(tables["cpc_sections"]), "section_code")
        .select("section_code", "description", "patent_count")
        .orderBy(F.desc("patent_count"), "section_code")
    )


def cpc_section_share(tables: Tables) -> DataFrame:
    """Count patents per section, adding a ``label``, the overall ``total`` and the ``share``."""
    total = F.sum("patent_count").over(Window.partitionBy())
    shares = cpc_section_counts(tables).select(
        "*",
        F.concat_ws(" ", "section_code", "description").alias("label"),
        total.alias("total"),
        (F.col("patent_count") / total).alias("share"),
    )
    return shares.orderBy(F.desc("patent_count"), "section_code")


def cpc_section_trend(tables: Tables) -> DataFrame:
    """Count patents per year and section, ordered by year and then count descending."""
    return (
        facts.patent_sections(tables)
        .join(facts.patent_years(tables), "patent_id")
        .select("year", F.explode("sections").alias("section_code"))
        .groupBy("year", "section_code")
        .agg(F.count("*").alias("patent_count"))
        .join(F.broadcast(tables["cpc_sections"]), "section_code")
        .select("year", "section_code", "description", "patent_count")
        .orderBy("year", F.desc("patent_count"), "section_code")
    )


def company_technology_profile(tables: Tables) -> DataFrame:
    """Return each company's section counts and ``main_section``, breaking ties alphabetically."""
    columns = {code: f"section_{code.lower()}" for code in SECTION_CODES}
    classified = skew_join(
        tables.patent_company.distinct(),
        facts.patent_sections(tables),
        "patent_id",
        hot=HotKeys(tables.patent_company, "patent_id"),
    )
    profiles = classified.groupBy("company_id").agg(
        F.count("*").alias("classified_patents"),
        *(
            F.count_if(F.array_contains("sections", code)).alias(columns[code])
            for code in columns
        ),
    )
    max_count = F.greatest(*columns.values())
    top_section = F.coalesce(
        *(F.when(F.col(columns[code]) == max_count, code) for code in columns)
    )
    return profiles.join(tables.companies, "company_id").select(
        "company_id",
        F.col("name").alias("company"),
        "classified_patents",
        *columns.values(),
        top_section.alias("main_section"),
    )


def subclass_concentration(tables: Tables) -> DataFrame:
    """Return each subclass's top owner and Herfindahl index (sum of squared ownership shares)."""
    holdings = facts.holdings(tables, facts.patent_subclasses(tables))
    total = F.sum("holding")
    return holdings.groupBy("subclass").agg(
        F.count("*").alias("owners"),
        total.alias("total"),
        F.min_by("company_id", F.struct(-F.col("holding"), "company_id")).alias(
            "leader_id"
        ),
        (F.max("holding") / total).alias("leader_share"),
        (F.sum(F.pow("holding", 2)) / F.pow(total, 2)).alias("concentration"),
    )


def subclass_cooccurrence(tables: Tables) -> DataFrame:
    """Count patents per subclass pair; ``lift`` above 1 means more than expected by chance."""
    subclasses = facts.patent_subclasses(tables)
    num_patents = subclasses.agg(F.count_distinct("patent_id")).scalar()
    marginal_product = F.col("with_a").cast("double") * F.col("with_b")
    return count_cooccurrences(
        build_pair_tiles(subclasses, "patent_id", "subclass")
    ).select(
        F.col("a").alias("subclass_a"),
        F.col("b").alias("subclass_b"),
        F.col("joint").alias("joint_patents"),
        (F.col("joint").cast("double") * num_patents / marginal_product).alias("lift"),
    )
