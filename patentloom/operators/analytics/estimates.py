"""Approximate aggregations based on mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.model import Tables
from patentloom.operators import facts
from patentloom.operators.analytics.rankings import get_rankable_inventors
from patentloom.operators.relational.joins import skew_join

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def active_inventor_sketches(tables: Tables) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the inventors granted a patent in each year and section.

    Duplicates do not affect a sketch, so the links are not deduplicated.
    """
    dimensions = facts.patent_sections(tables).join(
        facts.patent_years(tables), "patent_id"
    )
    links = tables.patent_inventor.filter(F.col("inventor_id").isNotNull())
    hashed = links.select("patent_id", F.xxhash64("inventor_id").alias("who"))
    return (
        skew_join(hashed, dimensions, "patent_id")
        .withColumn("section_code", F.explode("sections"))
        .groupBy("year", "section_code")
        .agg(F.hll_sketch_agg("who", SKETCH_BITS).alias("sketch"))
    )


def estimate_active_inventors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct inventors per year and section from sketches. Subtotals have null keys.

    The input may combine sketches from multiple releases.
    """
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("year", "section_code").agg(estimate.alias("active_inventors"))


def portfolio_quantiles(tables: Tables) -> DataFrame:
    """Return the approximate p50, p90 and p99 of patents per inventor for each country."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "patent_count", list(levels.values()), QUANTILE_ACCURACY
    )
    return (
        get_rankable_inventors(tables)
        .groupBy("country")
        .agg(
            F.count("*").alias("inventors"),
            F.max("patent_count").alias("max_patents"),
            *(quantiles[index].alias(name) for index, name in enumerate(levels)),
        )
    )
