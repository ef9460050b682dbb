"""Synthetic tables sized to match the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators import synthetic
from patentloom.queries.cleaning import clean_locations
from patentloom.settings import DEFAULT_SETTINGS
from patentloom.sources.datasets import open_tables


def synth_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many inventors as are staged (at least 5,000), using location feed countries."""
    staged_count = open_tables(spark, data_dir).inventors.count()
    count = max(DEFAULT_SETTINGS.synthetic_inventors, staged_count)
    return synthetic.synth_inventors(clean_locations(spark, data_dir), count)


def synth_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many companies as are staged (at least 800), each with a unique name."""
    staged_count = open_tables(spark, data_dir).companies.count()
    count = max(DEFAULT_SETTINGS.synthetic_companies, staged_count)
    return synthetic.synth_companies(spark, count)


def synth_inventor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one to three staged inventors per staged patent from a heavy-tailed distribution."""
    tables = open_tables(spark, data_dir)
    return synthetic.synth_inventor_links(tables.patents, tables.inventors)


def synth_company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to two staged companies per staged patent from a heavy-tailed distribution."""
    tables = open_tables(spark, data_dir)
    return synthetic.synth_company_links(tables.patents, tables.companies)
