"""Queries over the zipped feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.runtime.scratch import new_scratch_path
from patentloom.sources.archives import (
    UnpackedArchives,
    report_rejected_archives,
    unpack_archives,
)
from patentloom.sources.datasets import DataFolder
from patentloom.sources.feeds import FEEDS, PATENTS, Feed


def read_zipped_tsv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all archives as numbered records of string fields, reporting invalid archives."""
    records = _unpack(spark, data_dir, output_dir).records
    data_records = records.filter(F.col("record_no").isNotNull())
    return data_records.select("archive_id", "record_no", "feed", "fields")


def read_patent_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the zipped patent feed's four required columns, reporting archives missing any."""
    return (
        _unpack(spark, data_dir, output_dir, PATENTS)
        .conform(PATENTS)
        .drop("feed", "file_name")
    )


def conform_feed_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize column names in the six non-patent feeds, reporting archives missing a column."""
    feeds = [feed for feed in FEEDS if feed != PATENTS]
    records = _unpack(spark, data_dir, output_dir, *feeds).conform(*feeds)
    id_cols = ["patent_id", "inventor_id", "company_id", "location_id"]
    value_cols = [
        "country",
        "first_name",
        "last_name",
        "organization",
        "section_code",
        "subclass",
    ]
    return records.select("archive_id", "record_no", "feed", *id_cols, *value_cols)


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's header variants, when they were seen and any missing required columns."""
    return unpack_archives(
        DataFolder(spark, data_dir).read("raw_archive")
    ).header_drift(*FEEDS)


def _unpack(
    spark: SparkSession, data_dir: str, output_dir: str | None, *feeds: Feed
) -> UnpackedArchives:
    archives = DataFolder(spark, data_dir).read("raw_archive")
    if feeds:
        archives = archives.filter(F.col("feed").isin([feed.name for feed in feeds]))
    unpacked = unpack_archives(archives)
    report_rejected_archives(
        unpacked.problems(*feeds), output_dir or new_scratch_path(spark, "bad-archives")
    )
    return unpacked
