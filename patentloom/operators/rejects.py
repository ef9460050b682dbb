"""Records rejected during cleaning, with all their columns and the first applicable ``reason``.

For duplicates, ``kept_row_no`` identifies the retained record. A feed's rejected and cleaned row
counts always sum to its input record count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.dates import parse_iso_date
from patentloom.functions.strings import normalize_code, null_as_empty, strip
from patentloom.model import SECTION_CODES
from patentloom.operators.relational.joins import skew_join
from patentloom.runtime.scratch import materialize
from patentloom.runtime.sizes import materialize_for_size_stats
from patentloom.settings import DEFAULT_WINDOW, YearWindow


def patent_rejects(
    records: DataFrame, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return patents rejected as ``bad_date``, ``out_of_window``, ``no_id`` or ``duplicate``."""
    date = parse_iso_date(F.col("patent_date"))
    patent_id = strip(null_as_empty("patent_id"))
    reason = (
        F.when(date.isNull(), "bad_date")
        .when(~F.year(date).between(window.first, window.last), "out_of_window")
        .when(patent_id == "", "no_id")
    )
    return _mark_duplicates(records.withColumn("reason", reason), patent_id).dropna(
        subset="reason"
    )


def link_rejects(records: DataFrame, patents: DataFrame, entity_key: str) -> DataFrame:
    """Return inventor or owner links rejected as ``other_patent``, ``incomplete`` or ``duplicate``."""
    return _validate_links(records, patents, entity_key, entity_key).dropna(
        subset="reason"
    )


def class_rejects(records: DataFrame, patents: DataFrame) -> DataFrame:
    """Return classifications rejected by the link checks or by a final ``bad_section`` check."""
    bad_section = F.when(
        ~normalize_code("section_code").isin(*SECTION_CODES), "bad_section"
    )
    flagged_df = _validate_links(records, patents, "subclass", "section_code")
    return flagged_df.withColumn("reason", F.coalesce("reason", bad_section)).dropna(
        subset="reason"
    )


def _validate_links(
    records: DataFrame, patents: DataFrame, entity_key: str, required_col: str
) -> DataFrame:
    retained_ids = patents.select("patent_id", F.lit(True).alias("_retained"))
    reason = F.when(F.isnull("_retained"), "other_patent").when(
        F.isnull(required_col), "incomplete"
    )
    flagged_df = skew_join(records, retained_ids, "patent_id", "left").withColumn(
        "reason", reason
    )
    return _mark_duplicates(
        materialize(flagged_df.drop("_retained")), F.struct("patent_id", entity_key)
    )


def _mark_duplicates(flagged_df: DataFrame, key: Column) -> DataFrame:
    """Among records with no reject ``reason``, mark all but the first per key as duplicates."""
    valid_df = flagged_df.filter(F.col("reason").isNull()).withColumn("_key", key)
    duplicate_keys = (
        valid_df.groupBy("_key")
        .agg(F.min("row_no").alias("_first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    is_duplicate = F.col("row_no") > F.col("_first")
    reject_cols = {
        "reason": F.when(is_duplicate, "duplicate"),
        "kept_row_no": F.when(is_duplicate, F.col("_first")),
    }
    return (
        skew_join(valid_df, materialize_for_size_stats(duplicate_keys), "_key", "left")
        .withColumns(reject_cols)
        .drop("_key", "_first")
        .unionByName(
            flagged_df.filter(F.col("reason").isNotNull()), allowMissingColumns=True
        )
    )
