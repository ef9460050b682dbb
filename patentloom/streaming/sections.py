"""Patent counts by year and CPC section, computed from the patent and classification streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model import SECTION_CODES
from patentloom.operators.facts import valid_sections
from patentloom.operators.relational.sets import union_all
from patentloom.streaming.repeats import is_new, with_arrival_time
from patentloom.streaming.runner import StreamingJob
from patentloom.streaming.upserts import UpsertTable

_YEAR_SECTION_KEY = ["year", "section_code"]


class StreamingSectionTrend:
    """Counts distinct patents per year and section. A patent or its CPC rows may arrive first."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        schema = "year int, section_code string, patent_count bigint"
        self.table = UpsertTable(spark, f"{root}/trend", schema, _YEAR_SECTION_KEY)

    def follow(self, patents: DataFrame, patent_cpc: DataFrame) -> StreamingJob:
        """Build a job that joins the streams via one state row of year and sections per patent."""
        years = patents.select("patent_id", "year").dropna()
        events = union_all([years, valid_sections(patent_cpc)])
        is_new_year = is_new(F.col("year").isNotNull())

        def section_if_newly_matched(code: str) -> Column:
            is_new_section = is_new(F.col("section_code") == code)
            is_matched = is_new_section.isNotNull() & is_new_year.isNotNull()
            return F.when(is_matched & (is_new_section | is_new_year), code)

        new_matches = F.array_compact(
            F.array(*map(section_if_newly_matched, SECTION_CODES))
        )
        by_patent = with_arrival_time(events).groupBy("patent_id")
        updates = by_patent.agg(
            F.min("year").alias("year"), new_matches.alias("sections")
        )
        return StreamingJob(updates, "update", self._root, self._add)

    def read(self) -> DataFrame:
        """Return the current patent counts by year and section."""
        return self.table.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        matches = batch_df.select("year", F.explode("sections").alias("section_code"))
        self.table.add(matches.withColumn("patent_count", F.lit(1)), batch_id)
