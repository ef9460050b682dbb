"""Tables updated incrementally from a stream of raw patent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.dates import monday_of, parse_iso_date
from patentloom.functions.strings import is_non_empty, strip
from patentloom.model import TABLE_SPECS
from patentloom.operators.cleaning import clean_patent_records
from patentloom.operators.relational.dedup import keep_first
from patentloom.runtime.scratch import materialize
from patentloom.settings import DEFAULT_WINDOW, YearWindow
from patentloom.streaming.repeats import is_new, with_arrival_time
from patentloom.streaming.runner import StreamingJob
from patentloom.streaming.upserts import UpsertTable


class StreamingPatents:
    """Maintains the cleaned patents table. The lowest ``row_no`` is kept even if it is late."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        schema = TABLE_SPECS["patents"].schema.toDDL()
        self.table = UpsertTable(spark, f"{root}/patents", schema, ["patent_id"])

    def follow(
        self, records: DataFrame, window: YearWindow = DEFAULT_WINDOW
    ) -> StreamingJob:
        """Build a job that upserts the first valid record per ID from the patent feed."""
        deduplicated = keep_first(
            clean_patent_records(records, window), ["patent_id"], "row_no"
        )
        return StreamingJob(
            deduplicated.drop("row_no"), "update", self._root, self.table.upsert
        )

    def read(self) -> DataFrame:
        """Return the current patents table."""
        return self.table.read()


class StreamingWeeklyGrants:
    """Counts records and distinct patents per grant week. Late records update past weeks."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        schema = "week_start date, records bigint, patent_count bigint"
        self.table = UpsertTable(spark, f"{root}/weeks", schema, ["week_start"])

    def follow(self, records: DataFrame) -> StreamingJob:
        """Build a job that counts patent feed records that have an ID and a valid date."""
        grants = records.select(
            monday_of(parse_iso_date(F.col("patent_date"))).alias("week_start"),
            strip("patent_id").alias("patent_id"),
        ).filter(F.col("week_start").isNotNull() & is_non_empty("patent_id"))
        # Streaming does not support distinct counts, so emit each record twice: with its patent ID,
        # to detect patents new to the week, and with a null ID, for the week's running total.
        expanded = grants.withColumn(
            "patent_id", F.explode(F.array("patent_id", F.lit(None)))
        )
        updates = with_arrival_time(expanded).groupBy("week_start", "patent_id")
        updates = updates.agg(F.count("*").alias("records"), is_new().alias("is_new"))
        return StreamingJob(updates, "update", self._root, self._revise)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        new_patents = F.count_if(F.col("is_new") & F.col("patent_id").isNotNull())
        agg_exprs = F.max("records").alias("records"), new_patents.alias("new_patents")
        weeks = materialize(batch_df.groupBy("week_start").agg(*agg_exprs))
        joined = weeks.join(
            self.table.read(weeks).drop("records"), "week_start", "left"
        )
        patent_count = (F.zeroifnull("patent_count") + F.col("new_patents")).alias(
            "patent_count"
        )
        self.table.upsert(
            joined.select("week_start", "records", patent_count), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current weekly counts."""
        return self.table.read()
