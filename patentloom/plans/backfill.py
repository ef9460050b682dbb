"""Resumable backfill that processes a range of years one year at a time."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from patentloom.model import TABLE_SPECS, TEXT, build_schema
from patentloom.operators import cleaning, entities
from patentloom.operators.relational.joins import skew_join
from patentloom.operators.relational.sets import row_counts
from patentloom.runtime.parallelism import run_concurrently
from patentloom.runtime.scratch import materialize, scratch_scope
from patentloom.settings import YearWindow
from patentloom.sources import feeds
from patentloom.sources.commits import CommitLog
from patentloom.sources.feeds import FeedSource, require_feed

log = logging.getLogger(__name__)

# Maps each link table to its feed and the function that cleans one year of its records.
_LINK_TABLES = {
    "inventor_links": (feeds.INVENTOR_LINKS, entities.first_inventor_links),
    "company_links": (feeds.OWNER_LINKS, entities.distinct_company_links),
    "cpc_links": (feeds.CLASSES, cleaning.first_classes),
}

_YEAR = StructField("year", IntegerType())
_SCHEMAS = {
    "patents": TABLE_SPECS["patents"].schema,
    "inventor_links": build_schema(
        patent_id=TEXT, inventor_id=TEXT, location_id=TEXT
    ).add(_YEAR),
    "company_links": StructType([*TABLE_SPECS["patent_company"].schema, _YEAR]),
    "cpc_links": StructType([*TABLE_SPECS["patent_cpc"].schema, _YEAR]),
    "completed": build_schema(run_no=IntegerType(), window=TEXT).add(_YEAR),
}


class Backfill:
    """Backfills patents and their three link tables under one root, with one commit per year."""

    def __init__(self, spark: SparkSession, root: str, window: YearWindow) -> None:
        self.spark = spark
        self.window = window
        self.log = CommitLog(spark, root)

    @scratch_scope()
    def run(self, source: FeedSource, through_year: int | None = None) -> list[int]:
        """Backfill the pending years up to and including ``through_year``, and return them.

        Completed years are skipped. An interrupted year was never committed, so it is rewritten
        and its partial output is never read.

        Raises:
            ValueError: If earlier runs used a different window, which could assign patents to
                different years.
        """
        run_no = self._next_run_no()
        last_year = self.window.last if through_year is None else through_year
        completed = self.log.folders()
        pending_years = [
            year
            for year in self.window.years()
            if year <= last_year and year not in completed
        ]
        if not pending_years:
            return []
        records = self._route_by_year(source, pending_years)
        for year in pending_years:
            self._complete(year, records, run_no)
            log.info("run %d completed %d", run_no, year)
        return pending_years

    def read(self, table: str) -> DataFrame:
        """Read all completed years of ``patents`` or of one of the link tables."""
        return self.log.read_all(table, _SCHEMAS[table])

    def progress(self) -> DataFrame:
        """Return the run number and per-table row counts for each completed year."""
        counts = row_counts(
            {name: self.read(name) for name in ("patents", *_LINK_TABLES)}, "year"
        )
        return (
            self.read("completed").drop("window").join(counts, "year", "left").fillna(0)
        )

    def _next_run_no(self) -> int:
        last_run, window = (
            self.read("completed").agg(F.max("run_no"), F.max("window")).first()
        )
        if window not in (None, str(self.window)):
            raise ValueError(
                f"{self.log.root} was begun for the years {window}, not {self.window}"
            )
        return (last_run or 0) + 1

    def _route_by_year(
        self, source: FeedSource, years: list[int]
    ) -> dict[str, DataFrame]:
        """Read each feed once into a scratch table, partitioned by year for partition pruning."""
        # Assign years using the full window so that no patent ends up in two years.
        patents = cleaning.clean_patents(
            require_feed(source, feeds.PATENTS), self.window
        )
        patents = materialize(patents.filter(F.col("year").isin(years)), ["year"])

        def partition_by_year(table: str) -> DataFrame:
            records = require_feed(source, _LINK_TABLES[table][0])
            records_with_year = skew_join(
                records, patents.select("patent_id", "year"), "patent_id"
            )
            return materialize(records_with_year, ["year"])

        return {
            "patents": patents,
            **run_concurrently(self.spark, _LINK_TABLES, partition_by_year),
        }

    def _complete(
        self, year: int, records: Mapping[str, DataFrame], run_no: int
    ) -> None:
        year_records = {
            table: df.filter(F.col("year") == year) for table, df in records.items()
        }
        outputs = {
            "patents": year_records["patents"],
            **{
                table: clean(year_records[table])
                for table, (_, clean) in _LINK_TABLES.items()
            },
            "completed": self.spark.range(1, numPartitions=1).withColumns(
                {"run_no": F.lit(run_no), "window": F.lit(str(self.window))}
            ),
        }
        with self.log.commit(year) as commit_dir:

            def write_table(table: str) -> None:
                df = outputs[table].withColumn("year", F.lit(year))
                df.select(*_SCHEMAS[table].names).write.parquet(f"{commit_dir}/{table}")

            run_concurrently(self.spark, outputs, write_table)
