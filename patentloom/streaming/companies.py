"""A company leaderboard updated incrementally from a stream of patent-company links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.operators.relational.joins import skew_join
from patentloom.runtime.sizes import materialize_for_size_stats
from patentloom.streaming.repeats import is_new, with_arrival_time
from patentloom.streaming.runner import StreamingJob
from patentloom.streaming.upserts import UpsertTable


class StreamingCompanyCounts:
    """Maintains distinct patent counts per company, deduplicating links across batches.

    Only counts are stored. One new link can shift every rank, and a company may arrive after its
    links, so names and ranks are added at read time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        schema = "company_id string, patent_count bigint"
        self.table = UpsertTable(spark, f"{root}/counts", schema, ["company_id"])

    def follow(self, patent_company: DataFrame) -> StreamingJob:
        """Build a job that upserts the count of each company with new patents in a batch."""
        links = with_arrival_time(
            patent_company.select("patent_id", "company_id").dropna()
        )
        updates = links.groupBy("patent_id", "company_id").agg(is_new().alias("is_new"))
        return StreamingJob(updates, "update", self._root, self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        new_links = batch_df.filter("is_new").select(
            "company_id", F.lit(1).alias("patent_count")
        )
        self.table.add(new_links, batch_id)

    def leaderboard(self, companies: DataFrame) -> DataFrame:
        """Return counts, names and ``company_rank`` for known companies. Ties share a rank."""
        counts = self.table.read().join(companies, "company_id")
        # Ranking the few distinct counts avoids sorting all companies in one task.
        rank_offset = F.sum("count").over(
            Window.orderBy(F.desc("patent_count"))
        ) - F.col("count")
        ranks = (
            counts.groupBy("patent_count")
            .count()
            .withColumn("company_rank", rank_offset + 1)
        )
        return skew_join(
            counts, materialize_for_size_stats(ranks), "patent_count"
        ).select(
            "company_id", F.col("name").alias("company"), "patent_count", "company_rank"
        )
