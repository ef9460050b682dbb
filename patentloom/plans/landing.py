"""Landing step: ingest each delivered zip file into Parquet exactly once.

Each run that finds new archives adds one commit to the landing directory::

    records/feed=<feed>/   the records, with their header and source position
    manifest/              one row per archive, with its status and counts
    quarantine/            the deliveries that could not be read, with the reason

A file replaced under the same name is ingested again and supersedes its earlier records.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.relational.dedup import keep_first
from patentloom.operators.relational.joins import without_keys
from patentloom.runtime.scratch import DENSE_CODEC, dense_scratch, scratch_scope
from patentloom.sources import unzip
from patentloom.sources.archives import ARCHIVE_KEY, UnpackedArchives, unpack_archives
from patentloom.sources.commits import CommitLog
from patentloom.sources.feeds import Feed

log = logging.getLogger(__name__)

_KEY_SCHEMA = "archive_id bigint, feed string, file_name string"
_RECORD_SCHEMA = """
    archive_id bigint, file_name string, commit int, layout bigint, line_no bigint,
    record_no bigint, header array<string>, fields array<string>, padded boolean
"""
_MANIFEST_SCHEMA = f"""
    {_KEY_SCHEMA}, version string, commit int, delivered_at timestamp, status string, reason string,
    member string, header array<string>, layout bigint,
    records bigint, short_records bigint, long_records bigint
"""
_QUARANTINE_SCHEMA = f"""
    {_KEY_SCHEMA}, delivered_at timestamp, status string, reason string, path string, content binary
"""
_COUNTS = ["records", "short_records", "long_records"]


class LandingZone:
    """Stores ingested archives under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.log = CommitLog(spark, root)

    @scratch_scope()
    @dense_scratch()
    def land(self, deliveries: DataFrame) -> bool:
        """Ingest deliveries that are not yet in the manifest and return whether there were any.

        Records, manifest and quarantine are committed atomically, so readers never see partial
        output from an interrupted run, and the next run reprocesses its archives.
        """
        if "version" not in deliveries.columns:
            deliveries = deliveries.withColumn("version", F.lit(""))
        deliveries = _with_archive_key(deliveries)
        commit_no = self.log.next_number()
        if commit_no > 1:
            deliveries = deliveries.join(
                _with_archive_key(self.manifest()), ["key", "version"], "left_anti"
            )
        if deliveries.isEmpty():
            return False

        unpacked = unpack_archives(deliveries)
        records = unpacked.named_records().withColumn("commit", F.lit(commit_no))
        archives = _with_archive_key(unpacked.archives).withColumn(
            "commit", F.lit(commit_no)
        )
        rejected = archives.filter(F.col("reason").isNotNull()).select(
            "key", "status", "reason"
        )
        with self.log.commit(commit_no) as commit_dir:
            records.write.parquet(
                f"{commit_dir}/records", partitionBy="feed", compression=DENSE_CODEC
            )
            written_records = self.spark.read.schema(records.schema).parquet(
                f"{commit_dir}/records"
            )
            versioned_archives = archives.join(
                deliveries.select("key", "version"), "key"
            )
            _manifest_of(versioned_archives, written_records).write.parquet(
                f"{commit_dir}/manifest"
            )
            deliveries.join(rejected, "key").drop("key").write.parquet(
                f"{commit_dir}/quarantine"
            )
        return True

    def history(self) -> DataFrame:
        """Return one row per delivery seen so far, with the ``commit`` that ingested it."""
        return self.log.read_all("manifest", _MANIFEST_SCHEMA)

    def manifest(self) -> DataFrame:
        """Return the latest :meth:`history` row for each archive."""
        return keep_first(self.history(), ARCHIVE_KEY, -F.col("commit"))

    def quarantine(self) -> DataFrame:
        """Return the rejected deliveries, each with its ``content`` or its ``path``."""
        return self.log.read_all("quarantine", _QUARANTINE_SCHEMA)

    def feed_totals(self) -> DataFrame:
        """Return archive, rejection and record counts and the latest delivery time per feed."""
        return (
            self.manifest()
            .groupBy("feed")
            .agg(
                F.count("*").alias("archives"),
                F.count_if(F.col("status") != unzip.LANDED).alias("rejected"),
                F.sum("records").alias("records"),
                F.max("delivered_at").alias("last_delivered_at"),
            )
        )

    def contents(self, feed: Feed) -> UnpackedArchives:
        """Return a feed's current archives and their records."""
        feed_filter = F.col("feed") == feed.name
        key_cols = ["archive_id", "file_name", "commit"]
        archives = self.manifest().filter(feed_filter)
        non_empty_archives = archives.filter(
            F.col("records") + F.col("long_records") > 0
        )
        commits = [
            commit_no
            for (commit_no,) in non_empty_archives.select("commit").distinct().collect()
        ]
        records = self.log.read_all(
            f"records/feed={feed.name}", _RECORD_SCHEMA, commits
        )
        if self.log.next_number() > 2:
            commit_archives = self.history().filter(
                feed_filter & F.col("commit").isin(commits)
            )
            records = without_keys(
                records, commit_archives.select(key_cols).exceptAll(archives[key_cols])
            )
        return UnpackedArchives(archives, records.withColumn("feed", F.lit(feed.name)))

    def feed(self, feed: Feed) -> DataFrame | None:
        """Return a feed's records, or ``None`` if it has no usable archives.

        Implements :data:`~patentloom.sources.feeds.FeedSource`. Logs a warning if any archives
        are skipped.
        """
        contents = self.contents(feed)
        stats = contents.verdicts(feed).agg(
            F.count("*"), F.count("reason"), F.mode("reason")
        )
        archive_count, skipped_count, top_reason = stats.first()
        if skipped_count:
            log.warning(
                "%s: %d archives skipped, mostly for: %s",
                feed.name,
                skipped_count,
                top_reason,
            )
        if skipped_count == archive_count:
            return None
        # The file name hash is a deterministic tiebreaker for files with the same archive_id.
        row_no = F.struct("archive_id", F.xxhash64("file_name"), "record_no").alias(
            "row_no"
        )
        return contents.conform(feed).select(
            row_no, *(column.name for column in feed.columns)
        )


def _with_archive_key(archives: DataFrame) -> DataFrame:
    """Add the composite join key as a ``key`` struct, which matches even when ``feed`` is null."""
    return archives.withColumn("key", F.struct(*ARCHIVE_KEY))


def _manifest_of(archives: DataFrame, records: DataFrame) -> DataFrame:
    counts = records.groupBy(*ARCHIVE_KEY).agg(
        F.count("record_no").alias("records"),
        F.count_if("padded").alias("short_records"),
        F.count_if(F.col("record_no").isNull()).alias("long_records"),
    )
    return archives.join(counts, ARCHIVE_KEY, "left").fillna(0, _COUNTS).drop("key")
