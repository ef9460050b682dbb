"""Read zipped TSV feeds into DataFrames.

A *delivery* is a row with ``archive_id``, ``feed``, ``file_name``, ``delivered_at`` and either the
zip file's ``content`` or its ``path``. The first three columns form its key, and ``archive_id``
defines the source order within a feed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patentloom.functions.strings import empty_as_null
from patentloom.operators.relational.joins import skew_join, without_keys
from patentloom.runtime.parallelism import spread, task_count
from patentloom.runtime.scratch import materialize
from patentloom.runtime.sizes import materialize_for_size_stats
from patentloom.sources import unzip
from patentloom.sources.commits import CommitLog
from patentloom.sources.feeds import Feed

log = logging.getLogger(__name__)

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)

ARCHIVE_KEY = list(unzip.KEY)

_PLAIN_FIELD = r'(?:"[^"\t]*+"|[^"\t]*+)'
_PLAIN_LINE = rf"\A{_PLAIN_FIELD}(?:\t{_PLAIN_FIELD})*+\z"
_QUOTED_FIELD = rf'(?s)\A"({unzip.QUOTED_TEXT})"(.*)'


@dataclass(frozen=True)
class UnpackedArchives:
    """Archive metadata and parsed records for a set of deliveries.

    Attributes:
        archives: One row per delivery, with its ``status``, rejection ``reason``, selected zip
            ``member``, ``header`` as an array, and header hash (``layout``).
        records: Records from valid archives, with ``fields`` padded or truncated to match their
            ``layout``. ``line_no`` is the 0-based index over all records in an archive.
            ``record_no`` indexes only records with no more fields than the header, and is null
            for the rest. ``padded`` flags records with fewer fields than the header.
    """

    archives: DataFrame
    records: DataFrame

    def conform(self, *feeds: Feed) -> DataFrame:
        """Return the records of the given feeds with canonical column names.

        Each distinct header is resolved once. Archives missing a required column produce no rows.
        Columns that belong only to other feeds are null.
        """
        names = list(
            dict.fromkeys(column.name for feed in feeds for column in feed.columns)
        )
        is_valid = F.col("reason").isNull() & F.col("feed").isin(
            [feed.name for feed in feeds]
        )
        layouts = self.verdicts(*feeds).where(is_valid)
        layouts = layouts.select(
            "feed",
            "layout",
            *(_column_position(name, feeds).alias(f"{name}_at") for name in names),
        )
        truncating_feeds = [feed.name for feed in feeds if feed.keeps_long_records]
        line_no = F.when(F.col("feed").isin(truncating_feeds), F.col("line_no"))
        records = self.records.select(
            *ARCHIVE_KEY,
            "layout",
            "fields",
            F.coalesce(line_no, "record_no").alias("record_no"),
        ).where(F.col("record_no").isNotNull())
        return skew_join(
            records, materialize_for_size_stats(layouts.distinct()), ["feed", "layout"]
        ).select(
            *ARCHIVE_KEY,
            "record_no",
            *(_column_value(name, feeds).alias(name) for name in names),
        )

    def named_records(self) -> DataFrame:
        """Join each record to its archive's ``header``."""
        headers = self.archives.select("layout", "header").distinct()
        return skew_join(self.records, materialize_for_size_stats(headers), "layout")

    def verdicts(self, *feeds: Feed) -> DataFrame:
        """Return all archives, with a ``reason`` for those rejected or missing required columns."""
        missing = _missing_columns(feeds)
        schema_error = F.when(
            F.size(missing) > 0, F.concat(F.lit("lacks "), F.concat_ws(", ", missing))
        )
        return self.archives.withColumn("reason", F.coalesce("reason", schema_error))

    def problems(self, *feeds: Feed) -> DataFrame:
        """Return the rejected archives with their ``status`` and ``reason``."""
        rejected_df = self.verdicts(*feeds).where(F.col("reason").isNotNull())
        return rejected_df.select(*ARCHIVE_KEY, "status", "reason")

    def header_drift(self, *feeds: Feed) -> DataFrame:
        """Return the archive count, delivery time range and missing columns per feed and header."""
        return (
            self.archives.where(F.col("status") == unzip.LANDED)
            .groupBy("feed", "header")
            .agg(
                F.count("*").alias("archives"),
                F.min("delivered_at").alias("first_delivered_at"),
                F.max("delivered_at").alias("last_delivered_at"),
            )
            .withColumn("missing_columns", _missing_columns(feeds))
        )


def unpack_archives(deliveries: DataFrame) -> UnpackedArchives:
    """Read the first ``.tsv`` member of each delivery. A bad archive never fails the job.

    Zip members are not splittable, so a single task decompresses each one into a scratch table of
    lines. That table is splittable, so even a single large archive is parsed in parallel.
    """
    source_col = "content" if "content" in deliveries.columns else "path"
    deliveries = deliveries.select(*ARCHIVE_KEY, "delivered_at", source_col)
    if source_col == "path":
        deliveries = deliveries.repartition(task_count(deliveries.sparkSession))
    else:
        deliveries = spread(deliveries, *ARCHIVE_KEY)
    unpacked_df = materialize(
        deliveries.mapInArrow(unzip.unpack, from_arrow_schema(unzip.ROWS))
    )

    header = F.coalesce(_split_fields(F.col("header")), F.array())
    archives = materialize(
        unpacked_df.where(F.col("status").isNotNull())
        .withColumn("header", header)
        .select(
            *ARCHIVE_KEY,
            "delivered_at",
            "status",
            "reason",
            "member",
            "header",
            "layout",
        )
    )
    # Corruption may only be detected after some of an archive's lines have been written.
    corrupt_keys = archives.where(F.col("status") == unzip.UNREADABLE).select(
        *ARCHIVE_KEY
    )
    pad_count = F.col("width") - F.size("fields")
    padded_fields = F.concat(
        "fields", F.array_repeat(F.lit(None).cast("string"), pad_count)
    )
    records = (
        without_keys(unpacked_df.where(F.col("status").isNull()), corrupt_keys)
        .withColumn("fields", _split_fields(F.col("line")))
        .withColumns(
            {
                "fields": F.slice(padded_fields, 1, F.col("width")),
                "padded": pad_count > 0,
            }
        )
        .select(*ARCHIVE_KEY, "layout", "line_no", "record_no", "fields", "padded")
    )
    return UnpackedArchives(archives, records)


def report_rejected_archives(rejected_df: DataFrame, report_dir: str) -> None:
    """Write the rejected archives as JSON Lines and log their count."""
    spark = rejected_df.sparkSession
    with CommitLog(spark, report_dir).commit() as commit_dir:
        rejected_df.write.json(commit_dir)
    if count := spark.read.text(commit_dir).count():
        log.warning(
            "%d archives give no records; they are listed in %s", count, commit_dir
        )


def _split_fields(line: Column) -> Column:
    """Split a TSV line into unquoted fields, converting empty strings to null."""
    line = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
        return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(
            field
        )

    # Fast path: in most lines, quotes only wrap whole fields without tabs, so a plain split works.
    plain_fields = F.split(F.replace(line, F.lit('"')), "\t")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit("\t")), F.lit(rf"({unzip.FIELD})\t"), 1
    )
    fields = F.when(line.rlike(_PLAIN_LINE), plain_fields).otherwise(
        F.transform(raw_fields, unquote)
    )
    return F.transform(fields, empty_as_null)


def _missing_columns(feeds: Sequence[Feed]) -> Column:
    """Return the names of required columns missing from an archive's header."""
    missing_names = [
        F.when(
            (F.col("feed") == feed.name) & column.position_in("header").isNull(),
            column.name,
        )
        for feed in feeds
        for column in feed.columns
        if column.required
    ]
    return F.array_compact(F.array(*missing_names).cast("array<string>"))


def _column_position(name: str, feeds: Sequence[Feed]) -> Column:
    """Return the column's position in an archive's header, using its feed's patterns."""
    positions = [
        F.when(F.col("feed") == feed.name, column.position_in("header"))
        for feed in feeds
        for column in feed.columns
        if column.name == name
    ]
    return F.coalesce(*positions)


def _column_value(name: str, feeds: Sequence[Feed]) -> Column:
    defaults = [
        F.when(F.col("feed") == feed.name, column.stand_in(F.col("record_no")))
        for feed in feeds
        for column in feed.columns
        if column.name == name
    ]
    position = F.col(f"{name}_at")
    source_value = F.get("fields", position - 1)
    return F.when(position.isNull(), F.coalesce(*defaults)).otherwise(source_value)
