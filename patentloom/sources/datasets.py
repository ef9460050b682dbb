"""Read a data directory containing one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StructType, TimestampType

from patentloom.model import STAGED_TABLES, TABLE_SPECS, TEXT, Tables, build_schema
from patentloom.runtime import files
from patentloom.sources import feeds
from patentloom.sources.feeds import Feed


def _landed_schema(*columns: str) -> StructType:
    return build_schema(row_no=LongType(), **dict.fromkeys(columns, TEXT))


SCHEMAS = {
    "raw_archive": build_schema(
        archive_id=LongType(),
        feed=TEXT,
        file_name=TEXT,
        delivered_at=TimestampType(),
        content=BinaryType(),
    ),
    "raw_patent": _landed_schema(
        "patent_id",
        "patent_type",
        "patent_date",
        "patent_title",
        "patent_abstract",
        "num_claims",
    ),
    "raw_location": _landed_schema(
        "location_id", "disambig_city", "disambig_state", "disambig_country"
    ),
    "raw_inventor": _landed_schema(
        "patent_id",
        "inventor_sequence",
        "inventor_id",
        "disambig_inventor_name_first",
        "disambig_inventor_name_last",
        "location_id",
    ),
    **{name: TABLE_SPECS[name].schema for name in STAGED_TABLES},
}

# Maps each feed to its table. An entity's link and name feeds share a single landed table.
Release = Mapping[Feed, str]
LANDED_RELEASE = {
    feeds.PATENTS: "raw_patent",
    feeds.LOCATIONS: "raw_location",
    feeds.INVENTOR_LINKS: "raw_inventor",
    feeds.INVENTOR_NAMES: "raw_inventor",
    feeds.OWNER_LINKS: "raw_assignee",
    feeds.OWNER_NAMES: "raw_assignee",
    feeds.CLASSES: "raw_cpc",
}
NEXT_RELEASE = {
    feed: table if feed == feeds.LOCATIONS else table.replace("raw_", "next_")
    for feed, table in LANDED_RELEASE.items()
}


class DataFolder:
    """Reads a directory's archive, landed and staged tables. ``release`` maps feeds to tables."""

    def __init__(
        self, spark: SparkSession, root: str, release: Release = LANDED_RELEASE
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._release = release
        self._opened: dict[str, DataFrame] = {}

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def read_as_landed(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, so schema drift is detectable."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self._path(name))
        return self._opened[name]

    def feed(self, feed: Feed) -> DataFrame:
        """Read a landed feed with canonical column names."""
        return feeds.conform_columns(
            self.read_as_landed(self._release[feed]), *feed.columns
        )

    def feed_if_landed(self, feed: Feed) -> DataFrame | None:
        """Read a feed if it has landed. Implements :data:`~patentloom.sources.feeds.FeedSource`."""
        is_landed = files.exists(self.spark, self._path(self._release[feed]))
        return self.feed(feed) if is_landed else None

    def stream(self, name: str, files_per_batch: int = 1_000) -> DataFrame:
        """Stream a table with its declared schema, picking up new files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_folder(self.spark, self._path(name)):
            return reader.parquet(self._path(name))
        # The file stream source requires a directory or glob, so match a single file with a glob.
        return reader.parquet(f"{self.root}/{{{name}.parquet}}")


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the staged tables in a data directory as is."""
    return Tables(spark, DataFolder(spark, data_dir).read)
