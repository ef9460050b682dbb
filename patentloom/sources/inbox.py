"""Discover feed files delivered to an inbox directory."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.runtime import files
from patentloom.sources import unzip
from patentloom.sources.feeds import FEEDS

_FILE_NAME = r"(?si)\A(?:(-?[0-9]+)-)?([^._].*)\.tsv\.zip\z"


def list_deliveries(spark: SparkSession, inbox: str) -> DataFrame:
    """List every file in ``inbox`` as a delivery with a ``path`` and a ``version``.

    File names are parsed case-insensitively as ``<archive_id>-<feed>.tsv.zip``; ``archive_id``
    defaults to 0 if omitted. Unrecognised names get a null ``feed``. The version combines file size
    and modification time, so an overwritten file counts as a new delivery.

    Spark's built-in file sources are not used because they skip empty and hidden files.
    """
    inbox = files.qualify_path(spark, str(inbox))
    filesystem, path = unzip.locate(inbox)
    file_infos = [
        info for info in filesystem.get_file_info(fs.FileSelector(path)) if info.is_file
    ]
    listing = {
        "file_name": pa.array([info.base_name for info in file_infos], pa.string()),
        "delivered_at": pa.array(
            [info.mtime for info in file_infos], pa.timestamp("us", "UTC")
        ),
        "version": pa.array(
            [f"{info.size}@{info.mtime_ns}" for info in file_infos], pa.string()
        ),
    }

    id_prefix, feed = (
        F.regexp_extract("file_name", _FILE_NAME, group) for group in (1, 2)
    )
    archive_id = F.when(id_prefix == "", 0).otherwise(id_prefix.try_cast("bigint"))
    is_recognised = (feed != "") & archive_id.isNotNull()
    known_feed = F.when(
        F.lower(feed).isin([spec.name for spec in FEEDS]), F.lower(feed)
    )
    return spark.createDataFrame(pa.table(listing)).select(
        F.when(is_recognised, archive_id).alias("archive_id"),
        F.when(is_recognised, F.coalesce(known_feed, feed)).alias("feed"),
        "*",
        F.concat(F.lit(f"{inbox}/"), "file_name").alias("path"),
    )
