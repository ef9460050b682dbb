"""Token ids stored as Parquet list columns, laid out for selective reads.

A dataset is a directory with two tables::

    tokens/     files in ascending doc_id order: doc_id, shard, offset, n_tokens, ids
    manifest/   one row per shard: its global token offset, size and doc_id range

``offset`` is a document's token offset within its shard, so shards can be written in parallel in a
single pass. The manifest is written last, and a dataset without one cannot be read. ``doc_id`` and
``offset`` are sorted within each file, so filters on either can use row-group statistics and page
indexes to skip data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.llm.batches import flatten_lists, limit_arrow_batch_size, iter_slices
from patentloom.llm.documents import document_key, sanitized_text
from patentloom.llm.text_encoder import TextEncoder

_TOKEN_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet storage settings for token ids.

    Attributes:
        encoding: ``dictionary`` stores indexes into each row group's distinct ids, and suits text.
            ``delta`` stores the differences between consecutive values, and suits sequential ids.
        row_group_bytes: Row group size, the granularity of statistics-based data skipping.
        page_bytes: Page size, the granularity of page index skipping.
        page_rows: Maximum documents per page, which also keeps metadata column pages selective.
        compression: Compression codec for the encoded pages.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        """Return options for Spark's Parquet writer, which always adds column and offset indexes."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2" if self.encoding == "delta" else "v1",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


class TokenFiles:
    """Reads and writes the token dataset under ``root``, on any file system Spark can access."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._tokens = f"{root}/tokens"
        self._manifest = f"{root}/manifest"

    def write(
        self,
        docs_df: DataFrame,
        encoder: TextEncoder,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Sort the documents, tokenize them without truncation, and write the dataset.

        The output must not already exist. A null or empty text produces only the end id. Every row
        is written, including duplicates. Null ``doc_id`` values sort last, and ties are broken by
        text hash. Other columns are ignored, and an empty input produces an empty dataset.
        """
        limit_arrow_batch_size(self._spark)
        texts_df = docs_df.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        sorted_df = texts_df.orderBy(
            F.asc_nulls_last("doc_id"), document_key()["text_hash"]
        )
        encoded_df = sorted_df.mapInArrow(
            partial(_encode_shard, encoder=encoder), _TOKEN_SCHEMA
        )
        writer = encoded_df.withColumn("shard", F.spark_partition_id()).write
        writer.options(**layout.options()).parquet(self._tokens)

        shards = self._stored().groupBy("shard")
        shards = shards.agg(
            F.count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
        shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        shards.withColumn("shard_start", shard_start).write.parquet(self._manifest)

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per shard and therefore per file."""
        return self._spark.read.parquet(self._manifest)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global offset (``start``), ``n_tokens`` and ``ids``.

        No token data is read unless ``ids`` is selected, and a filter on ``doc_id`` skips row
        groups and pages.
        """
        return self._located(self._stored())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as per-document slices with their own ``start``.

        Reads the metadata of the overlapping shards first, then only the required pages.
        """
        shard_end = F.col("shard_start") + F.col("tokens")
        shards_df = self.manifest().filter(
            (F.col("shard_start") < stop) & (shard_end > start)
        )
        shard_location = F.struct("shard", "shard_start")
        first_shard, last_shard = shards_df.agg(
            F.min(shard_location), F.max(shard_location)
        ).first()
        if first_shard is None or start >= stop:
            return self.documents().limit(0)

        shard, offset = F.col("shard"), F.col("offset")
        at_or_before_start = (shard == first_shard["shard"]) & (
            offset <= max(start - first_shard["shard_start"], 0)
        )
        (first_offset,) = (
            self._stored().filter(at_or_before_start).agg(F.max(offset)).first()
        )
        overlapping_df = self._stored().filter(
            shard.between(first_shard["shard"], last_shard["shard"])
            & ((shard > first_shard["shard"]) | (offset >= first_offset))
            & (
                (shard < last_shard["shard"])
                | (offset < stop - last_shard["shard_start"])
            )
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        )
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return self._located(overlapping_df).withColumns(
            {"start": slice_start, "n_tokens": slice_length, "ids": ids}
        )

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(f"{_TOKEN_SCHEMA}, shard int").parquet(
            self._tokens
        )

    def _located(self, tokens_df: DataFrame) -> DataFrame:
        shard_starts_df = F.broadcast(self.manifest().select("shard", "shard_start"))
        start = (F.col("shard_start") + F.col("offset")).alias("start")
        return tokens_df.join(shard_starts_df, "shard").select(
            "doc_id", start, "n_tokens", "ids"
        )


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[pa.RecordBatch]:
    encode, tokens_written = encoder.kernel(), 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            ids = encode(batch["text"][row_slice])
            offsets = tokens_written + flatten_lists(ids)[1]
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
            )
