"""Merge-on-read tables, where each release commits only its changes.

A commit contains either full base tables or, under ``patches/``, changes to some of them. A patch
holds the rows for each changed key, with their ``action``. Readers merge patches onto the latest
base version, and periodic compaction rewrites the tables in full to keep reads cheap. For large
tables, deletion vectors are computed once so later scans can skip superseded rows by position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patentloom.model import empty_frame
from patentloom.operators.merging import DELETED, apply_patches
from patentloom.operators.relational.joins import skew_join
from patentloom.operators.relational.sets import union_all
from patentloom.runtime import files
from patentloom.runtime.parallelism import run_concurrently
from patentloom.runtime.scratch import DENSE_CODEC, materialize_for_application
from patentloom.runtime.sizes import is_small
from patentloom.sources.commits import CommitLog

MOST_PATCHES = 16
# Broadcast limit for deletion vectors, in 64-bit bitmap words (one bit per row).
MOST_BROADCAST_WORDS = 1 << 21

_PATCHES = "patches"
_WORD = ["_file", "_word"]


class StoredTableSpec(NamedTuple):
    """A table's schema, merge ``key`` and partition columns."""

    schema: StructType | str
    key: Sequence[str]
    partition_by: Sequence[str] = ()


class Snapshot:
    """A consistent view of the tables as of one commit, isolated from later commits."""

    def __init__(
        self,
        commit_log: CommitLog,
        tables: Mapping[str, StoredTableSpec],
        deletion_vector_cache: dict[tuple, DataFrame] | None = None,
    ) -> None:
        self._spark = commit_log.spark
        self._tables = tables
        self._replaced = {} if deletion_vector_cache is None else deletion_vector_cache
        self._whole: dict[str, str] = {}
        self.patches: list[dict[str, str]] = []
        for commit_dir in reversed(commit_log.folders().values()):
            entries = self._entries(commit_dir)
            if _PATCHES not in entries:
                self._whole = entries
                break
            self.patches.insert(0, self._entries(entries[_PATCHES]))

    def __contains__(self, name: str) -> bool:
        return any(name in entries for entries in [self._whole, *self.patches])

    def read(self, name: str) -> DataFrame:
        """Read a table with all patches applied. The result is empty if it was never written."""
        return self._patched(name, self.patches)

    def last_changes(self, name: str) -> DataFrame:
        """Read a table's patch from the latest commit, which also serves as its change log."""
        return self._spark.read.parquet(self.patches[-1][name])

    def before_last_changes(self, name: str) -> DataFrame:
        """Read a table as it was before the latest commit's patch."""
        return self._patched(name, self.patches[:-1])

    def _patched(self, name: str, patches: list[dict[str, str]]) -> DataFrame:
        schema, key, partition_by = self._tables[name]
        if name in self._whole:
            base_df = self._spark.read.schema(schema).parquet(self._whole[name])
        else:
            base_df = empty_frame(self._spark, schema)
        reader = self._spark.read.schema(f"{base_df.schema.toDDL()}, action string")
        changes = {
            patch[name]: reader.parquet(patch[name])
            for patch in patches
            if name in patch
        }
        if all(map(is_small, [base_df, *changes.values()])):
            return apply_patches(base_df, list(changes.values()), key)
        changes = {path: df for path, df in changes.items() if not df.isEmpty()}
        if not changes:
            return base_df

        layers = (
            [_with_row_position(base_df, 0, partition_by)]
            if name in self._whole
            else []
        )
        layers += [
            _with_row_position(df, layer)
            for layer, df in enumerate(changes.values(), start=1)
        ]
        df = union_all(layers).filter(~F.col("action").eqNullSafe(DELETED))
        if len(layers) > 1:
            # Committed files are immutable, so snapshots with the same files share deletion vectors.
            cache_key = (self._whole.get(name), *changes)
            if cache_key not in self._replaced:
                self._replaced[cache_key] = _deletion_vectors(layers, key)
            joined_df = df.join(self._replaced[cache_key], _WORD, "left")
            df = joined_df.filter(
                F.coalesce("_bits", F.lit(0)).bitwiseAND(F.col("_bit")) == 0
            )
        return df.select(base_df.columns)

    def _entries(self, directory: str) -> dict[str, str]:
        return {
            name: f"{directory}/{name}"
            for name in files.list_names(self._spark, directory)
        }


class PatchedTables:
    """Parquet tables under one root, with commits that are atomic across all tables."""

    def __init__(
        self, spark: SparkSession, root: str, tables: Mapping[str, StoredTableSpec]
    ) -> None:
        self.spark = spark
        self.log = CommitLog(spark, root)
        self._tables = tables
        self._replaced: dict[tuple, DataFrame] = {}

    def current(self) -> Snapshot:
        """Return a snapshot as of the latest commit."""
        return Snapshot(self.log, self._tables, self._replaced)

    def write_whole(self, datasets: Mapping[str, DataFrame]) -> None:
        """Commit ``datasets`` as a new base version, replacing all existing tables."""
        with self.log.commit() as commit_dir:

            def write_table(name: str) -> None:
                writer = datasets[name].write.partitionBy(
                    *self._tables[name].partition_by
                )
                writer.parquet(f"{commit_dir}/{name}", compression=DENSE_CODEC)

            run_concurrently(self.spark, datasets, write_table)

    def write_changes(self, patches: Mapping[str, DataFrame]) -> Snapshot:
        """Commit the given patches without modifying existing files and return the new snapshot."""
        snapshot = self.current()
        if len(snapshot.patches) >= MOST_PATCHES:
            self.write_whole(
                {name: snapshot.read(name) for name in self._tables if name in snapshot}
            )
        with self.log.commit() as commit_dir:

            def write_patch(name: str) -> None:
                patches[name].write.parquet(
                    f"{commit_dir}/{_PATCHES}/{name}", compression=DENSE_CODEC
                )

            run_concurrently(self.spark, patches, write_patch)
        return self.current()


def _with_row_position(
    scan_df: DataFrame, layer: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``_layer`` and bitmap position: ``_file`` ID, ``_word`` index, ``_bit`` mask."""
    return scan_df.select(
        "*",
        F.lit(layer).alias("_layer"),
        F.xxhash64(F.lit(layer), "_metadata.file_name", *partition_by).alias("_file"),
        F.shiftright("_metadata.row_index", 6).alias("_word"),
        F.expr("shiftleft(1L, int(_metadata.row_index % 64))").alias("_bit"),
    )


def _deletion_vectors(layers: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Build a ``_bits`` mask per bitmap word, marking rows whose key appears in a later layer."""
    latest_layers = (
        union_all(layers[1:]).groupBy(*key).agg(F.max("_layer").alias("_last"))
    )
    candidates = union_all(layers[:-1]).select(*key, "_layer", *_WORD, "_bit")
    superseded_df = skew_join(candidates, latest_layers, key).filter(
        F.col("_layer") < F.col("_last")
    )
    bitmaps = materialize_for_application(
        superseded_df.groupBy(_WORD).agg(F.bit_or("_bit").alias("_bits"))
    )
    return F.broadcast(bitmaps) if bitmaps.count() <= MOST_BROADCAST_WORDS else bitmaps
