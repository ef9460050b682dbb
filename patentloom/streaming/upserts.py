"""The upsert sink used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model import empty_frame
from patentloom.operators.relational.dedup import keep_first
from patentloom.operators.relational.joins import with_keys
from patentloom.runtime.scratch import materialize
from patentloom.sources.commits import CommitLog

_BATCH_ID_COLUMN = "_batch"


class UpsertTable:
    """A keyed, merge-on-read Parquet table where each micro-batch commits only its changed rows.

    Reads return the latest row per key. Every ``compact_every``-th commit compacts the table into
    a full snapshot, so a read never scans more than that many directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 32,
    ) -> None:
        self.log = CommitLog(spark, root)
        self._schema = f"{schema}, {_BATCH_ID_COLUMN} bigint"
        self._key = list(key)
        self._compact_every = compact_every

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Commit a batch with one row per key. Replays of a committed batch are ignored."""
        commits = self.log.folders()
        if batch_id in commits:
            # Spark commits the streaming state only if the batch is fully evaluated.
            changes.write.format("noop").mode("append").save()
            return
        should_compact = commits and len(commits) % self._compact_every == 0
        df = changes.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))
        with self.log.commit(batch_id) as path:
            if should_compact:
                df = self._latest(df.unionByName(self._scan(self._live_folders())))
            df.write.parquet(path)

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add a batch's increments to the totals per key. All non-key columns are summed."""
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self._key
        ]
        increments = materialize(increments.groupBy(*self._key).agg(*sums))
        combined = increments.unionByName(self.read(increments.select(self._key)))
        self.upsert(combined.groupBy(*self._key).agg(*sums), batch_id)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to ``keys``."""
        paths = self._live_folders()
        versions = self._scan(paths)
        if keys is not None:
            versions = with_keys(versions, keys.select(self._key))
        return (self._latest(versions) if len(paths) > 1 else versions).drop(
            _BATCH_ID_COLUMN
        )

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        df = self._scan([self.log.folders()[batch_id]])
        return df.filter(F.col(_BATCH_ID_COLUMN) == batch_id).drop(_BATCH_ID_COLUMN)

    def _live_folders(self) -> list[str]:
        paths = list(self.log.folders().values())
        return paths[(len(paths) - 1) // self._compact_every * self._compact_every :]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.log.spark, self._schema)
        return self.log.spark.read.schema(self._schema).parquet(*paths)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return keep_first(versions, self._key, -F.col(_BATCH_ID_COLUMN))
