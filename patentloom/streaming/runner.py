"""Configure and start streaming queries.

The jobs in this package return a :class:`StreamingJob`, which can run continuously or be triggered
by a scheduler. None uses a watermark, because a record may arrive years late and must still count.
State therefore never expires, and is kept in RocksDB rather than on the executor heap.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patentloom.runtime.scratch import scratch_scope

# Default for sessions that do not set the number of shuffle partitions.
STATE_PARTITIONS = 32

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that is ready to start.

    Attributes:
        rows: The streaming DataFrame.
        mode: The output mode.
        root: The parent directory of the checkpoint, which holds progress and state.
        handle: Called with each micro-batch and its ID. A batch may be replayed after a restart.
        state_partitions: The number of state store partitions. It cannot change after the first
            start, so size it for the expected state, at tens of millions of keys per partition.
    """

    rows: DataFrame
    mode: str
    root: str
    handle: Callable[[DataFrame, int], object]
    state_partitions: int | None = None

    def with_state_partitions(self, count: int) -> StreamingJob:
        """Return a copy of this job with ``count`` state partitions."""
        return replace(self, state_partitions=count)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data at the given trigger interval until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.rows.writeStream.outputMode(self.mode).trigger(**trigger)
        writer = writer.foreachBatch(scratch_scope()(self.handle))
        spark = self.rows.sparkSession
        defaults = _STATE_DEFAULTS | {_SHUFFLE_PARTITIONS_KEY: STATE_PARTITIONS}
        settings = {
            name: spark.conf.get(name, None) or value
            for name, value in defaults.items()
        }
        settings[_SHUFFLE_PARTITIONS_KEY] = (
            self.state_partitions or settings[_SHUFFLE_PARTITIONS_KEY]
        )
        with _query_start_conf(spark, settings):
            return writer.start(checkpointLocation=f"{self.root}/checkpoint")


@contextmanager
def _query_start_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings while a query starts and takes its own copy of them."""
    with _query_start_lock:
        original_conf = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
