"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from patentloom.runtime import files

# Small row groups let multiple tasks read a file written by a single task.
ROW_GROUP_BYTES = 16 * 1024 * 1024
# IDs and names have few long repeats, so they only compress well with entropy coding.
DENSE_CODEC = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)
_dense: ContextVar[bool] = ContextVar("dense scratch", default=False)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="patentloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/patentloom-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a block or decorated function on exit.

    Use for steps that write their output and return no DataFrame that depends on those tables.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


@contextmanager
def dense_scratch() -> Iterator[None]:
    """Trade CPU for better compression of scratch tables in a block or decorated function."""
    token = _dense.set(True)
    try:
        yield
    finally:
        _dense.reset(token)


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to a scratch table and return a scan of that table.

    This truncates lineage and tolerates executor loss. Downstream steps also get column pruning
    and accurate size statistics. The table lives until the enclosing :func:`scratch_scope` exits,
    or until the application ends if there is no scope.
    """
    return _store(frame, _scope.get(), partition_by)


def materialize_for_application(frame: DataFrame) -> DataFrame:
    """:func:`materialize` a small table for the application's lifetime, regardless of scope."""
    return _store(frame, None)


def materialize_step(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """:func:`materialize` the result of a step and delete its intermediate scratch tables."""
    outer_scope = _scope.get()
    with scratch_scope():
        return _store(step(*args), outer_scope)


class IterationState:
    """The state table of an iterative job. Only the latest iteration is retained."""

    def __init__(self, first: DataFrame) -> None:
        self._removal = ExitStack()
        if cleanup_stack := _scope.get():
            cleanup_stack.push(self._removal)
        self.table = _store(first, self._removal)

    def advance(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Replace the table with ``step(table, *args)``, deleting old and intermediate tables."""
        with self._removal.pop_all(), scratch_scope():
            self.table = _store(step(self.table, *args), self._removal)
        return self.table


def _store(
    frame: DataFrame, removals: ExitStack | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    cleanup = files.create_temporary_folder(spark, path)
    if removals:
        removals.callback(cleanup)
    writer = frame.write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES)
    codec = DENSE_CODEC if _dense.get() else None
    writer.partitionBy(*partition_by).parquet(path, compression=codec)
    return spark.read.schema(frame.schema).parquet(path)
