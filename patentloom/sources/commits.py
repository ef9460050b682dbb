"""Atomic output commits using marker files.

A job writes to a new numbered directory and then creates an empty marker with the same name::

    root/0000000002-5f0c1d2e/...
    root/_commits/0000000002-5f0c1d2e

Readers only see directories that have a marker. Commits are never renamed, overwritten or deleted,
so a job can safely fail at any point, on any file system, without affecting readers of earlier
versions. Concurrent writers to the same root are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patentloom.model import empty_frame
from patentloom.runtime import files

_COMMIT_MARKERS_DIR = "_commits"


class CommitLog:
    """An append-only log of committed directories under a root path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def folders(self) -> dict[int, str]:
        """Return the committed directories keyed by commit number, in ascending order."""
        names = files.list_names(self.spark, f"{self.root}/{_COMMIT_MARKERS_DIR}")
        return {int(name.partition("-")[0]): f"{self.root}/{name}" for name in names}

    def latest(self) -> str | None:
        """Return the highest-numbered commit's directory, or ``None`` if there are no commits."""
        return next(reversed(self.folders().values()), None)

    def current(self) -> str:
        """Return the latest commit's directory, raising ``FileNotFoundError`` if there is none."""
        commit_dir = self.latest()
        if not commit_dir:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        return commit_dir

    def next_number(self) -> int:
        """Return the next commit number."""
        return max(self.folders(), default=0) + 1

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[str]:
        """Yield a new output directory and commit it if the block exits without an error.

        Args:
            number: Commit number, such as a year or batch ID. Defaults to the next in sequence.
        """
        if number is None:
            number = self.next_number()
        name = f"{number:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.root}/{name}"
        if number in self.folders():
            raise FileExistsError(f"{self.root} already has a commit {number}")
        files.create_marker(self.spark, f"{self.root}/{_COMMIT_MARKERS_DIR}/{name}")

    def read_all(
        self,
        dataset: str,
        schema: StructType | str,
        numbers: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the Parquet subdirectory ``dataset`` from all commits, or those in ``numbers``."""
        commit_dirs = self.folders()
        paths = [
            f"{commit_dirs[n]}/{dataset}"
            for n in (commit_dirs if numbers is None else numbers)
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
