"""File operations using the Hadoop FileSystem API, to support any path Spark can write to."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so other libraries resolve it as Spark does."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which becomes visible atomically on every file system."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def create_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new folder that is deleted by the returned cleanup function or when Spark exits."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


@contextmanager
def single_file(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a folder for a single-partition write, then rename the part file to a new ``path``."""
    cleanup = create_temporary_folder(spark, f"{path}.parts")
    folder = f"{path}.parts/written"
    yield folder
    (part_file,) = (
        name for name in list_names(spark, folder) if name.startswith("part-")
    )
    fs, source_path = _resolve(spark, f"{folder}/{part_file}")
    if exists(spark, path) or not fs.rename(source_path, _resolve(spark, path)[1]):
        raise OSError(f"cannot create {path}")
    cleanup()
