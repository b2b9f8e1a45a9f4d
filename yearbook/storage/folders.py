"""Path utilities for any Spark-readable file system, and scratch storage that survives executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from yearbook.session import is_local

# These columns are almost entirely unique, so Parquet dictionary encoding only adds overhead.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in ("hash_key", "raw_json")
}
# The default codec does not compress hex hashes and barely compresses raw source records.
ZSTD_OPTIONS = {"compression": "zstd"}

# Thread-local Spark property holding the directory of the innermost scratch scope.
_SCRATCH_SCOPE_KEY = "yearbook.scratch.scope"


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def list_file_versions(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Recursively list the files under a glob pattern as sorted (path, size, modification time) tuples."""
    file_system, path = _locate(spark, pattern)
    pending = list(file_system.globStatus(path) or [])
    versions = []
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending.extend(file_system.listStatus(status.getPath()))
        else:
            versions.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return sorted(versions)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


class ScratchDirectory:
    """A new folder for intermediate tables, inside the shared folder that ``spark.checkpoint.dir`` names.

    The folder is removed when the application ends, at the end of a ``with`` block, or with its ``scratch_scope``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        parent = spark.sparkContext.getLocalProperty(
            _SCRATCH_SCOPE_KEY
        ) or get_shared_dir(spark)
        self.folder = f"{parent}/yearbook-{uuid.uuid4().hex}"
        self._file_system, self._path = _locate(spark, self.folder)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` to Parquet and read them back, truncating lineage and providing size statistics."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.options(**PARQUET_OPTIONS, **options).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths in this directory that match a glob pattern."""
        return [
            posixpath.basename(path)
            for path in find_paths(self.spark, f"{self.folder}/{pattern}")
        ]

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory."""
        _, source = _locate(self.spark, f"{self.folder}/{name}")
        _, target = _locate(self.spark, f"{self.folder}/{new_name}")
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(source, target):
            raise OSError(f"Could not move {name} to {new_name} in {self.folder}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to scratch storage that lasts until the ``scratch_scope`` or the application exits."""
    return ScratchDirectory(rows.sparkSession).keep(rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch storage that this thread's jobs created within the block.

    DataFrames may be backed by that storage, so write or collect them before the block exits.
    """
    outer_scope_dir = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
    with ScratchDirectory(spark) as scope:
        spark.sparkContext.setLocalProperty(_SCRATCH_SCOPE_KEY, scope.folder)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope_dir)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="yearbook-"))
    return context.getCheckpointDir()


def _locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
