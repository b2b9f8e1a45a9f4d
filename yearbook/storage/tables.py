"""Versioned Parquet tables that failed or retried writes cannot corrupt.

Plain Parquet cannot be updated in place, and a job must not overwrite its own input. Every write therefore goes to
a new versioned directory and is committed by Spark's ``_SUCCESS`` marker. The directory name includes the run ID,
so a replayed run can detect its committed writes. A table supports one writer at a time and never deletes data.
"""

import hashlib
import posixpath
import re
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from yearbook.functions.text import pack_key, unpack_key
from yearbook.storage.folders import (
    ZSTD_OPTIONS,
    PARQUET_OPTIONS,
    list_file_versions,
    find_paths,
    qualify_path,
)
from yearbook.storage.places import (
    ROW_LOCATION_COL,
    ROW_LOCATION_TYPE,
    REPLACES_COL,
    with_membership_flags,
    with_row_location,
)

# A write is either a full snapshot of the table or an incremental (partial) write.
_FULL_WRITE = "all"
_PARTIAL_WRITE = "part"
# A partial write whose rows record the locations of the rows they replace (positional deletes).
_POSITIONAL_WRITE = "placed"
_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
# Some clusters disable the _SUCCESS marker.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Parquet stores statistics per page, so small pages enable data skipping even within a file.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class _Write(NamedTuple):
    folder: str
    number: int
    extent: str
    run_id: str

    @classmethod
    def at(cls, folder: str) -> "_Write":
        version, extent, run_id = (
            posixpath.basename(folder).removeprefix("write=").split("_", 2)
        )
        return cls(folder, int(version), extent, run_id)


class _VersionedDirectories:
    """The versioned writes of one table. ``inherited`` is an optional Parquet path holding its initial rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        inherited: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.inherited = inherited

    def create(self) -> None:
        """Create the table if it does not exist, either empty or seeded with the inherited rows."""
        if not self._finished_writes():
            self._write(self._read([]), _FULL_WRITE, "table.created")

    def has_run(self, run_id: str) -> bool:
        """Return whether the run has committed a write."""
        return any(write.run_id == run_id for write in self._finished_writes())

    def superseded_folders(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention policy to delete."""
        live_writes = self._live_writes()
        return [
            write.folder
            for write in self._finished_writes()
            if write.number < live_writes[0].number
        ]

    def _finished_writes(self) -> list[_Write]:
        markers = find_paths(self.spark, f"{self.folder}/write=*/_SUCCESS")
        return [_Write.at(posixpath.dirname(marker)) for marker in markers]

    def _live_writes(self, before_run: str | None = None) -> list[_Write]:
        """Return the latest full snapshot and the partial writes after it."""
        writes = list(
            takewhile(lambda write: write.run_id != before_run, self._finished_writes())
        )
        return writes[
            max(
                (
                    index
                    for index, write in enumerate(writes)
                    if write.extent == _FULL_WRITE
                ),
                default=0,
            ) :
        ]

    def _read(self, writes: list[_Write]) -> DataFrame:
        if not writes and not self.inherited:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *([write.folder for write in writes] or [self.inherited])
        )

    def _write(self, rows: DataFrame, extent: str, run_id: str, **options: str) -> None:
        if not _RUN_ID_PATTERN.fullmatch(run_id):
            raise ValueError(
                f"A run id may hold only letters, digits, '_', '.' and '-', got {run_id!r}"
            )
        attempts = find_paths(self.spark, f"{self.folder}/write=*")
        version = _Write.at(attempts[-1]).number + 1 if attempts else 1
        location_cols = [REPLACES_COL] if extent.startswith(_POSITIONAL_WRITE) else []
        typed_rows = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema),
            *location_cols,
        )
        writer = typed_rows.write.options(
            **PARQUET_OPTIONS, **ZSTD_OPTIONS, **_SUCCESS_MARKER_OPTIONS, **options
        )
        writer.parquet(f"{self.folder}/write={version:09d}_{extent}_{run_id}")


class Table(_VersionedDirectories):
    """A table with append and overwrite operations that are idempotent per run ID."""

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._read(self._live_writes())

    def read_run(self, run_id: str) -> DataFrame:
        """Return the rows written by the given run."""
        (write,) = (
            write for write in self._finished_writes() if write.run_id == run_id
        )
        return self._read([write])

    def append(self, rows: DataFrame, run_id: str) -> None:
        """Append rows unless this run has already committed a write."""
        if self.has_run(run_id):
            return
        if self.inherited and not self._finished_writes():
            self._write(
                self.read().union(rows.select(*self.schema.names)), _FULL_WRITE, run_id
            )
        else:
            self._write(rows, _PARTIAL_WRITE, run_id)

    def replace(self, rows: DataFrame, run_id: str) -> None:
        """Overwrite the table unless this run has already committed a write."""
        if not self.has_run(run_id):
            self._write(rows, _FULL_WRITE, run_id)

    def compact(self, run_id: str) -> None:
        """Compact small appends into a single snapshot of well-sized files."""
        if len(self._live_writes()) > 1:
            self.replace(self.read().hint("rebalance"), run_id)


class MergeTable(_VersionedDirectories):
    """A merge-on-read table with one row per ``key``. A merge writes only inserted and updated rows.

    Readers skip a row if a later write contains its key. If every merge since the last compaction has valid
    positional deletes, no table rows are shuffled. Otherwise, such as after the table is moved or its inherited files
    change, readers fall back to an anti join against the merged keys.

    Compaction sorts the table by ``sorted_by`` to enable data skipping on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        inherited: str | None = None,
        sorted_by: Sequence[str] = (),
        after_write: Callable[[], None] = lambda: None,
    ) -> None:
        super().__init__(spark, folder, schema, inherited)
        self.key = key
        self.sorted_by = sorted_by
        self.after_write = after_write

    def read(
        self, before_run: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows or, if ``before_run`` has already merged, the rows as of just before that run.

        If ``matching`` is given, return only rows whose key appears in it. This filter is applied before any shuffle.
        """

        def key_filter(rows: DataFrame) -> DataFrame:
            return (
                rows
                if matching is None
                else rows.join(
                    matching.select(self.key).distinct(), self.key, "left_semi"
                )
            )

        return self._current(before_run, key_filter).drop(ROW_LOCATION_COL)

    def locate(self, keys: DataFrame, before_run: str | None = None) -> DataFrame:
        """Return the rows from ``read`` that match ``keys``, along with ``ROW_LOCATION_COL``.

        The lookup shuffles only 64-bit hashes. Collisions can cause rare false positives, so join the result by key.
        """
        key_hash = xxhash64(col(self.key).cast(self.schema[self.key].dataType)).alias(
            "hashed"
        )

        def key_filter(rows: DataFrame) -> DataFrame:
            matches = rows.select(key_hash, ROW_LOCATION_COL).join(
                keys.select(key_hash).distinct(), "hashed", "left_semi"
            )
            return (
                with_membership_flags(rows, _is_wanted=matches)
                .filter("_is_wanted")
                .drop("_is_wanted")
            )

        return self._current(before_run, key_filter)

    def merge(self, rows: DataFrame, run_id: str) -> None:
        """Upsert ``rows``, which must be unique by key. Always writes, even if this run has already merged.

        ``rows`` may include ``REPLACES_COL``, holding the location that ``locate`` returned for each key after the
        most recent write, or null for a new key.
        """
        extent = self._placed_part() if REPLACES_COL in rows.columns else _PARTIAL_WRITE
        self._write(
            rows,
            extent if self.inherited or self._finished_writes() else _FULL_WRITE,
            run_id,
        )
        self.after_write()

    def merge_count(self) -> int:
        """Return the number of merges awaiting compaction."""
        return sum(write.extent != _FULL_WRITE for write in self._live_writes())

    def replace(self, rows: DataFrame, run_id: str) -> None:
        """Overwrite the table with a sorted snapshot unless this run has already committed a write."""
        if not self.has_run(run_id):
            self._write(self._sorted(rows), _FULL_WRITE, run_id, **_SMALL_PAGE_OPTIONS)
        self.after_write()

    def compact(self, run_id: str) -> None:
        """Compact all merges into a single sorted snapshot."""
        self.replace(self.read(), run_id)

    def _current(
        self, before_run: str | None, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest row per key with its location. ``key_filter`` must keep all or none of a key's rows."""
        writes = self._live_writes(before_run)
        merges = [write for write in writes if write.extent != _FULL_WRITE]
        if merges and len(merges) == len(writes) and not self.inherited:
            raise ValueError(
                f"{self.folder} builds on an inherited table, which is needed until the first compaction"
            )
        if not writes and not self.inherited:
            return self._read([]).withColumn(
                ROW_LOCATION_COL, lit(None).cast(ROW_LOCATION_TYPE)
            )

        base = with_row_location(
            self._read([write for write in writes if write.extent == _FULL_WRITE])
        )
        if not merges:
            return key_filter(base)
        # Partition discovery derives the "write" column from the directory names. Its values start with the version.
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(REPLACES_COL, ROW_LOCATION_TYPE)])
        )
        upserts = with_row_location(
            reader.option("basePath", self.folder).parquet(
                *(write.folder for write in merges)
            )
        )
        rows = base.unionByName(upserts.drop(REPLACES_COL), allowMissingColumns=True)
        if {write.extent for write in merges} == {self._placed_part()}:
            deletes = upserts.filter(col(REPLACES_COL).isNotNull()).select(
                col(REPLACES_COL).alias(ROW_LOCATION_COL)
            )
            flagged_rows = key_filter(with_membership_flags(rows, _is_replaced=deletes))
            return flagged_rows.filter(~col("_is_replaced")).drop(
                "_is_replaced", "write"
            )

        version = coalesce(substring_index("write", "_", 1).cast("int"), lit(0))
        latest = (
            key_filter(upserts)
            .groupBy(col(self.key).alias("merged_key"))
            .agg(F.max(version).alias("latest"))
        )
        is_replaced = (col(self.key) == col("merged_key")) & (version < col("latest"))
        return key_filter(rows).join(latest, is_replaced, "left_anti").drop("write")

    def _placed_part(self) -> str:
        """Return the extent tag for merges with valid row locations, derived from the table path and inherited files."""
        inherited_files = (
            list_file_versions(self.spark, self.inherited) if self.inherited else []
        )
        state = repr((qualify_path(self.spark, self.folder), inherited_files))
        return f"{_POSITIONAL_WRITE}.{hashlib.sha256(state.encode()).hexdigest()[:16]}"

    def _sorted(self, rows: DataFrame) -> DataFrame:
        sort_cols = (*self.sorted_by, self.key)
        if rows.schema[self.key].dataType != StringType():
            return rows.orderBy(*sort_cols)
        return (
            rows.withColumn(self.key, pack_key(self.key))
            .orderBy(*sort_cols)
            .withColumn(self.key, unpack_key(self.key))
        )
