"""Read files from a drop folder. Executors open the defined paths directly, without listing directories.

Large CSV files are split into byte ranges (parts). In a well-formed file every quote toggles the quoting state, so
the number of quotes before a part determines whether it starts inside a quoted field. Each part can then find its
record boundaries independently, even when fields contain line breaks.
"""

import posixpath
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from yearbook.operators.skew import force_repartition
from yearbook.sources.formats import UnreadableFileError
from yearbook.sources.formats.delimited import find_record_end
from yearbook.storage.arrow_files import locate

FILE_VERSIONS_SCHEMA = "file_path string, file_size bigint, modified_ns bigint"

_URI_PREFIX = re.compile(r"(?:[A-Za-z][A-Za-z0-9+.-]*:(?=/)(?://[^/]*)?)?")
_LOOK_AHEAD_BYTES = 1 << 16


@dataclass(frozen=True)
class DropFolder:
    """An input folder accessible to all executors. File paths may be relative to it, absolute, or URIs.

    Each task reads ``part_bytes`` of a CSV file at a time. Workbooks and individual records are not splittable. If
    one exceeds ``max_bytes``, its file is reported as unreadable without affecting other files.
    """

    location: str
    part_bytes: int = 32 << 20
    max_bytes: int = 1 << 30

    def versions(self, definitions: DataFrame) -> DataFrame:
        """Return the path, size and modification time of each defined file that exists."""
        file_metadata = self._looked_up(definitions.select("file_path").distinct())
        return file_metadata.where("is_present").drop("is_present")

    def parts(self, definitions: DataFrame, is_splittable: Column) -> DataFrame:
        """Return one row per definition and file part, to pass to ``read``. Missing or empty files get one part."""
        file_size = coalesce("file_size", lit(0))
        part_size = when(is_splittable, lit(self.part_bytes)).otherwise(file_size + 1)
        start_offsets = explode(
            sequence(lit(0), greatest(file_size - 1, lit(0)), part_size)
        )
        parts = self._looked_up(definitions).withColumn("part_start", start_offsets)
        parts = parts.withColumn(
            "part_end", least(col("part_start") + part_size, file_size)
        )
        with_quote_counts = _with_computed_columns(
            force_repartition(parts, "source_id", "part_start"),
            self._count_quotes,
            quotes=pa.int64(),
        )
        quotes_before = F.sum("quotes").over(
            Window.partitionBy("source_id").orderBy("part_start")
        ) - col("quotes")
        return with_quote_counts.withColumn("is_quoted", quotes_before % 2 == 1)

    def read(self, part: dict) -> bytes:
        """Read the complete records that follow a line feed in this part. The first part also gets the first record."""
        start, end = part["part_start"], part["part_end"]
        if end - start > self.max_bytes:
            raise UnreadableFileError(
                f"it cannot be read in parts and has more than {self.max_bytes} bytes"
            )
        try:
            with self._open(part) as file:
                content = file.read_at(end - start, start)
                first_record_start = (
                    find_record_end(content, part["is_quoted"]) if start else 0
                )
                if first_record_start is None:
                    return b""
                is_quoted = part["is_quoted"] != bool(content.count(b'"') % 2)
                return b"".join(
                    [
                        content[first_record_start:],
                        *self._rest_of_record(file, end, part["file_size"], is_quoted),
                    ]
                )
        except (FileNotFoundError, PermissionError) as error:
            raise UnreadableFileError(f"it cannot be opened: {error}") from error

    def _rest_of_record(
        self, file: pa.NativeFile, start: int, file_size: int, is_quoted: bool
    ) -> Iterator[bytes]:
        for offset in range(start, file_size, _LOOK_AHEAD_BYTES):
            if offset - start > self.max_bytes:
                raise UnreadableFileError(
                    f"a quote is not closed, or a record has more than {self.max_bytes} bytes"
                )
            content = file.read_at(min(_LOOK_AHEAD_BYTES, file_size - offset), offset)
            end = find_record_end(content, is_quoted)
            yield content[:end]
            if end:
                return
            is_quoted ^= bool(content.count(b'"') % 2)

    def _looked_up(self, paths: DataFrame) -> DataFrame:
        def get_file_metadata(row: dict) -> dict:
            file_system, path = self._locate(row["file_path"])
            file_info = file_system.get_file_info(path)
            return {
                "is_present": file_info.is_file,
                "file_size": file_info.size,
                "modified_ns": file_info.mtime_ns,
            }

        column_types = {
            "is_present": pa.bool_(),
            "file_size": pa.int64(),
            "modified_ns": pa.int64(),
        }
        return _with_computed_columns(
            force_repartition(paths, "file_path"), get_file_metadata, **column_types
        )

    def _count_quotes(self, part: dict) -> dict:
        """Count a part's quotes. The last part's count is never needed, so single-part files are not opened."""
        if part["part_end"] == (part["file_size"] or 0):
            return {"quotes": 0}
        try:
            with self._open(part) as file:
                return {
                    "quotes": file.read_at(
                        part["part_end"] - part["part_start"], part["part_start"]
                    ).count(b'"')
                }
        except (FileNotFoundError, PermissionError):
            # read() will hit the same error and report it for this file only.
            return {"quotes": 0}

    def _open(self, part: dict) -> pa.NativeFile:
        file_system, path = self._locate(part["file_path"])
        return file_system.open_input_file(path)

    def _locate(self, file_path: str) -> tuple[fs.FileSystem, str]:
        uri_prefix = (
            _URI_PREFIX.match(file_path)[0] or _URI_PREFIX.match(self.location)[0]
        )
        path = posixpath.join(
            *(
                _URI_PREFIX.sub("", location, count=1)
                for location in (self.location, file_path)
            )
        )
        return locate(
            uri_prefix
            + posixpath.normpath(posixpath.join("/", path) if uri_prefix else path)
        )


def _with_computed_columns(
    rows: DataFrame,
    compute_columns: Callable[[dict], dict],
    **column_types: pa.DataType,
) -> DataFrame:
    """Apply ``compute_columns`` to each row and append the columns it returns."""
    schema = pa.unify_schemas([to_arrow_schema(rows.schema), pa.schema(column_types)])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | compute_columns(row) for row in batch.to_pylist()], schema
            )

    return rows.mapInArrow(map_batches, from_arrow_schema(schema))
