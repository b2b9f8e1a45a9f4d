"""The ``warc`` data source: reads and writes ``.warc`` and ``.warc.gz`` files on any file system Arrow supports.

The reader parses each record's headers first and evaluates pushed-down filters against them. Blocks of filtered-out
records are never decoded: the reader seeks past them in plain files, and decompresses and discards them in gzip files.
"""

import gzip
import io
import operator
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from yearbook.llm.warc.records import (
    RecordContent,
    CorruptArchiveError,
    WarcRecord,
    read_records,
    serialize_record,
)
from yearbook.storage.arrow_files import locate

# Maps each string column to the WARC header it holds.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
}

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_BATCH_BYTES = 8 << 20
_BATCH_RECORDS = 2048


def read_warc(
    spark: SparkSession,
    path: str,
    header_columns: Mapping[str, str] | None = None,
    payloads: bool = True,
    report_damage: bool = False,
) -> DataFrame:
    """Read an archive, or all archives under a directory recursively, as one row per record.

    Each row has its ``file`` and uncompressed ``offset``, the ``HEADER_COLUMNS`` and any extra ``header_columns``,
    ``content_length``, and a ``headers`` map keyed by lowercase name. Missing headers are null. If ``payloads`` is
    enabled, ``http_status``, ``http_headers`` and ``payload`` are appended. Compressed HTTP bodies are decompressed
    unless they would exceed ``records.MAX_INFLATED_BYTES``.

    A corrupt archive fails the read. With ``report_damage``, it instead yields the valid records read so far, then
    one row with the ``error``. This function enables ``spark.sql.python.filterPushdown.enabled``, which must be set
    whenever Spark plans the result. Spark keeps one set of pushed filters per read, so call this function separately
    for each use within a query.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    options = {
        f"header.{column}": header for column, header in (header_columns or {}).items()
    }
    options |= {
        "payloads": payloads,
        "reportDamage": report_damage,
        "tasks": spark.sparkContext.defaultParallelism,
    }
    # Always push at least one filter, or Spark would reuse the filters from the previous query on this DataFrame.
    return (
        spark.read.format("warc")
        .options(**options)
        .load(path)
        .where(col("file").isNotNull())
    )


def write_warc(
    df: DataFrame, output_dir: str, compress: bool = True, max_file_bytes: int = 1 << 30
) -> None:
    """Append records to a directory as new archives. With ``compress``, each record is a separate gzip member.

    Rows must have a ``block``, and may have any of the ``HEADER_COLUMNS`` and a map of extra ``headers``. Null headers
    are omitted, but every record gets a type, an id and a date. Files become visible once all tasks have finished.
    """
    df.sparkSession.dataSource.register(WarcDataSource)
    df.write.format("warc").options(
        compress=compress, maxFileBytes=max_file_bytes
    ).mode("append").save(output_dir)


class WarcDataSource(ds.DataSource):
    """Data source for the ``warc`` format. ``read_warc`` and ``write_warc`` register it and set its options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [
            "file string",
            "offset bigint",
            *(f"`{name}` string" for name in _header_columns(self.options)),
        ]
        columns += ["content_length bigint", "headers map<string, string>"]
        if _get_bool_option(self.options, "payloads", True):
            columns += [
                "http_status int",
                "http_headers map<string, string>",
                "payload binary",
            ]
        if _get_bool_option(self.options, "reportDamage", False):
            columns.append("error string")
        return ", ".join(columns)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only added to, never overwritten")
        return WarcWriter(self.options)


@dataclass
class Archives(ds.InputPartition, ds.WriterCommitMessage):
    """The file paths read or written by one task."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Bin-packs whole files into similarly sized partitions and applies pushed-down header filters."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self.location = options["path"]
        self.schema = to_arrow_schema(schema)
        self.header_columns = {
            column: header.lower()
            for column, header in _header_columns(options).items()
        }
        self.max_partition_bytes = int(options.get("maxPartitionBytes", 128 << 20))
        self.tasks = int(options.get("tasks", 1))
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [
            condition for condition in filters if self._is_about_headers(condition)
        ]
        return [
            condition for condition in filters if not self._is_about_headers(condition)
        ]

    def partitions(self) -> list[Archives]:
        files = sorted(
            _list_archives(self.location), key=lambda file: (-file.size, file.path)
        )
        target_bytes = min(
            self.max_partition_bytes, sum(file.size for file in files) / self.tasks
        )
        partitions, partition_bytes = [Archives([])], 0
        for file in files:
            if partition_bytes and partition_bytes + file.size > target_bytes:
                partitions.append(Archives([]))
                partition_bytes = 0
            partitions[-1].paths.append(file.path)
            partition_bytes += file.size
        return partitions

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in partition.paths:
            for row in self._rows(path):
                rows.append(row)
                batch_bytes += len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        needs_content = not set(RecordContent._fields).isdisjoint(self.schema.names)
        with locate(self.location)[0].open_input_file(path) as file:
            if path.endswith(".gz"):
                records = read_records(gzip.GzipFile(fileobj=file))
            else:
                records = read_records(io.BufferedReader(file, 1 << 16), file.size())
            try:
                for record in records:
                    row = self._header_row(path, record)
                    if (matches_filters := self._is_wanted(row)) and needs_content:
                        row |= record.content()._asdict()
                    else:
                        record.skip()
                    if matches_filters:
                        yield row
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                if "error" not in self.schema.names:
                    raise CorruptArchiveError(f"{path}: {error}") from error
                if self._is_wanted(row := {"file": path, "error": str(error)}):
                    yield row

    def _header_row(self, path: str, record: WarcRecord) -> dict:
        row = {
            column: record.headers.get(header)
            for column, header in self.header_columns.items()
        }
        length = int(record.headers["content-length"])
        return row | {
            "file": path,
            "offset": record.offset,
            "content_length": length,
            "headers": record.headers,
        }

    def _is_wanted(self, row: dict) -> bool:
        return all(_evaluate_filter(condition, row) for condition in self.filters)

    def _is_about_headers(self, condition: ds.Filter) -> bool:
        if isinstance(condition, ds.Not):
            return self._is_about_headers(condition.child)
        supported = type(condition) in (
            *_COMPARISONS,
            ds.In,
            ds.IsNull,
            ds.IsNotNull,
            ds.EqualNullSafe,
        )
        return supported and ".".join(condition.attribute) in (
            *self.header_columns,
            "file",
            "offset",
            "content_length",
        )


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes separate hidden files per task attempt. On commit, renames those of successful attempts into place."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.location = options["path"]
        self.compress = _get_bool_option(options, "compress", True)
        self.max_file_bytes = int(options.get("maxFileBytes", 1 << 30))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Archives:
        file_system, output_dir = locate(self.location)
        file_system.create_dir(output_dir)
        records = (
            self._encoded(row) for batch in iterator for row in _iter_rows(batch)
        )
        message = Archives([])
        for first_record in records:
            message.paths.append(
                f"{output_dir}/_{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}"
            )
            with file_system.open_output_stream(
                message.paths[-1], compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.max_file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return message

    def commit(self, messages: list[Archives]) -> None:
        file_system, output_dir = locate(self.location)
        file_system.create_dir(output_dir)
        for path in (path for message in messages for path in message.paths):
            file_system.move(
                path, f"{output_dir}/{posixpath.basename(path).removeprefix('_')}"
            )

    def _encoded(self, row: dict) -> bytes:
        headers = {
            header: row[column]
            for column, header in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        headers.setdefault("WARC-Type", "resource")
        if "WARC-Record-ID" not in headers:
            headers["WARC-Record-ID"] = f"<{uuid.uuid4().urn}>"
        if "WARC-Date" not in headers:
            headers["WARC-Date"] = format_warc_date(datetime.now(UTC))
        reserved = {"content-length", *map(str.lower, headers)}
        extra_headers = row.get("headers") or []
        headers |= {
            name: value
            for name, value in extra_headers
            if value is not None and name.lower() not in reserved
        }
        record = serialize_record(headers, row["block"] or b"")
        return (
            zlib.compress(record, level=3, wbits=zlib.MAX_WBITS | 16)
            if self.compress
            else record
        )


def format_warc_date(timestamp: datetime) -> str:
    """Format a datetime as a ``WARC-Date`` value. Naive datetimes are assumed to be UTC."""
    return f"{timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp:%Y-%m-%dT%H:%M:%SZ}"


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns ``None``."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row.get(condition.attribute[0])
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, ds.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)


def _iter_rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict]:
    for start in range(0, len(batch), chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()


def _header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_columns = {
        name.removeprefix("header."): options[name]
        for name in options
        if name.startswith("header.")
    }
    return HEADER_COLUMNS | extra_columns


def _get_bool_option(options: Mapping[str, str], name: str, default: bool) -> bool:
    return str(options.get(name, default)).lower() == "true"


def _list_archives(location: str) -> list[fs.FileInfo]:
    """Return the file at ``location``, or list archives under it recursively, skipping hidden files and directories."""
    file_system, path = locate(location)
    if (file_info := file_system.get_file_info(path)).is_file:
        return [file_info]
    return [
        file
        for file in file_system.get_file_info(fs.FileSelector(path, recursive=True))
        if file.is_file
        and file.base_name.endswith((".warc", ".warc.gz"))
        and not any(
            name.startswith(("_", "."))
            for name in posixpath.relpath(file.path, path).split("/")
        )
    ]
