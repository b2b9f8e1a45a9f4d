"""Split files into blocks of records, and records into cells.

Python only finds record boundaries, the one step that needs the whole file. Each record stays a single CSV string, and
Spark splits it into cells in whichever task receives its block, so large files are parsed in parallel.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from yearbook.functions.text import WHITE_SPACE, trim
from yearbook.sources.formats.delimited import as_csv_record, iter_csv_records, decode
from yearbook.sources.formats.xls import read_xls
from yearbook.sources.formats.xlsx import read_xlsx

CSV = ".csv"
XLSX = ".xlsx"
XLS = ".xls"

# Takes a file's row as a dict and returns the file's metadata and records.
FileReader = Callable[[dict], tuple[dict, list[str]]]

_BLOCK_SCHEMA = pa.schema({"rows_before": pa.int64(), "records": pa.list_(pa.string())})
_RECORDS_PER_BLOCK = 1_000
_RECORDS_PER_BATCH = 50_000


def read_records(
    content: bytes, file_format: str, encoding: str | None, delimiter: str | None
) -> list[str]:
    """Return a file's non-empty records (comma-delimited for workbooks), or raise ``UnreadableFileError``."""
    if file_format == CSV:
        return list(iter_csv_records(decode(content, encoding), delimiter))
    sheet = read_xls(content) if file_format == XLS else read_xlsx(content)
    return [as_csv_record(row) for row in sheet if "".join(row).strip(WHITE_SPACE)]


def split_into_blocks(
    files: DataFrame, reader: FileReader, metadata_schema: pa.Schema
) -> DataFrame:
    """Split each file into blocks of ``records``, with each block's row offset in ``rows_before``.

    Each block also has the columns in ``metadata_schema``, taken from the file's row or the metadata that ``reader``
    returns. A file with no records produces one empty block.
    """
    schema = pa.unify_schemas([metadata_schema, _BLOCK_SCHEMA])

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, batch_size = [], 0
        for block in (
            block
            for batch in batches
            for file in batch.to_pylist()
            for block in _iter_blocks(file, reader)
        ):
            blocks.append(block)
            batch_size += 1 + len(block["records"])
            if batch_size >= _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(blocks, schema)
                blocks, batch_size = [], 0
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks, schema)

    return files.mapInArrow(split_partition, from_arrow_schema(schema))


def _iter_blocks(file: dict, reader: FileReader) -> Iterator[dict]:
    metadata, records = reader(file)
    for start in range(0, max(len(records), 1), _RECORDS_PER_BLOCK):
        yield file | metadata | {
            "rows_before": start,
            "records": records[start : start + _RECORDS_PER_BLOCK],
        }


def split_cells(record: Column, delimiter: Column) -> Column:
    """Split a record already validated by ``read_records`` into trimmed, unquoted cells."""

    def unquote(cell: Column) -> Column:
        unquoted = replace(regexp_extract(cell, r'(?s)"(.*)"', 1), lit('""'), lit('"'))
        return trim(when(cell.contains('"'), unquoted).otherwise(cell))

    escaped_delimiter = regexp_replace(delimiter, r"\p{Punct}", r"\\$0")
    cell_pattern = replace(
        lit('<d>((?:[^"<d>]++|"[^"]*+"|(?!<d>)[^"])*+)'), lit("<d>"), escaped_delimiter
    )
    return transform(
        regexp_extract_all(concat(delimiter, record), cell_pattern, 1), unquote
    )
