"""Detect the layout of incoming files and propose a source definition for each.

Executors detect a format, encoding and delimiter that parse the entire file. Spark then profiles every column without
sampling and assigns the four roles to the best-scoring columns. Header names are not used for matching, so detection
works in any language and on files without a header.
"""

import codecs
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    forall,
    get,
    greatest,
    length,
    lit,
    log1p,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from yearbook.functions.numbers import stripped_number
from yearbook.operators.skew import force_repartition
from yearbook.sources.blocks import (
    CSV,
    XLS,
    XLSX,
    read_records,
    split_cells,
    split_into_blocks,
)
from yearbook.sources.definitions import ROLES
from yearbook.sources.formats import UnreadableFileError
from yearbook.sources.formats.delimited import decode
from yearbook.sources.formats.xls import SIGNATURE as XLS_SIGNATURE

DELIMITERS = (",", ";", "\t", "|")

_SIGNATURES = {b"PK\x03\x04": XLSX, XLS_SIGNATURE: XLS}
_LAYOUT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("file_path", "file_format", "csv_encoding", "csv_delimiter", "problem"),
        pa.string(),
    )
)

# Years and numbers may have a short prefix or suffix, as in "FY 2020/21" or "Cr. 1,500*".
_YEAR_CELL_PATTERN = r"^\D{0,6}(19|20)\d\d([-/](19|20)?\d\d|\.0)?\D{0,3}$"
_NUMBER_CELL_PATTERN = r"^\D{0,4}\d[\d.,\s]*([eE][+-]?\d+)?\D{0,2}$"


def detect_layouts(files: DataFrame) -> DataFrame:
    """Return one row per file with its format, CSV options, column names and types, and proposed ``<role>_field``.

    The format is detected from the content, not the extension. Unreadable files have a ``problem`` and no columns.
    """
    blocks = split_into_blocks(
        files.select("file_path", "file_bytes"), _inspect_file, _LAYOUT_SCHEMA
    )
    profiles = _profile_columns(force_repartition(blocks, "file_path", "rows_before"))
    profile_struct = when(
        col("position").isNotNull(),
        struct("position", *profiles.columns[len(_LAYOUT_SCHEMA) + 1 :]),
    )
    file_profiles = profiles.groupBy(*_LAYOUT_SCHEMA.names).agg(
        sort_array(collect_list(profile_struct)).alias("columns")
    )

    has_header = col("csv_header")
    first_row_is_text = forall(
        "columns",
        lambda profile: ~profile["first_cell"].rlike(
            f"{_NUMBER_CELL_PATTERN}|{_YEAR_CELL_PATTERN}"
        ),
    )
    with_roles = _assign_column_roles(
        file_profiles.withColumn(
            "csv_header", when(size("columns") > 0, first_row_is_text)
        )
    )

    def get_column_name(profile: Column) -> Column:
        return when(has_header, profile["first_cell"]).otherwise(
            profile["position"].cast("string")
        )

    return with_roles.select(
        "file_path",
        "file_format",
        "csv_encoding",
        "csv_delimiter",
        "csv_header",
        (get("columns", 0)["cells"] - has_header.cast("int")).alias("data_rows"),
        to_json(transform("columns", get_column_name)).alias("column_names"),
        to_json(transform("columns", _infer_column_type)).alias("column_types"),
        *(
            get_column_name(get("columns", role)).alias(f"{role}_field")
            for role in ROLES
        ),
        "problem",
    )


def _profile_columns(blocks: DataFrame) -> DataFrame:
    """Compute statistics per file and column. A file with no columns gets one row with a null position."""
    rows = blocks.select("*", posexplode_outer("records").alias("index", "record"))
    row_cells = split_cells(col("record"), coalesce("csv_delimiter", lit(",")))
    cells = rows.select(
        *_LAYOUT_SCHEMA.names,
        (col("rows_before") + col("index")).alias("line"),
        posexplode_outer(row_cells).alias("position", "cell"),
    )
    cell, line = col("cell"), col("line")
    looks_like_line_number = cell.rlike(r"^\d+$") & (
        F.abs(stripped_number(cell) - line) <= 1 + line / 10
    )
    return cells.groupBy(*_LAYOUT_SCHEMA.names, "position").agg(
        F.max(when(line == 0, cell)).alias("first_cell"),
        count(cell).alias("cells"),
        count_if(cell != "").alias("filled"),
        count_if(cell.rlike(_YEAR_CELL_PATTERN)).alias("years"),
        count_if(cell.rlike(_NUMBER_CELL_PATTERN)).alias("numbers"),
        count_if(looks_like_line_number).alias("line_numbers"),
        count_if(
            (line > 0)
            & cell.rlike(r"\p{L}{2}|^[%\p{L}].?$")
            & ~cell.rlike(_NUMBER_CELL_PATTERN)
        ).alias("texts"),
        # Log-scale the lengths so one very long comment does not outweigh a column of names.
        F.sum(when(line > 0, log1p(length(cell))).otherwise(length(cell) / 1e4)).alias(
            "wordiness"
        ),
    )


def _infer_column_type(profile: Column) -> Column:
    return (
        when(profile["filled"] == 0, "empty")
        .when(
            profile["years"] * 2 > greatest(profile["numbers"], profile["texts"]),
            "year",
        )
        .when(profile["numbers"] > profile["texts"], "number")
        .otherwise("text")
    )


def _assign_column_roles(files: DataFrame) -> DataFrame:
    """Add a column per role holding the position of the best-scoring source column not yet assigned."""

    def make_text_scorer(metric: str) -> Callable[[Column], Column]:
        return lambda profile: when(
            _infer_column_type(profile) == "text", profile[metric]
        )

    scorers = {
        "year": lambda profile: profile["years"],
        "value": lambda profile: profile["numbers"] - profile["line_numbers"],
        "element": make_text_scorer("wordiness"),
        "unit": make_text_scorer("filled"),
    }
    assigned_positions = array().cast("array<int>")
    for role, scorer in scorers.items():
        files = files.withColumn(
            role, _best_column_position(scorer, assigned_positions)
        )
        assigned_positions = array_append(assigned_positions, coalesce(role, lit(-1)))
    return files


def _best_column_position(
    scorer: Callable[[Column], Column], assigned_positions: Column
) -> Column:
    candidates = F.filter(
        "columns",
        lambda profile: (scorer(profile) > 0)
        & ~array_contains(assigned_positions, profile["position"]),
    )
    return array_min(
        transform(
            candidates,
            lambda profile: struct(-scorer(profile), profile["position"].alias("at")),
        )
    )["at"]


def _inspect_file(file: dict) -> tuple[dict, list[str]]:
    """Return a file's detected layout and records. If parsing fails, return the first failure and no records."""
    content = file["file_bytes"]
    file_format = next(
        (
            extension
            for signature, extension in _SIGNATURES.items()
            if content.startswith(signature)
        ),
        CSV,
    )
    encoding = _detect_encoding(content) if file_format == CSV else None
    failures = []
    for delimiter in (
        _detect_candidate_delimiters(decode(content, encoding))
        if file_format == CSV
        else [None]
    ):
        layout = {
            "file_format": file_format.lstrip("."),
            "csv_encoding": encoding,
            "csv_delimiter": delimiter,
        }
        try:
            return layout, read_records(content, file_format, encoding, delimiter)
        except UnreadableFileError as error:
            failures.append(layout | {"problem": str(error)})
    return failures[0], []


def _detect_encoding(content: bytes) -> str:
    """Detect UTF-16LE by its BOM. Otherwise use UTF-8, or Latin-1 if most non-ASCII characters are invalid UTF-8."""
    if content.startswith(codecs.BOM_UTF16_LE):
        return "utf16le"
    text = content.decode("utf-8", "replace")
    invalid_count = text.count("\N{REPLACEMENT CHARACTER}")
    non_ascii_count = len(text) - len(text.encode("ascii", "ignore"))
    return "latin1" if invalid_count > non_ascii_count - invalid_count else "utf8"


def _detect_candidate_delimiters(text: str) -> list[str]:
    """Return the unquoted delimiters in the first record, most frequent first, defaulting to a comma."""
    first_record = re.match(r'\s*+((?:[^"\n]++|"[^"]*+")*+)', text)[1]
    unquoted = "".join(first_record.split('"')[::2])
    return sorted(
        filter(unquoted.count, DELIMITERS), key=unquoted.count, reverse=True
    ) or [DELIMITERS[0]]
