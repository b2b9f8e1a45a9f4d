"""Read and validate CSV files and workbooks in bulk, each according to its own source definition.

Files come either from a binary column in a table or from a ``DropFolder``, where CSV files of any size are split into
parts and read in parallel. Both share the same record parsing and validation.
"""

from collections.abc import Collection
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    first,
    format_string,
    lit,
    lower,
    map_from_arrays,
    nullif,
    posexplode,
    regexp_extract,
    reverse,
    size,
    to_json,
    transform,
    try_element_at,
    when,
)

from yearbook.functions.text import is_non_empty
from yearbook.operators.skew import lookup_join, force_repartition
from yearbook.sources.blocks import (
    CSV,
    XLS,
    XLSX,
    read_records,
    split_cells,
    split_into_blocks,
)
from yearbook.sources.definitions import ROLES
from yearbook.sources.drop_folder import DropFolder
from yearbook.sources.formats import FORMULA_ERRORS, UnreadableFileError
from yearbook.sources.formats.delimited import UNSPLITTABLE_ENCODINGS
from yearbook.storage.folders import ScratchDirectory

FORMATS = (CSV, XLSX, XLS)

VALID = "valid"
UNREADABLE = "unreadable"

_DEFINITION_SCHEMA = pa.schema(
    {
        "source_id": pa.int64(),
        "file_path": pa.string(),
        "category": pa.string(),
        **{f"{role}_field": pa.string() for role in ROLES},
        "file_format": pa.string(),
        "delimiter": pa.string(),
        "has_header": pa.bool_(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "is_present": pa.bool_(),
        "part_start": pa.int64(),
        "problem": pa.string(),
        "first_record": pa.string(),
        "record_count": pa.int64(),
    }
)


def file_extension(path: Column | str) -> Column:
    """Return the lowercase file extension including the dot, or an empty string if there is none."""
    return lower(regexp_extract(path, r"\.[^./]*\z", 0))


def read_files(
    definitions: DataFrame, files: DataFrame | DropFolder
) -> tuple[DataFrame, DataFrame]:
    """Return ``file_records`` for readable files and ``file_validation_results`` for unreadable ones."""
    blocks = scan_files(definitions, files)
    return file_records(blocks), file_validation_results(blocks).filter(
        col("verdict") == UNREADABLE
    )


def scan_files(
    definitions: DataFrame,
    files: DataFrame | DropFolder,
    formats: Collection[str] = FORMATS,
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Split each definition's file into record blocks, materialized in scratch space, and validate it.

    Every definition produces at least one block. Its ``verdict`` is the first matching status among ``missing``,
    ``unsupported``, ``unreadable``, ``no_data``, ``missing_fields`` and ``valid``. Pass the blocks to
    ``file_validation_results`` or ``file_records``.
    """
    scratch = scratch or ScratchDirectory(definitions.sparkSession)
    definitions = _with_read_options(definitions, formats)
    schema = pa.unify_schemas([_DEFINITION_SCHEMA, _SCAN_RESULT_SCHEMA])
    if isinstance(files, DropFolder):
        encoding = lower(coalesce("csv_encoding", lit("")))
        parts = files.parts(
            definitions,
            (col("file_format") == CSV) & ~encoding.isin(*UNSPLITTABLE_ENCODINGS),
        )
        blocks = split_into_blocks(
            force_repartition(parts, "source_id", "part_start"),
            partial(_read_part, files),
            schema,
        )
        return _validate_blocks(_merge_file_parts(scratch.keep(blocks), scratch))
    joined = force_repartition(_join_files(definitions, files), "source_id")
    return scratch.keep(
        _validate_blocks(split_into_blocks(joined, partial(_read_part, None), schema))
    )


def _merge_file_parts(blocks: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Aggregate per-part scan results to file level and make row offsets relative to the start of the file."""
    join_keys = ["source_id", "part_start"]
    ordered_window = Window.partitionBy("source_id").orderBy("part_start")
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def first_non_null(column: Column | str) -> Column:
        return first(column, ignorenulls=True).over(file_window)

    field_count = array_size(split_cells(col("first_record"), col("delimiter")))
    mismatch_message = format_string(
        "record 1 has %d fields instead of %d", field_count, first_non_null(field_count)
    )
    offset_suffix = when(
        col("part_start") > 0, format_string(", counted after byte %d", "part_start")
    ).otherwise("")
    error_message = concat(
        coalesce(
            "problem",
            when(field_count != first_non_null(field_count), mismatch_message),
        ),
        offset_suffix,
    )
    parts = blocks.filter(col("rows_before") == 0).withColumn("problem", error_message)
    scan_results = parts.select(
        *join_keys,
        first_non_null("problem").alias("problem"),
        first_non_null("first_record").alias("first_record"),
        when(
            first_non_null(parts.problem).isNull(),
            F.sum("record_count").over(file_window),
        ).alias("record_count"),
        coalesce(F.sum(parts.record_count).over(preceding_window), lit(0)).alias(
            "in_earlier_parts"
        ),
    )
    merged = lookup_join(
        blocks.drop("problem", "first_record", "record_count"),
        scratch.keep(scan_results),
        join_keys,
    )
    return merged.withColumn(
        "rows_before", col("rows_before") + col("in_earlier_parts")
    ).drop("in_earlier_parts")


def _validate_blocks(blocks: DataFrame) -> DataFrame:
    first_row_cells = split_cells(col("first_record"), col("delimiter"))
    field_names = transform(
        first_row_cells,
        lambda cell, index: when(col("has_header"), cell).otherwise(
            index.cast("string")
        ),
    )
    header_rows = (col("has_header") & (col("record_count") > 0)).cast("int")
    with_field_names = blocks.withColumns(
        {"field_names": field_names, "data_rows": col("record_count") - header_rows}
    )
    mapped_fields = array(*(nullif(f"{role}_field", lit("")) for role in ROLES))
    return _with_validation_status(
        with_field_names.drop("first_record").withColumn(
            "role_positions", transform(mapped_fields, _field_position)
        )
    )


def _with_validation_status(blocks: DataFrame) -> DataFrame:
    missing_roles = concat_ws(
        ",", *(when(_role_position(role).isNull(), role) for role in ROLES)
    )
    status = (
        when(~col("is_present"), "missing")
        .when(col("file_format").isNull(), "unsupported")
        .when(col("problem").isNotNull(), UNREADABLE)
        .when(col("data_rows") == 0, "no_data")
        .when(missing_roles != "", "missing_fields")
        .otherwise(VALID)
    )
    return blocks.withColumn("verdict", status).withColumn(
        "missing_fields", when(col("verdict") == "missing_fields", missing_roles)
    )


def file_validation_results(blocks: DataFrame) -> DataFrame:
    """Return one row per definition with its ``verdict`` and, if validation failed, an ``error_message``."""
    missing_fields_detail = concat(
        "missing_fields", lit("; the file has "), array_join("field_names", ", ")
    )
    message = concat_ws(
        ": ",
        concat(lit("File "), "file_path"),
        "verdict",
        "problem",
        missing_fields_detail,
    )
    return blocks.filter((col("part_start") == 0) & (col("rows_before") == 0)).select(
        "source_id",
        "file_path",
        "category",
        "verdict",
        "data_rows",
        "missing_fields",
        when(col("verdict") != VALID, message).alias("error_message"),
    )


def file_records(blocks: DataFrame) -> DataFrame:
    """Return one row per definition and data record: ``row_no``, mapped cells as ``<role>_text``, and ``raw_json``."""
    field_names = array_distinct("field_names")
    readable_blocks = blocks.filter(col("problem").isNull())
    with_positions = readable_blocks.withColumns(
        {"names": field_names, "positions": transform(field_names, _field_position)}
    )
    records = with_positions.select("*", posexplode("records").alias("index", "record"))
    row_no = col("rows_before") + col("index") + (~col("has_header")).cast("int")
    records = records.withColumn("row_no", row_no).filter(col("row_no") > 0)
    # The explode blocks predicate pushdown on the cells, which would otherwise split each record twice.
    with_cells = records.withColumn(
        "parts", split_cells(col("record"), col("delimiter"))
    ).withColumn("cells", explode(array("parts")))

    def get_cell(position: Column) -> Column:
        return try_element_at("cells", position)

    return with_cells.select(
        "source_id",
        "file_path",
        "category",
        "row_no",
        *(
            nullif(get_cell(_role_position(role)), lit("")).alias(f"{role}_text")
            for role in ROLES
        ),
        to_json(map_from_arrays("names", transform("positions", get_cell))).alias(
            "raw_json"
        ),
    )


def clear_formula_errors(records: DataFrame) -> DataFrame:
    """Replace formula errors in workbook years and values with null. Otherwise ``#DIV/0!`` would be parsed as 0."""

    def nullify_formula_error(column_name: str) -> Column:
        return when(
            (file_extension("file_path") == CSV)
            | ~col(column_name).isin(*FORMULA_ERRORS.values()),
            col(column_name),
        )

    return records.withColumns(
        {
            column_name: nullify_formula_error(column_name)
            for column_name in ("year_text", "value_text")
        }
    )


def _with_read_options(definitions: DataFrame, formats: Collection[str]) -> DataFrame:
    file_format = file_extension("file_path")
    read_options = {
        "file_format": when(file_format.isin(*formats), file_format),
        "delimiter": when(
            (file_format == CSV) & is_non_empty("csv_delimiter"), col("csv_delimiter")
        ).otherwise(","),
        "has_header": (file_format != CSV) | coalesce("csv_header", lit(True)),
    }
    return definitions.withColumns(read_options).select(
        *_DEFINITION_SCHEMA.names, "csv_encoding"
    )


def _join_files(definitions: DataFrame, files: DataFrame) -> DataFrame:
    """Join each definition to its file's bytes, if present, treating the whole file as a single part."""
    # Use an inner join plus an anti join: a left join could only broadcast the files, never the definitions.
    matched = files.select("file_path", "file_bytes").join(definitions, "file_path")
    joined = matched.unionByName(
        definitions.join(files, "file_path", "left_anti"), allowMissingColumns=True
    )
    return joined.withColumns(
        {"is_present": col("file_bytes").isNotNull(), "part_start": lit(0)}
    )


def _field_position(name: Column) -> Column:
    """Return the 1-based position of the last field with this name, or null if there is none."""
    position_from_end = nullif(array_position(reverse("field_names"), name), lit(0))
    return (size("field_names") + 1 - position_from_end).cast("int")


def _role_position(role: str) -> Column:
    return col("role_positions")[ROLES.index(role)]


def _read_part(folder: DropFolder | None, part: dict) -> tuple[dict, list[str]]:
    if not (part["is_present"] and part["file_format"]):
        return {}, []
    try:
        content = folder.read(part) if folder else part["file_bytes"]
        records = read_records(
            content, part["file_format"], part["csv_encoding"], part["delimiter"]
        )
    except UnreadableFileError as error:
        return {"problem": str(error)}, []
    return {
        "first_record": records[0] if records else None,
        "record_count": len(records),
    }, records
