"""Normalize file rows and API records into a common fact schema.

A fact has a ``category``, ``element_name``, ``data_year``, ``data_value`` and ``unit``, the ``source_type`` and
``source_ref`` of its source, its source record as ``raw_json``, and its fingerprint as ``hash_key``. Facts are ordered
within a load by ``source_id``, ``input_id`` (the row or record) and ``key_pos`` (the cell position in a wide record).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    inline,
    json_object_keys,
    lit,
    map_contains_key,
    map_entries,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    to_json,
    try_parse_json,
    when,
)

from yearbook.functions.json_values import (
    JSON_OBJECT_TYPE,
    extract_field_texts,
    may_exceed_parser_limit,
    scalar_text,
    with_parsed_json,
)
from yearbook.functions.numbers import (
    leading_integer,
    leading_number,
    stripped_integer,
    stripped_number,
)
from yearbook.functions.text import clean_text, is_blank
from yearbook.operators.fingerprint import with_fingerprint
from yearbook.operators.skew import lookup_join
from yearbook.schemas import API, FILE
from yearbook.sources.definitions import INVALID, LONG, WIDE, with_layout

# The field portals typically use for a wide record's unit, and the JSON key that records a wide fact's source cell.
FALLBACK_UNIT_FIELD = "Satuan"
VALUE_FROM_KEY = "__value_from__"

FILE_ROW_CELLS = (
    "element_text",
    "year_text",
    "value_text",
    "unit_text",
    "remark",
    "contact",
)

# Placeholder source id for rows that arrive already split into cells and have no source definition.
NO_DEFINITION = 0


def clean_cells(df: DataFrame) -> DataFrame:
    """Drop rows with a blank element, and add the trimmed ``element_name`` and ``unit``."""
    return df.filter(~is_blank("element_text")).withColumns(
        {"element_name": clean_text("element_text"), "unit": clean_text("unit_text")}
    )


def facts_from_cells(df: DataFrame) -> DataFrame:
    """Convert each long-format row with a non-blank element to a fact, using the file parsing rules.

    The input must have the four mapped cells as ``<role>_text``, plus ``category``, ``source_ref``, ``source_id``,
    ``input_id`` and ``raw_json``. All input columns are passed through.
    """
    facts_df = clean_cells(df).withColumns(
        {
            "data_year": stripped_integer("year_text"),
            "data_value": stripped_number("value_text"),
            "source_type": lit(FILE),
            "key_pos": lit(0),
        }
    )
    return with_fingerprint(facts_df)


def facts_from_file_rows(df: DataFrame) -> DataFrame:
    """Convert bulk file rows to facts. If the ``raw_json`` column is missing, build it from the six raw cells."""
    if "raw_json" not in df.columns:
        cells_json = to_json(struct(*FILE_ROW_CELLS), {"ignoreNullFields": "false"})
        df = df.withColumn("raw_json", cells_json)
    lineage_cols = {
        "source_id": lit(NO_DEFINITION).cast("bigint"),
        "source_ref": col("file_name"),
        "input_id": col("row_id"),
    }
    return facts_from_cells(df.withColumns(lineage_cols))


def join_definitions(
    records_df: DataFrame, definitions_df: DataFrame, layout: str | None = None
) -> DataFrame:
    """Join API records to all valid definitions on ``resource_id``, optionally restricted to one layout."""
    valid_df = with_layout(definitions_df).filter(
        col("layout") == layout if layout else col("layout") != INVALID
    )
    return lookup_join(records_df, valid_df, "resource_id")


def facts_from_records(
    joined_df: DataFrame, input_id_col: str = "record_id", keep_oversized: bool = False
) -> DataFrame:
    """Convert API records joined to their definitions into facts, handling long and wide layouts in a single pass.

    A long record produces one fact. A wide record is unpivoted into one fact per key that contains a match for the
    definition's pattern, even if the cell is empty; the key is stored in ``year_key``. Records that are not JSON
    objects or have no element are dropped. ``input_id_col`` names the column that orders the records.

    With ``keep_oversized``, a record too large to parse produces one row with a null element so it can be quarantined.
    """
    cells_df = _explode_wide_records(_with_mapped_fields(joined_df), keep_oversized)
    is_long = col("year_key").isNull()
    captured_year = get(regexp_extract_all("year_key", col("year_pattern"), 1), 0)
    facts_df = cells_df.filter(is_long | captured_year.isNotNull()).withColumns(
        {
            "year_text": when(is_long, col("year_text")).otherwise(captured_year),
            "value_text": when(is_long, col("value_text")).otherwise(
                scalar_text(col("cell"))
            ),
            "raw_json": when(is_long, col("record_json")).otherwise(
                _record_with_value_from()
            ),
            "source_type": lit(API),
            "source_ref": col("resource_id"),
            "input_id": col(input_id_col),
            "key_pos": coalesce(
                array_position("ordered_keys", col("year_key")), lit(0)
            ).cast("int"),
        }
    )
    numeric_cols = {
        "data_year": leading_integer("year_text"),
        "data_value": leading_number("value_text"),
    }
    return with_fingerprint(facts_df.withColumns(numeric_cols))


def _with_mapped_fields(joined_df: DataFrame) -> DataFrame:
    """Parse each record once and extract the fields shared by all of its facts."""
    is_long = col("layout") == LONG
    is_wide = col("layout") == WIDE
    field_names = {
        "element": col("element_field"),
        "year": when(is_long, col("year_field")),
        "value": when(is_long, col("value_field")),
        "unit": col("unit_field"),
        "fallback_unit": when(is_wide, FALLBACK_UNIT_FIELD),
    }
    field_texts = {role: col("texts")[index] for index, role in enumerate(field_names)}
    parsed_df = with_parsed_json(
        joined_df, "record_json", "fields", JSON_OBJECT_TYPE
    ).withColumns(
        {
            "texts": extract_field_texts(col("fields"), array(*field_names.values())),
            "year_pattern": when(is_wide, col("year_column_regex")),
            "unclosed_record": when(
                is_wide, regexp_extract("record_json", r"(?s)\A(.*)\}", 1)
            ),
            # Parsed objects sort their keys alphabetically, but cell positions must follow the source key order.
            "ordered_keys": when(is_wide, json_object_keys("record_json")),
        }
    )
    return parsed_df.withColumns(
        {
            "element_name": clean_text(field_texts["element"]),
            "year_text": field_texts["year"],
            "value_text": field_texts["value"],
            "unit": clean_text(
                coalesce(field_texts["unit"], field_texts["fallback_unit"])
            ),
        }
    )


def _explode_wide_records(records_df: DataFrame, keep_oversized: bool) -> DataFrame:
    """Explode wide records into one row per entry, and keep each long record as a single row with a null key.

    Records without an element are dropped by the explode instead of a filter, because Spark would push the filter
    below the JSON parsing and parse every record again.
    """
    placeholder = array(lit(None))
    entries = when(col("layout") == LONG, placeholder).otherwise(map_entries("fields"))
    rows = when(col("element_name").isNotNull(), entries)
    if keep_oversized:
        rows = rows.when(
            col("fields").isNull() & may_exceed_parser_limit("record_json"), placeholder
        )
    return records_df.select("*", inline(rows).alias("year_key", "cell"))


def _record_with_value_from() -> Column:
    """Return the record's raw JSON with the source cell's key inserted as ``VALUE_FROM_KEY`` before the last brace."""
    value_from_json = to_json(struct(col("year_key").alias(VALUE_FROM_KEY)))
    merged_json = concat("unclosed_record", lit(","), substr(value_from_json, lit(2)))
    key_exists = map_contains_key("fields", VALUE_FROM_KEY)
    return when(key_exists, to_json(try_parse_json(merged_json))).otherwise(merged_json)
