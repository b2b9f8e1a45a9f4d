"""Explore JSON records with an unknown schema, typically to write the field mapping for a new source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    map_entries,
    map_keys,
    parse_json,
    when,
)

from yearbook.functions.json_values import (
    JSON_ARRAY_TYPE,
    JSON_OBJECT_TYPE,
    extract_field_texts,
    json_kind,
    may_exceed_parser_limit,
    with_parsed_json,
)
from yearbook.functions.text import is_blank
from yearbook.operators.skew import lookup_join
from yearbook.storage.folders import materialize


def decode_json(df: DataFrame, json_column: str, default: str = "{}") -> DataFrame:
    """Parse and describe a JSON string column, substituting ``default`` for malformed JSON.

    Adds ``is_valid``, ``json_kind``, ``entry_count``, ``is_empty`` and ``decoded_json``. Null, blank strings and
    collections without entries count as empty; 0 and false do not. Strings too large for Spark's parser pass through
    unchanged to ``decoded_json``, with null in the other four columns.
    """
    value = col("_value")
    json_type = col("json_kind")
    entry_count = coalesce(
        array_size(map_keys(value.try_cast(JSON_OBJECT_TYPE))),
        array_size(value.try_cast(JSON_ARRAY_TYPE)),
    )
    is_empty = when(
        json_type == "string", is_blank(value.try_cast("string"))
    ).otherwise((json_type == "null") | col("entry_count").eqNullSafe(0))
    return (
        with_parsed_json(df, json_column, "_value")
        .withColumn(
            "is_valid",
            when(
                value.isNotNull() | ~may_exceed_parser_limit(json_column),
                value.isNotNull(),
            ),
        )
        .withColumn(
            "_value", when(~col("is_valid"), parse_json(lit(default))).otherwise(value)
        )
        .withColumns({"json_kind": json_kind(value), "entry_count": entry_count})
        .withColumn("is_empty", is_empty)
        .withColumn(
            "decoded_json", when(~col("is_valid"), default).otherwise(col(json_column))
        )
        .drop("_value")
    )


def project_fields(
    df: DataFrame, json_column: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add one string column per entry of ``fields``, which maps column names to JSON keys or dotted paths."""
    return (
        with_parsed_json(df, json_column, "_fields", JSON_OBJECT_TYPE)
        .withColumn(
            "_texts", extract_field_texts(col("_fields"), lit(list(fields.values())))
        )
        .withColumns(
            {column: col("_texts")[index] for index, column in enumerate(fields)}
        )
        .drop("_fields", "_texts")
    )


def profile_keys(records: DataFrame) -> DataFrame:
    """Profile each resource's top-level keys: record counts, first row position and value type counts."""
    parsed = with_parsed_json(
        records.dropDuplicates(["record_id"]), "record_json", "fields", JSON_OBJECT_TYPE
    )
    # Append a null sentinel entry to each object to get the total object count in the same pass.
    entries = parsed.select(
        "resource_id", "row_pos", inline(array_append(map_entries("fields"), lit(None)))
    )
    json_type = col("kind")
    counts = materialize(
        entries.withColumn("kind", json_kind(col("value")))
        .groupBy("resource_id", col("key").alias("key_name"))
        .agg(
            count("*").alias("records_with"),
            count_if(json_type == "null").alias("null_count"),
            count_if(json_type == "string").alias("string_count"),
            count_if(json_type == "number").alias("number_count"),
            count_if(json_type.isin("boolean", "array", "object")).alias("other_count"),
            F.min("row_pos").alias("first_row_pos"),
        )
    )
    has_key = col("key_name").isNotNull()
    totals = counts.filter(~has_key).select(
        "resource_id", col("records_with").alias("record_count")
    )
    return lookup_join(counts.filter(has_key), totals, "resource_id").select(
        "resource_id",
        "key_name",
        "records_with",
        (col("record_count") - col("records_with")).alias("records_without"),
        "null_count",
        "string_count",
        "number_count",
        "other_count",
        "first_row_pos",
    )
