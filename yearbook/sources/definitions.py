"""Validate the source definitions that map records to facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    try_reflect,
    when,
)

from yearbook.functions.text import base_name, is_non_empty
from yearbook.operators.skew import lookup_join
from yearbook.schemas import API, FILE

LONG = "long"
WIDE = "wide"
INVALID = "invalid"

# Fact fields that a definition maps, each configured in a column named <role>_field.
ROLES = ("element", "year", "value", "unit")


def with_layout(api_definitions: DataFrame) -> DataFrame:
    """Add each API definition's ``layout`` and, for invalid definitions, the reason in ``problem``.

    A definition is long (one fact per record) if it specifies both a year and a value field. Otherwise it is wide (one
    fact per year key) if its pattern is a valid regex with a capture group for the year.
    """
    pattern = col("year_column_regex")
    layout = (
        when(is_non_empty("year_field") & is_non_empty("value_field"), LONG)
        .when(_has_capture_group(pattern), WIDE)
        .otherwise(INVALID)
    )
    invalid_reason = when(is_non_empty(pattern), "bad_pattern").otherwise(
        "incomplete_mapping"
    )
    return api_definitions.withColumn("layout", layout).withColumn(
        "problem", when(col("layout") == INVALID, invalid_reason)
    )


def validate_definitions(api_definitions: DataFrame) -> DataFrame:
    """Return each API definition's layout, validation error and, for duplicates, the first source id of its resource."""
    first_source_ids = api_definitions.groupBy("resource_id").agg(
        F.min("source_id").alias("first_source_id")
    )
    return lookup_join(
        with_layout(api_definitions), first_source_ids, "resource_id"
    ).select(
        "source_id",
        "resource_id",
        "layout",
        "problem",
        nullif("first_source_id", "source_id").alias("repeats_source_id"),
    )


def identify_api_sources(api_definitions: DataFrame) -> DataFrame:
    """Add the ``source_type`` and ``source_ref`` that identify each API source in the warehouse."""
    return api_definitions.withColumns(
        {"source_type": lit(API), "source_ref": col("resource_id")}
    )


def identify_file_sources(file_definitions: DataFrame) -> DataFrame:
    """Add the ``source_type`` and ``source_ref`` (the path's base name) that identify each file in the warehouse."""
    return file_definitions.withColumns(
        {"source_type": lit(FILE), "source_ref": base_name("file_path")}
    )


def _has_capture_group(pattern: Column) -> Column:
    """Check for a capture group using the regex engine: an appended group is group 1 only if the pattern has none."""

    def is_valid_regex(regex: Column) -> Column:
        return try_reflect(
            lit("java.util.regex.Pattern"), lit("compile"), regex
        ).isNotNull()

    probe = concat(lit("(?!)(?:"), pattern, lit(")|(x)"))
    added_group_is_first = regexp_extract_all(lit("x"), probe, 1)[0] == "x"
    return when(
        pattern.isNotNull() & is_valid_regex(pattern) & is_valid_regex(probe),
        ~added_group_is_first,
    ).otherwise(False)
