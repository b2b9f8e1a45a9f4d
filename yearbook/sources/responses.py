"""Parse saved responses from a paginated open-data API into records with row positions.

A valid response body is ``{"success": true, "result": {"records": [...], "total": n}}``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    every,
    explode,
    format_string,
    from_json,
    lit,
    max_by,
    min_by,
    posexplode,
    schema_of_variant,
    sequence,
    size,
    to_json,
    try_variant_get,
    when,
    zip_with,
)

from yearbook.functions.json_values import (
    JSON_ARRAY_TYPE,
    may_exceed_parser_limit,
    with_parsed_json,
)
from yearbook.operators.skew import lookup_join, force_repartition
from yearbook.storage.folders import materialize

ENVELOPE_SCHEMA = "result struct<records: array<string>>"


def parse_pages(responses: DataFrame) -> DataFrame:
    """Parse each response into either a ``problem`` or its ``records``, ``record_count`` and ``reported_total``.

    Downstream functions read the result more than once, so materialize it first.
    """
    parsed = with_parsed_json(responses, "body", "envelope").withColumns(
        {
            "success": try_variant_get("envelope", "$.success", "variant"),
            "entries": try_variant_get("envelope", "$.result.records", JSON_ARRAY_TYPE),
            "total": try_variant_get("envelope", "$.result.total", "variant"),
        }
    )
    status = col("http_status")
    error_message = (
        when(status.isNull(), "no answer")
        .when(status != 200, concat(lit("HTTP status "), status.cast("string")))
        .when(
            col("envelope").isNull() & may_exceed_parser_limit("body"),
            "the body is too large to parse",
        )
        .when(col("envelope").isNull(), "the body is not valid JSON")
        .when(~to_json("success").eqNullSafe("true"), "the portal reported no success")
        .when(col("entries").isNull(), "the body has no list of records")
    )
    is_valid = col("problem").isNull()
    total = when(
        schema_of_variant("total") == "BIGINT", col("total").try_cast("bigint")
    )
    return parsed.withColumn("problem", error_message).select(
        "response_id",
        "resource_id",
        "page_offset",
        "problem",
        when(is_valid, size("entries")).alias("record_count"),
        when(is_valid, total).alias("reported_total"),
        when(is_valid, _extract_json_records()).alias("records"),
    )


def _extract_json_records() -> Column:
    """Return a response's records as JSON strings.

    Parsing with the envelope schema preserves key order, which the variant entries lose. However, it also unquotes
    strings and drops nulls, so those two cases are serialized from the variant entries instead.
    """

    def as_json(text: Column, entry: Column) -> Column:
        return when(
            text.isNull() | (schema_of_variant(entry) == "STRING"), to_json(entry)
        ).otherwise(text)

    return zip_with(
        from_json("body", ENVELOPE_SCHEMA)["result"]["records"], "entries", as_json
    )


def get_resource_outcomes(pages: DataFrame) -> DataFrame:
    """Return one row per resource with its exclusive ``end_offset`` and, if it failed, an ``error_message``.

    A resource fails if any of its pages has no valid response.
    """
    end_offset = when(col("record_count") > 0, col("page_offset") + col("record_count"))
    page_outcomes = pages.groupBy("resource_id", "page_offset").agg(
        when(every(col("problem").isNotNull()), max_by("problem", "response_id")).alias(
            "problem"
        ),
        F.max(end_offset).alias("end_offset"),
    )
    message = format_string(
        "The page at offset %d failed: %s", "page_offset", "problem"
    )
    first_failure = min_by(
        message, when(col("problem").isNotNull(), col("page_offset"))
    )
    return page_outcomes.groupBy("resource_id").agg(
        first_failure.alias("error_message"), F.max("end_offset").alias("end_offset")
    )


def count_positions(pages: DataFrame) -> DataFrame:
    """Count the distinct row ``positions`` covered by each resource's pages, at or after its ``start_offset``."""
    page_positions = sequence(
        "page_offset", col("page_offset") + col("record_count") - 1
    )
    rows = pages.filter(col("record_count") > 0).withColumn(
        "row_pos", explode(page_positions)
    )
    rows_in_range = rows.filter(col("row_pos") >= col("start_offset"))
    return rows_in_range.groupBy("resource_id").agg(
        count_distinct("row_pos").alias("positions")
    )


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Explode pages into records and deduplicate by resource and position, keeping the latest response's record."""
    entries = pages.select(
        "resource_id",
        "response_id",
        "page_offset",
        posexplode("records").alias("index", "text"),
    )
    with_positions = entries.withColumn("row_pos", col("page_offset") + col("index"))
    dedup_keys = ("row_pos", "resource_id")
    grouped = force_repartition(with_positions, *dedup_keys).groupBy(*dedup_keys)
    return grouped.agg(
        F.max("response_id").alias("response_id"),
        max_by("text", "response_id").alias("record_json"),
    )


def read_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records of successful resources, and the ``resource_id`` and ``error_message`` of failed ones."""
    pages = materialize(parse_pages(responses))
    failures = (
        get_resource_outcomes(pages).select("resource_id", "error_message").dropna()
    )
    return (
        extract_page_records(lookup_join(pages, failures, "resource_id", "left_anti")),
        failures,
    )
