"""Staging transformations between raw input and the merge, each exposed as a standalone query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    inline,
    json_object_keys,
    struct,
    when,
)

from yearbook.analytics import summaries
from yearbook.functions.numbers import (
    leading_integer,
    leading_number,
    stripped_integer,
    stripped_number,
)
from yearbook.functions.text import clean_text
from yearbook.operators.normalize import (
    clean_cells,
    facts_from_file_rows,
    facts_from_records,
    join_definitions,
)
from yearbook.operators.quarantine import accepted_facts, with_reject_reason
from yearbook.operators.selection import limit_facts_per_source, passes_year_filter
from yearbook.sources.definitions import LONG, WIDE
from yearbook.sources.tables import read_for_parsing, read_table

_CONTENT_COLUMNS = (
    "category",
    "element_name",
    "data_year",
    "data_value",
    "unit",
    "source_ref",
)


def clean_text_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Trim text cells, convert blanks to nulls, and drop rows without an element name."""
    cleaned = clean_cells(read_table(spark, tables, "file_rows"))
    return cleaned.select(
        "row_id", "element_name", "unit", clean_text("remark").alias("remark")
    )


def parse_years(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each year cell with both the API and file parsing rules."""
    return read_table(spark, tables, "file_rows").select(
        "row_id",
        leading_integer("year_text").alias("api_year"),
        stripped_integer("year_text").alias("file_year"),
    )


def parse_values(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each value cell with both the API and file parsing rules."""
    return read_table(spark, tables, "file_rows").select(
        "row_id",
        leading_number("value_text").alias("api_value"),
        stripped_number("value_text").alias("file_value"),
    )


def normalize_file_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize bulk file rows into facts."""
    return _file_facts(spark, tables).select("row_id", *_CONTENT_COLUMNS)


def normalize_long_records(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize long-format API records into facts using each resource's field mapping."""
    return _record_facts(spark, tables, LONG).select(
        "source_id", "record_id", *_CONTENT_COLUMNS
    )


def unpivot_wide_years(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot wide-format API records (one key per year) into one fact per year."""
    return _record_facts(spark, tables, WIDE).select(
        "source_id", "record_id", "year_key", *_CONTENT_COLUMNS
    )


def fingerprint_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the hash key of each bulk file fact and the text it is computed from."""
    return _file_facts(spark, tables).select("row_id", "hash_text", "hash_key")


def attach_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lineage of each API fact: its raw record and, for wide records, its source cell."""
    return _record_facts(spark, tables).select(
        "source_id",
        "record_id",
        col("year_key").alias("value_from"),
        when(col("layout") == WIDE, col("value_text")).alias("cell_text"),
        array_size(array_distinct(json_object_keys("raw_json"))).alias("key_count"),
        "raw_json",
    )


def limit_per_source(
    spark: SparkSession, tables: str, since_year: int = 2020, limit: int = 50
) -> DataFrame:
    """Apply the year filter, then keep the first ``limit`` facts of each bulk file, as a trial load would."""
    limited = limit_facts_per_source(
        _file_facts(spark, tables).filter(passes_year_filter(since_year)),
        ["source_ref"],
        limit,
    )
    return limited.select(
        "row_id", "source_ref", "list_position", "element_name", "data_year"
    )


def union_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Union the facts from long and wide API records and bulk files, including their hash keys."""
    columns = ("source_type", "input_id", "hash_key", *_CONTENT_COLUMNS)
    return (
        _record_facts(spark, tables)
        .select(*columns)
        .union(_file_facts(spark, tables).select(*columns))
    )


def wide_records_to_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Compute yearly trends directly from wide API records, using the deduplicated facts that a load would store."""
    trend_columns = ("hash_key", "category", "element_name", "data_year")
    # The generator blocks predicate pushdown, which would otherwise parse each year and value again.
    facts = _record_facts(spark, tables, WIDE).select(
        inline(array(struct("hash_key", *_CONTENT_COLUMNS)))
    )
    return summaries.yearly_trends(
        accepted_facts(with_reject_reason(facts)).select(*trend_columns).distinct()
    )


def _file_facts(spark: SparkSession, tables: str) -> DataFrame:
    return facts_from_file_rows(read_table(spark, tables, "file_rows"))


def _record_facts(
    spark: SparkSession, tables: str, layout: str | None = None
) -> DataFrame:
    records = read_for_parsing(spark, tables, "api_records")
    definitions = read_table(spark, tables, "api_sources")
    return facts_from_records(join_definitions(records, definitions, layout))
