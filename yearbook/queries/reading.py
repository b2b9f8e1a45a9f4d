"""Read and inspect raw input: responses, files, definitions and JSON records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_size, json_object_keys

from yearbook.operators import records as json_records
from yearbook.sources import files, layouts, responses
from yearbook.sources.blocks import CSV, XLSX
from yearbook.sources.definitions import validate_definitions
from yearbook.sources.tables import read_for_parsing, read_table
from yearbook.storage.reports import write_failure_report


def read_api_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Parse responses into records with row positions, deduplicate retries and overlaps, and report failures."""
    records, failures = responses.read_responses(
        read_for_parsing(spark, tables, "api_responses")
    )
    write_failure_report(failures, "resources")
    key_count = array_size(array_distinct(json_object_keys("record_json")))
    return records.select(
        "resource_id",
        "row_pos",
        "response_id",
        key_count.alias("key_count"),
        "record_json",
    )


def read_csv_files(spark: SparkSession, tables: str) -> DataFrame:
    """Read the mapped cells of all configured CSV files, each with its own delimiter, header setting and encoding."""
    return _read_format(spark, tables, CSV)


def read_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Read the mapped cells on the first sheet of all configured ``.xlsx`` workbooks."""
    return _read_format(spark, tables, XLSX)


def audit_file_structure(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each configured file exists, is supported, readable and non-empty, and has its mapped fields."""
    results = files.file_validation_results(
        files.scan_files(*_read_definitions_and_files(spark, tables))
    )
    return results.select(
        "source_id", "file_path", "verdict", "data_rows", "missing_fields"
    )


def detect_file_layouts(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the format, encoding, delimiter, header and column types of each landed file, and propose a mapping."""
    return layouts.detect_layouts(read_for_parsing(spark, tables, "source_files"))


def validate_source_definitions(spark: SparkSession, tables: str) -> DataFrame:
    """Report each API definition's layout, and flag invalid definitions and duplicate resources."""
    return validate_definitions(read_table(spark, tables, "api_sources"))


def decode_json_column(spark: SparkSession, tables: str) -> DataFrame:
    """Decode each raw API record, treating malformed JSON as an empty object, and flag empty values."""
    decoded = json_records.decode_json(
        read_table(spark, tables, "api_records"), "record_json"
    )
    return decoded.select(
        "record_id", "is_valid", "json_kind", "entry_count", "is_empty", "decoded_json"
    )


def project_nested_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Extract fields by key or dotted path from raw API records with any schema."""
    field_paths = {
        "indicator_name": "indicator.name",
        "first_observation": "obs.0.v",
        "second_observation": "obs.1.v",
        "meta_title": "meta.title",
        "counted": "No. counted",
    }
    projected = json_records.project_fields(
        read_table(spark, tables, "api_records"), "record_json", field_paths
    )
    return projected.select("record_id", *field_paths)


def profile_record_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each resource's JSON keys, including their first occurrence and value types."""
    return json_records.profile_keys(read_table(spark, tables, "api_records"))


def _read_format(spark: SparkSession, tables: str, file_format: str) -> DataFrame:
    matches_format = files.file_extension("file_path") == file_format
    records, failures = files.read_files(
        *(
            df.filter(matches_format)
            for df in _read_definitions_and_files(spark, tables)
        )
    )
    write_failure_report(failures, "files")
    return records.drop("file_path", "category", "raw_json")


def _read_definitions_and_files(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "file_sources"), read_table(
        spark, tables, "source_files"
    )
