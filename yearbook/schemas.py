"""Schemas for the input and warehouse tables. All timestamps are UTC."""

API = "api"
FILE = "csv"  # Source type for all files, including workbooks.

STARTED = "started"
COMPLETED = "completed"
FAILED = "failed"
NOT_RUN = "not_run"

VALUE_TYPE = "decimal(18,4)"

API_SOURCES_SCHEMA = """
    source_id bigint, resource_id string, category string, description string, element_field string,
    year_field string, value_field string, unit_field string, year_column_regex string
"""

API_RESPONSES_SCHEMA = """
    response_id bigint, resource_id string, page_offset bigint, page_limit int, attempt int, http_status int,
    body string, fetched_at timestamp_ntz
"""

API_RECORDS_SCHEMA = "record_id bigint, resource_id string, row_pos bigint, record_json string, fetched_at timestamp_ntz"

FILE_SOURCES_SCHEMA = """
    source_id bigint, file_path string, category string, description string, element_field string,
    year_field string, value_field string, unit_field string, csv_delimiter string, csv_header boolean,
    csv_encoding string
"""

SOURCE_FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"

FILE_ROWS_SCHEMA = """
    row_id bigint, file_name string, category string, element_text string, year_text string, value_text string,
    unit_text string, remark string, contact string, landed_at timestamp_ntz
"""

FACTS_SCHEMA = f"""
    hash_key string, category string, element_name string, data_year int, data_value {VALUE_TYPE}, unit string,
    raw_json string, source_type string, source_ref string, ingested_at timestamp_ntz, updated_at timestamp_ntz
"""

REJECTS_SCHEMA = """
    source_type string, source_id bigint, source_ref string, input_id bigint, key_pos int, hash_key string,
    reject_reason string, category string, element_name string, data_year bigint, data_value double, unit string,
    raw_json string, rejected_at timestamp_ntz
"""

CHECKPOINTS_SCHEMA = "source_type string, source_ref string, last_offset bigint, last_processed_at timestamp_ntz"

RUN_LOG_SCHEMA = """
    log_id bigint, source_type string, source_ref string, category string, status string, total_records bigint,
    new_records bigint, updated_records bigint, error_message string, started_at timestamp_ntz,
    completed_at timestamp_ntz, run_id string, source_id bigint
"""

LOG_PATCHES_SCHEMA = """
    patch_id bigint, log_id bigint, status string, total_records bigint, new_records bigint,
    updated_records bigint, error_message string, patched_at timestamp_ntz
"""

LOAD_REPORTS_SCHEMA = """
    run_id string, source_type string, source_id bigint, source_ref string, category string, status string,
    error_message string, next_offset bigint, total_records bigint, kept_records bigint, rejected_records bigint,
    new_records bigint, updated_records bigint, missing_records bigint
"""
