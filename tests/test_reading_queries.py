"""Check the JSON and file reading queries against the row-by-row reference model."""

import json
import logging
from collections import Counter

import pytest

from tests import row_by_row as model
from tests.comparing import assert_rows, sort_rows
from yearbook.queries import reading, staging
from yearbook.storage import reports


def record_facts(tables):
    return model.extract_api_facts(
        model.table(tables, "api_sources"), model.table(tables, "api_records")
    )


def parsed_records(tables):
    return [
        row | {"record": model.parse_json(row["record_json"])}
        for row in model.table(tables, "api_records")
    ]


def read_failure_reports(spark, caplog):
    """Return the rows of the failure reports whose paths were logged."""
    paths = [
        record.args[-1] for record in caplog.records if record.name == reports.__name__
    ]
    return spark.read.parquet(*paths).collect() if paths else []


def to_canonical_json(value, sort_keys=True):
    """Serialize a value to JSON with normalized number formatting and whitespace."""
    number_parsers = {"parse_int": float, "parse_float": lambda text: float(text) + 0.0}
    return json.dumps(
        json.loads(json.dumps(value), **number_parsers), sort_keys=sort_keys
    )


def with_canonical_json(df, sort_keys=True):
    return sort_rows(
        (*row[:-1], to_canonical_json(json.loads(row[-1]), sort_keys))
        for row in df.collect()
    )


def test_source_validation_detects_layouts_and_duplicates(spark, tables):
    expected = []
    for definitions in model.group_rows_by(
        model.table(tables, "api_sources"), "resource_id"
    ).values():
        first_id = min(definition["source_id"] for definition in definitions)
        for definition in definitions:
            layout = model.detect_layout(definition)
            error_code = (
                "bad_pattern"
                if definition["year_column_regex"]
                else "incomplete_mapping"
            )
            duplicate_of = None if definition["source_id"] == first_id else first_id
            validation = (
                layout,
                error_code if layout == "invalid" else None,
                duplicate_of,
            )
            expected.append(
                (definition["source_id"], definition["resource_id"], *validation)
            )
    assert_rows(reading.validate_source_definitions(spark, tables), expected)


def test_json_is_decoded_strictly(spark, tables):
    expected = []
    for row in parsed_records(tables):
        is_valid = row["record"] is not model.INVALID_JSON
        value = row["record"] if is_valid else {}
        count = len(value) if isinstance(value, dict | list) else None
        is_empty = (
            value is None
            or count == 0
            or (isinstance(value, str) and not model.clean(value))
        )
        expected.append(
            (
                row["record_id"],
                is_valid,
                model.json_kind(value),
                count,
                is_empty,
                to_canonical_json(value),
            )
        )
    assert with_canonical_json(reading.decode_json_column(spark, tables)) == sort_rows(
        expected
    )


def test_extracts_fields_by_key_or_path(spark, tables):
    fields = ("indicator.name", "obs.0.v", "obs.1.v", "meta.title", "No. counted")
    expected = [
        (
            row["record_id"],
            *(model.get_field_text(row["record"], field) for field in fields),
        )
        for row in parsed_records(tables)
    ]
    assert_rows(reading.project_nested_fields(spark, tables), expected)


def test_profiles_record_keys(spark, tables):
    objects = {
        row["record_id"]: row
        for row in parsed_records(tables)
        if isinstance(row["record"], dict)
    }
    expected = []
    for resource, rows in model.group_rows_by(objects.values(), "resource_id").items():
        for key in {key for row in rows for key in row["record"]}:
            rows_with_key = [row for row in rows if key in row["record"]]
            type_counts = Counter(
                model.json_kind(row["record"][key]) for row in rows_with_key
            )
            counts = [
                type_counts.pop(json_type, 0)
                for json_type in ("null", "string", "number")
            ]
            first_pos = min(row["row_pos"] for row in rows_with_key)
            expected.append(
                (
                    resource,
                    key,
                    len(rows_with_key),
                    len(rows) - len(rows_with_key),
                    *counts,
                    type_counts.total(),
                    first_pos,
                )
            )
    assert_rows(reading.profile_record_keys(spark, tables), expected)


def test_long_records_produce_one_fact_each(spark, tables):
    expected = [fact for fact in record_facts(tables) if fact["year_key"] is None]
    assert_rows(staging.normalize_long_records(spark, tables), expected)


def test_wide_records_unpivot_to_one_fact_per_year_key(spark, tables):
    expected = [fact for fact in record_facts(tables) if fact["year_key"] is not None]
    assert_rows(staging.unpivot_wide_years(spark, tables), expected)


def test_lineage_includes_full_source_record(spark, tables):
    def build_lineage_row(fact):
        record, key = fact["record"], fact["year_key"]
        return (
            fact["source_id"],
            fact["record_id"],
            key,
            model.to_scalar_text(record.get(key)),
            len(record),
            to_canonical_json(record),
        )

    assert with_canonical_json(staging.attach_lineage(spark, tables)) == sort_rows(
        map(build_lineage_row, record_facts(tables))
    )


def test_unions_all_sources_with_hash_keys(spark, tables):
    expected = [fact | {"input_id": fact["record_id"]} for fact in record_facts(tables)]
    file_facts = model.extract_file_facts(model.table(tables, "file_rows"))
    expected += [fact | {"input_id": fact["row_id"]} for fact in file_facts]
    assert_rows(staging.union_sources(spark, tables), expected)


def test_aggregates_wide_records_into_yearly_trends(spark, tables):
    wide_facts = [fact for fact in record_facts(tables) if fact["year_key"] is not None]
    expected = model.yearly_trends(model.merge({}, wide_facts, None).values())
    assert_rows(staging.wide_records_to_trends(spark, tables), expected)


def test_parses_api_responses_and_reports_failures(spark, tables, caplog):
    responses = model.group_rows_by(model.table(tables, "api_responses"), "resource_id")
    failed_resources = {
        resource
        for resource in responses
        if model.count_failed_pages(responses[resource])
    }
    expected = [
        (
            resource,
            position,
            selected_response,
            len(record) if isinstance(record, dict) else None,
            to_canonical_json(record, False),
        )
        for resource in responses.keys() - failed_resources
        for position, (selected_response, record) in model.get_records_by_position(
            responses[resource]
        ).items()
    ]
    with caplog.at_level(logging.WARNING):
        assert with_canonical_json(
            reading.read_api_responses(spark, tables), sort_keys=False
        ) == sort_rows(expected)
    report = read_failure_reports(spark, caplog)
    assert {row.resource_id for row in report} == failed_resources
    assert all("page at offset" in row.error_message for row in report)


def test_audits_file_structure(spark, tables):
    assert_rows(reading.audit_file_structure(spark, tables), model.audit_files(tables))


@pytest.mark.parametrize(
    ("query", "extension"),
    [(reading.read_csv_files, ".csv"), (reading.read_workbooks, ".xlsx")],
)
def test_reads_files_and_reports_unreadable_ones(
    spark, tables, caplog, query, extension
):
    files = [
        file
        for file in model.audit_files(tables)
        if file["file_path"].lower().endswith(extension)
    ]
    expected = [
        (
            file["source_id"],
            row_number,
            *(record.get(file[f"{role}_field"]) for role in model.ROLES),
        )
        for file in files
        for row_number, record in enumerate(file["records"], 1)
    ]
    with caplog.at_level(logging.WARNING):
        assert_rows(query(spark, tables), expected)
    unreadable_ids = [
        file["source_id"] for file in files if file["verdict"] == "unreadable"
    ]
    assert (
        sorted(row.source_id for row in read_failure_reports(spark, caplog))
        == unreadable_ids
    )
