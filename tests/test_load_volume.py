"""Check the shuffle and write volume of individual load steps. All large payloads are synthetic."""

import json
import random
from datetime import datetime

from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct

from tests.awkward_tables import make_page_body, make_stored_fact, create_input_df
from tests.comparing import collect_sorted_rows
from tests.shuffles import make_file_row, random_string, shuffling_less_than
from yearbook.operators.merge import PRESERVED_COLUMNS, build_upsert_rows
from yearbook.operators.normalize import facts_from_file_rows
from yearbook.operators.quarantine import with_reject_reason
from yearbook.plans import extracts
from yearbook.plans.store import write_facts
from yearbook.sources.tables import read_for_parsing, table_path
from yearbook.storage.folders import ScratchDirectory, list_file_versions
from yearbook.storage.places import ROW_LOCATION_COL, materialize_with_row_location
from yearbook.storage.warehouse import Run, Warehouse

ROWS, BULK_PER_ROW = 200, 4_000
TOTAL_PAYLOAD_BYTES = ROWS * BULK_PER_ROW
FIXED_TIMESTAMP = datetime(2026, 1, 1)
DEFINITION = {"source_id": 1, "resource_id": "a", "category": "health"} | {
    f"{role}_field": role for role in ("element", "year", "value", "unit")
}


def bulky_record(number):
    """Return a JSON record with a large hex payload, which can be compressed to half its size."""
    remark = random.Random(number).randbytes(BULK_PER_ROW // 2).hex()
    return json.dumps(
        {"element": f"Beds {number}", "year": 2020, "value": 1, "remark": remark}
    )


def written_bytes(spark, path):
    return sum(size for _, size, _ in list_file_versions(spark, path))


def test_table_with_enough_partitions_is_parsed_without_shuffle(
    spark, tmp_path, monkeypatch
):
    rows_df = create_input_df(
        spark,
        "file_rows",
        [make_file_row(i, remark=random_string(i, BULK_PER_ROW)) for i in range(ROWS)],
    )
    rows_df.repartition(3).write.parquet(table_path(str(tmp_path), "file_rows"))
    num_partitions = spark.read.parquet(
        table_path(str(tmp_path), "file_rows")
    ).rdd.getNumPartitions()
    monkeypatch.setattr(SparkContext, "defaultParallelism", num_partitions + 1)
    with shuffling_less_than(spark, TOTAL_PAYLOAD_BYTES / 10):
        assert (
            read_for_parsing(spark, str(tmp_path), "file_rows")
            .agg(F.sum(length("remark")))
            .first()[0]
            == TOTAL_PAYLOAD_BYTES
        )


def test_run_without_new_records_does_not_shuffle_payloads(spark):
    resource = {"resource_id": "a", "fetched_at": FIXED_TIMESTAMP}
    rows = [
        resource
        | {"record_id": i, "row_pos": i, "record_json": random_string(i, BULK_PER_ROW)}
        for i in range(ROWS)
    ]
    checkpoint = {
        "source_type": "api",
        "source_ref": "a",
        "last_offset": ROWS,
        "last_processed_at": FIXED_TIMESTAMP,
    }
    definitions_df = create_input_df(spark, "api_sources", [DEFINITION])
    records_df = create_input_df(spark, "api_records", rows)
    with ScratchDirectory(spark) as scratch, shuffling_less_than(
        spark, TOTAL_PAYLOAD_BYTES / 10
    ):
        extract = extracts.extract_records(
            definitions_df,
            records_df,
            create_input_df(spark, "load_checkpoints", [checkpoint]),
            scratch,
        )
        assert extract.facts.collect() == []
        assert extract.sources.count() == 1


def test_updated_facts_are_shuffled_with_packed_hash_keys(spark):
    row_count = 20_000
    copies_df = spark.range(row_count, numPartitions=1).crossJoin(
        create_input_df(spark, "stored_facts", [make_stored_fact(1)])
    )
    with ScratchDirectory(spark) as scratch:
        facts_df = materialize_with_row_location(
            copies_df.withColumn("hash_key", sha2(col("id").cast("string"), 256)),
            scratch,
        )
        matches_df = facts_df.select(
            ROW_LOCATION_COL, struct(*PRESERVED_COLUMNS).alias("stored")
        )
        with shuffling_less_than(spark, 72 * row_count):
            upsert_rows = collect_sorted_rows(
                build_upsert_rows(facts_df, matches_df, FIXED_TIMESTAMP),
                "hash_key",
                "ingested_at",
            )
        assert upsert_rows == collect_sorted_rows(facts_df, "hash_key", "ingested_at")


def test_merge_without_counts_does_not_shuffle_source_names(spark, tmp_path):
    row_count, name_length = 2_000, 250
    rows_df = create_input_df(
        spark,
        "file_rows",
        [
            make_file_row(i, file_name=random_string(i, name_length))
            for i in range(row_count)
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with shuffling_less_than(spark, row_count * name_length):
        warehouse.add_facts(with_reject_reason(facts_from_file_rows(rows_df)), Run())
    assert collect_sorted_rows(
        warehouse.facts.read(), "source_ref"
    ) == collect_sorted_rows(rows_df, "file_name")


def test_parsed_pages_are_stored_compressed(spark):
    page = {
        "response_id": 1,
        "resource_id": "a",
        "page_offset": 0,
        "page_limit": ROWS,
        "attempt": 1,
    }
    response = {
        "http_status": 200,
        "body": make_page_body(map(bulky_record, range(ROWS)), ROWS),
        "fetched_at": FIXED_TIMESTAMP,
    }
    responses_df = create_input_df(spark, "api_responses", [page | response])
    with ScratchDirectory(spark) as scratch:
        extract = extracts.extract_responses(
            create_input_df(spark, "api_sources", [DEFINITION]),
            responses_df,
            None,
            scratch,
        )
        assert extract.facts.count() == ROWS
        assert written_bytes(spark, scratch.folder) < 0.7 * TOTAL_PAYLOAD_BYTES


def test_materialized_matches_use_few_bytes_per_new_fact(spark, tmp_path, monkeypatch):
    row_count = 20_000
    file_sizes = []
    original_add = Warehouse.add_matched_facts

    def measure_and_add(warehouse, validated_df, matches_df, run):
        file_sizes.extend(
            written_bytes(spark, file) for file in matches_df.inputFiles()
        )
        original_add(warehouse, validated_df, matches_df, run)

    monkeypatch.setattr(Warehouse, "add_matched_facts", measure_and_add)
    rows_df = create_input_df(
        spark,
        "file_rows",
        [make_file_row(i, file_name=f"{i // 100}.csv") for i in range(row_count)],
    )
    with ScratchDirectory(spark) as scratch:
        load_result = write_facts(
            extracts.extract_file_rows(rows_df, scratch),
            Warehouse(spark, str(tmp_path)),
            Run(),
            scratch,
        )
        assert load_result.report.agg(F.sum("new_records")).first()[0] == row_count
    assert 0 < sum(file_sizes) < 3 * row_count
