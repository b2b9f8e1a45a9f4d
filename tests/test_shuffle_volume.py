"""Check job shuffle volume when tables are too large to broadcast."""

import pytest

from tests.awkward_tables import make_stored_fact, write_tables
from tests.comparing import collect_sorted_rows
from tests.shuffles import (
    INCOMING,
    STORED,
    STORED_PAYLOAD_BYTES,
    make_file_row,
    random_string,
    shuffling_less_than,
    write_small_load,
)
from yearbook.queries import catalogue, loading


def test_load_and_compaction_shuffle_each_source_record_once(spark, tmp_path):
    stored_facts = [
        make_stored_fact(i, data_year=2020, raw_json=random_string(i, 4_000))
        for i in range(500)
    ]
    tables = write_tables(
        tmp_path, stored_facts=stored_facts, file_rows=[make_file_row(1)]
    )
    with shuffling_less_than(spark, 1.5 * 500 * 4_000):
        stage_counts = collect_sorted_rows(
            loading.compact_fact_table(spark, tables), "stage", "record_count"
        )
    assert stage_counts == [(0, 500), (1, 501), (2, 501), (3, 501), (4, 501)]


@pytest.fixture
def small_load(spark, tmp_path):
    return write_small_load(tmp_path)


def test_resumed_load_does_not_shuffle_unaffected_facts(spark, small_load):
    with shuffling_less_than(spark, STORED_PAYLOAD_BYTES):
        assert (
            len(loading.resume_api_load(spark, small_load).collect())
            == STORED + INCOMING
        )


def test_reload_does_not_shuffle_unaffected_facts(spark, small_load):
    with shuffling_less_than(spark, STORED_PAYLOAD_BYTES):
        assert (
            len(loading.scheduled_file_reload(spark, small_load).collect())
            == STORED + INCOMING
        )


def test_indicator_matching_prunes_hash_keys_after_selecting_points(spark, tmp_path):
    stored_facts = [
        make_stored_fact(
            i,
            hash_key=random_string(i, 4_000),
            element_name=f"Beds {i // 5}",
            data_year=2015 + i % 5,
        )
        for i in range(500)
    ]
    tables = write_tables(tmp_path, stored_facts=stored_facts)
    with shuffling_less_than(spark, 1.5 * 500 * 4_000):
        assert (
            len(catalogue.match_indicators_across_sources(spark, tables).collect())
            == 100
        )


def test_api_load_does_not_shuffle_unaffected_facts(spark, small_load):
    with shuffling_less_than(spark, STORED_PAYLOAD_BYTES):
        assert (
            len(loading.ingest_api_sources(spark, small_load).collect())
            == STORED + INCOMING
        )


def test_full_run_with_summary_stats_does_not_shuffle_unaffected_hash_keys(
    spark, tmp_path
):
    tables = write_small_load(tmp_path, bulky_column="hash_key")
    with shuffling_less_than(spark, STORED_PAYLOAD_BYTES):
        assert collect_sorted_rows(
            loading.ingest_all_sources(spark, tables), "status", "new_records"
        ) == [("completed", INCOMING)]
