"""Check that end-to-end loads, which merge all sources at once, match loading the sources sequentially."""

from datetime import datetime, timedelta

from tests import row_by_row as model
from tests.comparing import assert_rows, collect_sorted_rows
from yearbook.analytics import explorer
from yearbook.operators.rebuild import rebuild_facts, deduplicate_rebuilt_facts
from yearbook.queries import loading, reports
from yearbook.queries.common import LOAD_TIME
from yearbook.sources.tables import read_table
from yearbook.storage.folders import materialize

DEFINITION_TABLES = ("api_sources", "file_sources")


def expected_load(tables, source_filter=lambda source: True, **options):
    """Return the expected report and fact table after loading the selected sources from their saved offsets."""
    stored_facts = model.stored_facts(tables)
    sources = filter(
        source_filter, model.read_sources(tables, model.read_start_offsets(tables))
    )
    return model.load(sources, stored_facts, LOAD_TIME, **options), list(
        stored_facts.values()
    )


def is_file(source):
    return source["source_type"] == "csv"


def get_pending_records(tables):
    offsets = model.read_start_offsets(tables)
    return [
        row
        for row in model.table(tables, "api_records")
        if row["row_pos"] >= offsets[row["resource_id"]]
    ]


def test_api_load(spark, tables):
    _, facts = expected_load(tables, lambda source: not is_file(source))
    assert_rows(loading.ingest_api_sources(spark, tables), facts)


def test_file_load(spark, tables):
    _, facts = expected_load(tables, is_file)
    assert_rows(loading.ingest_file_sources(spark, tables), facts)


def test_load_all_sources(spark, tables):
    report, _ = expected_load(tables)
    assert_rows(loading.ingest_all_sources(spark, tables), report)


def test_load_single_source(spark, tables):
    sources = model.read_sources(tables, model.read_start_offsets(tables))
    selected_sources = [
        source
        for source in sources
        if "health" in (source["source_ref"], source["category"])
    ][:1]
    before = model.stored_facts(tables)
    after = model.stored_facts(tables)
    model.load(selected_sources, after, LOAD_TIME)
    upserted_facts = [
        fact | {"is_new": key not in before}
        for key, fact in after.items()
        if fact != before.get(key)
    ]
    assert_rows(loading.ingest_single_source(spark, tables), upserted_facts)


def test_load_single_category(spark, tables):
    _, facts = expected_load(tables, lambda source: source["category"] == "health")
    assert_rows(
        loading.ingest_one_category(spark, tables),
        [fact for fact in facts if fact["category"] == "health"],
    )


def test_load_recent_years(spark, tables):
    report, _ = expected_load(tables, since_year=2023, limit=100)
    assert_rows(loading.ingest_recent_years(spark, tables), report)


def test_load_stops_on_failure(spark, tables):
    report, _ = expected_load(tables, stop_on_failure=True)
    assert_rows(loading.ingest_stop_on_failure(spark, tables), report)


def test_dry_run(spark, tables):
    report, _ = expected_load(tables, since_year=2020)
    expected = [
        row
        | {
            "would_fail": row["status"] == "failed",
            "would_process": row["kept_records"],
        }
        for row in report
    ]
    assert_rows(loading.dry_run_counts(spark, tables), expected)


def test_file_load_is_logged(spark, tables):
    report, _ = expected_load(tables, is_file)
    end_time = LOAD_TIME + timedelta(minutes=5)
    start_event = {"status": "started", "started_at": LOAD_TIME, "completed_at": None}
    start_event |= dict.fromkeys(("total_records", "new_records", "updated_records"), 0)
    expected = [row | start_event for row in report]
    expected += [
        row
        | {
            "started_at": end_time,
            "completed_at": None if row["facts"] is None else end_time,
        }
        for row in report
    ]

    events_df = loading.run_log_append(spark, tables)
    assert_rows(events_df.drop("log_id", "error_message"), expected)
    assert all(
        bool(event.error_message) == (event.status == "failed")
        for event in events_df.collect()
    )
    log_ids = [
        event["log_id"]
        for event in events_df.collect() + model.table(tables, "run_log")
    ]
    assert None not in log_ids and len(set(log_ids)) == len(log_ids)


def test_resumed_load_does_not_lose_or_duplicate_facts(spark, tables):
    facts = model.extract_api_facts(
        model.table(tables, "api_sources"), get_pending_records(tables)
    )
    stored_facts = model.merge(model.stored_facts(tables), facts, LOAD_TIME)
    model.merge(stored_facts, facts, LOAD_TIME + timedelta(hours=1))
    assert_rows(loading.resume_api_load(spark, tables), stored_facts.values())


def test_initial_load_into_empty_warehouse(spark, tables):
    stored_facts = {}
    model.load(model.read_sources(tables, {}), stored_facts, LOAD_TIME)
    expected = []
    for facts in model.group_rows_by(
        (f | {"key": model.fold(f["category"])} for f in stored_facts.values()), "key"
    ).values():
        years = [fact["data_year"] for fact in facts if fact["data_year"] is not None]
        elements, sources = (
            {model.fold(fact[column]) for fact in facts}
            for column in ("element_name", "source_ref")
        )
        year_range = (min(years, default=None), max(years, default=None))
        expected.append(
            (
                min(fact["category"] for fact in facts),
                len(facts),
                len(elements),
                *year_range,
                len(sources),
            )
        )
    assert_rows(loading.bootstrap_warehouse(spark, tables), expected)


def test_published_facts_round_trip(spark, tables):
    expected = [
        fact | {"has_raw_json": fact["raw_json"] is not None}
        for fact in model.table(tables, "stored_facts")
    ]
    assert_rows(loading.publish_facts_database(spark, tables), expected)


def test_published_views_match_warehouse_views(spark, tables):
    categories = collect_sorted_rows(reports.category_stats(spark, tables))
    trends = collect_sorted_rows(reports.yearly_trends(spark, tables))
    expected = [
        ("category_stats", category, None, *counts) for category, *counts in categories
    ]
    expected += [
        ("yearly_trends", category, year, *counts, None, None, None)
        for year, category, *counts in trends
    ]
    assert_rows(loading.publish_reporting_views(spark, tables), expected)


def test_trend_view_stays_current_across_three_loads_and_compaction(spark, tables):
    stored_facts = model.stored_facts(tables)
    rows = model.table(tables, "file_rows")
    expected = []
    cutoffs = (
        datetime.min,
        datetime(2026, 1, 26),
        datetime(2026, 1, 27),
        datetime.max,
        datetime.max,
    )
    for stage, cutoff in enumerate(cutoffs):
        model.merge(
            stored_facts,
            model.extract_file_facts(
                [row for row in rows if row["landed_at"] < cutoff]
            ),
            LOAD_TIME,
        )
        expected += [
            (stage, *row) for row in model.yearly_trends(stored_facts.values())
        ]
    assert_rows(loading.compact_fact_table(spark, tables), expected)


def test_rebuild_is_idempotent(spark, sample_tables):
    stored_df, *definition_dfs = (
        read_table(spark, sample_tables, name)
        for name in ("stored_facts", *DEFINITION_TABLES)
    )
    rebuilt_df = materialize(
        deduplicate_rebuilt_facts(rebuild_facts(stored_df, *definition_dfs))
    )
    assert rebuilt_df.count() == rebuilt_df.select("hash_key").distinct().count() > 0
    assert (
        rebuild_facts(rebuilt_df, *definition_dfs)
        .filter("outcome in ('rekeyed', 'restored')")
        .isEmpty()
    )


def test_row_numbers_match_for_deep_and_shallow_pagination(
    spark, sample_tables, monkeypatch
):
    expected = collect_sorted_rows(reports.page_facts(spark, sample_tables))
    monkeypatch.setattr(explorer, "_GATHERED_ROWS", 0)
    assert (
        collect_sorted_rows(reports.page_facts(spark, sample_tables)) == expected != []
    )
