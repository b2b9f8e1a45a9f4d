"""Check the physical plan properties that determine how the queries scale."""

import re

import pytest

from yearbook.queries import reading, reports, staging, trends

NATIVE_QUERIES = [
    reports.approx_distinct_elements,
    reports.approx_frequent_elements,
    reports.approx_value_quantiles,
    reports.category_stats,
    reports.page_facts,
    reports.yearly_trends,
    staging.union_sources,
    trends.series_outliers,
    trends.top_movers,
]


@pytest.fixture
def plan_of(spark, small_tables, settings, capsys):
    """Return a function that captures a query's physical plan, with auto-broadcast off to simulate large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(query):
        query(spark, small_tables).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_raw_json(plan_of, query):
    plan = plan_of(query)
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Cartesian", "Broadcast", "raw_json")
        if keyword in plan
    ]


@pytest.mark.parametrize(
    "query",
    [staging.fingerprint_facts, reports.search_facts, reading.project_nested_fields],
)
def test_row_level_transformations_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        staging.union_sources,
        staging.wide_records_to_trends,
        reading.decode_json_column,
        reading.project_nested_fields,
    ],
)
def test_each_record_is_parsed_once(plan_of, query):
    assert plan_of(query).count("parseJson") == 1


@pytest.mark.parametrize("query", [reports.category_stats, reports.yearly_trends])
def test_view_scans_facts_once_without_joins(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [reports.category_stats, reports.yearly_trends, reports.warehouse_statistics],
)
def test_summary_pre_aggregates_before_normalizing_text(plan_of, query):
    first_stage = plan_of(query).rpartition("Exchange")[2]
    assert (
        re.search(r"HashAggregate\(keys=\[category#\d+, element_name#", first_stage)
        and "Project" not in first_stage
    )


def test_year_filter_is_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(data_year,2019)" in plan_of(reports.search_facts)


@pytest.mark.parametrize("query", [staging.limit_per_source, trends.top_movers])
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan_of(query).splitlines()
    )
