"""Check that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.row_by_row import fold, table
from yearbook.analytics import sketches
from yearbook.queries import reports

pytestmark = pytest.mark.parametrize(
    "tables", ["large_tables", "awkward_tables", "empty_tables"], indirect=True
)


@pytest.fixture(autouse=True)
def merge_in_two_steps(monkeypatch, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 1)


def test_distinct_counts_are_within_five_percent(spark, tables):
    groups = defaultdict(list, {None: table(tables, "stored_facts")})
    for fact in groups[None]:
        groups[fold(fact["category"])].append(fact)
    estimates = reports.approx_distinct_elements(spark, tables).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        facts = groups[fold(row.category)]
        assert row.record_count == len(facts)
        assert row.category is None or row.category == min(
            fact["category"] for fact in facts
        )
        for estimate, column in (
            (row.approx_elements, "element_name"),
            (row.approx_sources, "source_ref"),
        ):
            exact_count = len(
                {fold(text) for text in {fact[column] for fact in facts}} - {None}
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, tables):
    groups = defaultdict(list)
    for fact in table(tables, "stored_facts"):
        if fact["data_value"] is not None:
            groups[fold(fact["category"]), fold(fact["unit"])].append(
                fact["data_value"]
            )
    estimates = reports.approx_value_quantiles(spark, tables).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[fold(row.category), fold(row.unit)])
        assert row.valued_count == len(values) and row.p05 <= row.p50 <= row.p95
        tolerance = 0.01 * len(values) + 1
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_frequent_elements_includes_all_frequent_names_and_excludes_rare_ones(
    spark, tables
):
    counts = Counter(
        fold(fact["element_name"]) for fact in table(tables, "stored_facts")
    )
    threshold = counts.total() / 1_000
    estimates = dict(reports.approx_frequent_elements(spark, tables).collect())
    assert {
        name for name, count in counts.items() if count > 2 * threshold
    } <= estimates.keys()
    assert all(
        counts[name] >= threshold >= abs(estimate - counts[name])
        for name, estimate in estimates.items()
    )
