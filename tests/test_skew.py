"""Check that skew handling spreads hot keys across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tests.comparing import collect_sorted_rows
from yearbook.operators.skew import (
    top_n_per_group,
    lookup_join,
    with_lag_and_lead,
    with_row_numbers,
)


def ordered_window():
    return Window.partitionBy("source").orderBy("second", "id")


@pytest.fixture
def events(spark):
    """Build skewed events: half share one source, and most of those share the same second."""
    source = when(col("id") % 2 == 0, 200).otherwise(col("id") % 401)
    second = when(col("id") % 10 == 0, col("id") % 7).otherwise(3)
    note = when(col("id") % 3 > 0, col("id"))
    return spark.range(3_000).select(
        "id", source.alias("source"), second.alias("second"), note.alias("note")
    )


def count_hot_key_partitions(df):
    return len(
        {
            row.task
            for row in df.withColumn("task", spark_partition_id()).collect()
            if row.source == 200
        }
    )


@pytest.mark.parametrize("small_group", [10, 10_000])
def test_lag_and_lead_span_hot_key_partitions(events, settings, small_group):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    payload = struct("id", "note")
    result = with_lag_and_lead(
        events, ["source"], ["second", "id"], ["id", "note"], small_group
    )
    expected = events.select(
        "*", lag(payload).over(ordered_window()), lead(payload).over(ordered_window())
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)
    assert (count_hot_key_partitions(result) > 1) == (small_group == 10)


@pytest.mark.parametrize("small_group", [10, 10_000])
def test_row_numbers_span_hot_key_partitions(events, settings, small_group):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = with_row_numbers(
        events, ["source"], ["second", "id"], "number", small_group
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        events.select("*", row_number().over(ordered_window()))
    )
    assert (count_hot_key_partitions(result) > 1) == (small_group == 10)


@pytest.mark.parametrize("count", [2, 20])
def test_top_n_is_correct_below_and_above_window_group_limit_threshold(
    events, settings, count
):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    expected = events.withColumn("place", row_number().over(ordered_window())).filter(
        col("place") <= count
    )
    assert collect_sorted_rows(
        top_n_per_group(events, ["source"], ["second", "id"], count, "place")
    ) == collect_sorted_rows(expected)


def test_lookup_join_splits_hot_key_when_aggregate_is_too_large_to_broadcast(
    events, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined = lookup_join(events, events.groupBy("source").count(), "source")
    assert count_hot_key_partitions(joined) > 1 and joined.count() == 3_000
