"""Derive load and source health metrics from the run log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from yearbook.functions.times import timestamp
from yearbook.operators.skew import lookup_join, with_lag_and_lead
from yearbook.schemas import COMPLETED, FAILED, STARTED
from yearbook.sources.definitions import identify_api_sources, identify_file_sources

_SOURCE_KEY = ["source_ref", "source_type"]


def run_outcomes(log: DataFrame) -> DataFrame:
    """Reconstruct runs by pairing each start event with the end event that immediately follows it.

    Each unpaired event becomes a separate run.
    """
    event_cols = ["status", "log_id", "started_at", "total_records"]
    events = log.filter(col("status").isin(STARTED, COMPLETED, FAILED)).select(
        *_SOURCE_KEY, *event_cols
    )
    is_start = col("status") == STARTED
    is_paired = is_start & (col("following.status") != STARTED)
    runs = (
        with_lag_and_lead(events, _SOURCE_KEY, ["started_at", "log_id"], event_cols)
        .filter(is_start | ~col("previous.status").eqNullSafe(STARTED))
        .withColumn(
            "end",
            when(is_paired, col("following")).when(~is_start, struct(*event_cols)),
        )
    )
    return runs.select(
        "log_id",
        "source_type",
        "source_ref",
        "started_at",
        is_start.alias("has_start"),
        coalesce("end.status", lit("unfinished")).alias("outcome"),
        col("end.log_id").alias("end_log_id"),
        "end.total_records",
        when(
            is_start, (col("end.started_at") - col("started_at")).cast("bigint")
        ).alias("duration_seconds"),
    )


def source_freshness(
    api_definitions: DataFrame,
    file_definitions: DataFrame,
    log: DataFrame,
    facts: DataFrame,
    stale_before: datetime,
) -> DataFrame:
    """Return each configured source's last completed load, failures since then, staleness and stored fact stats."""
    api_sources = identify_api_sources(api_definitions).select(*_SOURCE_KEY)
    all_sources = api_sources.union(
        identify_file_sources(file_definitions).select(*_SOURCE_KEY)
    ).distinct()

    last_completed = col("last_completed_at")
    completions = (
        log.filter(col("status") == COMPLETED)
        .groupBy(*_SOURCE_KEY)
        .agg(F.max("started_at").alias("last_completed_at"))
    )
    failures = (
        lookup_join(
            log.filter(col("status") == FAILED), completions, _SOURCE_KEY, "left"
        )
        .groupBy(*_SOURCE_KEY)
        .agg(
            count_if(
                last_completed.isNull() | (col("started_at") > last_completed)
            ).alias("failures_since")
        )
    )
    fact_stats = facts.groupBy(*_SOURCE_KEY).agg(
        count("*").alias("record_count"), F.max("updated_at").alias("last_update")
    )
    return (
        all_sources.join(completions, _SOURCE_KEY, "left")
        .join(failures, _SOURCE_KEY, "left")
        .join(fact_stats, _SOURCE_KEY, "left")
        .fillna(0)
        .select(
            "source_type",
            "source_ref",
            last_completed,
            "failures_since",
            (
                last_completed.isNull() | (last_completed < timestamp(stale_before))
            ).alias("is_stale"),
            "record_count",
            "last_update",
        )
    )


def daily_activity(log: DataFrame) -> DataFrame:
    """Count starts, completions, failures and written facts per day and source type. Supports streaming input."""
    status = col("status")
    completed = count_if(status == COMPLETED)
    failed = count_if(status == FAILED)

    def sum_if_completed(count_col: str) -> Column:
        return F.sum(when(status == COMPLETED, col(count_col)).otherwise(0)).alias(
            count_col
        )

    return log.groupBy(to_date("started_at").alias("event_day"), "source_type").agg(
        count_if(status == STARTED).alias("started_events"),
        completed.alias("completed_events"),
        failed.alias("failed_events"),
        sum_if_completed("new_records"),
        sum_if_completed("updated_records"),
        try_divide(failed, completed + failed).alias("failure_rate"),
    )
