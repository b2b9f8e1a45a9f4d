"""Build and update the status events of the run log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    spark_partition_id,
    struct,
    when,
)

from yearbook.functions.text import is_non_empty
from yearbook.functions.times import timestamp
from yearbook.schemas import COMPLETED, FAILED, STARTED

COUNT_COLUMNS = ("total_records", "new_records", "updated_records")
LOGGED_SOURCE_COLUMNS = ("source_type", "source_id", "source_ref", "category")

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def start_events(sources: DataFrame, event_time: datetime) -> DataFrame:
    """Build a ``started`` event for each source."""
    return sources.select(
        *LOGGED_SOURCE_COLUMNS,
        lit(STARTED).alias("status"),
        *(lit(0).alias(name) for name in COUNT_COLUMNS),
        lit(None).alias("error_message"),
        timestamp(event_time).alias("started_at"),
        lit(None).alias("completed_at"),
    )


def failure_events(
    sources: DataFrame, error: Exception, event_time: datetime
) -> DataFrame:
    """Build a ``failed`` event for each source of an aborted run, recording the error without its stack trace."""
    message = f"{type(error).__name__}: {error}".partition("\n\tat ")[0]
    return start_events(sources, event_time).withColumns(
        {"status": lit(FAILED), "error_message": lit(message)}
    )


def end_events(report: DataFrame, event_time: datetime) -> DataFrame:
    """Build a ``completed`` or ``failed`` event per source in a load report. Only the former sets ``completed_at``."""
    return report.select(
        *LOGGED_SOURCE_COLUMNS,
        "status",
        *COUNT_COLUMNS,
        nullif("error_message", lit("")).alias("error_message"),
        timestamp(event_time).alias("started_at"),
        when(col("status") == COMPLETED, timestamp(event_time)).alias("completed_at"),
    )


def with_log_ids(events: DataFrame, log: DataFrame) -> DataFrame:
    """Add a unique ``log_id`` above the log's current maximum, interleaving IDs across partitions to avoid a sort."""
    num_partitions = events.sparkSession.sparkContext.defaultParallelism
    first_id = (log.agg(F.max("log_id")).first()[0] or 0) + 1
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return events.coalesce(num_partitions).withColumn(
        "log_id", row_index * num_partitions + spark_partition_id() + first_id
    )


def apply_patches(log: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply partial updates in chronological order, keeping the latest value supplied for each field.

    Nulls and empty strings are ignored, but a count of 0 is applied. A terminal status also sets ``completed_at``.
    """

    def get_latest_value(column: str, condition: Column) -> Column:
        return max_by(column, when(condition, struct("patched_at", "patch_id")))

    updates = {
        **{
            name: get_latest_value(name, col(name).isNotNull())
            for name in COUNT_COLUMNS
        },
        **{
            name: get_latest_value(name, is_non_empty(name))
            for name in ("status", "error_message")
        },
        "completed_at": get_latest_value(
            "patched_at", col("status").isin(COMPLETED, FAILED)
        ),
    }
    merged_patches = patches.groupBy("log_id").agg(
        *(update.alias(f"new_{name}_") for name, update in updates.items())
    )
    joined = log.join(merged_patches, "log_id", "left")
    return joined.withColumns(
        {name: coalesce(f"new_{name}_", name) for name in updates}
    ).select(*log.columns)
