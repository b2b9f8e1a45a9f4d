"""Manage checkpoints: the record offset from which each API resource resumes loading."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from yearbook.functions.times import timestamp
from yearbook.operators.merge import upsert
from yearbook.operators.skew import lookup_join
from yearbook.schemas import API


def with_start_offset(resources: DataFrame, checkpoints: DataFrame | None) -> DataFrame:
    """Add ``start_offset``: the checkpointed offset for each ``resource_id``, defaulting to 0."""
    if checkpoints is None:
        return resources.withColumn("start_offset", lit(0).cast("bigint"))
    saved_offsets = checkpoints.filter(col("source_type") == API).select(
        col("source_ref").alias("resource_id"), col("last_offset").alias("start_offset")
    )
    return lookup_join(resources, saved_offsets, "resource_id", "left").fillna(
        {"start_offset": 0}
    )


def next_offsets(records: DataFrame) -> DataFrame:
    """Compute the ``next_offset`` from which each resource resumes after these records."""
    return records.groupBy("resource_id").agg(
        (F.max("row_pos") + 1).alias("next_offset")
    )


def reached_offsets(sources: DataFrame) -> DataFrame:
    """Return the ``next_offset`` of each resource whose offset advanced during the load."""
    return (
        sources.select(col("source_ref").alias("resource_id"), "next_offset")
        .dropna()
        .distinct()
    )


def save_offsets(
    checkpoints: DataFrame, offsets: DataFrame, saved_at: datetime
) -> DataFrame:
    """Return the checkpoints with one ``next_offset`` upserted per ``resource_id``, even if the offset decreases."""
    updates = offsets.select(
        lit(API).alias("source_type"),
        col("resource_id").alias("source_ref"),
        col("next_offset").alias("last_offset"),
        timestamp(saved_at).alias("last_processed_at"),
    )
    return upsert(
        checkpoints,
        updates,
        ["source_type", "source_ref"],
        ("last_offset", "last_processed_at"),
    )


def pending_work(
    api_definitions: DataFrame, checkpoints: DataFrame, records: DataFrame
) -> DataFrame:
    """Report each definition's start offset, pending record count, and whether its offset is past the end."""
    positions = with_start_offset(records.select("resource_id", "row_pos"), checkpoints)
    pending_position = when(col("row_pos") >= col("start_offset"), col("row_pos"))
    backlog = positions.groupBy("resource_id").agg(
        count_distinct(pending_position).alias("pending_records"),
        F.max("row_pos").alias("last_pos"),
    )
    return lookup_join(
        with_start_offset(api_definitions, checkpoints), backlog, "resource_id", "left"
    ).select(
        "source_id",
        "resource_id",
        "start_offset",
        coalesce("pending_records", lit(0)).alias("pending_records"),
        coalesce(col("start_offset") - 1 > col("last_pos"), lit(False)).alias(
            "past_end"
        ),
    )
