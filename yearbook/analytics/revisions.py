"""Revision history and point-in-time queries. Loads never overwrite values, so the fact table retains every version."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from yearbook.analytics.series import LABEL_COLUMNS, series_key
from yearbook.functions.times import timestamp
from yearbook.operators.skew import with_lag_and_lead, with_row_numbers
from yearbook.storage.folders import materialize

_FIGURE_KEY = ["series_key", "data_year"]
_VERSION_ORDER = ["ingested_at", "hash_key"]


def find_value_revisions(facts: DataFrame) -> DataFrame:
    """Return facts whose value differs from the previous version, numbered within each series and year."""
    fact_cols = [
        "hash_key",
        "element_name",
        "source_ref",
        "data_year",
        "data_value",
        "ingested_at",
    ]
    versions = facts.filter(col("data_year").isNotNull()).select(
        series_key(), *fact_cols
    )
    changes = (
        with_lag_and_lead(
            versions, _FIGURE_KEY, _VERSION_ORDER, ["hash_key", "data_value"]
        )
        .filter(
            col("previous").isNotNull()
            & ~col("data_value").eqNullSafe(col("previous.data_value"))
        )
        .drop("following")
    )
    return with_row_numbers(
        materialize(changes), _FIGURE_KEY, _VERSION_ORDER, "revision_no"
    ).select(
        *fact_cols,
        col("previous.hash_key").alias("prev_hash_key"),
        col("previous.data_value").alias("prev_value"),
        (col("data_value") - col("previous.data_value")).alias("value_change"),
        col("revision_no").cast("int"),
    )


def facts_as_of(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest version per series and year ingested at or before ``as_of``, with a ``revised_later`` flag."""
    is_visible = col("ingested_at") <= timestamp(as_of)
    # Wrap the value in a struct so that min and max cover all later values, including nulls.
    later_value = when(~is_visible, struct("data_value"))
    version_summary = (
        facts.filter(col("data_year").isNotNull())
        .groupBy(series_key(), "data_year")
        .agg(
            F.max(
                when(is_visible, struct(*_VERSION_ORDER, *LABEL_COLUMNS, "data_value"))
            ).alias("known"),
            F.min(later_value).alias("lowest_later"),
            F.max(later_value).alias("highest_later"),
        )
    )
    as_of_value = col("known.data_value")
    is_unchanged = as_of_value.eqNullSafe(
        col("lowest_later.data_value")
    ) & as_of_value.eqNullSafe(col("highest_later.data_value"))
    return version_summary.filter(col("known").isNotNull()).select(
        "known.hash_key",
        *(f"known.{label}" for label in LABEL_COLUMNS),
        "data_year",
        as_of_value,
        "known.ingested_at",
        (col("lowest_later").isNotNull() & ~is_unchanged).alias("revised_later"),
    )
