"""Upsert incoming facts into stored facts by fingerprint, and compute merge metrics."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct, when

from yearbook.functions.text import pack_key, unpack_key
from yearbook.functions.times import timestamp
from yearbook.storage.places import (
    ROW_LOCATION_COL,
    REPLACES_COL,
    join_on_row_location,
    with_membership_flags,
)

# Composite key of a source within a load. API sources sort before files, matching the load order.
SOURCE_KEY = ["source_type", "source_id", "source_ref"]
LOAD_ORDER = ["source_type", "source_id", "input_id", "key_pos"]

# Columns that are overwritten, and columns that are preserved, when an incoming fact matches a stored one.
REFRESHED_COLUMNS = (
    "data_value",
    "unit",
    "raw_json",
    "source_type",
    "source_ref",
    "updated_at",
)
PRESERVED_COLUMNS = ("category", "element_name", "data_year", "ingested_at")


def deduplicate_by_fingerprint(
    facts_df: DataFrame, columns: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return one row per ``hash_key``: the last-loaded fact's ``columns``, a ``copies`` count and any ``aggs``."""
    latest = max_by(struct(*columns), struct(*LOAD_ORDER))
    return (
        facts_df.groupBy("hash_key")
        .agg(
            latest.alias("last"),
            F.count("*").alias("copies"),
            *(expr.alias(name) for name, expr in aggs.items()),
        )
        .select("hash_key", "last.*", "copies", *aggs)
    )


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: list[str],
    update_cols: Collection[str],
) -> DataFrame:
    """Insert rows with new keys and overwrite ``update_cols`` on matching rows, even with nulls.

    Both inputs must be unique on ``keys``, and ``changes_df`` must contain every column of ``target_df``.
    """
    non_key_cols = [name for name in target_df.columns if name not in keys]
    old_df = target_df.withColumn("_present", lit(True)).alias("old")
    new_df = changes_df.select(*target_df.columns, lit(True).alias("_present")).alias(
        "new"
    )

    def merge_column(name: str) -> Column:
        preferred, fallback = ("new", "old") if name in update_cols else ("old", "new")
        value = when(col(f"{preferred}._present"), col(f"{preferred}.{name}"))
        return value.otherwise(col(f"{fallback}.{name}")).alias(name)

    return old_df.join(new_df, keys, "full_outer").select(
        *keys, *map(merge_column, non_key_cols)
    )


def match_fingerprints(accepted_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Classify each fingerprint in a load as an insert or an update, without using the incoming facts' content.

    Both inputs have a ``ROW_LOCATION_COL``, and ``existing_df`` has the ``hash_key`` and ``PRESERVED_COLUMNS`` of the
    stored facts that reappear in the load. Each output row holds the location of the last incoming fact, and either
    its ``stored`` values (update) or, in ``new_for``, the first source that contains it (insert).
    """
    key = pack_key("hash_key")
    first_source = F.min(struct(*SOURCE_KEY))
    incoming_df = deduplicate_by_fingerprint(
        accepted_df.withColumn("hash_key", key),
        [ROW_LOCATION_COL],
        first_source=first_source,
    )
    stored = struct(*PRESERVED_COLUMNS, col(ROW_LOCATION_COL).alias(REPLACES_COL))
    df = incoming_df.join(
        existing_df.select(key.alias("hash_key"), stored.alias("stored")),
        "hash_key",
        "left",
    )
    return df.select(
        ROW_LOCATION_COL,
        "stored",
        when(col("stored").isNull(), col("first_source")).alias("new_for"),
    )


def build_upsert_rows(
    accepted_df: DataFrame, matches_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Build the rows a load inserts and updates from the output of ``match_fingerprints``.

    Only the updated rows are shuffled, to join them with their preserved columns.
    """
    timestamps = {
        "ingested_at": timestamp(loaded_at),
        "updated_at": timestamp(loaded_at),
    }
    new_df = matches_df.filter(col("stored").isNull())
    existing_df = matches_df.filter(col("stored").isNotNull())
    facts_df = with_membership_flags(
        accepted_df, is_unseen=new_df, is_known=existing_df
    ).withColumns(timestamps)
    inserts_df = facts_df.filter("is_unseen").select(
        "hash_key", *PRESERVED_COLUMNS, *REFRESHED_COLUMNS
    )
    joined_df = join_on_row_location(
        facts_df.filter("is_known").withColumn("hash_key", pack_key("hash_key")),
        existing_df,
    )
    updates_df = joined_df.select(
        unpack_key("hash_key").alias("hash_key"), "stored.*", *REFRESHED_COLUMNS
    )
    return inserts_df.unionByName(updates_df, allowMissingColumns=True)


def count_outcomes(
    produced_df: DataFrame, validated_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Count total, kept, rejected, new and updated records for each source that produced facts.

    ``validated_df`` is the subset of ``produced_df`` that the load keeps, with reject reasons. ``matches_df``
    identifies the fingerprints that are new for each source; every other accepted fact counts as an update.
    """
    is_rejected = col("reject_reason").isNotNull()
    outcomes_df = (
        produced_df.select(*SOURCE_KEY, lit("produced").alias("tally"))
        .union(
            validated_df.select(
                *SOURCE_KEY, when(is_rejected, "rejected").otherwise("accepted")
            )
        )
        .union(
            matches_df.filter(col("new_for").isNotNull()).select(
                "new_for.*", lit("new")
            )
        )
    )

    def count(*outcomes: str) -> Column:
        return count_if(col("tally").isin(*outcomes))

    return outcomes_df.groupBy(*SOURCE_KEY).agg(
        count("produced").alias("total_records"),
        count("accepted", "rejected").alias("kept_records"),
        count("rejected").alias("rejected_records"),
        count("new").alias("new_records"),
        (count("accepted") - count("new")).alias("updated_records"),
    )
