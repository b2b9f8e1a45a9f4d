"""Joins and window operations that preserve parallelism on skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from yearbook.session import shuffle_partitions
from yearbook.storage.folders import materialize

# A group up to this size is never worth splitting.
SMALL_GROUP_ROWS = 20_000

_RANGE_BUCKET = "_piece"
_SIZE_BUCKETS = 65_536


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed join keys to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small; otherwise adaptive query execution (AQE) splits skewed partitions.
    AQE skips that split if it can avoid a shuffle instead, when the step before or after the join groups by the same
    key. Hiding the partitioning from the optimizer prevents this.
    """
    join_keys = [on] if isinstance(on, str) else on
    return _hide_partitioning(
        df.join(_hide_partitioning(lookup, join_keys), join_keys, how), join_keys
    )


def _hide_partitioning(df: DataFrame, keys: list[str]) -> DataFrame:
    """Pass ``keys`` through a generator so the optimizer treats them as new columns. The data is unchanged."""
    return df.select(
        inline(array(struct(*keys))), *(name for name in df.columns if name not in keys)
    )


def force_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before expensive work such as parsing.

    Otherwise AQE coalesces partitions by compressed size, which is a poor estimate of that work's cost.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered from 1 in ``output_column``.

    For small ``n``, Spark applies a window group limit to each partition before the shuffle. For large ``n`` it would
    shuffle whole groups, so skewed groups are numbered in range buckets instead. ``keys`` must be non-null.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = df.withColumn(
            output_column,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        numbered = with_row_numbers(df, list(keys), list(order_by), output_column)
    return numbered.filter(col(output_column) <= n).withColumn(
        output_column, col(output_column).cast("int")
    )


def with_lag_and_lead(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    value_columns: list[str],
    small_group: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add the structs ``previous`` and ``following``: the lag and lead of ``value_columns`` within each group.

    ``keys`` and ``order_by`` must be non-null and together uniquely identify a row.
    """

    def add_lag_lead(input_df: DataFrame, *partition_keys: str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*order_by)
        values = struct(*value_columns)
        return input_df.withColumns(
            {
                "previous": lag(values).over(window),
                "following": lead(values).over(window),
            }
        )

    if not _has_skewed_group(df, keys, small_group):
        return add_lag_lead(df, *keys)

    bucketed = _assign_range_buckets(df, keys + order_by)
    sort_key = struct(*dict.fromkeys(keys + order_by + value_columns))
    boundary_rows = bucketed.groupBy(_RANGE_BUCKET).agg(
        array_distinct(array(F.min(sort_key), F.max(sort_key))).alias("ends")
    )
    boundary_neighbors = add_lag_lead(boundary_rows.select(inline("ends")), *keys)
    # Safe to broadcast: at most two rows per shuffle partition.
    boundary_lookup = broadcast(
        boundary_neighbors.select(
            *keys, *order_by, struct("previous", "following").alias("_across")
        )
    )
    joined = add_lag_lead(bucketed, *keys, _RANGE_BUCKET).join(
        boundary_lookup, keys + order_by, "left"
    )
    return joined.select(
        *df.columns,
        *(
            coalesce(name, f"_across.{name}").alias(name)
            for name in ("previous", "following")
        ),
    )


def with_row_numbers(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    output_column: str,
    small_group: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. ``keys`` must be non-null."""

    def row_number_over(*partition_keys: str) -> Column:
        return (
            F.row_number()
            .over(Window.partitionBy(*partition_keys).orderBy(*order_by))
            .cast("bigint")
        )

    if not _has_skewed_group(df, keys, small_group):
        return df.withColumn(output_column, row_number_over(*keys))

    bucketed = _assign_range_buckets(df, keys + order_by)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_sizes = bucketed.groupBy(*keys, _RANGE_BUCKET).count()
    # Only a bucket's first group can start in an earlier bucket, so at most one row per shuffle partition is broadcast.
    bucket_offsets = broadcast(
        bucket_sizes.select(
            *keys,
            _RANGE_BUCKET,
            F.sum("count").over(preceding_buckets).alias("_before"),
        ).dropna()
    )
    row_number = row_number_over(*keys, _RANGE_BUCKET) + coalesce("_before", lit(0))
    return bucketed.join(bucket_offsets, [*keys, _RANGE_BUCKET], "left").select(
        *df.columns, row_number.alias(output_column)
    )


def _has_skewed_group(df: DataFrame, keys: list[str], small_group: int) -> bool:
    """Check whether a group may exceed half the average partition size. Counts by hash bucket to limit the shuffle."""
    bucket_sizes = df.groupBy(pmod(xxhash64(*keys), lit(_SIZE_BUCKETS))).count()
    max_bucket_size, total_rows = bucket_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    return bool(total_rows) and max_bucket_size > max(
        small_group, total_rows / shuffle_partitions(df.sparkSession) / 2
    )


def _assign_range_buckets(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Assign rows to evenly sized range buckets. Bounds are sampled, so materialize to keep the bucket IDs stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE_BUCKET, spark_partition_id())
    )
