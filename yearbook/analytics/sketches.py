"""Approximate aggregations using mergeable sketches, in a single pass over the facts.

Each task shuffles a few fixed-size sketches. They are merged in two stages because a very large table produces too
many sketches for a single task to merge.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from yearbook.functions.text import fold
from yearbook.schemas import VALUE_TYPE

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8 percent.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a maximum rank error of about 0.2 percent.
_QUANTILE_SKETCH_SIZE = 1_600
_UNITS_PER_VALUE = 10_000
_TASKS_PER_MERGE = 512


def estimate_distinct(facts: DataFrame) -> DataFrame:
    """Estimate distinct element and source counts per category, plus a grand total row with a null category."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the value first because the sketch ignores empty strings.
        key = when(col(column).isNotNull(), xxhash64(fold(column)))
        return hll_sketch_agg(key, _DISTINCT_SKETCH_BITS).alias(column)

    partial_sketches = (
        _with_merge_group(facts)
        .groupBy("category", "part")
        .agg(
            count("*").alias("facts"),
            build_hll_sketch("element_name"),
            build_hll_sketch("source_ref"),
        )
    )
    estimates = (
        coalesce(F.sum("facts"), lit(0)).alias("record_count"),
        hll_sketch_estimate(hll_union_agg("element_name")).alias("approx_elements"),
        hll_sketch_estimate(hll_union_agg("source_ref")).alias("approx_sources"),
    )
    by_category = partial_sketches.groupBy(fold("category").alias("key")).agg(
        F.min("category").alias("category"), *estimates
    )
    return by_category.drop("key").unionByName(
        partial_sketches.agg(*estimates), allowMissingColumns=True
    )


def estimate_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per category and unit. Each estimate is an observed value.

    Values are scaled by 10,000 and sketched as integers because a double cannot represent all 18 digits.
    """
    sketch = kll_sketch_agg_bigint(
        (col("data_value") * _UNITS_PER_VALUE).cast("bigint"), _QUANTILE_SKETCH_SIZE
    )
    group_keys = {"category_key": fold("category"), "unit_key": fold("unit")}
    labels = (F.min("category").alias("category"), F.min("unit").alias("unit"))
    merged = (
        _with_merge_group(
            facts.filter(col("data_value").isNotNull()).withColumns(group_keys)
        )
        .groupBy(*group_keys, "part")
        .agg(*labels, count("*").alias("facts"), sketch.alias("sketch"))
        .groupBy(*group_keys)
        .agg(
            *labels,
            F.sum("facts").alias("valued_count"),
            kll_merge_agg_bigint("sketch").alias("sketch"),
        )
    )

    def get_quantile(rank: float) -> Column:
        scaled_value = kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast(
            "decimal(18,0)"
        )
        return (scaled_value / _UNITS_PER_VALUE).cast(VALUE_TYPE)

    return merged.select(
        "category",
        "unit",
        "valued_count",
        *(get_quantile(rank).alias(name) for name, rank in QUANTILES.items()),
    )


def frequent_elements(facts: DataFrame, support: float = 0.002) -> DataFrame:
    """Return all normalized element names with a relative frequency above ``support``, and none below half of it.

    The sketch's frequency error is at most 3.5 divided by the number of counters, here under a fifth of ``support``.
    """
    top_k = lit(math.ceil(2 / support))
    num_counters = lit(math.ceil(20 / support))
    sketch = call_function(
        "approx_top_k_accumulate", fold("element_name"), num_counters
    )
    merged = (
        _with_merge_group(facts)
        .groupBy("part")
        .agg(count("*").alias("facts"), sketch.alias("sketch"))
        # Group by a constant because a global aggregate fails when a task has no sketches to combine.
        .groupBy(lit("all"))
        .agg(
            F.sum("facts").alias("facts"),
            call_function("approx_top_k_combine", "sketch", num_counters).alias(
                "sketch"
            ),
        )
    )
    top_items = inline(call_function("approx_top_k_estimate", "sketch", top_k)).alias(
        "element_key", "approx_count"
    )
    return (
        merged.select("facts", top_items)
        .filter(col("approx_count") > 0.75 * support * col("facts"))
        .drop("facts")
    )


def _with_merge_group(facts: DataFrame) -> DataFrame:
    return facts.withColumn("part", floor(spark_partition_id() / _TASKS_PER_MERGE))
