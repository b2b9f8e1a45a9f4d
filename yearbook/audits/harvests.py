"""Check API harvests for completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    sequence,
    when,
)

from yearbook.operators.skew import lookup_join


def audit_page_coverage(pages: DataFrame) -> DataFrame:
    """Count each resource's bad responses, failed pages and missing record offsets below the portal's reported total.

    ``pages`` is the output of ``parse_pages``; the record payloads are not required.
    """
    is_bad = col("problem").isNotNull()
    good_response_id = when(~is_bad, col("response_id"))
    page_stats = pages.groupBy("resource_id", "page_offset").agg(
        count("*").alias("responses"),
        count_if(is_bad).alias("bad_responses"),
        F.max(good_response_id).alias("last_good_id"),
        max_by("reported_total", good_response_id).alias("reported_total"),
    )
    resource_stats = page_stats.groupBy("resource_id").agg(
        F.sum("responses").alias("responses"),
        F.sum("bad_responses").alias("bad_responses"),
        count_if(col("last_good_id").isNull()).alias("failed_pages"),
        max_by("reported_total", "last_good_id").alias("reported_total"),
    )

    total = col("reported_total")
    page_range = sequence("page_offset", col("page_offset") + col("record_count") - 1)
    positions = pages.filter(col("record_count") > 0).select(
        "resource_id", explode(page_range).alias("row_pos")
    )
    coverage = (
        lookup_join(
            positions.distinct(),
            resource_stats.select("resource_id", total),
            "resource_id",
        )
        .groupBy("resource_id")
        .agg(
            count("*").alias("records_seen"),
            count_if(col("row_pos").between(0, total - 1)).alias("expected"),
        )
    )
    missing_count = when(total < 0, 0).otherwise(total - coalesce("expected", lit(0)))
    return resource_stats.join(coverage, "resource_id", "left").select(
        "resource_id",
        "responses",
        "bad_responses",
        "failed_pages",
        coalesce("records_seen", lit(0)).alias("records_seen"),
        total,
        missing_count.alias("missing_records"),
    )
