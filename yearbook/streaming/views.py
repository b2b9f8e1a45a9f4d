"""Summary tables maintained incrementally by streaming queries.

The queries use no watermarks, so late rows are never dropped. All resume from their saved state after a restart.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from yearbook.audits.runs import daily_activity
from yearbook.functions.text import fold
from yearbook.operators.normalize import facts_from_file_rows
from yearbook.operators.quarantine import accepted_facts, with_reject_reason
from yearbook.operators.reconcile import figure_key
from yearbook.schemas import VALUE_TYPE
from yearbook.session import preferred_settings
from yearbook.storage.folders import ScratchDirectory
from yearbook.storage.tables import MergeTable, Table
from yearbook.storage.warehouse import Run
from yearbook.streaming.batches import StreamOptions, start_stream

# Use RocksDB because state with one entry per element and year would exceed executor memory.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_TRENDS_SCHEMA = "data_year int, category string, record_count bigint, unique_elements bigint, last_update timestamp_ntz"
_CURRENT_VALUES_SCHEMA = f"""
    figure_key binary, row_id bigint, category string, element_name string, unit string, source_ref string,
    data_year int, data_value {VALUE_TYPE}, landed_at timestamp_ntz, reports bigint
"""
# Order matters: the first two columns determine which fact is the latest.
_CURRENT_FACT_COLUMNS = (
    "landed_at",
    "row_id",
    "category",
    "element_name",
    "unit",
    "source_ref",
    "data_year",
    "data_value",
)
_DAILY_ACTIVITY_SCHEMA = """
    event_day date, source_type string, started_events bigint, completed_events bigint, failed_events bigint,
    new_records bigint, updated_records bigint, failure_rate double
"""


def get_trend_table(spark: SparkSession, folder: str) -> Table:
    """Return the output table for ``maintain_trends``."""
    return Table(spark, folder, _TRENDS_SCHEMA)


def get_current_value_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the output table for ``maintain_current_values``."""
    return MergeTable(spark, folder, _CURRENT_VALUES_SCHEMA, "figure_key")


def get_activity_table(spark: SparkSession, folder: str) -> Table:
    """Return the output table for ``maintain_activity``."""
    return Table(spark, folder, _DAILY_ACTIVITY_SCHEMA)


def maintain_trends(
    facts: DataFrame, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Maintain fact counts and distinct element counts per year and category.

    Streaming does not support exact distinct counts, so deduplicated elements are unioned into the aggregation input.
    """
    dated_facts = facts.filter(col("data_year").isNotNull()).withColumn(
        "category_key", fold("category")
    )
    elements = dated_facts.select(
        "data_year", "category_key", fold("element_name").alias("element_key")
    )
    # Streaming deduplication runs only after the shuffle, so deduplicate map-side first to reduce skew from hot keys.
    distinct_elements = elements.mapInArrow(
        _deduplicate_within_batches, elements.schema
    ).distinct()
    trends = (
        dated_facts.select("data_year", "category_key", "category", "updated_at")
        .unionByName(distinct_elements, allowMissingColumns=True)
        .groupBy("data_year", "category_key")
        .agg(
            F.min("category").alias("category"),
            count("category").alias("record_count"),
            count("element_key").alias("unique_elements"),
            F.max("updated_at").alias("last_update"),
        )
    )
    with preferred_settings(facts.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return start_stream(
            trends, partial(_overwrite_idempotently, table), options, "complete"
        )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def maintain_current_values(
    file_rows: DataFrame, table: MergeTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain the latest value by ``landed_at`` per indicator and year. Late rows never overwrite newer ones.

    The table itself serves as the state, because a streaming aggregation would store a second full copy of it.
    """
    facts = with_reject_reason(facts_from_file_rows(file_rows)).select(
        *_CURRENT_FACT_COLUMNS, "reject_reason"
    )

    def upsert_batch(batch: DataFrame, run: Run, scratch: ScratchDirectory) -> None:
        if table.has_run(run.run_id):
            return
        dated_facts = accepted_facts(scratch.keep(batch)).filter(
            col("data_year").isNotNull()
        )
        updates = dated_facts.select(
            figure_key(), *_CURRENT_FACT_COLUMNS, lit(1).alias("reports")
        )
        table.merge(
            _get_latest_values(table.read(matching=updates).unionByName(updates)),
            run.run_id,
        )
        if options.compacts(table):
            table.compact(f"{run.run_id}.compact")

    return start_stream(facts, upsert_batch, options)


def _get_latest_values(records: DataFrame) -> DataFrame:
    latest_record = F.max(struct(*_CURRENT_FACT_COLUMNS)).alias("current")
    aggregated = records.groupBy("figure_key").agg(
        latest_record, F.sum("reports").alias("reports")
    )
    return aggregated.select("figure_key", "current.*", "reports")


def maintain_activity(
    run_log: DataFrame, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Maintain daily counts of starts, completions, failures and written facts."""
    return start_stream(
        daily_activity(run_log),
        partial(_overwrite_idempotently, table),
        options,
        "complete",
    )


def _overwrite_idempotently(
    table: Table, rows: DataFrame, run: Run, _scratch: ScratchDirectory
) -> None:
    if table.has_run(run.run_id):
        # The output is already written, but the batch must still be evaluated for the state store to commit.
        rows.write.format("noop").mode("append").save()
    else:
        table.replace(rows, run.run_id)
