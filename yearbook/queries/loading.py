"""End-to-end load jobs, from sources to output tables."""

import logging
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from yearbook.analytics.summaries import CATEGORY_VIEW, TREND_VIEW
from yearbook.functions.times import timestamp
from yearbook.operators.quarantine import accepted_facts
from yearbook.plans.extracts import extract_records
from yearbook.plans.load import (
    preview_load,
    run_bulk_load,
    run_load,
    initialize_warehouse,
)
from yearbook.plans.options import SINGLE, LoadOptions
from yearbook.plans.store import LoadResult, finalize_load, write_facts
from yearbook.queries.common import (
    LOAD_TIME,
    all_sources,
    api_sources,
    create_seeded_warehouse,
    create_empty_warehouse,
    file_sources,
    scheduled_run,
    stored_facts,
    read_warehouse_facts,
)
from yearbook.schemas import API, FILE
from yearbook.sources.tables import read_for_parsing, read_table
from yearbook.storage.database import (
    Database,
    embedded_database,
    publish_facts,
    read_published,
    read_view,
)
from yearbook.storage.folders import ScratchDirectory

logger = logging.getLogger(__name__)

DATABASE_URL_SETTING = "spark.yearbook.database.url"

_SOURCE_STATUS = ("source_type", "source_id", "source_ref", "status")
_OUTCOME_COUNTS = ("rejected_records", "new_records", "updated_records")


def ingest_api_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Load every API source from its saved offset, and return the merged fact table."""
    result = run_load(
        [api_sources(spark, tables)],
        create_seeded_warehouse(spark, tables),
        LoadOptions(API),
        scheduled_run(),
    )
    return read_warehouse_facts(result.warehouse)


def ingest_file_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Validate and load every CSV file and workbook, and return the merged fact table."""
    return read_warehouse_facts(_load_files(spark, tables).warehouse)


def ingest_all_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Load all API sources and then all files, and report each source's status and counts."""
    result = _load_all_sources(spark, tables, LoadOptions())
    logger.info("Run %s closes with %s", result.run.run_id, result.statistics())
    return result.report.select(*_SOURCE_STATUS, "total_records", *_OUTCOME_COUNTS)


def ingest_single_source(
    spark: SparkSession, tables: str, selector: str = "health"
) -> DataFrame:
    """Load a single source selected by resource id, category or file name, and return the upserted facts."""
    result = _load_all_sources(spark, tables, LoadOptions(SINGLE, selector))
    _log_failure(result)
    upserted_keys = accepted_facts(result.facts).select("hash_key").distinct()
    stored = stored_facts(spark, tables).select("hash_key", lit(False).alias("is_new"))
    existing, facts = (
        df.join(upserted_keys, "hash_key", "left_semi")
        for df in (stored, read_warehouse_facts(result.warehouse))
    )
    return facts.join(existing, "hash_key", "left").fillna({"is_new": True})


def ingest_one_category(
    spark: SparkSession, tables: str, category: str = "health"
) -> DataFrame:
    """Refresh only the given category from all its sources, and return its facts."""
    result = _load_all_sources(spark, tables, LoadOptions(only_category=category))
    return read_warehouse_facts(result.warehouse).filter(col("category") == category)


def ingest_recent_years(
    spark: SparkSession, tables: str, since_year: int = 2023, limit: int = 100
) -> DataFrame:
    """Load each source's first ``limit`` facts that pass the year filter, without advancing its checkpoint."""
    result = _load_all_sources(
        spark, tables, LoadOptions(since_year=since_year, limit=limit)
    )
    return result.report.select(
        *_SOURCE_STATUS, "total_records", "kept_records", *_OUTCOME_COUNTS
    )


def ingest_stop_on_failure(spark: SparkSession, tables: str) -> DataFrame:
    """Load sources until the first failure, and report which completed, failed or did not run."""
    result = _load_all_sources(spark, tables, LoadOptions(stop_on_failure=True))
    _log_failure(result)
    return result.report.select(*_SOURCE_STATUS, "total_records", *_OUTCOME_COUNTS)


def dry_run_counts(
    spark: SparkSession, tables: str, since_year: int = 2020
) -> DataFrame:
    """Preview a load: read, validate and count every source without writing to the warehouse."""
    checkpoints = read_table(spark, tables, "load_checkpoints")
    return preview_load(
        all_sources(spark, tables), checkpoints, LoadOptions(since_year=since_year)
    )


def run_log_append(spark: SparkSession, tables: str) -> DataFrame:
    """Load the files, and return the events that this run appended to the run log."""
    result = _load_files(spark, tables)
    events = result.warehouse.run_log.read().filter(col("run_id") == result.run.run_id)
    leading_columns = ("source_id", "status")
    return events.select(
        *leading_columns, *events.drop(*leading_columns, "run_id").columns
    )


def resume_api_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load raw API records in hourly runs from their saved offsets, and return the final fact table.

    The first run stops after writing facts but before committing offsets. The second resumes from the persisted state
    and completes, and the third finds no new records.
    """
    warehouse_dir = ScratchDirectory(spark).folder
    definitions = read_table(spark, tables, "api_sources")
    records = read_for_parsing(spark, tables, "api_records")
    for hour, should_finalize in enumerate((False, True, True)):
        warehouse = create_seeded_warehouse(spark, tables, warehouse_dir)
        with ScratchDirectory(spark) as scratch:
            extract = extract_records(
                definitions, records, warehouse.checkpoints.read(), scratch
            )
            result = write_facts(
                extract,
                warehouse,
                scheduled_run(LOAD_TIME + timedelta(hours=hour)),
                scratch,
            )
            if should_finalize:
                finalize_load(result)
    return read_warehouse_facts(create_seeded_warehouse(spark, tables, warehouse_dir))


def scheduled_file_reload(
    spark: SparkSession, tables: str, first_run: datetime = datetime(2026, 1, 16)
) -> DataFrame:
    """Load the bulk file rows that landed before ``first_run``, then reload all rows, and return the fact table."""
    warehouse = create_seeded_warehouse(spark, tables)
    rows = read_for_parsing(spark, tables, "file_rows")
    for run_time, batch in (
        (first_run, rows.filter(col("landed_at") < timestamp(first_run))),
        (LOAD_TIME, rows),
    ):
        with ScratchDirectory(spark) as scratch:
            run_bulk_load(batch, warehouse, scheduled_run(run_time), scratch)
    return read_warehouse_facts(warehouse)


def bootstrap_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Initialize an empty warehouse, load all sources, and return its category view."""
    warehouse = create_empty_warehouse(spark)
    initialize_warehouse(warehouse)
    run_load(all_sources(spark, tables), warehouse, run=scheduled_run())
    return spark.table(CATEGORY_VIEW)


def compact_fact_table(
    spark: SparkSession, tables: str, split_date: datetime = datetime(2026, 1, 26)
) -> DataFrame:
    """Load bulk file rows that landed before, on and after ``split_date``, compact, and return trend view snapshots.

    The view is defined once. Stage 0 shows it before the loads, 1 to 3 after each load, and 4 after compaction.
    """
    warehouse = create_seeded_warehouse(spark, tables)
    rows = read_for_parsing(spark, tables, "file_rows")
    initialize_warehouse(warehouse)
    stages = [spark.table(TREND_VIEW)]
    date_diff_sign = F.sign(datediff("landed_at", timestamp(split_date)))
    for sign in (-1, 0, 1):
        with ScratchDirectory(spark) as scratch:
            run = replace(scheduled_run(), run_id=f"stage-{len(stages)}")
            run_bulk_load(rows.filter(date_diff_sign == sign), warehouse, run, scratch)
        stages.append(spark.table(TREND_VIEW))
    warehouse.compact(scheduled_run())
    stages.append(spark.table(TREND_VIEW))
    return reduce(
        DataFrame.union,
        (
            view.select(lit(stage).alias("stage"), "*")
            for stage, view in enumerate(stages)
        ),
    )


def publish_facts_database(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the older facts and then all facts to a relational database, and read the table back.

    ``spark.yearbook.database.url`` configures the database. If unset, an embedded Derby database is used. It is
    visible only to this process, so it works only in local mode.
    """
    published = read_published(spark, _publish_twice(spark, tables))
    return published.withColumn("has_raw_json", col("raw_json").isNotNull()).drop(
        "raw_json"
    )


def publish_reporting_views(spark: SparkSession, tables: str) -> DataFrame:
    """Publish as in ``publish_facts_database``, and return the union of the database's category and trend views."""
    database = _publish_twice(spark, tables)
    categories, trends = (
        read_view(spark, database, name).select(lit(name).alias("view_name"), "*")
        for name in (CATEGORY_VIEW, TREND_VIEW)
    )
    views = trends.unionByName(
        categories.withColumnRenamed("total_records", "record_count"),
        allowMissingColumns=True,
    )
    return views.select(
        "view_name", "category", *views.drop("view_name", "category").columns
    )


def _publish_twice(
    spark: SparkSession, tables: str, initial_cutoff: datetime = datetime(2025, 7, 1)
) -> Database:
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    database = Database(url) if url else embedded_database(spark)
    facts = stored_facts(spark, tables)
    publish_facts(
        facts.filter(col("ingested_at") < timestamp(initial_cutoff)), database
    )
    publish_facts(facts, database)
    return database


def _load_all_sources(
    spark: SparkSession, tables: str, options: LoadOptions
) -> LoadResult:
    return run_load(
        all_sources(spark, tables),
        create_seeded_warehouse(spark, tables),
        options,
        scheduled_run(),
    )


def _load_files(spark: SparkSession, tables: str) -> LoadResult:
    return run_load(
        [file_sources(spark, tables)],
        create_seeded_warehouse(spark, tables),
        LoadOptions(FILE),
        scheduled_run(),
    )


def _log_failure(result: LoadResult) -> None:
    if failure := result.failure():
        logger.error("Run %s failed. %s", result.run.run_id, failure)
