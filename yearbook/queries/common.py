"""Shared helpers for the predefined queries: run timestamps, input readers and warehouse setup."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from yearbook.analytics.series import build_series_points
from yearbook.plans.load import ApiSources, FileSources
from yearbook.sources.tables import read_for_parsing, read_table, table_path
from yearbook.storage.folders import ScratchDirectory
from yearbook.storage.warehouse import Run, Warehouse

# Queries use fixed timestamps instead of the system clock so that their results are reproducible.
LOAD_TIME = datetime(2026, 2, 1)
LOAD_DURATION = timedelta(minutes=5)


def scheduled_run(run_time: datetime = LOAD_TIME) -> Run:
    """Return a fixed-duration run that starts at ``run_time``."""
    return Run(f"{run_time:%Y%m%dT%H%M%S}", run_time, run_time + LOAD_DURATION)


def stored_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Read the fact table written by previous loads."""
    return read_table(spark, tables, "stored_facts")


def read_series_points(spark: SparkSession, tables: str) -> DataFrame:
    """Read the stored facts as time series points."""
    return build_series_points(stored_facts(spark, tables), LOAD_TIME.year)


def api_sources(spark: SparkSession, tables: str) -> ApiSources:
    """Read the API source definitions and their saved responses."""
    return ApiSources(
        read_table(spark, tables, "api_sources"),
        read_for_parsing(spark, tables, "api_responses"),
    )


def file_sources(spark: SparkSession, tables: str) -> FileSources:
    """Read the file source definitions and the landed files."""
    return FileSources(
        read_table(spark, tables, "file_sources"),
        read_table(spark, tables, "source_files"),
    )


def all_sources(spark: SparkSession, tables: str) -> list[ApiSources | FileSources]:
    """Return both the API and file sources."""
    return [api_sources(spark, tables), file_sources(spark, tables)]


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(spark, ScratchDirectory(spark).folder)


def create_seeded_warehouse(
    spark: SparkSession, tables: str, warehouse_dir: str | None = None
) -> Warehouse:
    """Create a warehouse seeded with the stored facts, checkpoints and run log, in a scratch directory by default."""
    return Warehouse(
        spark,
        warehouse_dir or ScratchDirectory(spark).folder,
        inherited_facts=table_path(tables, "stored_facts"),
        inherited_checkpoints=table_path(tables, "load_checkpoints"),
        inherited_run_log=table_path(tables, "run_log"),
    )


def read_warehouse_facts(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's fact table without the large ``raw_json`` column."""
    return warehouse.facts.read().drop("raw_json")
