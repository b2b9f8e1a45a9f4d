"""Read input tables stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from yearbook import schemas

SCHEMAS = {
    "api_sources": schemas.API_SOURCES_SCHEMA,
    "api_responses": schemas.API_RESPONSES_SCHEMA,
    "api_records": schemas.API_RECORDS_SCHEMA,
    "file_sources": schemas.FILE_SOURCES_SCHEMA,
    "source_files": schemas.SOURCE_FILES_SCHEMA,
    "file_rows": schemas.FILE_ROWS_SCHEMA,
    "stored_facts": schemas.FACTS_SCHEMA,
    "load_checkpoints": schemas.CHECKPOINTS_SCHEMA,
    "run_log": schemas.RUN_LOG_SCHEMA,
    "log_patches": schemas.LOG_PATCHES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process. A shuffle is only worthwhile if most cores would be idle."""
    return repartition_if_underutilized(read_table(spark, folder, name), busy_share=0.5)


def repartition_if_underutilized(df: DataFrame, busy_share: float = 1.0) -> DataFrame:
    """Repartition a newly read table across all cores if its partitions would use less than ``busy_share`` of them.

    Spark sizes input partitions by compressed bytes, but one megabyte of JSON takes seconds to process. Large tables
    already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < busy_share * parallelism
        else df
    )
