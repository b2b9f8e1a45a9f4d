"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yearbook.session import preferred_settings
from yearbook.storage.folders import ScratchDirectory

_STAGING_WRITE_CONF = {
    # Limit the batch size because each Python worker and its executor hold several copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    # Shuffle files are no longer needed once a table is written, and are often larger than the table itself.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage_to_disk(df: DataFrame, scratch: ScratchDirectory | None = None) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with preferred_settings(df.sparkSession, _STAGING_WRITE_CONF):
        return (scratch or ScratchDirectory(df.sparkSession)).keep(df)


def unpack_row_struct(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the fields of the ``row`` struct, followed by ``result_columns``, which replace fields of the same name.

    Operators nest the caller's columns in this struct to avoid name collisions with their own columns.
    """
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *result_columns
    )
