"""The extract stage of a load: convert each input type to an ``Extract``, so all inputs share one write path."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from yearbook.operators.merge import SOURCE_KEY
from yearbook.operators.normalize import (
    NO_DEFINITION,
    facts_from_cells,
    facts_from_file_rows,
    facts_from_records,
)
from yearbook.operators.offsets import next_offsets, with_start_offset
from yearbook.operators.skew import lookup_join, force_repartition
from yearbook.schemas import FILE
from yearbook.sources.definitions import (
    identify_api_sources,
    identify_file_sources,
    with_layout,
)
from yearbook.sources.drop_folder import DropFolder
from yearbook.sources.files import (
    VALID,
    file_records,
    file_validation_results,
    scan_files,
    clear_formula_errors,
)
from yearbook.sources.responses import (
    count_positions,
    extract_page_records,
    parse_pages,
    get_resource_outcomes,
)
from yearbook.storage.folders import ZSTD_OPTIONS, ScratchDirectory

SOURCE_COLUMNS = [
    *SOURCE_KEY,
    "category",
    "error_message",
    "next_offset",
    "missing_records",
]
FACT_COLUMNS = [
    *SOURCE_KEY,
    "input_id",
    "key_pos",
    "hash_key",
    "category",
    "element_name",
    "data_year",
    "data_value",
    "unit",
    "raw_json",
]


@dataclass(frozen=True)
class Extract:
    """The output of a load's extract stage.

    Attributes:
        sources: One row per source, with an ``error_message`` if it failed and a ``next_offset`` if it advanced.
            Backed by a materialized table, so it is cheap to read.
        facts: Facts from the successful sources, before deduplication and validation. Lazily evaluated.
    """

    sources: DataFrame
    facts: DataFrame

    def union(self, other: Self) -> Self:
        """Combine the sources and facts of both extracts."""
        return Extract(self.sources.union(other.sources), self.facts.union(other.facts))


def extract_responses(
    definitions: DataFrame,
    responses: DataFrame,
    checkpoints: DataFrame | None,
    scratch: ScratchDirectory,
) -> Extract:
    """Extract API sources from their responses, resuming each from its checkpoint."""
    pages = scratch.keep(parse_pages(responses), **ZSTD_OPTIONS)
    position_counts = count_positions(with_start_offset(pages, checkpoints))
    outcomes = get_resource_outcomes(pages).join(position_counts, "resource_id", "left")
    missing_count = col("next_offset") - col("start_offset") - col("positions")
    sources = scratch.keep(
        _resolve_api_sources(definitions, outcomes, checkpoints).withColumn(
            "missing_records", missing_count
        )
    )
    return _build_extract(
        sources, _extract_api_facts(extract_page_records(pages), sources, "row_pos")
    )


def extract_records(
    definitions: DataFrame,
    records: DataFrame,
    checkpoints: DataFrame | None,
    scratch: ScratchDirectory,
) -> Extract:
    """Extract API sources from harvested records, resuming from checkpoints. Refetches are not deduplicated."""
    outcomes = next_offsets(records).select(
        "resource_id",
        col("next_offset").alias("end_offset"),
        _null_column("error_message", "string"),
    )
    sources = scratch.keep(_resolve_api_sources(definitions, outcomes, checkpoints))
    records_to_scan = (
        records.limit(0)
        if sources.filter(col("next_offset").isNotNull()).isEmpty()
        else records
    )
    return _build_extract(
        sources, _extract_api_facts(records_to_scan, sources, "record_id")
    )


def extract_files(
    definitions: DataFrame,
    files: DataFrame | DropFolder,
    formats: Collection[str],
    scratch: ScratchDirectory,
) -> Extract:
    """Extract each file source in full. A file that fails validation is rejected entirely."""
    blocks = scan_files(definitions, files, formats, scratch)
    valid_blocks = force_repartition(
        blocks.filter(col("verdict") == VALID), "source_id", "rows_before"
    )
    records = identify_file_sources(clear_formula_errors(file_records(valid_blocks)))
    sources = identify_file_sources(file_validation_results(blocks)).select(
        "*", _null_column("next_offset", "bigint")
    )
    return _build_extract(
        sources, facts_from_cells(records.withColumnRenamed("row_no", "input_id"))
    )


def extract_file_rows(file_rows: DataFrame, scratch: ScratchDirectory) -> Extract:
    """Extract bulk files that are already split into cells, treating each file name as a source."""
    grouped_by_file = (
        file_rows.select("file_name", "category").distinct().groupBy("file_name")
    )
    sources = grouped_by_file.agg(F.min("category").alias("category")).select(
        lit(FILE).alias("source_type"),
        lit(NO_DEFINITION).cast("bigint").alias("source_id"),
        col("file_name").alias("source_ref"),
        "category",
        _null_column("error_message", "string"),
        _null_column("next_offset", "bigint"),
    )
    return _build_extract(scratch.keep(sources), facts_from_file_rows(file_rows))


def _resolve_api_sources(
    definitions: DataFrame, outcomes: DataFrame, checkpoints: DataFrame | None
) -> DataFrame:
    sources = with_start_offset(
        with_layout(identify_api_sources(definitions)), checkpoints
    )
    error = coalesce(concat(lit("Invalid definition: "), "problem"), "error_message")
    has_advanced = col("error_message").isNull() & (
        col("end_offset") > col("start_offset")
    )
    return (
        sources.join(outcomes, "resource_id", "left")
        .withColumn("error_message", error)
        .withColumn("next_offset", when(has_advanced, col("end_offset")))
    )


def _extract_api_facts(
    records: DataFrame, sources: DataFrame, id_column: str
) -> DataFrame:
    joined = lookup_join(
        records, sources.filter(col("error_message").isNull()), "resource_id"
    )
    return facts_from_records(
        joined.filter(col("row_pos") >= col("start_offset")),
        id_column,
        keep_oversized=True,
    )


def _build_extract(sources: DataFrame, facts: DataFrame) -> Extract:
    if "missing_records" not in sources.columns:
        sources = sources.select("*", _null_column("missing_records", "bigint"))
    return Extract(sources.select(*SOURCE_COLUMNS), facts.select(*FACT_COLUMNS))


def _null_column(name: str, data_type: str) -> Column:
    return lit(None).cast(data_type).alias(name)
