"""Load entry points: select sources, extract them, and store their facts or count them in a dry run."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, least, lit

from yearbook.concurrency import run_concurrently
from yearbook.operators.merge import SOURCE_KEY
from yearbook.operators.offsets import with_start_offset
from yearbook.operators.run_log import LOGGED_SOURCE_COLUMNS
from yearbook.operators.selection import passes_year_filter
from yearbook.plans.extracts import (
    Extract,
    extract_file_rows,
    extract_files,
    extract_responses,
)
from yearbook.plans.options import ALL, SINGLE, LoadOptions
from yearbook.plans.store import LoadResult, load_sources
from yearbook.schemas import API, FILE
from yearbook.sources.definitions import identify_api_sources, identify_file_sources
from yearbook.sources.drop_folder import DropFolder
from yearbook.sources.files import FORMATS
from yearbook.sources.portal import Portal, harvest
from yearbook.storage.folders import ScratchDirectory
from yearbook.storage.warehouse import Run, Warehouse


@dataclass(frozen=True)
class ApiSources:
    """API source definitions, and either a table of saved responses or the portal to fetch from."""

    definitions: DataFrame
    responses: DataFrame | Portal

    source_type = API

    def identified(self) -> DataFrame:
        """Return the definitions with their ``source_ref``."""
        return identify_api_sources(self.definitions)

    def extract(
        self, checkpoints: DataFrame | None, scratch: ScratchDirectory
    ) -> Extract:
        """Extract the configured resources. No other resource is fetched or parsed."""
        resources = self.definitions.select("resource_id")
        if isinstance(self.responses, Portal):
            responses = harvest(
                with_start_offset(resources, checkpoints), self.responses, scratch
            )
        else:
            responses = self.responses.join(resources, "resource_id", "left_semi")
        return extract_responses(self.definitions, responses, checkpoints, scratch)


@dataclass(frozen=True)
class FileSources:
    """File source definitions, the table or folder containing their files, and the accepted extensions."""

    definitions: DataFrame
    files: DataFrame | DropFolder
    formats: Collection[str] = FORMATS

    source_type = FILE

    def identified(self) -> DataFrame:
        """Return the definitions with their ``source_ref``."""
        return identify_file_sources(self.definitions)

    def extract(
        self, _checkpoints: DataFrame | None, scratch: ScratchDirectory
    ) -> Extract:
        """Extract the configured files. Files are not checkpointed, so each is read in full."""
        return extract_files(self.definitions, self.files, self.formats, scratch)


Sources = ApiSources | FileSources


def initialize_warehouse(warehouse: Warehouse) -> None:
    """Create any missing warehouse tables and define views that track them. Existing rows are preserved."""
    warehouse.create_tables()
    warehouse.define_views()


def run_load(
    sources: Collection[Sources],
    warehouse: Warehouse,
    options: LoadOptions = LoadOptions(),
    run: Run | None = None,
    scratch: ScratchDirectory | None = None,
) -> LoadResult:
    """Load the sources selected by ``options``. Source failures do not raise; see ``LoadResult.failure``.

    Staged facts persist until the application exits, unless the load runs in a ``scratch_scope`` or ``scratch`` is set.
    """
    scratch = scratch or ScratchDirectory(warehouse.spark)
    source_groups = _select_sources(sources, options)
    selected_sources = reduce(
        DataFrame.union,
        (group.identified().select(*LOGGED_SOURCE_COLUMNS) for group in source_groups),
    )
    extract_fn = partial(
        _read, source_groups, options, warehouse.checkpoints.read(), scratch
    )
    return load_sources(
        selected_sources, extract_fn, warehouse, run or Run(), scratch, options
    )


def run_bulk_load(
    file_rows: DataFrame,
    warehouse: Warehouse,
    run: Run | None = None,
    scratch: ScratchDirectory | None = None,
) -> LoadResult:
    """Load file rows that are already split into cells."""
    scratch = scratch or ScratchDirectory(warehouse.spark)
    extract = extract_file_rows(file_rows, scratch)
    return load_sources(
        extract.sources, lambda: extract, warehouse, run or Run(), scratch
    )


def preview_load(
    sources: Collection[Sources],
    checkpoints: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Perform a dry run without writing to a warehouse.

    For each selected source, report whether it ``would_fail``, its ``total_records``, and how many
    of them the load ``would_process`` after applying the year filter and limit.
    """
    extract = _read(
        _select_sources(sources, options),
        options,
        checkpoints,
        ScratchDirectory(checkpoints.sparkSession),
    )
    filtered_count = count_if(passes_year_filter(options.since_year))
    counts = extract.facts.groupBy(*SOURCE_KEY).agg(
        count("*").alias("total_records"),
        (
            least(filtered_count, lit(options.limit))
            if options.limit
            else filtered_count
        ).alias("would_process"),
    )
    source_statuses = extract.sources.select(
        *SOURCE_KEY, col("error_message").isNotNull().alias("would_fail")
    )
    return source_statuses.join(counts, SOURCE_KEY, "left").fillna(0)


def _read(
    source_groups: Collection[Sources],
    options: LoadOptions,
    checkpoints: DataFrame,
    scratch: ScratchDirectory,
) -> Extract:
    offsets = checkpoints if options.use_checkpoints else None
    readers = (partial(group.extract, offsets, scratch) for group in source_groups)
    return reduce(Extract.union, run_concurrently(scratch.spark, *readers))


def _select_sources(
    sources: Collection[Sources], options: LoadOptions
) -> list[Sources]:
    """Return one source group per selected source type, with its definitions filtered by ``options``."""
    source_groups = sorted(
        (
            group
            for group in sources
            if options.mode in (ALL, SINGLE, group.source_type)
        ),
        key=lambda group: group.source_type,
    )
    if not source_groups:
        raise ValueError(f"No sources were given for mode {options.mode!r}")
    if len({group.source_type for group in source_groups}) < len(source_groups):
        raise ValueError(
            "Give all definitions of one source type in one table, so that their ids order them"
        )
    if options.mode == SINGLE:
        return [_find_first_matching_source(source_groups, options.selector)]
    in_category = (
        col("category") == options.only_category if options.only_category else lit(True)
    )
    return [
        replace(group, definitions=group.definitions.filter(in_category))
        for group in source_groups
    ]


def _find_first_matching_source(source_groups: list[Sources], selector: str) -> Sources:
    for group in source_groups:
        matches = group.identified().filter(
            (col("source_ref") == selector) | (col("category") == selector)
        )
        if first_match := matches.select("source_id").orderBy("source_id").first():
            return replace(
                group,
                definitions=group.definitions.filter(
                    col("source_id") == first_match.source_id
                ),
            )
    return replace(source_groups[0], definitions=source_groups[0].definitions.limit(0))
