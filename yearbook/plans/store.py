"""The write phase of a load: writes facts first, then offsets, then the final run log events.

This order makes it safe to restart after an interruption at any point. The next run rereads the same records, and the
merge is idempotent, so no facts are lost or duplicated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from yearbook.analytics.summaries import warehouse_statistics
from yearbook.concurrency import run_concurrently
from yearbook.functions.times import utc_now
from yearbook.operators.merge import SOURCE_KEY, count_outcomes
from yearbook.operators.offsets import reached_offsets
from yearbook.operators.quarantine import with_reject_reason
from yearbook.operators.run_log import end_events, failure_events, start_events
from yearbook.operators.selection import limit_facts_per_source, passes_year_filter
from yearbook.plans.extracts import Extract
from yearbook.plans.options import SINGLE, LoadOptions
from yearbook.schemas import COMPLETED, FAILED, NOT_RUN
from yearbook.storage.folders import ScratchDirectory
from yearbook.storage.places import (
    ROW_LOCATION_COL,
    materialize_clustered_by_location,
    materialize_with_row_location,
)
from yearbook.storage.warehouse import Run, Warehouse


@dataclass(frozen=True)
class LoadResult:
    """The result of writing a load's facts. Both DataFrames are valid only while the scratch directory exists.

    Attributes:
        report: One row per selected source, with its status, error message and counts. ``missing_records`` counts the
            positions that an API source's offset advanced past but that no page contained.
        facts: The facts remaining after the year filter and limit, each with its reject reason.
    """

    warehouse: Warehouse
    run: Run
    options: LoadOptions
    report: DataFrame
    facts: DataFrame

    def failure(self) -> str | None:
        """Return an error message for an unmatched selector or the first failed source, or None on success."""
        if self.options.mode == SINGLE and self.report.isEmpty():
            return f"No source matches {self.options.selector!r}"
        first = self.report.filter(col("status") == FAILED).orderBy(*SOURCE_KEY).first()
        return f"{first.source_ref}: {first.error_message}" if first else None

    def statistics(self) -> dict:
        """Return the warehouse summary statistics reported at the end of a run. Requires a fact table scan."""
        return warehouse_statistics(self.warehouse.facts.read()).first().asDict()


def load_sources(
    selected_sources: DataFrame,
    extract_fn: Callable[[], Extract],
    warehouse: Warehouse,
    run: Run,
    scratch: ScratchDirectory,
    options: LoadOptions = LoadOptions(),
) -> LoadResult:
    """Log start events for ``selected_sources``, read them with ``extract_fn``, and write all load outputs.

    On an exception, every started source is logged as failed before re-raising. With ``stop_on_failure``, start events
    are logged after extraction, because the sources to attempt are not known until then.
    """

    def log_start(sources: DataFrame) -> None:
        warehouse.log(start_events(sources, run.loaded_at), run, "start")

    try:
        if not options.stop_on_failure:
            log_start(selected_sources)
        extract = extract_fn()
        if options.stop_on_failure:
            selected_sources = extract.sources.filter(
                _is_at_or_before_first_failure(extract.sources)
            )
            log_start(selected_sources)
        result = write_facts(extract, warehouse, run, scratch, options)
        finalize_load(result)
        return result
    except Exception as error:
        try:
            log_start(selected_sources)
            warehouse.log(
                failure_events(selected_sources, error, run.ended_at or utc_now()),
                run,
                "failure",
            )
        except Exception as log_error:
            error.add_note(f"The failure could not be logged either: {log_error}")
        raise


def write_facts(
    extract: Extract,
    warehouse: Warehouse,
    run: Run,
    scratch: ScratchDirectory,
    options: LoadOptions = LoadOptions(),
) -> LoadResult:
    """Quarantine invalid facts, merge the valid ones, and count the outcomes per source.

    All sources are written in a single merge, which gives the same result as loading them sequentially.
    """
    should_run = (
        _is_at_or_before_first_failure(extract.sources)
        if options.stop_on_failure
        else lit(True)
    )
    status = (
        when(~should_run, NOT_RUN)
        .when(col("error_message").isNotNull(), FAILED)
        .otherwise(COMPLETED)
    )
    sources = extract.sources.withColumns(
        {"status": status, "error_message": when(should_run, col("error_message"))}
    )

    extracted = materialize_with_row_location(
        with_reject_reason(extract.facts.filter(should_run)), scratch
    )
    filtered = extracted.filter(passes_year_filter(options.since_year))
    if options.limit:
        filtered = materialize_with_row_location(
            limit_facts_per_source(filtered, SOURCE_KEY, options.limit), scratch
        )
    matches = materialize_clustered_by_location(
        warehouse.match_facts(filtered), scratch
    )
    # On replay, count against the table snapshot that the run originally saw, so the reported counts stay the same.
    original_matches = (
        warehouse.match_facts(filtered, run.run_id)
        if warehouse.facts.has_run(run.run_id)
        else matches
    )

    def build_report() -> DataFrame:
        counts = count_outcomes(extracted, filtered, original_matches)
        return scratch.keep(
            sources.join(counts, SOURCE_KEY, "left").fillna(0, counts.columns)
        )

    _, report = run_concurrently(
        warehouse.spark,
        lambda: warehouse.add_matched_facts(filtered, matches, run),
        build_report,
    )
    return LoadResult(warehouse, run, options, report, filtered.drop(ROW_LOCATION_COL))


def finalize_load(result: LoadResult) -> None:
    """Commit the offsets of API sources that advanced, then save the load report and log each source's end event."""
    warehouse, run = result.warehouse, result.run
    offsets = reached_offsets(result.report.filter(col("status") == COMPLETED))
    if result.options.moves_checkpoints and not offsets.isEmpty():
        warehouse.save_offsets(offsets, run)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.load_reports.append(
            result.report.withColumn("run_id", lit(run.run_id)), run.run_id
        ),
        lambda: warehouse.log(
            end_events(
                _filter_attempted_sources(result.report), run.ended_at or utc_now()
            ),
            run,
            "end",
        ),
    )


def _is_at_or_before_first_failure(sources: DataFrame) -> Column:
    """Return a predicate matching sources up to and including the first failed one, or all if none failed."""
    first = (
        sources.filter(col("error_message").isNotNull())
        .select(*SOURCE_KEY)
        .orderBy(*SOURCE_KEY)
        .first()
    )
    if not first:
        return lit(True)
    type_col = col("source_type")
    return (type_col < first.source_type) | (
        (type_col == first.source_type) & (col("source_id") <= first.source_id)
    )


def _filter_attempted_sources(report: DataFrame) -> DataFrame:
    return report.filter(col("status") != NOT_RUN)
