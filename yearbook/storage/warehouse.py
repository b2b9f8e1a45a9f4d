"""Warehouse tables and the write operations used by loads. Retrying a write does not create duplicates."""

import uuid
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from yearbook import schemas
from yearbook.analytics.summaries import define_views, register_facts_view
from yearbook.concurrency import run_concurrently
from yearbook.functions.times import timestamp, utc_now
from yearbook.operators.merge import (
    PRESERVED_COLUMNS,
    match_fingerprints,
    build_upsert_rows,
)
from yearbook.operators.offsets import save_offsets
from yearbook.operators.quarantine import accepted_facts, find_new_rejects
from yearbook.operators.run_log import apply_patches, with_log_ids
from yearbook.storage.folders import ScratchDirectory
from yearbook.storage.places import (
    ROW_LOCATION_COL,
    materialize_clustered_by_location,
    materialize_with_row_location,
)
from yearbook.storage.tables import MergeTable, Table

# Session config key identifying the warehouse that backs the session's views.
_VIEWS_WAREHOUSE_KEY = "spark.yearbook.views.warehouse"


@dataclass(frozen=True)
class Run:
    """One execution of a load. To replay an interrupted run, reuse its ``run_id``.

    ``loaded_at`` timestamps facts, offsets and start events; ``ended_at`` timestamps end events. Both default to the
    current time.
    """

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    loaded_at: datetime = field(default_factory=utc_now)
    ended_at: datetime | None = None


class Warehouse:
    """A directory containing the fact, quarantine, checkpoint, run log and load report tables.

    A new warehouse can be bootstrapped from existing Parquet tables at the ``inherited_*`` paths, which are never
    modified. Inherited checkpoints and log rows are copied on the first write, and facts on the first compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inherited_facts: str | None = None,
        inherited_checkpoints: str | None = None,
        inherited_run_log: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.facts = MergeTable(
            spark,
            f"{folder}/facts",
            schemas.FACTS_SCHEMA,
            "hash_key",
            inherited_facts,
            sorted_by=("category", "data_year"),
            after_write=self._refresh_views,
        )
        self.rejects = Table(spark, f"{folder}/rejects", schemas.REJECTS_SCHEMA)
        self.checkpoints = Table(
            spark,
            f"{folder}/checkpoints",
            schemas.CHECKPOINTS_SCHEMA,
            inherited_checkpoints,
        )
        self.run_log = Table(
            spark, f"{folder}/run_log", schemas.RUN_LOG_SCHEMA, inherited_run_log
        )
        self.load_reports = Table(
            spark, f"{folder}/load_reports", schemas.LOAD_REPORTS_SCHEMA
        )

    def bookkeeping_tables(self) -> dict[str, Table]:
        """Return every table except the fact table, keyed by name."""
        return {
            "rejects": self.rejects,
            "checkpoints": self.checkpoints,
            "run_log": self.run_log,
            "load_reports": self.load_reports,
        }

    def create_tables(self) -> None:
        """Create the fact, checkpoint and run log tables if they do not exist."""
        run_concurrently(
            self.spark, self.facts.create, self.checkpoints.create, self.run_log.create
        )

    def define_views(self) -> None:
        """Register SQL views for the facts and their two standard summaries, refreshed on this session's writes."""
        self.spark.conf.set(_VIEWS_WAREHOUSE_KEY, self.folder)
        self._refresh_views()
        define_views(self.spark)

    def match_facts(
        self, validated: DataFrame, before_run: str | None = None
    ) -> DataFrame:
        """Match validated facts from ``materialize_with_row_location`` to existing facts by hash key."""
        accepted = accepted_facts(validated)
        existing = self.facts.locate(accepted, before_run).select(
            "hash_key", *PRESERVED_COLUMNS, ROW_LOCATION_COL
        )
        return match_fingerprints(accepted, existing)

    def add_facts(self, validated: DataFrame, run: Run) -> None:
        """Upsert the facts that have no reject reason, and quarantine any rejects not already recorded.

        A replayed run repeats both steps because its sources may have changed. The input is computed only once.
        """
        required_columns = [
            name for name in self.rejects.schema.names if name != "rejected_at"
        ]
        with ScratchDirectory(self.spark) as scratch:
            staged = materialize_with_row_location(
                validated.select(*required_columns), scratch
            )
            self.add_matched_facts(
                staged,
                materialize_clustered_by_location(
                    self.match_facts(staged).drop("new_for"), scratch
                ),
                run,
            )

    def add_matched_facts(
        self, validated: DataFrame, matches: DataFrame, run: Run
    ) -> None:
        """Like ``add_facts``, but reuse a ``match_facts`` result computed after the fact table's latest write."""
        rejects = find_new_rejects(validated, self.rejects.read()).withColumn(
            "rejected_at", timestamp(run.loaded_at)
        )
        run_concurrently(
            self.spark,
            lambda: self.facts.merge(
                build_upsert_rows(accepted_facts(validated), matches, run.loaded_at),
                run.run_id,
            ),
            lambda: self.rejects.append(
                rejects, f"{run.run_id}.{uuid.uuid4().hex[:8]}"
            ),
        )

    def save_offsets(self, offsets: DataFrame, run: Run) -> None:
        """Commit one ``next_offset`` per ``resource_id``. Call only after the facts preceding it are written."""
        self.checkpoints.replace(
            save_offsets(self.checkpoints.read(), offsets, run.loaded_at), run.run_id
        )

    def log(self, events: DataFrame, run: Run, phase: str) -> None:
        """Append the events of one phase of a run to the run log."""
        events_with_ids = with_log_ids(events, self.run_log.read())
        self.run_log.append(
            events_with_ids.withColumn("run_id", lit(run.run_id)),
            f"{run.run_id}.{phase}",
        )

    def patch_log(self, patches: DataFrame, run: Run) -> None:
        """Rewrite the run log with partial updates applied."""
        self.run_log.replace(
            apply_patches(self.run_log.read(), patches), f"{run.run_id}.patch"
        )

    def compact(self, run: Run) -> list[str]:
        """Compact all tables and return the superseded directories that new readers no longer need."""
        tables = (self.facts, *self.bookkeeping_tables().values())
        run_concurrently(
            self.spark,
            *(partial(table.compact, f"{run.run_id}.compact") for table in tables),
        )
        return [folder for table in tables for folder in table.superseded_folders()]

    def _refresh_views(self) -> None:
        if self.spark.conf.get(_VIEWS_WAREHOUSE_KEY, None) == self.folder:
            register_facts_view(self.facts.read())
