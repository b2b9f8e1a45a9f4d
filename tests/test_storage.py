import random
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from tests import row_by_row as model
from tests.comparing import assert_rows, collect_sorted_rows
from yearbook.concurrency import run_concurrently
from yearbook.operators.normalize import facts_from_file_rows
from yearbook.operators.quarantine import with_reject_reason
from yearbook.sources.tables import read_table, table_path
from yearbook.storage.folders import ScratchDirectory, materialize, scratch_scope
from yearbook.storage.tables import MergeTable, Table
from yearbook.storage.warehouse import Run, Warehouse

ENTRY_SCHEMA = "id bigint, source_ref string, amount bigint"


def test_scratch_directory_is_under_checkpoint_dir_and_deletes_only_itself(spark):
    with ScratchDirectory(spark) as scratch, ScratchDirectory(spark) as other_scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert (
            scratch.folder.startswith(checkpoint_dir)
            and scratch.folder != other_scratch.folder
        )
    scratch_path = Path(urlparse(scratch.folder).path)
    assert scratch_path.parent.exists() and not scratch_path.exists()


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert (
        not any(file.exists() for file in scoped_files)
        and existing_file.exists()
        and write_scratch_file().exists()
    )


def test_append_and_replace_are_idempotent_per_run(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    for run_id, start in (("a_1", 0), ("b", 2), ("a_1", 4)):
        table.append(spark.range(start, start + 2), run_id)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (3,)]
    assert collect_sorted_rows(table.read_run("b")) == [(2,), (3,)]

    table.replace(table.read().filter("id > 2"), "c")
    table.replace(spark.range(9), "c")
    assert collect_sorted_rows(table.read()) == [(3,)]
    assert len(table.superseded_folders()) == 2


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2), "first")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(99).filter(assert_true(col("id") < 90, "disk full").isNull()),
            "second",
        )
    assert table.read().count() == 2
    table.replace(spark.range(99), "second")
    assert table.read().count() == 99


def test_first_write_copies_inherited_rows_into_table(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/old")
    Table(spark, f"{tmp_path}/new", "id bigint", f"{tmp_path}/old").append(
        spark.range(5, 6), "run"
    )
    assert collect_sorted_rows(Table(spark, f"{tmp_path}/new", "id bigint").read()) == [
        (0,),
        (1,),
        (5,),
    ]
    assert spark.read.parquet(f"{tmp_path}/old").count() == 2


def test_rejects_path_traversal_in_run_id(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        Table(spark, str(tmp_path), "id bigint").append(spark.range(1), "../elsewhere")


def test_merge_keeps_one_row_per_key_when_source_changes(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ENTRY_SCHEMA, "id")
    rng, expected = random.Random(3), {}
    for run in range(5):
        ids = rng.sample(range(150), 30)
        upserts = {
            id_: (id_, rng.choice([None, *"aabcd"]), rng.choice([None, run]))
            for id_ in ids
        }
        table.merge(
            spark.createDataFrame(list(upserts.values()), ENTRY_SCHEMA), str(run)
        )
        assert_rows(table.read(before_run=str(run)), expected.values())
        expected |= upserts
        assert_rows(table.read(), expected.values())


def test_compaction_is_atomic_preserves_rows_and_enables_data_skipping(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), ENTRY_SCHEMA, "id", sorted_by=("source_ref", "amount")
    )
    for run in range(3):
        ids = spark.range(run * 30_000, 120_000)
        table.merge(
            ids.selectExpr("id", "id % 5 as source_ref", f"(id + {run}) % 6 as amount"),
            str(run),
        )
    checksum_exprs = ("count(*)", "bit_xor(xxhash64(*))")
    expected_checksum = table.read().selectExpr(*checksum_exprs).first()
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().filter("assert_true(id != 7, 'disk full') is null"), "compact"
        )
    assert table.read().selectExpr(*checksum_exprs).first() == expected_checksum

    table.compact("compact")
    assert (
        table.read().selectExpr(*checksum_exprs).first() == expected_checksum
        and len(table.superseded_folders()) == 3
    )
    for predicate in ("source_ref = '3'", "amount = 2"):
        filtered = table.read().filter(predicate)
        match_count = len(filtered.collect())
        scan = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            match_count
            <= scan.metrics().apply("numOutputRows").value()
            < 2 * match_count
        )


def test_reading_merges_requires_inherited_table_until_compaction(spark, tmp_path):
    spark.createDataFrame([(1, "a", 1), (2, "a", 1)], ENTRY_SCHEMA).write.parquet(
        f"{tmp_path}/old"
    )
    table = MergeTable(spark, f"{tmp_path}/new", ENTRY_SCHEMA, "id", f"{tmp_path}/old")
    table.merge(spark.createDataFrame([(2, "b", 2)], ENTRY_SCHEMA), "run")
    table_without_base = MergeTable(spark, f"{tmp_path}/new", ENTRY_SCHEMA, "id")
    with pytest.raises(ValueError, match="inherited"):
        table_without_base.read()
    table.compact("compact")
    assert collect_sorted_rows(table_without_base.read()) == [(1, "a", 1), (2, "b", 2)]


def test_loads_and_reloads_write_only_incoming_facts(spark, awkward_tables, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), table_path(awkward_tables, "stored_facts")
    )
    expected = model.stored_facts(awkward_tables)
    rows = model.table(awkward_tables, "file_rows")
    for day, file_name in enumerate(("two.csv", "one.csv", "two.csv"), 1):
        run = Run(loaded_at=datetime(2026, 2, day))
        incoming = read_table(spark, awkward_tables, "file_rows").filter(
            col("file_name") == file_name
        )
        warehouse.add_facts(with_reject_reason(facts_from_file_rows(incoming)), run)
        facts = model.extract_file_facts(
            model.group_rows_by(rows, "file_name")[file_name]
        )
        model.merge(expected, facts, run.loaded_at)
        (run_dir,) = tmp_path.glob(f"facts/*{run.run_id}")
        assert (
            spark.read.parquet(str(run_dir)).count()
            == len(model.merge({}, facts, None))
            < len(expected)
        )
    assert_rows(warehouse.facts.read().drop("raw_json"), expected.values())


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
