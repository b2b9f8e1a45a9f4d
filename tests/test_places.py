import shutil
from datetime import datetime

import pytest
from pyspark.sql.functions import length

from tests.awkward_tables import make_stored_fact, create_input_df, write_tables
from tests.comparing import collect_sorted_rows
from tests.shuffles import make_file_row
from yearbook.functions.text import pack_key, unpack_key
from yearbook.operators.normalize import facts_from_file_rows
from yearbook.operators.quarantine import with_reject_reason
from yearbook.sources.tables import table_path
from yearbook.storage import places
from yearbook.storage.folders import ScratchDirectory
from yearbook.storage.warehouse import Run, Warehouse


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_flags_and_joins_only_rows_at_given_locations(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(places, "_BROADCAST_ROWS", broadcast_rows)
    with ScratchDirectory(spark) as scratch:
        df = places.materialize_with_row_location(
            spark.range(5_000, numPartitions=2), scratch
        )
        selected_df = df.filter("id % 3 = 0").withColumnRenamed("id", "chosen_id")
        flagged_df = places.with_membership_flags(
            df, is_chosen=selected_df.union(selected_df)
        )
        assert collect_sorted_rows(
            flagged_df, "id", "is_chosen"
        ) == collect_sorted_rows(df.selectExpr("id", "id % 3 = 0"))
        joined_df = places.join_on_row_location(df, selected_df)
        assert collect_sorted_rows(joined_df, "id", "chosen_id") == collect_sorted_rows(
            selected_df, "chosen_id", "chosen_id"
        )


def test_key_packing_round_trips(spark):
    keys = [
        "61" * 32,
        "a" * 32,
        "AB" * 32,
        "ab" * 32,
        "ab" * 32 + "\n",
        "ab",
        "🌾",
        "",
        None,
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key string")
    packed_df = keys_df.withColumn("packed", pack_key("key"))
    assert collect_sorted_rows(
        packed_df.select("key", unpack_key("packed"))
    ) == collect_sorted_rows(keys_df, "key", "key")
    assert packed_df.filter(length("packed") == 32).count() == 2


@pytest.mark.parametrize("change", ["copied", "inherited rewritten"])
def test_superseded_facts_stay_hidden_when_row_locations_change(
    spark, tmp_path, change
):
    incoming_df = with_reject_reason(
        facts_from_file_rows(create_input_df(spark, "file_rows", [make_file_row(1)]))
    )
    stored_facts = [
        make_stored_fact(1, hash_key=incoming_df.first().hash_key),
        make_stored_fact(2, element_name="Wards"),
    ]
    inherited_path, warehouse_dir = (
        table_path(write_tables(tmp_path, stored_facts=stored_facts), "stored_facts"),
        tmp_path / "first",
    )

    def load_and_check(day):
        warehouse = Warehouse(spark, str(warehouse_dir), inherited_path)
        loaded_at = datetime(2026, 2, day)
        warehouse.add_facts(incoming_df, Run(loaded_at=loaded_at))
        ingested_at = stored_facts[0]["ingested_at"]
        facts = collect_sorted_rows(
            warehouse.facts.read(), "element_name", "ingested_at", "updated_at"
        )
        assert facts == [
            ("Beds", ingested_at, loaded_at),
            ("Wards", ingested_at, ingested_at),
        ]

    load_and_check(1)
    if change == "copied":
        load_and_check(2)
        warehouse_dir = shutil.copytree(warehouse_dir, tmp_path / "second")
    else:
        write_tables(tmp_path, stored_facts=stored_facts[::-1])
    load_and_check(3)
