"""Measure a job's shuffle size using synthetic tables padded with incompressible data."""

import json
import random
import string
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path
from threading import Event

from tests.awkward_tables import make_page_body, make_stored_fact, write_tables
from yearbook.session import preferred_settings

STORED, INCOMING, BULK_PER_FACT = 4_000, 6, 250
STORED_PAYLOAD_BYTES = STORED * BULK_PER_FACT


def random_string(seed, length):
    return "".join(random.Random(seed).choices(string.ascii_letters, k=length))


@contextmanager
def shuffling_less_than(spark, limit_bytes):
    """Assert that the block shuffles fewer than ``limit_bytes`` bytes with automatic broadcast joins disabled."""
    local_dirs = [
        Path(local_dir.getPath())
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def find_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = find_shuffle_files()
    file_sizes = {}
    stop_event = Event()

    def record_file_sizes():
        for file in find_shuffle_files() - existing_files - file_sizes.keys():
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size

    def poll_shuffle_files():
        # Poll while the job runs, since Spark deletes the files of finished shuffles on garbage collection.
        while not stop_event.wait(0.2):
            record_file_sizes()

    with ThreadPoolExecutor(1) as pool, preferred_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        poll_future = pool.submit(poll_shuffle_files)
        try:
            yield
        finally:
            stop_event.set()
    poll_future.result()
    record_file_sizes()
    shuffle_bytes = sum(file_sizes.values())
    assert (
        shuffle_bytes < limit_bytes
    ), f"{shuffle_bytes} bytes were shuffled, not fewer than {limit_bytes}"


def make_file_row(row_id, **overrides):
    cells = {"element_text": f"Beds {row_id}", "year_text": "2020", "value_text": "1"}
    metadata = {
        "row_id": row_id,
        "file_name": "a.csv",
        "category": "health",
        "landed_at": datetime(2026, 1, 1),
    }
    return metadata | cells | overrides


def write_small_load(data_dir, bulky_column="element_name"):
    """Write many stored facts with one large column, plus a few incoming facts for each input type."""
    resource = {"resource_id": "a", "fetched_at": datetime(2026, 1, 1)}
    field_mapping = {
        f"{role}_field": role for role in ("element", "year", "value", "unit")
    }
    records = [
        json.dumps({"element": f"Beds {i}", "year": 2020, "value": 1})
        for i in range(INCOMING)
    ]
    page = {
        "response_id": 1,
        "page_offset": 0,
        "page_limit": 100,
        "attempt": 1,
        "http_status": 200,
    }
    return write_tables(
        data_dir,
        stored_facts=[
            make_stored_fact(i, **{bulky_column: random_string(i, BULK_PER_FACT)})
            for i in range(STORED)
        ],
        file_rows=[make_file_row(i) for i in range(INCOMING)],
        api_sources=[
            {"source_id": 1, "resource_id": "a", "category": "health"} | field_mapping
        ],
        api_records=[
            resource | {"record_id": i, "row_pos": i, "record_json": records[i]}
            for i in range(INCOMING)
        ],
        api_responses=[resource | page | {"body": make_page_body(records, INCOMING)}],
    )
