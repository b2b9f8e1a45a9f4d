from collections import defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import get_executed_plan
from yearbook.llm.queries import shard_documents
from yearbook.llm.sharding import assign_shards, write_shards


def reference_shard_assignments(sizes, max_bytes, prefix=""):
    """Map each document ID to a shard by recursively splitting oversized buckets on the next hash bit."""
    if sum(sizes.values()) <= max_bytes or len(sizes) == 1:
        return dict.fromkeys(sizes, f"b{prefix}")
    buckets = {"0": {}, "1": {}}
    for doc_id, size in sizes.items():
        hash_bits = f"{xxhash.xxh64_intdigest(doc_id.to_bytes(8, 'little'), 42):064b}"
        buckets[hash_bits[len(prefix)]][doc_id] = size
    return reference_shard_assignments(
        buckets["0"], max_bytes, prefix + "0"
    ) | reference_shard_assignments(buckets["1"], max_bytes, prefix + "1")


def assert_shards_fit(sharded_df, max_bytes):
    sizes_by_shard = defaultdict(list)
    for shard, size in sharded_df.select("shard", "n_bytes").collect():
        sizes_by_shard[shard].append(size)
    assert all(
        sum(sizes) <= max_bytes or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    return sizes_by_shard


@pytest.mark.parametrize(
    ("limit", "broadcast_buckets"), [(10**9, 10), (9_000, 10**6), (90, 10**6), (300, 0)]
)
def test_splits_only_oversized_buckets(spark, limit, broadcast_buckets):
    documents_df = spark.range(2000).selectExpr(
        "id as doc_id", "repeat('é', cast(id % 50 as int)) as text"
    )
    sharded_df = assign_shards(documents_df, limit, broadcast_buckets=broadcast_buckets)
    expected = reference_shard_assignments(
        {doc_id: 2 * (doc_id % 50) for doc_id in range(2000)}, limit
    )
    assert_rows(sharded_df.select("doc_id", "shard"), expected.items())
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_preserves_rows_and_columns_of_edge_case_documents(odd_documents):
    sharded_df = assign_shards(odd_documents, 700)
    assert_shards_fit(sharded_df, 700)
    shard_columns = ("n_bytes", "shard", "bucket", "depth", "page")
    assert collect_sorted_rows(sharded_df.drop(*shard_columns)) == collect_sorted_rows(
        odd_documents.drop("shard")
    )


def test_skewed_key_is_split_into_overflow_pages(spark):
    skewed_df = spark.range(75_000).selectExpr(
        "if(id % 3 = 0, 0, id) as host", "if(id % 99 = 0, id % 700, 10) as weight"
    )
    sizes_by_shard = assert_shards_fit(
        assign_shards(skewed_df, 20_000, key=col("host"), size=col("weight")), 20_000
    )
    assert sum(map(len, sizes_by_shard.values())) == 75_000
    assert len(sizes_by_shard) < 3 * sum(map(sum, sizes_by_shard.values())) / 20_000


def test_writes_one_file_per_shard(spark, tmp_path):
    sharded_df = assign_shards(
        spark.range(500).selectExpr("id as doc_id", "'ten bytes.' as text"), 1000
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    partition_dirs = sorted(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == sorted(
        f"shard={name}" for name in assert_shards_fit(sharded_df, 1000)
    )


def test_job_writes_each_document_once(spark, sample_tables, sample_texts):
    written_df = shard_documents(spark, sample_tables).select("doc_id", "n_bytes")
    assert_rows(
        written_df,
        [(doc_id, len(text.encode())) for doc_id, text in sample_texts.items()],
    )
