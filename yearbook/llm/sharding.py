"""Split a corpus into size-bounded shards by extendible hashing (Fagin et al., 1979), using only Spark built-ins.

A bucket holds the rows whose hash starts with its prefix. The corpus begins as one bucket with an empty prefix, and
a bucket splits on the next bit only while it exceeds the size limit. As the corpus grows, a row's shard assignment
is therefore stable unless that shard splits.

A bucket id is a leading 1 bit followed by the prefix: the root is 1, and the children of ``b`` are ``2b`` and
``2b + 1``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    nullifzero,
    octet_length,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    to_json,
    xxhash64,
)

from yearbook.llm.tables import stage_to_disk, unpack_row_struct
from yearbook.operators.skew import lookup_join, force_repartition, with_row_numbers
from yearbook.storage.folders import ScratchDirectory

HASH_BITS = 62
BITS_PER_PASS = 8

# Broadcast the bucket directory up to this many buckets. Larger directories use a shuffle join.
MAX_BROADCAST_BUCKETS = 2_000_000


def assign_shards(
    df: DataFrame,
    max_bytes: int,
    key: Column | None = None,
    size: Column | None = None,
    broadcast_buckets: int = MAX_BROADCAST_BUCKETS,
) -> DataFrame:
    """Assign each row to a shard, adding ``n_bytes``, ``shard`` and the shard's ``bucket``, ``depth`` and ``page``.

    Rows are hashed by ``key`` (default: ``doc_id``) and measured by ``size`` (default: byte length of ``text``).
    Null keys are hashed like any other key, and null sizes count as 0.

    No shard exceeds ``max_bytes``, except that a single oversized row gets its own shard. Rows with the same key
    cannot be split by hash. If their total size exceeds the limit, they go to their bucket's overflow pages, numbered
    from 1. All other rows are on page 0.

    All rows are preserved, including duplicates, and empty input produces no shards. The five output columns
    overwrite existing columns with the same names.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    key = col("doc_id") if key is None else key
    size = octet_length("text") if size is None else size
    hashed = df.select(
        struct("*").alias("row"),
        shiftrightunsigned(xxhash64(key), 64 - HASH_BITS)
        .bitwiseOR(lit(1 << HASH_BITS))
        .alias("hash"),
        greatest(size.cast("bigint"), lit(0)).alias("n_bytes"),
    )
    directory = build_directory(
        hashed.select("hash", "n_bytes"), max_bytes, broadcast_buckets
    )
    overflows = (col("bytes") > max_bytes) & (col("rows") > 1)
    depths, n_buckets, has_overflow = directory.agg(
        collect_set("depth"), count("*"), bool_or(overflows)
    ).first()

    entries = directory.select("bucket", "depth", overflows.alias("overflows"))
    prefixes = explode(array(*(_hash_prefix(depth) for depth in depths or [0]))).alias(
        "bucket"
    )
    if n_buckets <= broadcast_buckets:
        bucketed = hashed.select("*", prefixes).join(broadcast(entries), "bucket")
    else:
        bucket_by_hash = lookup_join(
            hashed.select("hash").distinct().select("hash", prefixes), entries, "bucket"
        )
        bucketed = lookup_join(hashed, bucket_by_hash, "hash")

    paged = bucketed.filter(~col("overflows")).withColumn("page", lit(0).cast("bigint"))
    if has_overflow:
        paged = paged.unionByName(
            _assign_overflow_pages(bucketed.filter("overflows"), max_bytes)
        )
    shard_name = concat_ws(
        "-",
        concat(lit("b"), substring(F.bin("bucket"), 2, HASH_BITS)),
        nullifzero("page"),
    )
    return unpack_row_struct(
        paged.withColumn("shard", shard_name),
        "n_bytes",
        "shard",
        "bucket",
        "depth",
        "page",
    )


def build_directory(
    sizes: DataFrame, max_bytes: int, broadcast_buckets: int = MAX_BROADCAST_BUCKETS
) -> DataFrame:
    """Return the ``bucket``, ``depth``, ``bytes`` and ``rows`` of every non-empty leaf bucket.

    ``sizes`` must contain ``hash`` and ``n_bytes``. Each pass aggregates the rows of the remaining oversized buckets
    by their next few hash bits, resolving all splits on those bits at once.
    """
    agg_exprs = [F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")]
    agg_exprs += [F.min("hash").alias("hash"), F.max("last_hash").alias("last_hash")]
    needs_split = (col("bytes") > max_bytes) & (col("hash") < col("last_hash"))
    with ScratchDirectory(sizes.sparkSession) as scratch:
        pending = stage_to_disk(sizes, scratch).select(
            "hash",
            col("hash").alias("last_hash"),
            col("n_bytes").alias("bytes"),
            lit(1).alias("rows"),
        )
        leaf_dfs = []
        for start_depth in range(0, HASH_BITS, BITS_PER_PASS):
            end_depth = min(start_depth + BITS_PER_PASS, HASH_BITS)
            prefix_totals = pending.groupBy(_hash_prefix(end_depth)).agg(*agg_exprs)
            ancestors = (
                struct(_hash_prefix(d).alias("bucket"), lit(d).alias("depth"))
                for d in range(start_depth, end_depth + 1)
            )
            tree = (
                prefix_totals.select("*", inline(array(*ancestors)))
                .groupBy("bucket", "depth")
                .agg(*agg_exprs)
            )
            tree = stage_to_disk(tree, scratch)

            # Sizes never increase with depth, so a bucket exists if and only if it is the root or its parent splits.
            split_parents = tree.filter(needs_split).select(
                col("bucket").alias("parent")
            )
            children = tree.join(
                split_parents, shiftright("bucket", 1) == col("parent"), "left_semi"
            )
            leaf_dfs.append(
                children.unionByName(tree.filter(col("depth") == 0)).filter(
                    ~needs_split
                )
            )

            oversized = tree.filter(needs_split & (col("depth") == end_depth)).select(
                "bucket"
            )
            if not (n_oversized := oversized.count()):
                break
            oversized = (
                broadcast(oversized) if n_oversized <= broadcast_buckets else oversized
            )
            pending = stage_to_disk(
                pending.join(
                    oversized, _hash_prefix(end_depth) == col("bucket"), "left_semi"
                ),
                scratch,
            )
        return stage_to_disk(
            reduce(DataFrame.unionByName, leaf_dfs).select(
                "bucket", "depth", "bytes", "rows"
            )
        )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write each shard as one Parquet file in ``output_dir/shard=<name>``. The directory must not already exist."""
    force_repartition(sharded, "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )


def _hash_prefix(depth: int) -> Column:
    """Return the bucket id for a row's hash at the given depth."""
    return shiftright("hash", HASH_BITS - depth)


def _assign_overflow_pages(bucketed: DataFrame, max_bytes: int) -> DataFrame:
    """Assign rows of unsplittable buckets to overflow pages, grouped by size class (log2 of rows per page).

    This needs only a row number, which can be computed in parallel even for heavily skewed keys.
    """
    rows_per_page = greatest(expr(f"{max_bytes:d} div greatest(n_bytes, 1)"), lit(1))
    classified = bucketed.withColumn("size_class", length(F.bin(rows_per_page)) - 1)
    # Duplicate rows are interchangeable. Ordering by input partition id lets multiple tasks number a long run of them.
    classified = classified.withColumns(
        {"content": xxhash64(to_json("row")), "origin": spark_partition_id()}
    )
    ranked = with_row_numbers(
        classified, ["bucket", "size_class"], ["content", "origin"], "number"
    )
    page = expr("shiftright(number - 1, size_class)") * 64 + col("size_class") + 1
    return ranked.select(*bucketed.columns, page.alias("page"))
