"""Select rows of Parquet tables by row location: the source file and the row index within it.

The selection is computed from narrow columns and joined back as a bitmap with one bit per row, so even wide rows
are filtered in the stage that scans them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64
from pyspark.sql.types import LongType, StructType

from yearbook.storage.folders import ZSTD_OPTIONS, ScratchDirectory

ROW_LOCATION_COL = "_place"
ROW_LOCATION_TYPE = StructType().add("file", LongType()).add("row", LongType())
# Location of the existing row that an upserted row replaces.
REPLACES_COL = "_replaces"

_FILE = f"{ROW_LOCATION_COL}.file"
_ROW = f"{ROW_LOCATION_COL}.row"
_WORDS_PER_BLOCK = 16
# A bitmap for this many rows takes less than 100 MB.
_BROADCAST_ROWS = 400_000_000
_ADJACENT_ROW_COUNT = 32


def with_row_location(scan_df: DataFrame) -> DataFrame:
    """Add ``ROW_LOCATION_COL`` to a DataFrame read directly from Parquet."""
    location = struct(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )
    return scan_df.withColumn(ROW_LOCATION_COL, location)


def materialize_with_row_location(
    rows: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Materialize ``rows`` and return them with their new locations in ``ROW_LOCATION_COL``."""
    return with_row_location(scratch.keep(rows.drop(ROW_LOCATION_COL), **ZSTD_OPTIONS))


def materialize_clustered_by_location(
    rows: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Materialize ``rows`` sorted by ``ROW_LOCATION_COL`` within partitions, which greatly improves compression."""
    return scratch.keep(rows.sortWithinPartitions(_FILE, _ROW), **ZSTD_OPTIONS)


def with_membership_flags(rows: DataFrame, **locations_by_flag: DataFrame) -> DataFrame:
    """Add a boolean column per keyword argument, true if that DataFrame contains the row's ``ROW_LOCATION_COL``."""
    can_broadcast = rows.count() <= _BROADCAST_ROWS
    block = _block(64 * _WORDS_PER_BLOCK)
    word_index = f"int({_ROW} div 64 % {_WORDS_PER_BLOCK})"
    mask = f"shiftleft(1L, int({_ROW} % 64))"
    word_aggs = ", ".join(
        f"bit_or(if(word = {index}, bit, 0L))" for index in range(_WORDS_PER_BLOCK)
    )
    is_member = expr(f"coalesce((_words[{word_index}] & {mask}) != 0, false)")
    for flag_col, locations in locations_by_flag.items():
        bits = locations.select(
            block.alias("_block"),
            expr(word_index).alias("word"),
            expr(mask).alias("bit"),
        )
        bitmaps = bits.groupBy("_block").agg(
            expr(f"array({word_aggs})").alias("_words")
        )
        joined = rows.join(
            broadcast(bitmaps) if can_broadcast else bitmaps,
            block == col("_block"),
            "left",
        )
        rows = joined.withColumn(flag_col, is_member).drop("_block", "_words")
    return rows


def join_on_row_location(rows: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on ``ROW_LOCATION_COL``, co-locating adjacent rows for much better compression."""
    block = _block(_ADJACENT_ROW_COUNT)
    row_index = col(_ROW)
    keyed_right = right.withColumns({"_block": block, "_row": row_index}).drop(
        ROW_LOCATION_COL
    )
    # A plain equality would make the row index a shuffle key and scatter adjacent rows across partitions.
    join_condition = (block == col("_block")) & (row_index - col("_row") == 0)
    return rows.join(keyed_right.hint("merge"), join_condition).drop("_block", "_row")


def _block(size: int) -> Column:
    return expr(f"struct({_FILE} AS file, {_ROW} div {size} AS number)")
