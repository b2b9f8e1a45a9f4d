"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces longer than a third of the capacity count as large, since at most two fit in a sequence. They are paired by
greedy matching, and the smaller pieces are then placed by best-fit decreasing bin packing.

Pieces of equal length are interchangeable, so a single plan for the whole corpus is built from a histogram of piece
lengths, and its size depends only on the capacity. Spark assigns row numbers within each length, and each piece's
placement is derived from its row number.
"""

import bisect
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    posexplode_outer,
    struct,
    when,
)

from yearbook.llm.tables import stage_to_disk, unpack_row_struct
from yearbook.llm.texts import (
    TextBatch,
    to_binary_array,
    sizes_to_offsets,
    nondeterministic_arrow_udf,
    to_list_array,
    map_text_batches,
    group_indices,
    positions_in_group,
    to_struct_array,
)
from yearbook.llm.tokenizer import TOKEN_ID, BroadcastTokenizer
from yearbook.operators.skew import with_row_numbers


class Placement(NamedTuple):
    """Assigns equal-length pieces, starting at ``first_number``, to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_number: int
    first_sequence: int
    per_sequence: int
    offset: int


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result every ``capacity`` tokens.

    Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Null or empty text produces one piece containing only the end token. Duplicate rows and
    rows with a null id are treated as separate documents, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path)

    def encode_pieces(texts: TextBatch) -> pa.Array:
        ids, offsets = tokenizer.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        piece_offsets = sizes_to_offsets(-(-np.diff(offsets) // capacity))
        starts = (
            offsets[group_indices(piece_offsets)]
            + positions_in_group(piece_offsets) * capacity
        )
        return to_list_array(
            to_binary_array(ids, np.append(starts, len(ids))).cast(pa.binary()),
            piece_offsets,
        )

    encoded = documents.select(
        "doc_id",
        map_text_batches(encode_pieces, "array<binary>", "text").alias("pieces"),
    )
    return encoded.select(
        "doc_id", posexplode_outer("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (octet_length("ids") / TOKEN_ID.itemsize).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Both are zero-based with no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns are passed through. Equal-length pieces
    are placed in id order, nulls first, so the result does not depend on partitioning. Duplicate rows are placed
    separately, empty input produces no sequences, and the two output columns overwrite any with the same names.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    staged = stage_to_disk(
        pieces.select(
            struct("*").alias("row"), col("length").cast("bigint").alias("length")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(staged.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    plan = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(
        -1, len(Placement._fields)
    )
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(plan)
    stride = max(counts.values(), default=0)

    def look_up_placement(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        length = lengths.to_numpy()
        rank = row_numbers.to_numpy() - 1
        runs = Placement(*broadcast_plan.value.T)
        run_index = (
            np.searchsorted(
                runs.length * stride + runs.first_number,
                length * stride + rank,
                "right",
            )
            - 1
        )
        sequence, slot = np.divmod(
            rank - runs.first_number[run_index], runs.per_sequence[run_index]
        )
        return to_struct_array(
            sequence_id=runs.first_sequence[run_index] + sequence,
            offset=runs.offset[run_index] + slot * length,
        )

    ranked = with_row_numbers(
        staged, ["length"], ["row.doc_id", "row.piece"], "number", small_group=0
    )
    placement = nondeterministic_arrow_udf(
        look_up_placement, "sequence_id bigint, offset bigint"
    )("length", "number")
    return unpack_row_struct(
        ranked.select("row", placement.alias("place")).select("row", "place.*"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from the number of pieces of each length."""
    planner = _PackingPlanner(counts, capacity)
    lengths = sorted(counts, reverse=True)
    planner.match([length for length in lengths if 3 * length > capacity])
    for length in lengths:
        planner.best_fit(length)
    return planner.placements


class _PackingPlanner:
    """Builds a packing plan incrementally. Identically filled sequences are tracked together as a range of ids."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts, self.capacity = counts, capacity
        self.waiting = dict(counts)
        self.placements: list[Placement] = []
        self.sequences = 0
        # (free space, first sequence id, sequence count) for each range, in ascending order.
        self.gaps: list[tuple[int, int, int]] = []

    def match(self, large_lengths: list[int]) -> None:
        """Pair each large piece, longest first, with the longest unplaced one that fits in the same sequence."""
        unmatched = sorted(large_lengths)
        while unmatched:
            length = unmatched[-1]
            free_space = self.capacity - length
            num_candidates = bisect.bisect_right(
                unmatched, free_space, hi=len(unmatched) - (self.waiting[length] == 1)
            )
            members = (
                [length, unmatched[num_candidates - 1]] if num_candidates else [length]
            )
            num_sequences = min(
                self.waiting[member] // members.count(member) for member in members
            )
            first_id = self._open(num_sequences)
            free_space = self.capacity
            for member in members:
                free_space = self._put(
                    member, free_space, first_id, num_sequences, per_sequence=1
                )
                if not self.waiting[member]:
                    unmatched.remove(member)
            bisect.insort(self.gaps, (free_space, first_id, num_sequences))

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of this length in the smallest gap that fits, or else in a new sequence."""
        while remaining := self.waiting[length]:
            gap_index = bisect.bisect_left(self.gaps, (length,))
            if gap_index < len(self.gaps):
                free_space, first_id, num_sequences = self.gaps.pop(gap_index)
            else:
                num_sequences = -(-remaining // (self.capacity // length))
                free_space = self.capacity
                first_id = self._open(num_sequences)
            # Once a sequence receives a piece, it remains the best fit until it has no space for another.
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            bisect.insort(
                self.gaps,
                (
                    self._put(length, free_space, first_id, num_used, per_sequence),
                    first_id,
                    num_used,
                ),
            )
            if num_used < num_sequences:
                bisect.insort(
                    self.gaps,
                    (free_space, first_id + num_used, num_sequences - num_used),
                )

    def _open(self, num_sequences: int) -> int:
        self.sequences += num_sequences
        return self.sequences - num_sequences

    def _put(
        self,
        length: int,
        free_space: int,
        first_id: int,
        num_sequences: int,
        per_sequence: int,
    ) -> int:
        """Place pieces in a range of sequences, and return the free space left in each."""
        num_placed = self.counts[length] - self.waiting[length]
        self.placements.append(
            Placement(
                length, num_placed, first_id, per_sequence, self.capacity - free_space
            )
        )
        self.waiting[length] -= num_sequences * per_sequence
        return free_space - length * per_sequence
