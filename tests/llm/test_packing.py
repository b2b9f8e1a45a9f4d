import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.test_bpe import reference_token_ids
from yearbook.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_packing,
)
from yearbook.llm.queries import pack_documents


def expected_pieces(rows, tokenizer_path, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(tokenizer_path, [text for _, text in rows])
    ):
        ids = [*ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def reference_sequence_lengths(lengths, capacity):
    """Run the packing algorithm one piece at a time and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large_lengths:
        seq_lengths.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if seq_lengths[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            seq_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (
                seq_length
                for seq_length in seq_lengths
                if seq_length + length <= capacity
            ),
            default=0,
        ):
            seq_lengths.remove(best_fit)
        seq_lengths.append(best_fit + length)
    return sorted(seq_lengths)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from ``(sequence_id, offset, length)`` tuples, asserting they are contiguous."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert list(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_from_length_histogram_matches_reference_packing(lengths):
    plan = plan_packing(Counter(lengths), 30)
    placements = []
    for length, count in Counter(lengths).items():
        for rank in range(count):
            run = max(
                run for run in plan if run.length == length and run.first_number <= rank
            )
            sequence_index, slot = divmod(rank - run.first_number, run.per_sequence)
            placements.append(
                (
                    run.first_sequence + sequence_index,
                    run.offset + slot * length,
                    length,
                )
            )
    assert get_sequence_lengths(placements) == reference_sequence_lengths(lengths, 30)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    assert (
        len(
            plan_packing(
                {length: 10**11 // length + length for length in range(1, 4097)}, 4096
            )
        )
        < 40_000
    )


def test_splits_packs_and_assembles_edge_case_documents(
    odd_documents, odd_rows, word_tokenizer
):
    packed = pack_pieces(
        tokenize_and_split(odd_documents, word_tokenizer, 300, end_id=1), 300
    )
    pieces = list(expected_pieces(odd_rows, word_tokenizer, 300))
    assert_rows(packed.drop("sequence_id", "offset"), pieces)
    placements = sorted(
        packed.select("sequence_id", "offset", "length", "ids").collect()
    )
    assert get_sequence_lengths(
        row[:3] for row in placements
    ) == reference_sequence_lengths([piece[3] for piece in pieces], 300)
    sequences = defaultdict(bytes)
    for row in placements:
        sequences[row.sequence_id] += row.ids
    assert_rows(
        assemble_sequences(packed).select("sequence_id", "ids"), sequences.items()
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    length_expr = "if(id % 3 = 0, 17, id % 50 + 1) as length"
    pieces = spark.range(900).selectExpr(
        "id as doc_id", "0 as piece", length_expr, "'old' as offset", "id as number"
    )
    first, second = (
        pack_pieces(pieces.repartition(num_partitions), 50) for num_partitions in (1, 7)
    )
    assert first.columns == [
        "doc_id",
        "piece",
        "length",
        "number",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_rows(first) == collect_sorted_rows(second)
    assert (
        max(
            get_sequence_lengths(
                collect_sorted_rows(first, "sequence_id", "offset", "length")
            )
        )
        <= 50
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 11), (2, 0, None), (3, 0, 5)], "doc_id int, piece int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, 10)


def test_pack_documents_overhead_is_within_one_percent(
    spark, sample_tables, sample_texts, word_tokenizer
):
    packed = pack_documents(spark, sample_tables)
    pieces = expected_pieces(list(sample_texts.items()), word_tokenizer, 4096)
    assert_rows(
        packed.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    seq_lengths = get_sequence_lengths(
        collect_sorted_rows(packed, "sequence_id", "offset", "length")
    )
    assert (
        max(seq_lengths) <= 4096 and len(seq_lengths) <= 1.01 * sum(seq_lengths) / 4096
    )
