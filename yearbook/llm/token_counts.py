"""Count tokens per field or section, based on the tokenization of the whole document.

Tokens can cross section boundaries, so tokenizing sections separately gives counts that differ from what a model
sees. Instead, each document is encoded once and each token's character span is joined to the section spans. Both
are sorted and in the same row, so this interval join runs as a merge within a single task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    posexplode_outer,
    struct,
    when,
)

from yearbook.llm.texts import (
    TextBatch,
    sizes_to_offsets,
    nondeterministic_arrow_udf,
    iter_text_batches,
    list_offsets,
    to_list_array,
    map_text_batches,
    group_indices,
    positions_in_group,
    to_struct_array,
    sanitize_text,
)
from yearbook.llm.tokenizer import BroadcastTokenizer

SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"

# How to assign a token that overlaps several sections: to the one with the largest character overlap (ties go to the
# earliest), to the first, or to the last.
ALLOCATION_RULES = ("majority", "first", "last")

_COUNTS_SCHEMA = "n_tokens array<bigint>, n_crossing array<bigint>, total bigint"


def count_tokens(
    documents: DataFrame,
    sections: Column | str,
    tokenizer_path: str,
    rule: str = "majority",
) -> DataFrame:
    """Return one row per document section. Each token is counted once, so a document's rows sum to its total.

    ``sections`` is an array of ``name``, ``start`` and ``end`` (exclusive) in code points, in any order. Each output
    row has ``doc_id``, ``section`` (the array index), those three fields, ``n_tokens``, ``n_crossing`` (how many of
    those tokens cross the section's boundaries) and ``document_tokens``.

    A token that overlaps several sections is assigned to one according to ``rule``. Where sections overlap, the shared
    characters belong to the one that starts first, with ties broken by array order. Sections that are empty, out of
    range or have a null bound get no tokens. Tokens outside all sections are counted in an extra row with a null
    ``section``. A document without sections, such as a null or empty one, produces only that row.

    Duplicate rows and rows with null IDs are treated as separate documents. Empty input produces no rows, and other
    columns are ignored.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    locator = _TokenLocator(BroadcastTokenizer(documents.sparkSession, tokenizer_path))

    def count(strings: pa.Array, section_lists: pa.Array) -> pa.Array:
        batches = iter_text_batches(strings, section_lists)
        return pa.concat_arrays(
            [
                _count_batch(texts, batch_sections, locator, rule)
                for texts, batch_sections in batches
            ]
        )

    sections = col(sections) if isinstance(sections, str) else sections
    input_df = documents.select(
        "doc_id",
        sanitize_text().alias("text"),
        sections.cast(SECTIONS_TYPE).alias("sections"),
    )
    counts_df = input_df.select(
        "doc_id",
        "sections",
        nondeterministic_arrow_udf(count, _COUNTS_SCHEMA)("text", "sections").alias(
            "counts"
        ),
    )
    exploded_df = counts_df.select(
        "doc_id",
        col("counts.total").alias("document_tokens"),
        array_size("sections").alias("listed"),
        posexplode_outer(
            arrays_zip(
                coalesce("sections", array()).alias("span"),
                col("counts.n_tokens").alias("n_tokens"),
                col("counts.n_crossing").alias("n_crossing"),
            )
        ).alias("place", "found"),
    )
    section = when(col("place") < col("listed"), col("place")).alias("section")
    return exploded_df.select(
        "doc_id",
        section,
        "found.span.*",
        "found.n_tokens",
        "found.n_crossing",
        "document_tokens",
    )


def line_sections(text: Column | str = "text") -> Column:
    """Return one section per line, including its newline. The first is named ``lead`` and the rest ``body``."""

    def find_line_spans(texts: TextBatch) -> pa.Array:
        char_offsets = _byte_to_char_offsets(texts)
        line_bounds = np.union1d(np.flatnonzero(texts.data == 0x0A) + 1, texts.bounds)
        bounds = np.searchsorted(line_bounds, texts.bounds)
        text_starts = char_offsets[texts.bounds][group_indices(bounds)]
        names = pa.array(["lead", "body"]).take(
            np.minimum(positions_in_group(bounds), 1)
        )
        spans = to_struct_array(
            name=names,
            start=char_offsets[line_bounds[:-1]] - text_starts,
            end=char_offsets[line_bounds[1:]] - text_starts,
        )
        return to_list_array(spans, bounds)

    return map_text_batches(find_line_spans, SECTIONS_TYPE, text)


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into a ``text`` column and add their spans as ``sections``. Nulls are treated as empty."""
    values = [sanitize_text(col(field).cast("string")) for field in fields]
    sections, start = [], lit(0)
    for field, value in zip(fields, values, strict=True):
        end = start + length(value)
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return df.withColumns(
        {
            "text": concat_ws(separator, *values),
            "sections": array(*sections).cast(SECTIONS_TYPE),
        }
    )


class _TokenLocator:
    """Computes the character span of each token, relative to the start of the batch."""

    def __init__(self, tokenizer: BroadcastTokenizer) -> None:
        self.tokenizer, self.widths = tokenizer, None
        if tokenizer.is_byte_level():
            pieces = tokenizer.pieces()
            self.widths = np.zeros(max(pieces) + 1, np.int32)
            self.widths[list(pieces)] = list(map(len, pieces.values()))

    def spans(
        self, texts: TextBatch, char_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts, token ends and per-text token bounds. Spans are widened to whole characters."""
        if self.widths is not None:
            # Byte-level tokens concatenate to the original text, so offsets follow from their byte lengths.
            ids, bounds = self.tokenizer.encode(texts)
            byte_offsets = sizes_to_offsets(self.widths[ids])
            return (
                char_offsets[byte_offsets[:-1] + 1] - 1,
                char_offsets[byte_offsets[1:]],
                bounds,
            )
        encodings = self.tokenizer.loaded().encode_batch(
            texts.strings.to_pylist(), add_special_tokens=False
        )
        bounds = sizes_to_offsets(np.array(list(map(len, encodings))))
        offsets = np.concatenate(
            [
                np.array(encoding.offsets, np.int64).reshape(-1, 2)
                for encoding in encodings
            ]
        )
        text_starts = char_offsets[texts.bounds][group_indices(bounds)]
        return offsets[:, 0] + text_starts, offsets[:, 1] + text_starts, bounds


def _byte_to_char_offsets(texts: TextBatch) -> np.ndarray:
    """Map each byte offset in the batch to the number of characters that start before it."""
    return sizes_to_offsets(~texts.is_continuation())


def _count_batch(
    texts: TextBatch, section_lists: pa.Array, locator: _TokenLocator, rule: str
) -> pa.Array:
    char_offsets = _byte_to_char_offsets(texts)
    token_starts, token_ends, token_bounds = locator.spans(texts, char_offsets)
    bounds = list_offsets(section_lists)
    section_indices, starts, ends = _disjoint_spans(
        section_lists.flatten(), group_indices(bounds), char_offsets[texts.bounds]
    )

    tokens, assigned_spans = _allocate_tokens(
        token_starts, token_ends, starts, ends, rule
    )
    is_crossing = (token_starts[tokens] < starts[assigned_spans]) | (
        token_ends[tokens] > ends[assigned_spans]
    )
    n_tokens = np.bincount(section_indices[assigned_spans], minlength=bounds[-1])
    n_crossing = np.bincount(
        section_indices[assigned_spans[is_crossing]], minlength=bounds[-1]
    )

    total = np.diff(token_bounds)
    n_unassigned = total - np.diff(sizes_to_offsets(n_tokens)[bounds])
    needs_extra_row = (n_unassigned > 0) | (np.diff(bounds) == 0)
    insert_positions = bounds[1:][needs_extra_row]
    output_bounds = bounds + sizes_to_offsets(needs_extra_row)
    return to_struct_array(
        n_tokens=to_list_array(
            np.insert(n_tokens, insert_positions, n_unassigned[needs_extra_row]),
            output_bounds,
        ),
        n_crossing=to_list_array(
            np.insert(n_crossing, insert_positions, 0), output_bounds
        ),
        total=total,
    )


def _disjoint_spans(
    sections: pa.Array, text_indices: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Trim overlaps and return the batch indices, starts and ends of the non-empty sections, sorted by start."""
    starts, ends = (pc.struct_field(sections, field) for field in ("start", "end"))
    has_bounds = pc.and_(starts.is_valid(), ends.is_valid())
    starts, ends = (
        np.clip(
            pc.if_else(has_bounds, bound, 0).to_numpy(),
            0,
            np.diff(text_offsets)[text_indices],
        )
        + text_offsets[text_indices]
        for bound in (starts, ends)
    )
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    starts[1:] = np.maximum(starts[1:], np.maximum.accumulate(ends)[:-1])
    is_nonempty = starts < ends
    return order[is_nonempty], starts[is_nonempty], ends[is_nonempty]


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of tokens that overlap any of the sorted, disjoint spans, and the span assigned to each."""
    first = np.searchsorted(ends, token_starts, "right")
    last = np.searchsorted(starts, token_ends, "left") - 1
    tokens = np.flatnonzero(first <= last)
    first, last = first[tokens], last[tokens]
    if rule != "majority":
        return tokens, first if rule == "first" else last

    ambiguous = np.flatnonzero(first < last)
    candidate_bounds = sizes_to_offsets(last[ambiguous] - first[ambiguous] + 1)
    candidate_groups = ambiguous[group_indices(candidate_bounds)]
    span = first[candidate_groups] + positions_in_group(candidate_bounds)
    token = tokens[candidate_groups]
    overlap = np.minimum(token_ends[token], ends[span]) - np.maximum(
        token_starts[token], starts[span]
    )
    first[ambiguous] = span[
        np.lexsort((-overlap, candidate_groups))[candidate_bounds[:-1]]
    ]
    return tokens, first
