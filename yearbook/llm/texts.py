"""Texts stored as flat NumPy buffers for vectorized processing of document batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

# Intermediate arrays are tens of times larger than the input text. This batch size keeps them cache-friendly.
BATCH_BYTES = 1 << 20
BATCH_TEXTS = 4096


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and ensure the text is valid UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def document_key() -> Column:
    """Return a non-null join key that matches only rows with the same ID and text."""
    # Keep the fields nullable to match keys read from disk. Otherwise a join adds a cast, causing an extra shuffle.
    return struct(
        "doc_id", when(col("text").isNotNull(), xxhash64("text")).alias("text_hash")
    )


class TextBatch:
    """A batch of texts: ``data`` holds their UTF-8 bytes, and text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, strings: pa.Array) -> None:
        self.strings = strings
        self.data, self.bounds = flatten_bytes(strings)

    def __len__(self) -> int:
        return len(self.strings)

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``byte_mask`` in each text."""
        return count_per_group(byte_mask, self.bounds)

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def is_continuation(self) -> np.ndarray:
        """Return a mask of UTF-8 continuation bytes."""
        return (self.data & 0xC0) == 0x80

    def cut_between_lines(self) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Split the texts at line boundaries into chunks of up to roughly ``BATCH_BYTES``, unless a line is longer.

        Returns the chunks, the index of each chunk's source text, and its code point offset within that text.
        """
        line_ends = np.append(np.flatnonzero(self.data == 0x0A) + 1, len(self.data))
        target_offsets = np.arange(BATCH_BYTES, len(self.data), BATCH_BYTES)
        chunk_bounds = np.union1d(
            self.bounds, line_ends[np.searchsorted(line_ends, target_offsets)]
        )
        text_indices = np.searchsorted(self.bounds, chunk_bounds[:-1], "right") - 1
        char_offsets = chunk_bounds - sizes_to_offsets(
            count_per_group(self.is_continuation(), chunk_bounds)
        )
        offsets_in_text = (
            char_offsets[:-1]
            - char_offsets[np.searchsorted(chunk_bounds, self.bounds[text_indices])]
        )
        return (
            to_binary_array(self.data, chunk_bounds),
            pa.array(text_indices),
            pa.array(offsets_in_text),
        )


class TextSegments:
    """The maximal runs of non-separator bytes in each text, such as words or lines.

    Segment ``j`` is ``data[starts[j]:ends[j]]`` and belongs to text ``owners[j]``. Text ``i`` has the segments from
    ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: TextBatch, is_separator: np.ndarray) -> None:
        is_boundary = np.zeros(len(is_separator) + 1, bool)
        is_boundary[texts.bounds] = True
        is_boundary[1:-1] |= is_separator[1:] != is_separator[:-1]
        self.data = texts.data
        self.starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
        self.ends = np.flatnonzero(is_boundary[1:] & ~is_separator) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.owners = group_indices(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def contents(self) -> pa.Array:
        """Return the bytes of each segment."""
        return byte_slices(self.data, self.starts, self.ends)


def split_words(texts: TextBatch) -> TextSegments:
    """Split the texts into words on ASCII whitespace."""
    return TextSegments(texts, texts.is_space())


def map_text_batches(
    func: Callable[[TextBatch], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column in size-limited batches. An oversized text gets its own batch."""

    def apply(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for (texts,) in iter_text_batches(strings)]
        )

    return nondeterministic_arrow_udf(apply, return_type)(sanitize_text(text))


def iter_text_batches(strings: pa.Array, *aligned_arrays: pa.Array) -> Iterator[tuple]:
    """Yield size-limited ``TextBatch`` objects, each with the corresponding rows of ``aligned_arrays``."""
    _, bounds = flatten_bytes(strings)
    start = 0
    while start < len(strings):
        rows_within_limit = (
            np.searchsorted(bounds, bounds[start] + BATCH_BYTES, "right") - 1 - start
        )
        size = int(np.clip(rows_within_limit, 1, BATCH_TEXTS))
        yield TextBatch(strings.slice(start, size)), *(
            values.slice(start, size) for values in aligned_arrays
        )
        start += size


def nondeterministic_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic so Spark won't duplicate it in downstream filters and projections."""
    return arrow_udf(func, return_type).asNondeterministic()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting ``data`` at ``bounds``, given in elements rather than bytes."""
    offsets = bounds.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the ``data[start:end]`` slices as a binary array. The slices must be sorted and non-overlapping."""
    with_gaps = to_binary_array(
        data, np.append(np.column_stack([starts, ends]).ravel(), len(data))
    )
    return with_gaps.take(np.arange(0, 2 * len(starts), 2))


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets that delimit each list in the flattened values. Null lists are treated as empty."""
    return sizes_to_offsets(pc.list_value_length(values).fill_null(0).to_numpy())


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary index of each value, and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_group(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its group."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def count_per_group(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the elements selected by ``mask`` in each group."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
