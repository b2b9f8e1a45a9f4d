"""Document fingerprinting and positional matching based on closed syncmers (Edgar, 2021).

A k-mer is a substring of ``k`` characters. It is a closed syncmer if its first or last s-mer (substring of ``s``
characters) has the minimum hash of all its s-mers. Selection depends only on the k-mer itself, so a passage produces
the same anchors in any document and at any position. About 2 in every ``k - s + 1`` k-mers are selected, and two
texts with a common substring of ``2k - s - 1`` characters are guaranteed to share an anchor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, array_size, array_union, when

from yearbook.llm.texts import (
    TextBatch,
    to_binary_array,
    sizes_to_offsets,
    nondeterministic_arrow_udf,
    list_offsets,
    to_list_array,
    map_text_batches,
    group_indices,
    mix64,
    to_struct_array,
)

FINGERPRINT_SCHEMA = "positions array<int>, hashes array<bigint>, n_chars int"
PASSAGES_SCHEMA = "array<struct<left_start: int, right_start: int, length: int>>"

_HASH_BASE = 0x9E3779B97F4A7C15
_PAIRS_PER_CHUNK = 256


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer fingerprinter. ``k`` is the anchor (k-mer) length and ``s`` the s-mer length, in code points."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and smaller than k")

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the ``positions`` and ``hashes`` of a text's anchors, in order, and its length ``n_chars``.

        Null and empty texts have no anchors. Any other text too short to contain a syncmer is hashed as one anchor.
        Long texts are never truncated, and the result does not depend on other rows or columns.
        """
        return map_text_batches(self._anchors, FINGERPRINT_SCHEMA, text)

    def shared_passages(self, left: Column | str, right: Column | str) -> Column:
        """Return the passages shared by two fingerprinted texts as ``left_start``, ``right_start`` and ``length``.

        The n-th occurrence of an anchor on the left is matched to its n-th occurrence on the right. Overlapping or
        adjacent matches with the same shift are merged into a passage. A null fingerprint has no matches.
        """

        def match_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
            chunks = (
                slice(start, start + _PAIRS_PER_CHUNK)
                for start in range(0, len(left_batch), _PAIRS_PER_CHUNK)
            )
            return pa.concat_arrays(
                [
                    self._passages(left_batch[chunk], right_batch[chunk])
                    for chunk in chunks
                ]
            )

        return nondeterministic_arrow_udf(match_batch, PASSAGES_SCHEMA)(left, right)

    def _anchors(self, texts: TextBatch) -> pa.Array:
        code_points = np.frombuffer(
            texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = np.diff(texts.bounds) - texts.count(texts.is_continuation())
        text_offsets = sizes_to_offsets(lengths)
        smer_hashes = _window_hashes(code_points, self.s)
        last_smer = self.k - self.s
        minima = _window_minima(smer_hashes, last_smer + 1)
        starts = np.flatnonzero(
            (smer_hashes[: len(minima)] == minima) | (smer_hashes[last_smer:] == minima)
        )

        text_indices = group_indices(np.searchsorted(starts, text_offsets))
        within_text = starts + self.k <= text_offsets[text_indices + 1]
        starts = starts[within_text]
        text_indices = text_indices[within_text]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, last_smer, self.s), last_smer):
            hashes = hashes * np.uint64(_HASH_BASE) + smer_hashes[starts + offset]

        bounds = np.searchsorted(starts, text_offsets)
        is_short = (np.diff(bounds) == 0) & (lengths > 0)
        short_hashes = [
            xxhash.xxh64_intdigest(text.encode())
            for text in texts.strings.filter(is_short).to_pylist()
        ]
        positions = np.insert(
            starts - text_offsets[text_indices], bounds[:-1][is_short], 0
        ).astype(np.int32)
        hashes = np.insert(
            hashes, bounds[:-1][is_short], np.array(short_hashes, np.uint64)
        ).view(np.int64)
        bounds = bounds + sizes_to_offsets(is_short)
        return to_struct_array(
            positions=to_list_array(positions, bounds),
            hashes=to_list_array(hashes, bounds),
            n_chars=lengths.astype("i4"),
        )

    def _passages(self, left: pa.Array, right: pa.Array) -> pa.Array:
        rows, left_pos, left_keys = _build_anchor_keys(left)
        _, right_pos, right_keys = _build_anchor_keys(right)
        right_indices = (
            pc.index_in(left_keys, pa.array(right_keys)).fill_null(-1).to_numpy()
        )
        matched = right_indices >= 0
        rows, left_pos, shifts = (
            rows[matched],
            left_pos[matched],
            right_pos[right_indices[matched]] - left_pos[matched],
        )
        order = np.lexsort((shifts, rows))
        rows = rows[order]
        left_pos = left_pos[order]
        shifts = shifts[order]

        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(rows) != 0) | (np.diff(shifts) != 0) | (np.diff(left_pos) > self.k)
        )
        first_anchors = np.flatnonzero(is_boundary[:-1])
        last_anchors = np.flatnonzero(is_boundary[1:])
        rows = rows[first_anchors]
        starts = left_pos[first_anchors]
        ends = np.minimum(
            left_pos[last_anchors] + self.k,
            pc.struct_field(left, "n_chars").fill_null(0).to_numpy()[rows],
        )
        passages = to_struct_array(
            left_start=starts,
            right_start=starts + shifts[first_anchors],
            length=ends - starts,
        )
        return to_list_array(
            passages.take(np.lexsort((starts, rows))),
            np.searchsorted(rows, np.arange(len(left) + 1)),
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor sets: 1 for two empty texts, null if either is null."""
    intersection_size = array_size(array_intersect(left["hashes"], right["hashes"]))
    union_size = array_size(array_union(left["hashes"], right["hashes"]))
    return when(left["n_chars"].cast("bigint") + right["n_chars"] == 0, 1.0).otherwise(
        intersection_size / union_size
    )


def serialize_fingerprint(fingerprint: Column | str) -> Column:
    """Serialize a fingerprint for storage as a 4-byte position and an 8-byte hash per anchor, both little-endian."""

    def pack(fingerprints: pa.Array) -> pa.Array:
        bounds, positions, hashes = _flatten_anchors(fingerprints)
        anchors = np.rec.fromarrays([positions, hashes], formats=["<i4", "<u8"])
        return to_binary_array(
            anchors.view(np.uint8, np.ndarray), bounds * anchors.itemsize
        ).cast(pa.binary())

    return nondeterministic_arrow_udf(pack, "binary")(fingerprint)


def _window_hashes(code_points: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` code points."""
    n_windows = max(len(code_points) - width + 1, 0)
    hashes = np.ones(n_windows, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(_HASH_BASE)
        hashes += code_points[offset : offset + n_windows]
    return mix64(hashes)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _flatten_anchors(
    fingerprints: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    positions, hashes = (
        pc.struct_field(fingerprints, name) for name in ("positions", "hashes")
    )
    return (
        list_offsets(hashes),
        positions.flatten().to_numpy(),
        hashes.flatten().to_numpy().view(np.uint64),
    )


def _build_anchor_keys(
    fingerprints: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's row index, position and join key, which combines its row, hash and occurrence number."""
    bounds, positions, hashes = _flatten_anchors(fingerprints)
    rows = group_indices(bounds)
    keys = mix64(hashes + rows.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    keys[order] += (
        np.arange(len(keys)) - np.searchsorted(sorted_keys, sorted_keys)
    ).astype(np.uint64)
    return rows, positions, keys
