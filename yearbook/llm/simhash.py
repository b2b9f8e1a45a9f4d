"""Near-duplicate detection using SimHash (Charikar, 2002) and pivot-based filtering.

Each fingerprint gets a vector of Hamming distances to fixed reference fingerprints (pivots). By the triangle
inequality, the largest difference between two vectors is a lower bound on the distance between their fingerprints.
Pairs whose bound exceeds the threshold are pruned, and the remaining candidates are verified by exact distance.

Pivot distances concentrate around 32, so they make poor partition keys. Partitioning uses the pigeonhole principle
instead: with bits split into ``d + 1`` groups, two fingerprints at most ``d`` bits apart match on a whole group.
Oversized cells (buckets of candidate fingerprints) are split recursively on the bits that still vary within them.
No matches are lost, and the size of each searched cell is bounded regardless of the number of near duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    sequence,
    shiftleft,
    struct,
    transform,
)

from yearbook.llm.tables import stage_to_disk, unpack_row_struct
from yearbook.llm.texts import (
    TextBatch,
    sizes_to_offsets,
    document_key,
    flatten_bytes,
    map_text_batches,
    group_indices,
    positions_in_group,
    mix64,
    split_words,
)
from yearbook.operators.components import connected_components
from yearbook.operators.skew import lookup_join, force_repartition
from yearbook.storage.folders import ScratchDirectory

BITS = 64
_CELL_KEY = ["mask", "value"]
_ROWS_PER_CHUNK = 64


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate detector. ``pivots`` and ``cell_size`` affect only performance, not results."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    pivots: int = 24
    cell_size: int = 2048

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.pivots) < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words and pivots must be positive, and max_distance must not be negative"
            )
        if self.cell_size < 2**self.max_distance:
            raise ValueError(
                "cell_size must be at least 2 ** max_distance, or a cell might never split"
            )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Compute the 64-bit SimHash: a bit is set if it is set in more than half of the XXH64 shingle hashes.

        A shingle is ``shingle_words`` consecutive words, space-joined and ASCII-lowercased. Duplicate shingles count.
        A shorter text forms a single shingle. A text that is null or has no words gets fingerprint 0.
        """
        return map_text_batches(self._fingerprints, "bigint", text)

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

        Documents with no words are matched like any others, and duplicate rows are preserved. ``component_id`` is
        null only if every id in the component is null. Empty input returns no rows, and other columns are
        ignored.
        """
        members = self._with_leaders(documents)
        return members.select(
            "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per component, choosing one with the smallest id and preserving all columns."""
        leaders = (
            self._with_leaders(documents)
            .filter(col("key") == col("leader"))
            .select("key")
            .distinct()
        )
        keyed = documents.select(document_key().alias("key"), struct("*").alias("row"))
        return unpack_row_struct(
            keyed.dropDuplicates(["key"]).join(leaders, "key", "left_semi")
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (``low``, ``high``) with the same connected components as all pairs within ``max_distance``.

        ``fingerprints`` must have a non-null ``fingerprint`` column. Each cell emits fewer edges than it has members.
        """
        with ScratchDirectory(fingerprints.sparkSession) as scratch:
            cells = reduce(
                DataFrame.unionByName, self._bounded_cells(fingerprints, scratch)
            )
            return stage_to_disk(
                cells.mapInArrow(self._link_cells, "low bigint, high bigint").distinct()
            )

    def _fingerprints(self, texts: TextBatch) -> pa.Array:
        words = split_words(texts)
        word_bytes, word_offsets = flatten_bytes(words.contents())
        normalized = np.insert(word_bytes, word_offsets[1:], 0x20).tobytes().lower()
        word_starts = word_offsets + np.arange(len(word_offsets))

        n_words = np.diff(words.bounds)
        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        offsets = sizes_to_offsets(n_shingles)
        text_indices = group_indices(offsets)
        shingle_starts = words.bounds[text_indices] + positions_in_group(offsets)
        shingle_ends = np.minimum(
            shingle_starts + self.shingle_words, words.bounds[text_indices + 1]
        )
        spans = map(
            slice,
            word_starts[shingle_starts].tolist(),
            (word_starts[shingle_ends] - 1).tolist(),
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(normalized.__getitem__, spans),
                repeat(self.seed),
            ),
            "<u8",
        )

        # Building a histogram of each hash byte is much cheaper than counting individual bits.
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        bit_counts = np.hstack(
            [
                np.bincount(
                    text_indices * 256 + byte, minlength=256 * len(texts)
                ).reshape(-1, 256)
                @ byte_to_bits
                for byte in hashes.view(np.uint8).reshape(-1, 8).T
            ]
        )
        return pa.array(
            np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
            .view("<i8")
            .ravel()
        )

    def _with_leaders(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``fingerprint`` and ``leader`` (the key of its component's representative)."""
        fingerprinted = stage_to_disk(
            documents.select(
                document_key().alias("key"), self.fingerprint().alias("fingerprint")
            )
        )
        sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
        distinct_fingerprints = stage_to_disk(
            fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
        )
        components = connected_components(self.links(distinct_fingerprints)).toDF(
            "fingerprint", "component"
        )
        labelled = distinct_fingerprints.join(components, "fingerprint", "left")
        labelled = labelled.withColumn(
            "component", coalesce("component", "fingerprint")
        )
        leaders = labelled.groupBy("component").agg(
            F.min("rank")["key"].alias("leader")
        )
        leader_by_fingerprint = lookup_join(labelled, leaders, "component").select(
            "fingerprint", "leader"
        )
        return lookup_join(fingerprinted, leader_by_fingerprint, "fingerprint")

    def _bounded_cells(
        self, fingerprints: DataFrame, scratch: ScratchDirectory
    ) -> Iterator[DataFrame]:
        """Yield one DataFrame per split level with the ``members`` of each cell that fits within ``cell_size``.

        A cell's members are distinct fingerprints for which ``fingerprint & mask`` equals the cell's ``value``.
        """
        zero = lit(0).cast("bigint")
        members = fingerprints.select("fingerprint", zero.alias("mask"))
        while True:
            members = members.distinct().withColumn(
                "value", col("fingerprint").bitwiseAND(col("mask"))
            )
            members = stage_to_disk(members, scratch)
            varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
            cells = members.groupBy(*_CELL_KEY).agg(
                count("*").alias("size"), varying_bits.alias("varying")
            )
            cells = stage_to_disk(cells.filter(col("size") > 1), scratch)

            searchable = lookup_join(
                members,
                cells.filter(col("size") <= self.cell_size),
                _CELL_KEY,
                "left_semi",
            )
            yield force_repartition(searchable, *_CELL_KEY).groupBy(*_CELL_KEY).agg(
                collect_list("fingerprint").alias("members")
            )

            oversized = cells.filter(col("size") > self.cell_size)
            if oversized.isEmpty():
                return
            to_split = lookup_join(
                members,
                oversized.withColumn("groups", self._bit_groups("varying")),
                _CELL_KEY,
            )
            exploded = to_split.select(
                "fingerprint", "mask", explode("groups").alias("group")
            )
            members = exploded.select(
                "fingerprint", col("mask").bitwiseOR(col("group")).alias("mask")
            )

    def _bit_groups(self, bits_col: str) -> Column:
        """Distribute the set bits round-robin across ``max_distance + 1`` masks."""
        n_groups = self.max_distance + 1
        zero = lit(0).cast("bigint")
        single_bit_masks = array(*(shiftleft(zero + 1, bit) for bit in range(BITS)))
        set_bits = F.filter(
            single_bit_masks, lambda bit: bit.bitwiseAND(col(bits_col)) != 0
        )
        return transform(
            sequence(lit(0), lit(n_groups - 1)),
            lambda group: aggregate(
                F.filter(set_bits, lambda _, i: i % n_groups == group),
                zero,
                lambda mask, bit: mask.bitwiseOR(bit),
            ),
        )

    def _link_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit edges linking each member to the smallest member of its connected component within the cell."""
        pivots = mix64(np.arange(1, self.pivots + 1, dtype=np.uint64))
        for batch in batches:
            lows, highs = [], []
            for cell in batch["members"]:
                members = np.sort(cell.values.to_numpy())
                roots = np.arange(len(members))
                for left, right in find_close_pairs(
                    members.view(np.uint64), pivots, self.max_distance
                ):
                    _union_pairs(roots, left, right)
                is_linked = roots != np.arange(len(members))
                lows.append(members[roots[is_linked]])
                highs.append(members[is_linked])
            if lows:
                yield pa.record_batch(
                    {"low": np.concatenate(lows), "high": np.concatenate(highs)}
                )


def find_close_pairs(
    fingerprints: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of ``fingerprints`` within ``max_distance`` in chunks, each pair exactly once."""
    distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    order = np.argsort(distances[0], kind="stable")
    distances = np.ascontiguousarray(distances[:, order])
    for start in range(0, len(fingerprints), _ROWS_PER_CHUNK):
        chunk = distances[:, start : start + _ROWS_PER_CHUNK]
        # Entries are sorted by distance to the first pivot, so everything past this index can be pruned.
        end = np.searchsorted(distances[0], int(chunk[0, -1]) + max_distance, "right")
        lower_bounds = np.abs(chunk[:, :, None] - distances[:, None, start:end]).max(
            axis=0
        )
        left, right = np.nonzero(lower_bounds <= max_distance)
        left, right = (
            order[start + left[left < right]],
            order[start + right[left < right]],
        )
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find). ``roots`` maps each member to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
