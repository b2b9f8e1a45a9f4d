"""Document quality classifier based on multiple-instance learning over passages.

Each document is a bag of passages, with labels at the document level only. Gated attention pooling lets a single
low-quality passage reject a long document that mean pooling would accept.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from yearbook.llm.attention import Bags, fit_network, forward
from yearbook.llm.statistics import (
    CHARACTER_CLASSES,
    count_character_classes,
    in_repeated_trigram,
    mark_duplicates_in_group,
)
from yearbook.llm.texts import (
    TextBatch,
    to_binary_array,
    sizes_to_offsets,
    count_per_group,
    flatten_bytes,
    dictionary_encode,
    map_text_batches,
    group_indices,
    positions_in_group,
    mix64,
    to_struct_array,
    split_words,
)
from yearbook.llm.training import Parameters, sample_training_documents

WORD_BUCKETS = 128
LONG_WORD_BYTES = 12
_NUM_REPETITION_FEATURES = 3
NUM_PASSAGE_FEATURES = (
    len(CHARACTER_CLASSES)
    + LONG_WORD_BYTES
    + WORD_BUCKETS
    + _NUM_REPETITION_FEATURES
    + 1
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier that labels documents scoring at least ``threshold`` as high quality."""

    network: Parameters
    passage_words: int
    threshold: float

    def report(self, documents: DataFrame) -> DataFrame:
        """Return each document's id, ``score`` (0 to 1) and ``predicted`` label (1 for high quality, else 0).

        ``n_passages``, ``top_passage`` (zero-based) and ``top_attention`` summarize the attention weights; ties go to
        the first passage. A text that is null or has no words is scored as one empty passage. Duplicate rows and null
        ids each produce a row, empty input returns no rows, and other columns are ignored.
        """
        return documents.select("doc_id", self.verdict().alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows predicted to be high quality, preserving all columns."""
        return documents.filter(self.verdict()["predicted"] == 1)

    def verdict(self, text: Column | str = "text") -> Column:
        """Return the ``report`` columns, excluding the id, as a struct. The result depends only on the text."""
        result_type = "score double, predicted int, n_passages bigint, top_passage bigint, top_attention double"
        return map_text_batches(self._score, result_type, text)

    def _score(self, texts: TextBatch) -> pa.Array:
        bags = extract_passage_features(texts, self.passage_words)
        result = forward(self.network, bags)
        top_indices = np.lexsort((-result.attention, group_indices(bags.bounds)))[
            bags.bounds[:-1]
        ]
        # Round off floating-point error, which varies with the matrix shape and thus with the rest of the batch.
        scores = result.scores.round(9)
        return to_struct_array(
            score=scores,
            predicted=(scores >= self.threshold).astype(np.int32),
            n_passages=np.diff(bags.bounds),
            top_passage=top_indices - bags.bounds[:-1],
            top_attention=result.attention[top_indices].round(9),
        )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 6_000,
    max_passages: int = 32,
    passage_words: int = 64,
    threshold: float = 0.3,
) -> QualityClassifier:
    """Train on up to ``max_documents`` labelled documents, using up to ``max_passages`` evenly spaced passages of each.

    These limits bound the training data collected to the driver; scoring always uses every passage. ``labels`` must
    contain ``doc_id`` and ``label_col``, where 1 means high quality. With no usable labels, every score is 0.5.
    """

    def featurize(texts: TextBatch) -> pa.Array:
        bags = extract_passage_features(texts, passage_words)
        sizes = np.diff(bags.bounds)
        offsets = sizes_to_offsets(np.minimum(sizes, max_passages))
        text_indices = group_indices(offsets)
        sampled_indices = (
            bags.bounds[text_indices]
            + positions_in_group(offsets)
            * sizes[text_indices]
            // np.diff(offsets)[text_indices]
        )
        return to_binary_array(
            bags.instances[sampled_indices].astype(np.float16).ravel(),
            offsets * NUM_PASSAGE_FEATURES,
        ).cast(pa.binary())

    sample = sample_training_documents(documents, labels, label_col, max_documents)
    featurized = sample.select(
        "draw", "label", map_text_batches(featurize, "binary", "text").alias("bag")
    )
    table = featurized.toArrow().sort_by("draw")
    data, offsets = flatten_bytes(table["bag"].combine_chunks())
    instances = data.view(np.float16).reshape(-1, NUM_PASSAGE_FEATURES)
    bags = Bags(instances, offsets // (NUM_PASSAGE_FEATURES * instances.itemsize))
    return QualityClassifier(
        fit_network(bags, table["label"].to_numpy()), passage_words, threshold
    )


def extract_passage_features(texts: TextBatch, passage_words: int) -> Bags:
    """Split each text evenly into passages of at most ``passage_words`` words and compute their feature vectors.

    The features are the relative frequencies of character classes, word lengths, hashed word buckets and repeated
    words, plus the passage length.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    bag_offsets = sizes_to_offsets(np.maximum(-(-n_words // passage_words), 1))
    text_indices = group_indices(bag_offsets)
    positions = positions_in_group(bag_offsets)
    offsets = np.append(
        words.bounds[text_indices]
        + positions * n_words[text_indices] // np.diff(bag_offsets)[text_indices],
        len(words),
    )
    passage_indices = group_indices(offsets)
    sizes = np.diff(offsets)

    byte_starts = texts.bounds[text_indices]
    byte_starts[positions > 0] = words.starts[offsets[:-1][positions > 0]]
    char_counts = count_character_classes(
        texts.data, np.append(byte_starts, len(texts.data))
    )

    def passage_histograms(values: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            passage_indices * n_bins + values, minlength=len(sizes) * n_bins
        ).reshape(-1, n_bins)

    word_ids, vocabulary = dictionary_encode(words.contents())
    repetition_masks = (
        in_repeated_trigram(words, word_ids),
        mark_duplicates_in_group(passage_indices, word_ids),
        (np.diff(word_ids, prepend=-1) == 0)
        & (np.diff(passage_indices, prepend=-1) == 0),
    )
    word_counts = np.column_stack(
        [
            passage_histograms(
                np.minimum(words.ends - words.starts, LONG_WORD_BYTES) - 1,
                LONG_WORD_BYTES,
            ),
            passage_histograms(_hash_to_buckets(vocabulary)[word_ids], WORD_BUCKETS),
            *(count_per_group(mask, offsets) for mask in repetition_masks),
        ]
    )
    # The square root scales up rare classes, such as symbols, so the model can learn from them.
    char_features = np.sqrt(
        char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
    )
    word_features = word_counts / np.maximum(sizes, 1)[:, None]
    return Bags(
        np.column_stack([char_features, word_features, sizes / passage_words]),
        bag_offsets,
    )


def _hash_to_buckets(vocabulary: pa.Array) -> np.ndarray:
    """Assign each word to a bucket by hashing its bytes and their positions."""
    data, offsets = flatten_bytes(vocabulary)
    hashes = np.add.reduceat(
        mix64((positions_in_group(offsets) * 256 + data).astype(np.uint64)),
        offsets[:-1],
    )
    return (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
