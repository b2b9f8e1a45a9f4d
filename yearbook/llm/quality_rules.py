"""Quality filtering with two fixed thresholds and gradient-boosted trees trained on document statistics.

Monotonic constraints ensure that more symbols, uppercase text, exclamations or repetition never raise a document's
score, regardless of the training data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from yearbook.llm.boosting import Booster, Forest
from yearbook.llm.statistics import document_counts
from yearbook.llm.texts import (
    TextBatch,
    to_list_array,
    map_text_batches,
    to_struct_array,
)
from yearbook.llm.training import sample_training_documents

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Each feature is (numerator, denominator, monotonic constraint). With -1, a higher ratio can only lower the score.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echo_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("upper", "word_chars", -1),
    ("outcry", "n_words", -1),
    ("other", "word_chars", -1),
    ("lower", "word_chars", 0),
    ("digit", "word_chars", 0),
    ("stop", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)


@dataclass(frozen=True)
class QualityRules:
    """A filter that keeps documents that pass both fixed thresholds and score at least ``min_score``."""

    forest: Forest
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    def report(self, documents: DataFrame) -> DataFrame:
        """Return each document's id, ``REPORTED_COUNTS``, whether it failed a fixed threshold, ``kept`` and ``score``.

        Null or empty texts have all-zero counts and fail; long texts are not truncated. Duplicate rows and null ids
        each produce a row, empty input returns no rows, and other columns are ignored.
        """
        return documents.select("doc_id", self.verdict().alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows that pass the quality rules, preserving all columns."""
        return documents.filter(self.verdict()["kept"])

    def verdict(self, text: Column | str = "text") -> Column:
        """Return the ``report`` columns, excluding the id, as a struct."""
        count_fields = ", ".join(f"{name} bigint" for name in REPORTED_COUNTS)
        return map_text_batches(
            self._judge,
            f"{count_fields}, base_failed boolean, kept boolean, score double",
            text,
        )

    def _judge(self, texts: TextBatch) -> pa.Array:
        counts = document_counts(texts)
        failed = counts["n_words"] < self.min_words
        failed |= (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        score = self.forest.probabilities(_build_feature_matrix(counts))
        reported = {name: counts[name] for name in REPORTED_COUNTS}
        return to_struct_array(
            **reported,
            base_failed=failed,
            kept=~failed & (score >= self.min_score),
            score=score,
        )


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 10_000,
    booster: Booster = Booster(),
) -> QualityRules:
    """Train the trees on up to ``max_documents`` labelled documents, collecting features rather than text.

    ``labels`` must contain ``doc_id`` and ``label_col``, where 1 means high quality. With no usable labels, only the
    fixed thresholds reject documents.
    """

    def featurize(texts: TextBatch) -> pa.Array:
        return to_list_array(
            _build_feature_matrix(document_counts(texts)).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )

    sample = sample_training_documents(documents, labels, label_col, max_documents)
    table = sample.select(
        "draw",
        "label",
        map_text_batches(featurize, "array<double>", "text").alias("features"),
    ).toArrow()
    table = table.sort_by("draw")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return QualityRules(
        booster.fit(
            features,
            table["label"].to_numpy(),
            [constraint for *_, constraint in FEATURES],
        )
    )


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )
