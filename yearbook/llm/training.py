"""Training utilities shared by the small models: a train/holdout split, size-limited sampling and an optimizer."""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from yearbook.llm.tables import stage_to_disk

FOLDS = 5

Parameters = dict[str, np.ndarray]


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, i.e. the CRC-32 of its ID is divisible by five.

    Null IDs are held out because they cannot be joined to a label.
    """
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return coalesce(crc32(doc_id.cast("string")) % FOLDS == 0, lit(True))


def sample_training_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` training documents with their ``text``, ``label`` and ``draw`` (the sort key).

    Sampling uses a hash of the ID, so it is independent of partitioning. Held-out documents and labels other than
    0 and 1 are excluded. Multiple labels for a document are averaged, and documents are deduplicated by ID.
    """
    label = col(label_col).cast("double")
    train_labels = (
        labels.filter(~is_held_out() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
    )
    sampled_labels = (
        train_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_documents)
    )
    sample_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return stage_to_disk(
        sample_df.groupBy("doc_id", "draw", "label").agg(F.max("text").alias("text"))
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * values))


def minimize(
    parameters: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
    penalties: Mapping[str, float],
) -> Parameters:
    """Run Adam (Kingma and Ba, 2015) in place, with per-parameter L2 ``penalties`` and linear learning rate decay."""
    first_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    second_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    for step in range(1, steps + 1):
        step_size = rate * (1 - (step - 1) / steps) / (1 - 0.9**step) ** 0.5
        for name, grad in gradient_fn(parameters).items():
            grad = grad + penalties.get(name, 0) * parameters[name]
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.1 * (grad**2 - second_moments[name])
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return parameters
