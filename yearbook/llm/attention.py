"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels are given per bag, not per instance. Each instance is encoded, gated attention learns its weight within the
bag, and the weighted mean of the encodings is scored.
"""

from typing import NamedTuple

import numpy as np

from yearbook.llm.texts import sizes_to_offsets, group_indices, positions_in_group
from yearbook.llm.training import Parameters, minimize, sigmoid


class Bags(NamedTuple):
    """Non-empty bags of instances, where bag ``i`` is ``instances[bounds[i]:bounds[i + 1]]``."""

    instances: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        offsets = sizes_to_offsets(np.diff(self.bounds)[indices])
        return Bags(
            self.instances[
                self.bounds[indices][group_indices(offsets)]
                + positions_in_group(offsets)
            ],
            offsets,
        )


class Activations(NamedTuple):
    """Activations of one forward pass. The first four fields are per instance, the last two per bag."""

    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(params: Parameters, bags: Bags) -> Activations:
    """Run a forward pass, scoring each bag from 0 to 1. Attention weights sum to 1 within each bag."""
    starts = bags.bounds[:-1]
    bag_ids = group_indices(bags.bounds)
    encodings = np.tanh(bags.instances @ params["encoder"] + params["encoder_bias"])
    content = np.tanh(encodings @ params["content"])
    gate = sigmoid(encodings @ params["gate"])
    logits = (content * gate) @ params["attention"]
    attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encodings, starts)
    return Activations(
        encodings,
        content,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ params["head"] + params["bias"]),
    )


def gradient(params: Parameters, bags: Bags, labels: np.ndarray) -> Parameters:
    """Compute the gradient of the mean cross-entropy between bag scores and labels."""
    encodings, content, gate, attention, pooled, scores = forward(params, bags)
    bag_ids = group_indices(bags.bounds)
    errors = (scores - labels) / len(labels)
    weighted_errors = errors[bag_ids] * attention
    d_logits = weighted_errors * ((encodings - pooled[bag_ids]) @ params["head"])
    d_product = np.outer(d_logits, params["attention"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoding = (
        np.outer(weighted_errors, params["head"])
        + d_content @ params["content"].T
        + d_gate @ params["gate"].T
    )
    d_preactivation = d_encoding * (1 - encodings**2)
    return {
        "encoder": bags.instances.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": encodings.T @ d_content,
        "gate": encodings.T @ d_gate,
        "attention": (content * gate).T @ d_logits,
        "head": pooled.T @ errors,
        "bias": errors.sum(keepdims=True),
    }


def fit_network(
    bags: Bags,
    labels: np.ndarray,
    hidden_size: int = 32,
    steps: int = 1200,
    batch_size: int = 64,
    seed: int = 0,
) -> Parameters:
    """Train the encoder, gate and head jointly. With no training bags, every score is 0.5."""
    rng = np.random.default_rng(seed)
    input_size = bags.instances.shape[1]
    initial_params = {
        "encoder": rng.normal(0, 0.1, (input_size, hidden_size)),
        "encoder_bias": np.zeros(hidden_size),
        "content": rng.normal(0, hidden_size**-0.5, (hidden_size, hidden_size // 2)),
        "gate": rng.normal(0, hidden_size**-0.5, (hidden_size, hidden_size // 2)),
        "attention": np.zeros(hidden_size // 2),
        "head": np.zeros(hidden_size),
        "bias": np.zeros(1),
    }

    def compute_batch_gradient(params: Parameters) -> Parameters:
        indices = rng.integers(len(labels), size=batch_size)
        return gradient(params, bags.take(indices), labels[indices])

    # Leave the gate unregularized: it learns late, from small gradients, and a penalty would shrink it to zero first.
    penalties = dict.fromkeys(("encoder", "head"), 1e-4)
    return minimize(
        initial_params,
        compute_batch_gradient,
        steps if len(labels) else 0,
        rate=0.02,
        penalties=penalties,
    )
