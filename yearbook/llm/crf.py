"""Batched linear-chain conditional random fields (Lafferty, McCallum and Pereira, 2001).

``emissions[token, label]`` scores a label for a token. ``transitions[previous, current]`` scores a pair of consecutive
labels, and its extra last row holds the start scores.
"""

import numpy as np

from yearbook.llm.texts import sizes_to_offsets, group_indices, positions_in_group


class PackedSequences:
    """Token sequences in time-major order: all first tokens, then all second tokens, longest sequence first.

    The sequences active at each time step are a prefix of those at the previous step, so each step takes only a few
    slice operations and needs no padding.
    """

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        step_offsets = sizes_to_offsets(batch_sizes)
        self.order = offsets[
            longest_first[positions_in_group(step_offsets)]
        ] + group_indices(step_offsets)
        starts = step_offsets.tolist()
        counts = batch_sizes.tolist()
        self.first = slice(0, counts[0] if counts else 0)
        # Slices of the current tokens and their predecessors, for each time step after the first.
        self.steps = [
            (slice(start, start + count), slice(prev_start, prev_start + count))
            for prev_start, start, count in zip(starts, starts[1:], counts[1:])
        ]

    def restore(self, packed: np.ndarray) -> np.ndarray:
        """Restore packed rows to the original token order."""
        restored = np.empty_like(packed)
        restored[self.order] = packed
        return restored


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> np.ndarray:
    """Return each token's label on the highest-scoring path through its sequence."""
    pair_scores = transitions[:-1]
    scores = np.ascontiguousarray(emissions[sequences.order].T)
    scores[:, sequences.first] += transitions[-1][:, None]
    for curr, prev in sequences.steps:
        best_incoming = (scores[:, None, prev] + pair_scores[:, :, None]).max(axis=0)
        # Only score differences matter, so keep the values small to preserve precision on long sequences.
        scores[:, curr] += best_incoming - best_incoming[0]

    scores = np.ascontiguousarray(scores.T)
    incoming_scores = np.ascontiguousarray(pair_scores.T)
    labels = scores.argmax(axis=1)
    for curr, prev in reversed(sequences.steps):
        labels[prev] = (scores[prev] + incoming_scores[labels[curr]]).argmax(axis=1)
    return sequences.restore(labels)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    emission_weights = np.exp(emissions - emissions.max(axis=1, keepdims=True))[
        sequences.order
    ]
    transition_weights = np.exp(transitions[:-1])
    forward = emission_weights.copy()
    normalizers = np.ones((len(emission_weights), 1))
    forward[sequences.first] *= np.exp(transitions[-1])
    forward[sequences.first] /= forward[sequences.first].sum(axis=1, keepdims=True)
    for curr, prev in sequences.steps:
        forward[curr] *= forward[prev] @ transition_weights
        normalizers[curr] = forward[curr].sum(axis=1, keepdims=True)
        forward[curr] /= normalizers[curr]

    backward = np.ones_like(emission_weights)
    expected_counts = np.zeros_like(transitions)
    for curr, prev in reversed(sequences.steps):
        weighted_backward = emission_weights[curr] * backward[curr] / normalizers[curr]
        backward[prev] = weighted_backward @ transition_weights.T
        expected_counts[:-1] += transition_weights * (
            forward[prev].T @ weighted_backward
        )
    marginals = forward * backward
    expected_counts[-1] = marginals[sequences.first].sum(axis=0)
    return sequences.restore(marginals), expected_counts
