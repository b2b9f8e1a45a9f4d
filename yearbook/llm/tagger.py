"""Span tagging with a linear-chain conditional random field (CRF) over word shapes, using one sequence per line.

A word shape keeps punctuation, maps each digit to ``9``, and collapses runs of uppercase or other letters to ``A``
or ``a``: ``(020)`` becomes ``(999)`` and ``O'Neil,`` becomes ``A'Aa,``. The only lexical features are a short list of
cue words, such as titles, selected from the training data, so the tagger generalizes to unseen vocabulary.
"""

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from yearbook.llm.crf import PackedSequences, forward_backward, viterbi
from yearbook.llm.texts import (
    TextBatch,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    iter_text_batches,
    dictionary_encode,
    sanitize_text,
    split_words,
)
from yearbook.llm.training import Parameters, minimize

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

Span = tuple[str, int, int]

# Context window: a word's label depends on the words at these relative offsets within the same line.
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

# BIO encoding: label 0 is outside any span. Kind k (zero-based) has begin label 2k + 1 and inside label 2k + 2.
_OUTSIDE_LABEL = 0

# Margin by which each true label must outscore the others in training (softmax-margin; Gimpel and Smith, 2010).
_MARGIN = 5

# Limits memory use: code and other noisy text have nearly one form per word, and each form's features take kilobytes.
_FORMS_PER_CHUNK = 1024

_PUNCTUATION = string.punctuation.encode()
_LEADING_PUNCTUATION = _PUNCTUATION.translate(None, b"+(")


class _Tokens:
    """The dictionary-encoded words and line boundaries of a text batch."""

    def __init__(self, texts: TextBatch) -> None:
        self.words = split_words(texts)
        self.numbers, self.vocabulary = dictionary_encode(self.words.contents())
        line_starts = np.searchsorted(
            self.words.starts, np.flatnonzero(texts.data == 0x0A)
        )
        self.lines = np.union1d(line_starts, self.words.bounds)

    def bare_words(self) -> pa.Array:
        """Return the vocabulary lowercased and stripped of leading and trailing punctuation."""
        return pc.ascii_lower(
            pc.ascii_trim(self.vocabulary.cast(pa.large_string()), string.punctuation)
        )

    def forms(
        self, cues: tuple[str, ...]
    ) -> tuple[list[np.ndarray], Iterator[list[bytes]]]:
        """Return the form ID at each context offset from each word, and the features of each form.

        A form is a word shape plus an optional cue word. The last form is padding for positions outside the line.
        """
        shape_ids, shapes = dictionary_encode(_word_shapes(self.vocabulary))
        cue_ids = (
            pc.index_in(self.bare_words(), pa.array(cues, pa.large_string()))
            .fill_null(len(cues))
            .to_numpy()
        )
        form_ids, forms = dictionary_encode(shape_ids * (len(cues) + 1) + cue_ids)
        cue_features = [*([b"cue " + cue.encode()] for cue in cues), []]
        shape_cue_pairs = (
            divmod(form, len(cue_features)) for form in forms.to_pylist()
        )
        features = (
            _shape_features(shapes[shape].as_py()) + cue_features[cue]
            for shape, cue in shape_cue_pairs
        )

        pad_width = max(map(abs, _CONTEXT_OFFSETS))
        line_lengths = np.diff(self.lines)
        positions = np.arange(len(self.words)) + pad_width * np.repeat(
            np.arange(1, len(self.lines)), line_lengths
        )
        padded = np.full(len(self.words) + pad_width * len(self.lines), len(forms))
        padded[positions] = form_ids[self.numbers]
        return [padded[positions + offset] for offset in _CONTEXT_OFFSETS], chain(
            features, [[b"beyond"]]
        )


@dataclass(frozen=True)
class SpanTagger:
    """A fitted span tagger. The CRF emission scores are sums of ``weights[context offset, feature, label]``."""

    kinds: tuple[str, ...]
    cues: tuple[str, ...]
    features: dict[bytes, int]
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: TextBatch) -> dict[int, list[Span]]:
        """Return ``(kind, start, end)`` spans in code points, keyed by text index. Texts without spans are omitted.

        Spans exclude surrounding punctuation. Lines are independent, so long texts are tagged in chunks and memory
        use grows only with the longest line.
        """
        spans_by_text: dict[int, list[Span]] = {}
        for chunks, text_indices, offsets in iter_text_batches(
            *texts.cut_between_lines()
        ):
            text_indices = text_indices.to_pylist()
            offsets = offsets.to_pylist()
            for i, (kind, start, end) in self._tag(chunks):
                spans_by_text.setdefault(text_indices[i], []).append(
                    (kind, offsets[i] + start, offsets[i] + end)
                )
        return spans_by_text

    def _tag(self, texts: TextBatch) -> Iterator[tuple[int, Span]]:
        tokens = _Tokens(texts)
        context, form_features = tokens.forms(self.cues)
        chunks = iter(lambda: list(islice(form_features, _FORMS_PER_CHUNK)), [])
        form_scores = np.concatenate(
            [
                _build_feature_matrix(chunk, self.features) @ self.weights
                for chunk in chunks
            ],
            axis=1,
        )
        labels = viterbi(
            _emission_scores(form_scores, context),
            self.transitions,
            PackedSequences(tokens.lines),
        )

        kinds = (labels + 1) // 2
        continues = np.append(
            (labels % 2 == 0) & (np.diff(kinds, prepend=-1) == 0), False
        )
        continues[tokens.lines] = False
        first_words = np.flatnonzero((kinds > 0) & ~continues[:-1])
        last_words = np.flatnonzero((kinds > 0) & ~continues[1:])

        continuation_offsets = np.flatnonzero(texts.is_continuation())
        for first, last in zip(first_words, last_words, strict=True):
            text_index = tokens.words.owners[first]
            start = tokens.words.starts[first]
            end = tokens.words.ends[last]
            content = texts.data[start:end].tobytes().rstrip(_PUNCTUATION)
            end = start + len(content)
            byte_offsets = np.array(
                [
                    texts.bounds[text_index],
                    end - len(content.lstrip(_LEADING_PUNCTUATION)),
                    end,
                ]
            )
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).tolist()
            if start < end:
                yield int(text_index), (
                    self.kinds[kinds[first] - 1],
                    start - text_start,
                    end - text_start,
                )


def fit_tagger(
    examples: DataFrame,
    max_examples: int = 20_000,
    max_chars: int = 2_000,
    max_cues: int = 200,
    steps: int = 80,
    oversampling_factor: float = 100,
) -> SpanTagger:
    """Fit a tagger on a small table of ``text`` and ``spans`` (``kind``, ``start`` and ``end`` in code points).

    Collects a hash-based sample of up to ``max_examples`` rows, skipping texts longer than ``max_chars``. A word is
    part of a span if it overlaps it. Null spans are ignored, and a tagger trained without spans predicts none.

    Spans are usually far more frequent in training data than in a corpus, so the odds of each span are divided by
    ``oversampling_factor``.
    """
    eligible_df = examples.select(sanitize_text().alias("text"), "spans").filter(
        length("text") <= max_chars
    )
    table = eligible_df.orderBy(xxhash64("text", "spans")).limit(max_examples).toArrow()
    texts = TextBatch(table["text"].combine_chunks())
    tokens = _Tokens(texts)
    kinds, labels = _label_tokens(texts, tokens, table["spans"].to_pylist())
    cues = _select_cue_words(tokens, labels, max_cues)
    context, form_features = tokens.forms(cues)
    form_features = list(form_features)
    features = {
        name: index for index, name in enumerate(sorted(set().union(*form_features)))
    }
    matrix = _build_feature_matrix(form_features, features)
    sequences = PackedSequences(tokens.lines)
    n_labels = 2 * len(kinds) + 1

    prev_labels = np.roll(labels, 1)
    prev_labels[tokens.lines[:-1]] = n_labels
    observed_counts = np.bincount(
        prev_labels * n_labels + labels, minlength=(n_labels + 1) * n_labels
    ).reshape(-1, n_labels)
    one_hot_labels = np.eye(n_labels)[labels]
    flat_indices = [
        (forms[:, None] * n_labels + np.arange(n_labels)).ravel() for forms in context
    ]

    def compute_gradient(model: Parameters) -> Parameters:
        """Return the gradient of the negative log-likelihood: expected counts minus observed counts."""
        emissions = (
            _emission_scores(matrix @ model["weights"], context)
            - _MARGIN * one_hot_labels
        )
        marginals, expected_counts = forward_backward(
            emissions, model["transitions"], sequences
        )
        errors = marginals - one_hot_labels
        form_errors = [
            np.bincount(idx, errors.ravel(), len(matrix) * n_labels).reshape(
                -1, n_labels
            )
            for idx in flat_indices
        ]
        return {
            "weights": matrix.T @ np.stack(form_errors),
            "transitions": expected_counts - observed_counts,
        }

    shapes = {
        "weights": (len(_CONTEXT_OFFSETS), len(features), n_labels),
        "transitions": observed_counts.shape,
    }
    initial_params = {name: np.zeros(shape) for name, shape in shapes.items()}
    model = minimize(
        initial_params,
        compute_gradient,
        steps,
        rate=0.5,
        penalties=dict.fromkeys(initial_params, 0.2),
    )
    model["transitions"][:, 1::2] -= np.log(oversampling_factor)
    model["transitions"][[_OUTSIDE_LABEL, -1], 2::2] -= np.log(oversampling_factor)
    return SpanTagger(
        kinds,
        cues,
        features,
        **{name: values.astype(np.float32) for name, values in model.items()},
    )


def _word_shapes(words: pa.Array) -> pa.Array:
    """Return the shape of each word. Non-ASCII characters are treated as lowercase letters."""
    char_classes = np.arange(256, dtype=np.uint8)
    char_classes[ord("a") : ord("z") + 1] = char_classes[0x80:] = ord("a")
    char_classes[ord("A") : ord("Z") + 1] = ord("A")
    char_classes[ord("0") : ord("9") + 1] = ord("9")
    data, bounds = flatten_bytes(words)
    mapped = char_classes[data]
    keep_mask = np.ones(len(mapped), bool)
    keep_mask[1:] = (mapped[1:] != mapped[:-1]) | (
        (mapped[1:] != ord("a")) & (mapped[1:] != ord("A"))
    )
    keep_mask[bounds[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return to_binary_array(mapped[keep_indices], np.searchsorted(keep_indices, bounds))


def _shape_features(shape: bytes) -> list[bytes]:
    stripped = shape.strip(_PUNCTUATION)
    prefix = shape[: len(shape) - len(shape.lstrip(_PUNCTUATION))]
    suffix = shape[len(shape.rstrip(_PUNCTUATION)) :]
    return [
        b"word",
        b"exact " + stripped[:24],
        b"coarse " + re.sub(rb"9+", b"9", stripped)[:12],
        b"marks " + stripped.translate(None, b"aA9")[:8],
        b"digits %d" % min(stripped.count(b"9"), 24),
        b"opens " + prefix[-1:],
        b"closes " + suffix[:1],
        *(b"holds %c" % character for character in sorted(set(stripped))),
    ]


def _build_feature_matrix(
    form_features: list[list[bytes]], features: dict[bytes, int]
) -> np.ndarray:
    matrix = np.zeros((len(form_features), len(features)), np.float32)
    for row, names in zip(matrix, form_features, strict=True):
        row[[features[name] for name in names if name in features]] = 1
    return matrix


def _emission_scores(form_scores: np.ndarray, context: list[np.ndarray]) -> np.ndarray:
    emissions = form_scores[0].take(context[0], axis=0)
    for scores, forms in zip(form_scores[1:], context[1:], strict=True):
        emissions += scores.take(forms, axis=0)
    return emissions


def _label_tokens(
    texts: TextBatch, tokens: _Tokens, span_lists: list
) -> tuple[tuple[str, ...], np.ndarray]:
    """Return the distinct span kinds and the BIO label of each word."""
    char_offsets = sizes_to_offsets(~texts.is_continuation())
    text_offsets = char_offsets[texts.bounds]
    starts = char_offsets[tokens.words.starts]
    ends = char_offsets[tokens.words.ends]
    spans = [
        (
            span["kind"],
            *np.clip(
                [text_start + span["start"], text_start + span["end"]],
                text_start,
                text_end,
            ),
        )
        for text_start, text_end, text_spans in zip(
            text_offsets[:-1], text_offsets[1:], span_lists, strict=True
        )
        for span in text_spans or []
        if span and None not in span.values()
    ]
    kinds = tuple(sorted({kind for kind, *_ in spans}))
    labels = np.full(len(starts), _OUTSIDE_LABEL)
    for kind, start, end in spans:
        span_labels = labels[
            np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
        ]
        span_labels[:1], span_labels[1:] = (
            2 * kinds.index(kind) + 1,
            2 * kinds.index(kind) + 2,
        )
    return kinds, labels


def _select_cue_words(
    tokens: _Tokens, labels: np.ndarray, max_cues: int, min_count: int = 5
) -> tuple[str, ...]:
    """Return the alphabetic words of two or more letters that occur most often in or just before a span."""
    in_span_indices = np.flatnonzero(labels != _OUTSIDE_LABEL)
    candidate_indices = np.unique(
        np.maximum(in_span_indices[:, None] + np.arange(min(_CONTEXT_OFFSETS), 1), 0)
    )
    words = tokens.bare_words().take(tokens.numbers[candidate_indices]).to_pylist()
    word_counts = Counter(word for word in words if word.isalpha() and len(word) > 1)
    return tuple(
        word for word, count in word_counts.most_common(max_cues) if count >= min_count
    )
