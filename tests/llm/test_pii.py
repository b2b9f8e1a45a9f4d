"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    create_documents_df,
    generate_random_strings,
    generate_prose,
)
from yearbook.llm.crf import PackedSequences, forward_backward, viterbi
from yearbook.llm.pii import PATTERN_KINDS, find_personal_data, pattern_spans, redact
from yearbook.llm.pii_examples import generate_training_examples
from yearbook.llm.queries import personal_data_report
from yearbook.llm.tagger import SPANS_SCHEMA, fit_tagger
from yearbook.llm.texts import BATCH_BYTES, TextBatch


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_training_examples(spark))


def plain_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    def passes_luhn(number):
        weighted_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
        )
        return sum(map(int, weighted_digits)) % 10 == 0

    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    )
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_linear_time_patterns_match_reference_regexes():
    parts = [
        "a",
        "@",
        "a.b",
        ".",
        "_",
        "+",
        "-",
        " ",
        "(",
        "1.",
        "0255.",
        "256",
        "4242",
        "42424242",
        "7",
        "é",
        "٣",
    ]
    texts = generate_random_strings(0, parts, 30_000, 16)
    expected = list(map(plain_spans, texts))
    assert list(map(pattern_spans, texts)) == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(PATTERN_KINDS)


def test_very_long_words_take_linear_time():
    assert pattern_spans("a" * 10**6 + " " + "9" * 10**6 + ".1.1.1 @ x@y.z") == [
        ("email", 2_000_010, 2_000_015)
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 4, 4, 9, 11])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(4, 3))
    best_tags = []
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((4, 3))
    for start, end in zip(offsets, offsets[1:]):
        paths = [list(path) for path in product(range(3), repeat=end - start) if path]
        scores = (
            emissions[range(start, end), path] + transitions[[3, *path[:-1]], path]
            for path in paths
        )
        weights = np.exp(list(map(sum, scores)))
        best_tags += paths[weights.argmax()] if paths else []
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[range(start, end), path] += probability
            np.add.at(transition_counts, ([3, *path[:-1]], path), probability)
    assert (
        viterbi(emissions, transitions, PackedSequences(offsets)).tolist() == best_tags
    )
    assert all(
        map(
            np.allclose,
            forward_backward(emissions, transitions, PackedSequences(offsets)),
            (marginals, transition_counts),
        )
    )


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    held_out = generate_training_examples(spark, lines=1500, seed=1).collect()
    expected = {
        (row_index, *span)
        for row_index, row in enumerate(held_out)
        for span in row.spans
    }
    spans_by_row = tagger.spans(TextBatch(pa.array([row.text for row in held_out])))
    predicted = {
        (row_index, *span)
        for row_index, spans in spans_by_row.items()
        for span in spans
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_long_text_spans_match_per_line_spans(tagger):
    line = f"{generate_prose(1, 150)}\nÜber 🌾 ask Dr. Ottilie Vorn, or call 555-0142 today.\n"
    num_copies = 3 * BATCH_BYTES // len(line)
    spans = tagger.spans(TextBatch(pa.array([line])))[0]
    offsets = range(0, num_copies * len(line), len(line))
    expected = [
        (kind, offset + start, offset + end)
        for offset in offsets
        for kind, start, end in spans
    ]
    assert tagger.spans(
        TextBatch(pa.array(["", line, "", line * num_copies, line]))
    ) == {1: spans, 3: expected, 4: spans}


@pytest.mark.parametrize(
    "text",
    [
        "to be or no\n" * 500_000,
        "\n".join(generate_random_strings(0, "aB9-_.,;:()[]{}#$%", 60_000, 20)),
    ],
    ids=["many lines", "many shapes"],
)
def test_tagger_memory_usage_is_bounded(tagger, text):
    tracemalloc.start()
    try:
        tagger.spans(TextBatch(pa.array([text])))
        assert tracemalloc.get_traced_memory()[1] < 160 << 20
    finally:
        tracemalloc.stop()


def test_redacts_pii_missed_by_regex_patterns(spark, tagger):
    redactions = {
        "Écrire à jo.12@mail.example.com, vite.": "Écrire à [EMAIL], vite.",
        "seen from 10.20.30.40 with 4242 4242 4242 4242 today": "seen from [IP] with [CARD] today",
        "ring +1 (555) 010-9999 or (555) 010-1234 soon": "ring [PHONE] or [CONTACT] soon",
        "a slip in 4242424242424241 here": "a slip in [ACCOUNT] here",
        "🌾 ask Dr. Ada Quill, who lives in 12 Mill Road today": "🌾 ask Dr. [NAME], who lives in [ADDRESS] today",
        "her number is 000-12-3456.": "her number is [IDENTIFIER].",
        "both +1 (555) 010-9999 4242424242424242 at once": "both [CONTACT] [ACCOUNT] at once",
    }
    non_pii_texts = [
        "In 2019 prices rose by 12.5% to $1,200.",
        "Apache License, Version 2.0.",
        generate_prose(1, 400),
        "",
        None,
    ]
    cases = list(redactions.items()) + [(text, text) for text in non_pii_texts]
    redacted = redact(
        create_documents_df(spark, list(enumerate(text for text, _ in cases))), tagger
    )
    assert dict(collect_sorted_rows(redacted, "doc_id", "text")) == dict(
        enumerate(expected for _, expected in cases)
    )


def test_edge_case_documents_without_pii_are_unchanged(tagger, odd_documents, odd_rows):
    assert_rows(
        find_personal_data(odd_documents, tagger),
        [(doc_id, [], []) for doc_id, _ in odd_rows],
    )
    assert collect_sorted_rows(redact(odd_documents, tagger)) == collect_sorted_rows(
        odd_documents
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("plain words", [None, (None, 0, 5)])]]
)
def test_tagger_trained_without_valid_spans_predicts_none(spark, rows):
    model = fit_tagger(
        spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}")
    )
    assert model.spans(TextBatch(pa.array(["Dr. Ada Quill", ""]))) == {}


def test_report_keeps_all_regex_matches_and_adds_only_numeric_spans(
    spark, sample_tables, sample_texts
):
    report = personal_data_report(spark, sample_tables).collect()
    assert len(report) == len(sample_texts)
    for row in report:
        text = sample_texts[row.doc_id]
        regex_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in plain_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(regex_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in regex_spans)
            for kind in PATTERN_KINDS
        )
        spans = row.spans.split(",") if row.spans else []
        assert spans[: len(regex_spans)] == regex_spans
        for _, start, end in (span.split(":") for span in spans[len(regex_spans) :]):
            assert re.fullmatch(r"[0-9 ().+-]{7,}", text[int(start) : int(end)])
