import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    create_documents_df,
    generate_random_strings,
    generate_prose,
)
from yearbook.llm.boosting import Booster
from yearbook.llm.quality_rules import fit_quality_rules
from yearbook.llm.queries import apply_quality_rules
from yearbook.llm.training import is_held_out


@pytest.fixture(scope="module")
def rules(labelled_corpus):
    return fit_quality_rules(*labelled_corpus)


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_quality_metrics_and_filtering_on_edge_case_documents(
    rules, odd_documents, odd_rows
):
    report_df = rules.report(odd_documents)
    assert_rows(
        report_df.drop("kept", "score"),
        [(doc_id, *reference_counts(text)) for doc_id, text in odd_rows],
    )
    assert all(
        row.kept == (not row.base_failed and row.score >= 0.5)
        for row in report_df.collect()
    )
    filtered_df = rules.keep(odd_documents)
    assert filtered_df.columns == odd_documents.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == collect_sorted_rows(report_df.filter("kept"), "doc_id")


def test_repetition_is_counted_per_document(spark, rules):
    rows = list(
        enumerate(
            generate_random_strings(
                0, ["a ", "é ", "a", "\n", "\r\n", "#|", "\xa0", "\x0c"], 600, 150
            )
        )
    )
    report_df = rules.report(create_documents_df(spark, rows)).drop("kept", "score")
    assert_rows(report_df, [(doc_id, *reference_counts(text)) for doc_id, text in rows])


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + features[:, 0]
        + np.cos(8 * features[:, 1])
        + np.sin(7 * features[:, 2])
        > 0.5
    ) * 1.0
    model = Booster(depth=4).fit(features, labels, [1, -1, 0])

    def get_probability_deltas(feature_index):
        grid = np.repeat(rng.random((60, 1, 3)), 50, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 50)
        return np.diff(model.probabilities(grid.reshape(-1, 3)).reshape(60, 50))

    increasing, decreasing, unconstrained = map(get_probability_deltas, range(3))
    assert (
        increasing.min() >= -1e-12 < 0.01 < increasing.max()
        and decreasing.min() < -0.01
        and decreasing.max() <= 1e-12
    )
    assert unconstrained.min() < -0.01 and unconstrained.max() > 0.01
    assert (
        np.mean(
            (
                Booster(depth=4)
                .fit(features, labels, [0, 0, 0])
                .probabilities(features)
                > 0.5
            )
            == labels
        )
        > 0.97
    )


def test_falls_back_to_base_rules_without_valid_labels(spark):
    documents_df = create_documents_df(
        spark, [(1, generate_prose(1, 80)), (2, "too short")]
    )
    labels_df = spark.createDataFrame(
        [(1, None), (None, 0), (99, 0), (2, 7)], "doc_id bigint, quality int"
    )
    report_df = fit_quality_rules(documents_df, labels_df).report(documents_df)
    assert collect_sorted_rows(report_df, "kept", "score") == [
        (False, 0.5),
        (True, 0.5),
    ]


def test_job_classifies_held_out_documents_correctly(
    spark, sample_tables, labelled_corpus
):
    predictions_df = apply_quality_rules(spark, sample_tables).join(
        labelled_corpus[1], "doc_id"
    )
    confusion = Counter(
        collect_sorted_rows(
            predictions_df.filter(is_held_out() & ~col("base_failed")),
            "quality",
            "kept",
        )
    )
    assert (
        confusion[1, True] > 40
        and confusion[0, False] > 2
        and confusion[1, False] + confusion[0, True] == 0
    )
