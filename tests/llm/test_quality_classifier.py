import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.samples import create_documents_df, generate_prose
from yearbook.llm.attention import Bags, fit_network, forward, gradient
from yearbook.llm.quality_classifier import fit_quality_classifier
from yearbook.llm.queries import classify_quality
from yearbook.llm.training import is_held_out, sample_training_documents


@pytest.fixture(scope="module")
def classifier(labelled_corpus):
    return fit_quality_classifier(*labelled_corpus)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0, 1.0])
    bags = Bags(rng.normal(size=(9, 5)), np.array([0, 1, 4, 9]))
    network = {
        name: rng.normal(size=value.shape)
        for name, value in fit_network(bags, labels, 4, steps=0).items()
    }

    def loss(overrides):
        scores = forward(network | overrides, bags).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, grad in gradient(network, bags, labels).items():
        step = 1e-6 * rng.normal(size=grad.shape)
        central_difference = (
            loss({name: network[name] + step}) - loss({name: network[name] - step})
        ) / 2
        assert central_difference == pytest.approx(np.sum(grad * step), rel=1e-4)


def test_attention_locates_spam_passage_from_document_labels(spark):
    rows = []
    for doc_id in range(300):
        words = generate_prose(doc_id, 64 * 12).split()
        if doc_id % 2:
            # Replace one passage with synthetic spam.
            spam_slice = slice(64 * (doc_id % 11), 64 * (doc_id % 11 + 1))
            words[spam_slice] = [f"{word.upper()}!!" for word in words[spam_slice]]
        rows.append((doc_id, " ".join(words)))
    documents = create_documents_df(spark, rows)
    model = fit_quality_classifier(
        documents, documents.selectExpr("doc_id", "1 - doc_id % 2 as quality")
    )
    held_out = model.report(documents).filter(is_held_out()).collect()
    assert held_out and all(row.predicted == 1 - row.doc_id % 2 for row in held_out)
    assert all(
        row.top_passage == row.doc_id % 11 and row.top_attention > 0.5
        for row in held_out
        if row.doc_id % 2
    )


def test_scores_all_passages_of_edge_case_documents(
    classifier, odd_documents, odd_rows
):
    report = classifier.report(odd_documents)
    passage_counts = [
        (doc_id, max(-(-len((text or "").encode().split()) // 64), 1))
        for doc_id, text in odd_rows
    ]
    assert collect_sorted_rows(report, "doc_id", "n_passages") == sort_rows(
        passage_counts
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in report.collect()
    )
    filtered = classifier.keep(odd_documents)
    assert (
        filtered.columns == odd_documents.columns
        and filtered.count() == report.filter("predicted = 1").count()
    )


def test_model_is_independent_of_held_out_labels_and_partitioning(
    classifier, labelled_corpus
):
    documents, labels = labelled_corpus
    flipped_labels = labels.withColumn(
        "quality", when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    refitted = fit_quality_classifier(documents.repartition(3), flipped_labels)
    assert all(
        np.array_equal(refitted.network[name], value)
        for name, value in classifier.network.items()
    )


def test_training_sample_size_is_bounded_with_duplicate_rows(labelled_corpus):
    documents, labels = labelled_corpus
    assert (
        sample_training_documents(
            documents.union(documents), labels.union(labels), "quality", 25
        ).count()
        == 25
    )


def test_classify_quality_is_accurate_on_held_out_documents(
    spark, sample_tables, sample_texts, labelled_corpus
):
    scores = classify_quality(spark, sample_tables).collect()
    true_labels = dict(collect_sorted_rows(labelled_corpus[1], "doc_id", "quality"))
    assert sorted(row.doc_id for row in scores) == sorted(sample_texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9
