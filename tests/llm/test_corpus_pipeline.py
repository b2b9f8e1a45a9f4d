import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.samples import create_documents_df, write_corpus
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_pii import plain_spans
from tests.llm.test_simhash import expected_components
from yearbook.llm.queries import read_documents, shard_documents
from yearbook.llm.tables import stage_to_disk


def test_each_stage_processes_previous_stage_output(
    spark, sample_tables, sample_texts, labelled_corpus
):
    docs = read_documents(spark, sample_tables)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_to_disk(stage(spark, docs, sample_tables))
        assert docs.dtypes == labelled_corpus[0].dtypes
        stage_outputs.append(dict(collect_sorted_rows(docs, "doc_id", "text")))
    after_rules, after_classifier, deduplicated, redacted = stage_outputs

    assert after_classifier.items() <= after_rules.items() < sample_texts.items()
    labels = dict(collect_sorted_rows(labelled_corpus[1], "doc_id", "quality"))
    clean_ids = {
        doc_id
        for doc_id, label in labels.items()
        if label and len(sample_texts[doc_id].split()) >= 50
    }
    assert {doc_id for doc_id in after_classifier if doc_id in labels} == clean_ids
    assert (
        deduplicated.keys()
        == {min_id for *_, min_id in expected_components(after_classifier.items())}
        < after_classifier.keys()
    )

    assert redacted.keys() == deduplicated.keys() and redacted != deduplicated
    assert not any(map(plain_spans, redacted.values()))
    assert all(
        redacted[doc_id] == text
        for doc_id, text in deduplicated.items()
        if not any(map(str.isdigit, text))
    )
    assert docs.filter("n_chars != length(text)").isEmpty()

    packed = corpus_pipeline.run(spark, sample_tables)
    assert collect_sorted_rows(packed) == collect_sorted_rows(
        corpus_pipeline.pack_sequences(spark, docs, sample_tables)
    )
    assert {row.doc_id for row in packed.collect()} == redacted.keys()


def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, odd_rows, tmp_path
):
    corpus_dir = write_corpus(
        tmp_path, odd_rows, [(doc_id, 1) for doc_id, _ in odd_rows]
    )
    docs = create_documents_df(spark, odd_rows).selectExpr(
        "*", "cast(null as bigint) as n_chars"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, corpus_dir)
        assert result.dtypes == docs.dtypes
        assert set(collect_sorted_rows(result.drop("n_chars"))) <= set(
            collect_sorted_rows(docs.drop("n_chars"))
        )
    seq_lengths = get_sequence_lengths(
        collect_sorted_rows(
            corpus_pipeline.run(spark, corpus_dir), "sequence_id", "offset", "length"
        )
    )
    assert bool(seq_lengths) == bool(odd_rows)
    assert shard_documents(spark, corpus_dir).count() == len(odd_rows)
