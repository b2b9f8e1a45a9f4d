import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import generate_random_strings
from tests.llm.test_bpe import reference_token_ids
from yearbook.llm.queries import tokens_by_line
from yearbook.llm.token_counts import (
    ALLOCATION_RULES,
    SECTIONS_TYPE,
    count_tokens,
    join_fields,
    line_sections,
)


def reference_token_counts(hf_tokenizer, doc_id, text, sections, rule):
    """Compute the expected token count rows for one document by mapping each character to its section."""
    text, sections, section_by_position = (
        text or "",
        [section or (None,) * 3 for section in sections or []],
        {},
    )
    spans = [
        (max(start, 0), index, end)
        for index, (_, start, end) in enumerate(sections)
        if None not in (start, end)
    ]
    for start, index, end in sorted(spans):
        for position in range(start, min(end, len(text))):
            section_by_position.setdefault(position, index)
    offsets = hf_tokenizer.encode(text, add_special_tokens=False).offsets
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in offsets:
        candidates = [
            section_by_position[position]
            for position in range(start, end)
            if position in section_by_position
        ] or [None]
        assigned_section = {
            "first": candidates[0],
            "last": candidates[-1],
            "majority": Counter(candidates).most_common(1)[0][0],
        }[rule]
        token_counts[assigned_section] += 1
        crossing_counts[assigned_section] += (
            candidates.count(assigned_section) < end - start
        )
    rows = [
        (index, *section, token_counts[index], crossing_counts[index])
        for index, section in enumerate(sections)
    ]
    if token_counts[None] or not rows:
        rows.append((None, None, None, None, token_counts[None], 0))
    return [(doc_id, *row, len(offsets)) for row in rows]


def get_line_sections(text):
    starts = (
        [
            0,
            *(
                position + 1
                for position, character in enumerate(text[:-1])
                if character == "\n"
            ),
        ]
        if text
        else []
    )
    return [
        ("body" if start else "lead", start, end)
        for start, end in zip(starts, [*starts[1:], len(text or "")])
    ]


def test_counts_tokens_per_line_in_edge_case_documents(
    odd_documents, odd_rows, byte_tokenizer
):
    hf_tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = [
        reference_token_counts(
            hf_tokenizer, doc_id, text, get_line_sections(text), "majority"
        )
        for doc_id, text in odd_rows
    ]
    assert_rows(
        count_tokens(odd_documents, line_sections(), byte_tokenizer), sum(expected, [])
    )


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
@pytest.mark.parametrize("tokenizer", ["byte_tokenizer", "word_tokenizer"])
def test_handles_sections_that_split_tokens_overlap_or_leave_gaps(
    spark, request, tokenizer, rule
):
    tokenizer_path = request.getfixturevalue(tokenizer)
    rng = random.Random(0)

    def generate_section():
        start = rng.randint(-3, 70)
        return rng.choice(
            [("part", start, start + rng.randint(-1, 12))] * 12
            + [None, (None, start, None)]
        )

    texts = generate_random_strings(
        1,
        [" information", " the", "é", "🌾", "\n", ".", "漢", "<|endoftext|>"],
        300,
        14,
    )
    rows = [
        (doc_id, text, [generate_section() for _ in range(doc_id % 9)])
        for doc_id, text in enumerate(texts)
    ]
    rows.append((-1, "no list", None))
    documents_df = spark.createDataFrame(
        rows, f"doc_id bigint, text string, parts {SECTIONS_TYPE}"
    ).coalesce(2)
    hf_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = sum(
        (reference_token_counts(hf_tokenizer, *row, rule) for row in rows), []
    )
    assert_rows(count_tokens(documents_df, "parts", tokenizer_path, rule), expected)


def test_token_spanning_two_fields_is_counted_once(spark, byte_tokenizer):
    records_df = spark.createDataFrame(
        [(1, "in", None, "formation")],
        "doc_id int, head string, none string, tail string",
    )
    counts_df = count_tokens(
        join_fields(records_df, ["head", "none", "tail"], separator=""),
        "sections",
        byte_tokenizer,
    )
    assert collect_sorted_rows(counts_df, "name", "n_tokens", "n_crossing") == [
        ("head", 0, 0),
        ("none", 0, 0),
        ("tail", 1, 1),
    ]


def test_job_per_line_token_counts_sum_to_document_totals(
    spark, sample_tables, sample_texts, byte_tokenizer
):
    totals_df = (
        tokens_by_line(spark, sample_tables).groupBy("doc_id").agg(F.sum("n_tokens"))
    )
    assert_rows(
        totals_df,
        zip(
            sample_texts,
            map(len, reference_token_ids(byte_tokenizer, sample_texts.values())),
        ),
    )
