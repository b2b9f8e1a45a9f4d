import hashlib
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.comparing import assert_rows
from tests.llm.samples import (
    create_documents_df,
    generate_random_strings,
    get_executed_plan,
)
from yearbook.llm import bpe
from yearbook.llm.queries import encode_and_decode
from yearbook.llm.texts import TextBatch
from yearbook.llm.tokenizer import BroadcastTokenizer
from yearbook.llm.word_splitter import WordSplitter

# The last three are a letter, an ideograph and a digit from recent versions of Unicode.
EDGE_CASE_PARTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u180e\u200b",
    " ",
    " ",
]
EDGE_CASE_PARTS += [
    "a",
    "Bé",
    "à",
    "1",
    "²",
    "'s",
    "'",
    "ll",
    "!",
    "<|endoftext|>",
    "<|",
    "🌾",
    "\u0301",
    "Σ",
]
EDGE_CASE_PARTS += ["\u0870", "\U00031350", "\U00016ac0"]
EDGE_CASE_TEXTS = generate_random_strings(
    0, EDGE_CASE_PARTS, 1500, 14
) + generate_random_strings(1, [*map(chr, range(0x250)), *"  .!×" * 50], 500, 14)


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_word_splitter_matches_byte_level_pre_tokenizer():
    texts = generate_random_strings(
        1, [*"' '' \n\xa0stmdrevlS1é!", "ll", "re"], 40_000, 9
    )
    reference = pre_tokenizers.ByteLevel(False)
    expected = [
        [
            text[start:end].encode()
            for _, (start, end) in reference.pre_tokenize_str(text)
        ]
        for text in texts
    ]
    assert WordSplitter([]).split(TextBatch(pa.array(texts))).to_pylist() == expected
    assert WordSplitter([]).split(TextBatch(pa.array([""]))).to_pylist() == [[]]


def test_edge_case_documents_match_reference_encoding_and_round_trip(
    odd_documents, odd_rows, byte_tokenizer
):
    encoded = bpe.encode(odd_documents, byte_tokenizer, frequent_words=100)
    decoded = bpe.decode(
        encoded.withColumn("piece", bpe.unpack_token_ids("ids")), byte_tokenizer
    )
    ids = reference_token_ids(byte_tokenizer, [text for _, text in odd_rows])
    assert_rows(
        decoded,
        [
            (doc_id, expected, text or "")
            for (doc_id, text), expected in zip(odd_rows, ids)
        ],
    )


@pytest.mark.parametrize("frequent_words", [0, 40, 10**6])
def test_token_ids_are_independent_of_broadcast_word_count(
    spark, byte_tokenizer, frequent_words
):
    encoded = bpe.encode(
        create_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))),
        byte_tokenizer,
        frequent_words,
    )
    assert_rows(
        encoded.select("doc_id", bpe.unpack_token_ids("ids")),
        enumerate(reference_token_ids(byte_tokenizer, EDGE_CASE_TEXTS)),
    )


def test_decoding_truncated_and_unknown_ids_matches_reference_without_shuffle(
    spark, byte_tokenizer
):
    truncated = [
        ids[1:-1] for ids in reference_token_ids(byte_tokenizer, EDGE_CASE_TEXTS)
    ] + [[99_999, 64], [50256]]
    reference = Tokenizer.from_file(byte_tokenizer)
    expected = [
        reference.decode(ids, skip_special_tokens=False) for ids in truncated
    ] + ["", "a"]
    df = spark.createDataFrame(
        list(enumerate([*truncated, None, [None, 64]])), "position int, ids array<int>"
    )
    decoded = bpe.decode(df, byte_tokenizer)
    assert_rows(decoded, enumerate(expected))
    assert "Exchange" not in get_executed_plan(decoded)


def test_rejects_non_byte_level_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(create_documents_df(spark, []), word_tokenizer)


def test_word_cache_does_not_change_token_ids(
    spark, byte_tokenizer, word_tokenizer, tmp_path
):
    extended = Tokenizer.from_file(byte_tokenizer)
    extended.add_tokens(["lla", "a a"])
    extended.save(str(tmp_path / "extended.json"))
    prefixed = Tokenizer.from_file(byte_tokenizer)
    prefixed.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefixed.save(str(tmp_path / "prefixed.json"))
    for path in (byte_tokenizer, word_tokenizer, *map(str, tmp_path.iterdir())):
        ids, offsets = BroadcastTokenizer(spark, path).encode(
            TextBatch(pa.array(EDGE_CASE_TEXTS))
        )
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == reference_token_ids(path, EDGE_CASE_TEXTS)


def test_encode_and_decode_digests_match_reference(
    spark, sample_tables, sample_texts, byte_tokenizer
):
    def digest(content):
        return hashlib.sha256(content).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            digest(struct.pack(f"<{len(ids)}I", *ids)),
            digest(text.encode()),
        )
        for (doc_id, text), ids in zip(
            sample_texts.items(),
            reference_token_ids(byte_tokenizer, sample_texts.values()),
        )
    ]
    assert_rows(encode_and_decode(spark, sample_tables), expected)
