import struct

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    create_documents_df,
    generate_random_strings,
    generate_prose,
)
from yearbook.llm.syncmers import Syncmers, serialize_fingerprint, jaccard_similarity


def smer_hash(smer):
    value = 1
    for character in smer:
        value = (value * 0x9E3779B97F4A7C15 + ord(character)) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def closed_syncmers(text, k, s):
    hashes = [smer_hash(text[start : start + s]) for start in range(len(text) - s + 1)]
    windows = [hashes[start : start + k - s + 1] for start in range(len(text) - k + 1)]
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ] or [0] * bool(text)


def compare_text_pairs(spark, pairs, syncmers=Syncmers()):
    pairs_df = spark.createDataFrame(pairs, "left string, right string").coalesce(1)
    fingerprints_df = pairs_df.select(
        *(syncmers.fingerprint(column).alias(column) for column in pairs_df.columns)
    )
    return fingerprints_df.select(
        jaccard_similarity(col("left"), col("right")),
        syncmers.shared_passages("left", "right"),
    ).collect()


@pytest.mark.parametrize(("k", "s"), [(32, 8), (7, 3), (2, 1)])
def test_anchors_are_closed_syncmers_hashed_by_content(spark, k, s):
    texts = [
        *generate_random_strings(0, "abé🌾 ", 200, 90),
        "a" * 99,
        generate_prose(0, 300),
    ]
    documents_df = create_documents_df(spark, list(enumerate(texts)))
    anchors = set()
    for text, fingerprint in documents_df.select(
        "text", Syncmers(k, s).fingerprint()
    ).collect():
        assert (fingerprint.positions, fingerprint.n_chars) == (
            closed_syncmers(text, k, s),
            len(text),
        )
        anchors |= {
            (text[start : start + k], kmer_hash)
            for start, kmer_hash in zip(fingerprint.positions, fingerprint.hashes)
        }
    assert (
        len(anchors)
        == len({kmer for kmer, _ in anchors})
        == len({kmer_hash for _, kmer_hash in anchors})
    )


def test_anchors_fully_cover_edge_case_documents(odd_documents, odd_rows):
    fingerprints_df = odd_documents.select(
        "text", Syncmers().fingerprint().alias("found")
    )
    rows = fingerprints_df.select(
        "*",
        serialize_fingerprint("found"),
        jaccard_similarity(col("found"), col("found")),
    ).collect()
    assert len(rows) == len(odd_rows)
    for text, fingerprint, serialized, self_similarity in rows:
        boundaries = [-1, *fingerprint.positions, len(text or "") - 31]
        assert all(
            end - start <= 32 - 8 for start, end in zip(boundaries, boundaries[1:])
        )
        assert list(struct.iter_unpack("<iq", serialized)) == list(
            zip(fingerprint.positions, fingerprint.hashes)
        )
        assert self_similarity == 1


def test_finds_offsets_of_reordered_passages(spark):
    first = generate_prose(1, 60)
    second = generate_prose(2, 40)
    left = first + generate_prose(3, 30) + second
    right = generate_prose(4, 11) + second + generate_prose(5, 50) + first
    ((similarity, passages),) = compare_text_pairs(spark, [(left, right)])
    assert 0.3 < similarity < 0.7 and len(passages) == 2
    for (left_start, right_start, length), expected_passage in zip(
        passages, (first, second)
    ):
        assert (
            left[left_start : left_start + length]
            == right[right_start : right_start + length]
        )
        assert length >= len(expected_passage) - 2 * (32 - 8)


def test_similarity_and_shared_passages_on_edge_cases(spark):
    pairs = [
        (None, ""),
        ("", "text"),
        ("tiny", "tiny"),
        ("tiny", "tine"),
        ("a" * 999, "a" * 999),
    ]
    actual = [
        (similarity, list(map(tuple, passages)))
        for similarity, passages in compare_text_pairs(spark, pairs)
    ]
    assert actual == [(1, []), (0, []), (1, [(0, 0, 4)]), (0, []), (1, [(0, 0, 999)])]
