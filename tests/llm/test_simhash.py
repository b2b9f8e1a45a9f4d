import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_rows, sort_rows, collect_sorted_rows
from tests.llm.samples import (
    create_documents_df,
    generate_random_strings,
    get_executed_plan,
    generate_prose,
)
from yearbook.llm.queries import near_duplicate_groups
from yearbook.llm.simhash import SimHash, find_close_pairs


def reference_simhash(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
    return components


def brute_force_close_pairs(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def expected_components(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = reference_components(
        fingerprints, brute_force_close_pairs(fingerprints)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_hash in doc_fingerprints
            if other_hash in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def flip_random_bits(rng, value, bit_positions, max_flips):
    return value ^ sum(
        1 << bit for bit in rng.sample(bit_positions, rng.randint(0, max_flips))
    )


def test_components_match_reference_on_edge_case_documents(odd_documents, odd_rows):
    actual = [
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in SimHash().components(odd_documents).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected_components(odd_rows))


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprint_handles_short_texts_and_irregular_whitespace(spark, width):
    documents_df = create_documents_df(
        spark,
        list(enumerate(generate_random_strings(0, "aAÉé  \t\n\x0b\x1c\xa0", 400, 25))),
    )
    for text, fingerprint in documents_df.select(
        "text", SimHash(shingle_words=width).fingerprint()
    ).collect():
        assert fingerprint % 2**64 == reference_simhash(text, width)


def test_pivot_table_finds_all_close_pairs():
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(8)]
    fingerprints = sorted(
        {
            flip_random_bits(rng, centre, range(64), 5)
            for centre in centres
            for _ in range(60)
        }
    )
    pivots = np.array([rng.getrandbits(64) for _ in range(24)], np.uint64)
    batches = find_close_pairs(np.array(fingerprints, np.uint64), pivots, 4)
    actual = [
        sorted((fingerprints[left], fingerprints[right]))
        for batch in batches
        for left, right in zip(*batch)
    ]
    assert sorted(actual) == sorted(map(sorted, brute_force_close_pairs(fingerprints)))


@pytest.mark.parametrize(("distance", "cell_size"), [(4, 64), (1, 8)])
def test_small_cell_size_preserves_components_of_dense_cluster_and_chain(
    spark, distance, cell_size
):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(flip_random_bits(rng, chain[-1], range(64), distance + 1))
    cluster = [flip_random_bits(rng, centre, range(0, 64, 3), 8) for _ in range(400)]
    fingerprints = [
        value - 2**63
        for value in (*chain, *cluster, *(rng.getrandbits(64) for _ in range(600)))
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        SimHash(max_distance=distance, cell_size=cell_size).links(fingerprints_df)
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, distance)
    )


def test_deduplicate_keeps_one_full_row_per_component(spark):
    text_a = generate_prose(1, 3000)
    text_b = generate_prose(2, 90)
    text_c = generate_prose(3, 90)
    rows = [(5, text_a), (3, text_a + " more"), (3, text_a + " more"), (None, text_a)]
    rows += [(5, text_b), (None, text_c), (9, None), (8, "")]
    deduped_df = SimHash().deduplicate(create_documents_df(spark, rows))
    expected_df = create_documents_df(
        spark, [(3, text_a + " more"), (5, text_b), (None, text_c), (8, "")]
    )
    assert deduped_df.columns == expected_df.columns and collect_sorted_rows(
        deduped_df
    ) == collect_sorted_rows(expected_df)


def test_deduplicate_shuffles_documents_once(labelled_corpus, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_above_scan = get_executed_plan(
        SimHash().deduplicate(labelled_corpus[0])
    ).partition("FileScan")[0]
    assert plan_above_scan.count("Exchange hashpartitioning") == 1


def test_job_matches_brute_force_reference(spark, sample_tables, sample_texts):
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_components(sample_texts.items())
    ]
    assert_rows(near_duplicate_groups(spark, sample_tables), expected)
