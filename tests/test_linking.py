"""Check source families and name clusters against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix

import pytest

from tests import row_by_row as model
from tests.comparing import assert_rows
from yearbook.operators.components import connected_components
from yearbook.queries import catalogue


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def is_one_edit_apart(left, right):
    prefix_len = len(commonprefix([left, right]))
    return any(
        left[prefix_len + left_skip :] == right[prefix_len + right_skip :]
        for left_skip, right_skip in ((1, 1), (0, 1), (1, 0))
    )


@pytest.mark.parametrize("links_per_task", [0, 50, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(500)] + [
        (1_000, node) for node in range(1_001, 1_400)
    ]
    edges += [tuple(rng.sample(range(2_000, 2_300), 2)) for _ in range(140)] + [
        (7, 7),
        (8, 7),
    ]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    for node, component in components_df.collect():
        nodes_by_component[component].append(node)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert all(
        sorted(nodes) == sorted(expected[component])
        for component, nodes in nodes_by_component.items()
    )
    assert sum(map(len, nodes_by_component.values())) == len(expected)


def test_source_families(spark, tables):
    facts = [
        fact
        for fact in model.table(tables, "stored_facts")
        if fact["source_ref"] is not None
    ]
    sources_by_key = defaultdict(set)
    for fact in facts:
        if fact["data_year"] is not None and fact["data_value"]:
            match_key = (
                model.fold(fact["element_name"]),
                model.fold(fact["unit"]),
                fact["data_year"],
                fact["data_value"],
            )
            sources_by_key[match_key].add(fact["source_ref"])
    edges = (
        pair for sources in sources_by_key.values() for pair in combinations(sources, 2)
    )
    families = reference_components({fact["source_ref"] for fact in facts}, edges)
    expected = [
        (source, min(family), len(family)) for source, family in families.items()
    ]
    assert_rows(catalogue.link_related_sources(spark, tables), expected)


def test_name_clusters(spark, tables):
    counts = Counter(
        model.fold(fact["element_name"]) for fact in model.table(tables, "stored_facts")
    )
    pairs = combinations((name for name in counts if len(name) >= 8), 2)
    clusters = reference_components(
        counts, (pair for pair in pairs if is_one_edit_apart(*pair))
    )
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for name, cluster in clusters.items()
    ]
    assert_rows(catalogue.cluster_element_names(spark, tables), expected)
