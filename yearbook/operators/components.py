"""Compute the connected components of a graph from its edge list.

Uses randomized contraction from Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration draws a new pseudo-random ordering and contracts every node into the lowest-ranked of itself and its
neighbours. The graph shrinks by a constant factor per iteration regardless of its diameter. The edges of a
high-degree node are only aggregated or joined, never collected in a single task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from yearbook.storage.folders import ScratchDirectory

# At or below this edge count, union-find in a single task is faster than further contraction.
EDGES_PER_TASK = 200_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another. A component's id is one of its node ids.

    ``edges_df`` must have two non-null columns of the same type. Duplicate edges and self-loops are ignored.
    """
    scratch = ScratchDirectory(edges_df.sparkSession)
    edges_df = scratch.keep(_deduplicate_edges(edges_df))
    mappings = []
    while edges_df.count() > edges_per_task:
        mappings.append(scratch.keep(_choose_merges(edges_df, seed=len(mappings))))
        edges_df = scratch.keep(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(edges_df, "low", mappings[-1]), "high", mappings[-1]
                )
            )
        )

    result_schema = edges_df.toDF("node", "component").schema
    components_df = scratch.keep(
        edges_df.coalesce(1).mapInArrow(_union_find, result_schema)
    )
    for mapping_df in reversed(mappings):
        components_df = scratch.keep(
            _relabel_nodes(mapping_df, "component", components_df)
        )
    return components_df


def with_component(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add a ``component`` column. An isolated node is its own component."""
    components_df = connected_components(edges_df).withColumnRenamed("node", node_col)
    return nodes_df.join(components_df, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        least(*edges_df.columns).alias("low"), greatest(*edges_df.columns).alias("high")
    )
    return ordered_df.filter(col("low") != col("high")).distinct()


def _choose_merges(edges_df: DataFrame, seed: int) -> DataFrame:
    node_cols = ("low", "high")
    min_node = least(
        *(
            struct(xxhash64(c, lit(seed)).alias("rank"), col(c).alias("id"))
            for c in node_cols
        )
    )
    candidates_df = edges_df.select(
        explode(array(*node_cols)).alias("node"), min_node.alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Replace the node ids in ``node_col`` with their component ids, leaving unmatched nodes unchanged."""
    joined_df = df.join(components_df.toDF(node_col, "_new"), node_col, "left")
    return joined_df.withColumn(node_col, coalesce("_new", node_col)).select(
        *df.columns
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run in-memory union-find over a bounded number of edges."""
    parents, node_type = {}, None

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        node_type = batch["low"].type
        for low, high in zip(
            batch["low"].to_pylist(), batch["high"].to_pylist(), strict=True
        ):
            min_root, max_root = sorted((find_root(low), find_root(high)))
            parents[max_root] = min_root
    if parents:
        nodes = list(parents)
        yield pa.record_batch(
            {
                "node": pa.array(nodes, node_type),
                "component": pa.array(map(find_root, nodes), node_type),
            }
        )
