"""Distributed connected components for graphs of any size.

This follows the star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
which takes a logarithmic number of passes. As in Park et al., "Partition Aware Connected Component Computation in
Distributed Systems" (2016), each task also merges components locally within its partition.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from tagtrail.iteration import IterationState
from tagtrail.operators.relational import join_aggregated

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each node of a graph to the smallest node in its component.

    `edges` has two string or two integer columns. The result has `node` and `root` columns, with one row per non-root
    node. A task holds about `edges_per_chunk` edges in memory at once, regardless of component size.
    """
    node_type = edges.dtypes[0][1]

    def contract_partitions(links: DataFrame) -> DataFrame:
        # Sorting makes each node's edges contiguous, and keeps chunk boundaries deterministic across task retries.
        sorted_links = links.sortWithinPartitions("node", "root")
        return sorted_links.mapInArrow(
            lambda batches: _contract_edge_chunks(batches, edges_per_chunk),
            f"node {node_type}, root {node_type}",
        )

    # Contracting before the shuffle reduces a high-degree node to one edge per chunk, which avoids partition skew.
    links = contract_partitions(edges.toDF("node", "root"))
    state = IterationState(edges.sparkSession)
    while True:
        links = state.advance(contract_partitions(links.repartition("node")))
        if _is_star_forest(links):
            return links.distinct()
        links = _shortcut_to_grandparents(links)


def _shortcut_to_grandparents(links: DataFrame) -> DataFrame:
    """Repoint each edge to its root's smallest parent (pointer jumping). Uses a join so Spark can split skewed roots."""
    grandparents = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("elder")
    )
    return join_aggregated(links, grandparents, ["root"], "left").select(
        "node", coalesce("elder", "root").alias("root")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as its own root."""
    root_assignments = links.select(
        explode(array("node", "root")).alias("node"), "root"
    ).distinct()
    return root_assignments.groupBy("node").count().filter(col("count") > 1).isEmpty()


def _contract_edge_chunks(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with star graphs that have the same connectivity.

    Chunks overlap by one edge, so that a node's edges stay connected even if they span a chunk boundary.
    """
    chunk, num_new_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_new_edges += batch.num_rows
        if num_new_edges >= edges_per_chunk:
            yield _build_star_edges(pa.Table.from_batches(chunk))
            chunk = [batch.slice(batch.num_rows - 1)]
            num_new_edges = 0
    if num_new_edges:
        yield _build_star_edges(pa.Table.from_batches(chunk))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([*edges["node"].chunks, *edges["root"].chunks])
    node_ids = pc.unique(endpoints).sort()
    left, right = np.split(pc.index_in(endpoints, node_ids).to_numpy(), 2)
    indices = np.arange(len(node_ids))
    parent = indices.copy()
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    non_roots = indices[parent != indices]
    return pa.record_batch(
        {"node": node_ids.take(non_roots), "root": node_ids.take(parent[non_roots])}
    )
