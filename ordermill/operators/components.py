"""Connected components of a graph stored as an edge list.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which converge in O(log^2 n) iterations regardless of graph diameter. Each step is an aggregate
and a `lookup_join`, so no task collects a node's adjacency list. After each iteration, tasks also contract
the components within their own partition, like a map-side combiner.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from ordermill.functions.columns import explode_rows
from ordermill.operators.lookup import lookup_join
from ordermill.sources.scratch import materialize, materialized

EDGES_PER_LOCAL_CONTRACTION = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_contraction: int = EDGES_PER_LOCAL_CONTRACTION
) -> DataFrame:
    """Map each node to the smallest node in its component, returning columns `node` and `component`.

    `edges` must have two non-null columns of the same type. Each component's smallest node has no output row.
    `edges_per_contraction` bounds how many edges a task buffers in memory. Each iteration deletes the
    intermediate tables written by the previous one.
    """
    src, dst = edges.columns
    parent_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    with ExitStack() as cleanup_stack:
        while True:
            distinct_edges = parent_edges.filter(
                col("node") != col("parent")
            ).distinct()
            with materialized(
                _contract_local_components(distinct_edges, edges_per_contraction)
            ) as contracted_edges:
                cleanup_stack.close()
                if _has_converged(contracted_edges):
                    return materialize(
                        contracted_edges.withColumnRenamed("parent", "component")
                    )
                parent_edges = _small_star(
                    cleanup_stack.enter_context(
                        materialized(_large_star(contracted_edges))
                    )
                )


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    node, parent = col("node"), col("parent")
    return edges.select(
        explode_rows(
            [{"centre": node, "other": parent}, {"centre": parent, "other": node}]
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one incident edge."""
    has_parent = bool_or(col("other") < col("centre"))
    nodes = (
        _to_bidirectional_edges(edges)
        .groupBy("centre")
        .agg((has_parent & (count("*") > 1)).alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to its parent's smallest parent, if there is one."""
    grandparents = edges.groupBy(col("node").alias("via")).agg(
        F.min("parent").alias("smallest")
    )
    joined = lookup_join(edges.withColumnRenamed("parent", "via"), grandparents, "via")
    return joined.select("node", coalesce("smallest", "via").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return lookup_join(edges, min_parents, "node").select(
        child.alias("node"), col("smallest").alias("parent")
    )


def _contract_local_components(
    edges: DataFrame, edges_per_contraction: int
) -> DataFrame:
    """Connect each node to the smallest node reachable through the edges that its task buffers together."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[name] for name in ("node", "parent") for batch in batches]
        )
        nodes = pc.unique(endpoints).sort()
        src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        non_root_idx = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(non_root_idx), "parent": nodes.take(root[non_root_idx])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_contraction:
                yield contract_edges(buffer)
                buffer = []
        if buffer:
            yield contract_edges(buffer)

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())
