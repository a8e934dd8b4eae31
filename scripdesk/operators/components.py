"""Connected components of a large graph.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which converge in few iterations even on long paths. Between iterations, each task also runs
union-find on its own partition's edges, which resolves most small components immediately.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from scripdesk.functions.columns import alias_columns
from scripdesk.operators.joins import lookup_join, measured
from scripdesk.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges a task merges at a time, regardless of partition size.
EDGES_PER_MERGE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node ID in its connected component.

    ``edges`` has two columns of the same type, integer or string. The result has the columns ``node`` and
    ``component``. The minimum node of each component is omitted.
    """
    links = edges.toDF("one", "other").filter("one <> other")
    links = links.select(
        *alias_columns(node="greatest(one, other)", parent="least(one, other)")
    )
    while True:
        links = materialize(
            links.hint("rebalance", "node").mapInArrow(
                _contract_partition_edges, links.schema
            ),
            "links",
        )
        if _is_star_forest(links):
            return links.withColumnRenamed("parent", "component")
        links = _small_star(materialize(_large_star(links), "links"))


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to a DataFrame with one row per ``node``. An isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return measured(
        labelled.select(
            *nodes.columns, *alias_columns(component="coalesce(component, node)")
        )
    )


def merge_roots(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find forest, where ``root`` maps each node index to the minimum in its tree."""
    while (roots_differ := root[one] != root[other]).any():
        one = root[one[roots_differ]]
        other = root[other[roots_differ]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(*alias_columns(degree="count(*)", has_lower="bool_or(neighbour < node)"))
    )
    return degrees.filter("has_lower AND degree > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, or to the node itself if none is smaller."""
    min_parents = (
        links.groupBy("node")
        .agg(*alias_columns(lowest="min(parent)"))
        .withColumnRenamed("node", "parent")
    )
    return lookup_join(links, min_parents, ["parent"]).select(
        "node", *alias_columns(parent="coalesce(lowest, parent)")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_parents = links.groupBy("node").agg(*alias_columns(lowest="min(parent)"))
    reparented = lookup_join(links, min_parents, ["node"]).select(
        *alias_columns(node="if(parent = lowest, node, parent)", parent="lowest")
    )
    return reparented.distinct()


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= EDGES_PER_MERGE:
            yield from _to_star_edges(pa.Table.from_batches(buffer)).to_batches()
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield from _to_star_edges(pa.Table.from_batches(buffer)).to_batches()


def _to_star_edges(edges: pa.Table) -> pa.Table:
    """Rewrite edges so that each node points directly to its component's minimum node, preserving connectivity."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    nodes = endpoints.unique().sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = merge_roots(np.arange(len(nodes)), src, dst)
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table(
        [nodes.take(children), nodes.take(root[children])], schema=edges.schema
    )
