"""Distributed connected components for arbitrary graphs. No task needs to hold an entire component."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.execution import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Nodes may be numbers or strings. Duplicate edges are allowed, and an edge with a null endpoint is treated as a
    self-loop. The result is materialized.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which halve even long paths on each iteration. Large-star is an aggregation and a join. Small-star
    contracts one batch of edges at a time, before and after a shuffle by node, so a high-degree node
    emits only one edge per batch.
    """
    directed_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    edges = materialize(directed_edges.filter("node IS NOT NULL"), "edges")
    while not (roots := _find_min_neighbors(edges)).filter("torn").isEmpty():
        relinked = edges.join(
            roots.selectExpr("node AS other", "root"), "other"
        ).selectExpr("node", "root AS other")
        by_node = (
            relinked.mapInArrow(_contract_partition, relinked.schema)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = materialize(
            by_node.mapInArrow(_contract_partition, relinked.schema), "edges"
        )
    return roots.drop("torn")


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    """Return each node's smallest out-neighbor as ``root``, with ``torn`` set if it has several distinct ones.

    A node with an incoming edge counts as its own neighbor. The result is materialized because adaptive query
    execution splits a skewed join only if neither side ends in an aggregation.
    """
    by_node = edges.selectExpr(
        "stack(2, node, other, other, other) AS (node, other)"
    ).groupBy("node")
    has_multiple_neighbors = F.min("other") < F.max("other")
    return materialize(
        by_node.agg(F.min("other").alias("root"), has_multiple_neighbors.alias("torn")),
        "targets",
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch into star graphs. The last node's edge is carried over, since a node can span batches."""
    carryover = []
    for batch in filter(len, batches):
        star_edges = _to_star_edges(pa.Table.from_batches([*carryover, batch]))
        is_last_node = pc.equal(star_edges["node"], batch["node"][-1])
        yield star_edges.filter(pc.invert(is_last_node))
        carryover = [star_edges.filter(is_last_node)]
    yield from carryover


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Link each node to the smallest node in its component of ``edges``. Only isolated nodes keep a self-loop."""
    nodes = (
        pa.chunked_array([*edges["node"].chunks, *edges["other"].chunks])
        .unique()
        .sort()
    )
    src, dst = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
    roots = np.arange(len(nodes), dtype=src.dtype)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    has_no_children = np.bincount(roots, minlength=len(nodes)) <= 1
    return pa.record_batch([nodes, nodes.take(roots)], schema=edges.schema).filter(
        has_no_children
    )
