"""Connected components over an edge list.

Each iteration takes two steps towards reducing the graph to stars (Kiveris et al., 2014). First, each task contracts
the edges in its partition. Then every edge is redirected to the smallest neighbour of its smaller endpoint. Neither
step adds edges, and the centre of a large star only causes skew as a join key, which adaptive query execution handles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.llm.documents import materialize
from afterbell.operators.joins import null_safe_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Component roots get no row of their own.

    ``edges`` must have two long columns. Direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS component")
    )
    while True:
        contracted = materialize(
            edges.repartition("node").mapInArrow(
                _contract_edges, "node long, component long"
            )
        )
        if _has_converged(contracted):
            return contracted
        min_neighbours = (
            contracted.groupBy("node")
            .agg(F.min("component"))
            .toDF("component", "onward")
        )
        edges = null_safe_join(contracted, min_neighbours, ["component"], "left")
        edges = edges.select(
            "node", F.coalesce("onward", "component").alias("component")
        )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (id, points)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.concatenate(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)],
        axis=1,
    )
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[roots] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[roots[is_non_root]]}
    )
