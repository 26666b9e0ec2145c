"""Connected components of a graph too large for one machine.

Each round first points every larger neighbour of a node at the node's smallest
neighbour, then does the same with the smaller ones and the node itself. Chains
shorten by a constant factor each time, so the number of rounds grows with the
logarithm of the longest chain. Minima are combined before the shuffle and
joined back, so a node with very many neighbours is no single task's work.

A graph counted to have no more than ``ONE_TASK`` edges is settled by one task,
which spares it the shuffles of all rounds. The result is the same."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ONE_TASK = 1_000_000  #: edges, 16 MB


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node with its component: the larger root of each edge is hung under the smaller one until none differ."""
    edges = [np.stack([batch.column(k).to_numpy() for k in (0, 1)]) for batch in batches]
    if not edges:
        return
    nodes, index = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    a, b = index.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], names=["node", "component"])


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``m``, the smallest of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").withColumn("m", F.least("a", "m"))


def connected_components(edges: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """(node, component) for each node of the undirected edges (a, b): its
    component's smallest node. Loops are fine; edges with a null end are
    ignored. Nodes without edges have no row.

    The state of each round is checkpointed in the session's shared folder."""
    edges = (edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).dropna()
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    if edges.count() <= one_task:
        return edges.coalesce(1).mapInArrow(_settled, "node bigint, component bigint")
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node")))
    edges = edges.where("a <> b")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _with_least(large)
        edges = (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(small.select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        before, state = state, _state(edges)
        if state == before:
            break
    return (nodes.distinct().join(edges.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
