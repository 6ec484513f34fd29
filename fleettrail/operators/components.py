"""Connected components of a graph of any size and diameter.

Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the
connected node with the smallest hash, and the next iteration runs on the contracted graph. The
graph shrinks by a constant factor each time, so even a long chain takes O(log n) iterations. This
implementation follows all edges available to a task rather than only direct neighbours, which
eliminates most of those iterations.

Each iteration is materialized, so query plans stay short and a lost executor costs only one
iteration. Edges are partitioned by both endpoints, so a high-degree node is a hot key only in the
min aggregation, which is combined map-side, and in joins, where adaptive query execution splits
skewed partitions.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.scratch import materialize

# Arrow batches a task holds in memory at once: a million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by one of the component's nodes.

    `edges` holds the endpoints in string columns `a` and `b`.
    """
    edges = materialize(edges.distinct())
    levels = []
    while not levels or not edges.isEmpty():
        roots = materialize(_select_roots(edges, step=len(levels)))
        levels.append(roots)
        edges = materialize(
            edges.join(roots.toDF("a", "leader_a"), "a")
            .join(roots.toDF("b", "leader_b"), "b")
            .filter(F.col("leader_a") != F.col("leader_b"))
            .select(
                F.least("leader_a", "leader_b").alias("a"),
                F.greatest("leader_a", "leader_b").alias("b"),
            )
            .distinct()
        )

    components = levels.pop().toDF("node", "component")
    for roots in reversed(levels):
        components = roots.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components


def _select_roots(edges: DataFrame, step: int) -> DataFrame:
    """Map each `node` to its root (`leader`), the lowest-ranked connected node any task finds."""
    batches_per_chunk = _BATCHES_PER_CHUNK

    # Nested so that Spark serializes them by value and executors do not need the package installed.
    def union_find(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
        parent = np.arange(node_count)
        while not np.array_equal(parent[a], parent[b]):
            endpoint_roots = parent[a], parent[b]
            np.minimum.at(
                parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        return parent

    def find_local_roots(batches):
        while buffered_batches := list(itertools.islice(batches, batches_per_chunk)):
            table = pa.Table.from_batches(buffered_batches)
            endpoints = pa.concat_arrays(
                [
                    chunk.cast(pa.large_string())
                    for chunk in table["a"].chunks + table["b"].chunks
                ]
            ).dictionary_encode()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[endpoints.indices] = np.concatenate(
                [table["rank_a"], table["rank_b"]]
            )
            rank_order = np.argsort(ranks)
            a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)
            roots = rank_order[union_find(a, b, len(ranks))]
            nodes = endpoints.dictionary.cast(table["a"].type)
            yield pa.record_batch(
                {
                    "node": nodes.take(rank_order),
                    "leader": nodes.take(roots),
                    "rank": ranks[roots],
                }
            )

    rank_columns = {
        f"rank_{endpoint}": F.xxhash64(F.lit(step), endpoint) for endpoint in "ab"
    }
    return (
        edges.withColumns(rank_columns)
        .mapInArrow(find_local_roots, "node string, leader string, rank long")
        .groupBy("node")
        .agg(F.min_by("leader", F.struct("rank", "leader")).alias("leader"))
    )
