"""Connected components by union-find, for graphs of any size.

Each task runs union-find on its edges in bounded chunks. Where tasks assign different roots to a
node, those roots are connected by new edges, and this much smaller graph is solved in the same way.
No task needs all the edges of a high-degree node, and only a count is returned to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    lag,
    least,
    lit,
    xxhash64,
)

from thermotide.operators.tiles import ColumnBatch, map_batches
from thermotide.sources.files import materialize

EDGES_PER_TASK = 500_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of ``left[i]`` and ``right[i]`` in place, vectorized over ``i``.

    ``roots`` maps each element to the smallest member of its set, both before and after the call.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_roots(batches: list[pa.RecordBatch]) -> ColumnBatch:
    endpoints = np.concatenate(
        [batch[side].to_numpy() for side in (0, 1) for batch in batches]
    )
    nodes, node_indexes = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *node_indexes.reshape(2, -1))
    return {"node": nodes, "root": nodes[roots]}


def _iter_local_roots(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[ColumnBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= limit:
            yield _find_roots(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield _find_roots(buffer)


def _repartition_edges(edges: DataFrame, num_partitions: int, level: int) -> DataFrame:
    """Partition edges by a pseudorandom endpoint; a high-degree node can span several partitions."""
    if num_partitions == 1:
        return edges.repartition(1)
    hashes = [xxhash64(endpoint, lit(level)) for endpoint in edges.columns]
    return edges.repartitionByRange(num_partitions, least(*hashes), greatest(*hashes))


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, the smallest reachable node.

    ``edges`` has two non-null long columns. Direction, duplicates and self-loops do not matter.
    """
    levels = []
    # A node has one row for each task that processed it, regardless of its degree.
    by_node = Window.partitionBy("node").orderBy("root")
    while True:
        local_roots = materialize(
            map_batches(
                edges,
                partial(_iter_local_roots, limit=links_per_task),
                "node long, root long",
            )
            .withColumn("component", first("root").over(by_node))
            .withColumn("repeated", lag("root").over(by_node).eqNullSafe(col("root")))
            .filter(~col("repeated"))
            .drop("repeated"),
            "roots",
        )
        is_min_root = col("root") == col("component")
        levels.append(local_roots.filter(is_min_root).select("node", "component"))
        edges = local_roots.filter(~is_min_root).select("root", "component")
        if not (edge_count := edges.count()):
            break
        edges = _repartition_edges(
            edges.distinct(), math.ceil(edge_count / links_per_task), len(levels)
        )

    components = levels.pop()
    for level in reversed(levels):
        components = materialize(
            level.join(
                components.toDF("component", "final"), "component", "left"
            ).select("node", coalesce("final", "component").alias("component")),
            "components",
        )
    return components
