"""Compute connected components by running union-find within each task and merging the groups across tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, xxhash64

from pumpledger.session import materialize

_MAX_EDGES_PER_FOREST = 2**21


class UnionFind:
    """Disjoint sets over the integers in ``range(size)``. Each set's root is its smallest member."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self) -> np.ndarray:
        """Return the root of every element, applying full path compression."""
        while not np.array_equal(
            grandparents := self._parents[self._parents], self._parents
        ):
            self._parents = grandparents
        return self._parents

    def union(self, left: np.ndarray | int, right: np.ndarray) -> None:
        """Merge the sets containing each pair of elements from ``left`` and ``right``."""
        while not ((roots := self.roots())[left] == roots[right]).all():
            endpoint_roots = roots[left], roots[right]
            np.minimum.at(
                self._parents, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )


def merge_groups(members: DataFrame) -> DataFrame:
    """Merge overlapping groups (``node``, ``root``) into one row per node, labelled with its component's minimum node.

    Each group's root must be its minimum node and must also be listed as a member. A node in several groups creates
    edges between their roots. Each iteration partitions those edges by the smaller of their endpoint hashes and runs
    union-find within each partition. Chains therefore shrink by a roughly constant factor per iteration, and no
    component has to fit in a single task.
    """
    root_mappings = []
    while True:
        # A node has one row per task or block it appeared in, regardless of the size of its component.
        min_roots_df = materialize(
            members.withColumn("least", F.min("root").over(Window.partitionBy("node")))
        )
        root_mappings.append(
            min_roots_df.select("node", col("least").alias("root")).distinct()
        )
        edges = min_roots_df.where("root != least").select("root", "least")
        if edges.isEmpty():
            break
        partition_key = least(
            *(xxhash64(lit(len(root_mappings)), endpoint) for endpoint in edges.columns)
        )
        partitioned_edges = edges.withColumn("meeting", partition_key).hint(
            "rebalance", "meeting"
        )
        members = partitioned_edges.mapInArrow(
            _union_edge_batches, "node long, root long"
        )

    components = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_roots = components.select(
            col("node").alias("root"), col("root").alias("later_root")
        )
        components = mapping.join(final_roots, "root", "left").select(
            "node", coalesce("later_root", "root").alias("root")
        )
    return components


def _union_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_edges = [], 0
    for batch in batches:
        edge_buffer.append(
            np.stack((batch["root"].to_numpy(), batch["least"].to_numpy()))
        )
        num_edges += len(batch)
        if num_edges >= _MAX_EDGES_PER_FOREST:
            yield _build_forest(np.hstack(edge_buffer))
            edge_buffer, num_edges = [], 0
    if num_edges:
        yield _build_forest(np.hstack(edge_buffer))


def _build_forest(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.union(*endpoint_indices.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[union_find.roots()]})
