"""Connected components by iterative graph contraction."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from pumpledger.session import materialize, materialize_with_metrics


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Label each node with its connected ``component`` in the graph defined by ``edges`` (``a``, ``b``).

    Each iteration merges every node into a nearby leader and keeps only the edges between different leaders.
    Leaders are chosen by hash, so the graph shrinks by a steady factor regardless of topology or ids: a
    chain of n nodes takes about log n iterations, and no component has to be collected into one partition.
    """
    leader_mappings = []
    edges, edge_count = _materialize_edges(edges)
    while edge_count:
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        edges, edge_count = _materialize_edges(
            _relabel(_relabel(edges, "a", leaders), "b", leaders)
        )
        leader_mappings.append(leaders)

    labelled = df.withColumn("component", col(node_column))
    if not leader_mappings:
        return labelled
    # Compose the mappings in reverse order so that each join is only as large as that iteration's graph.
    leaders = reduce(
        lambda acc, mapping: _relabel(mapping, "leader", acc), reversed(leader_mappings)
    )
    return _relabel(labelled, "component", leaders)


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    without_self_loops = edges.where(col("a") != col("b"))
    canonical_edges = without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    materialized, metrics = materialize_with_metrics(
        canonical_edges.distinct(), links=count("*")
    )
    return materialized, metrics["links"]


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node to the lowest-hash node among itself and its neighbours, then follow the pointers four hops."""

    def hash_priority(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("draw"), col(column).alias("holder")
        )

    endpoints = edges.select(
        least(hash_priority("a"), hash_priority("b")).alias("best"),
        explode(array("a", "b")).alias("node"),
    )
    leaders = endpoints.groupBy("node").agg(F.min("best")["holder"].alias("leader"))
    two_hop_leaders = _relabel(leaders, "leader", leaders)
    return _relabel(two_hop_leaders, "leader", two_hop_leaders)


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("new_label"))
    relabelled = df.join(lookup, column, "left").withColumn(
        column, coalesce("new_label", column)
    )
    return relabelled.select(*df.columns)
