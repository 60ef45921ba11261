"""Connected components of a graph, computed by iterative contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from sirenhouse.operators.joins import join_lookup, join_lookups
from sirenhouse.scratch import materialize, materialize_observed

# Number of initial passes that merge into the lowest id. They resolve most edges that point to a group's first row.
ID_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected `edges` (node, other) with `component`, a representative node's id.

    In every pass, each node merges into the lowest-ranked node among itself and its neighbours. After the initial
    passes, the rank is a hash reseeded on each pass, so the graph shrinks by a constant factor even along a chain
    of increasing ids (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Passes repeat
    until no edges remain. Each pass is materialized to truncate the lineage and survive executor loss.
    """
    merges = []
    remaining_edges = materialize(edges.select("node", "other"))
    for pass_no in count():
        merges.append(materialize(_merge_targets(remaining_edges, pass_no)))
        remaining_edges, metrics = materialize_observed(
            _contract_edges(remaining_edges, merges[-1])
        )
        if not metrics["rows"]:
            break

    labels = merges.pop()
    while merges:
        next_pass_labels = labels.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        joined = join_lookup(
            merges.pop(), next_pass_labels, ["component"], spread_by=["node"]
        )
        labels = materialize(
            joined.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def _merge_targets(edges: DataFrame, pass_no: int) -> DataFrame:
    def node_rank(node: str) -> Column:
        return (
            col(node) if pass_no < ID_ORDERED_PASSES else xxhash64(lit(pass_no), node)
        )

    target = when(node_rank("node") < node_rank("other"), col("node")).otherwise(
        col("other")
    )
    endpoints = edges.select(
        target.alias("winner"), explode(array("node", "other")).alias("end")
    )
    return endpoints.groupBy(col("end").alias("node")).agg(
        min_by("winner", node_rank("winner")).alias("component")
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    other_targets = targets.toDF("other", "other_component")
    mapped_edges = join_lookups(
        edges,
        [(targets, ["node"]), (other_targets, ["other"])],
        spread_by=["node", "other"],
    )
    endpoints = ("component", "other_component")
    return (
        mapped_edges.filter(col("component") != col("other_component"))
        .select(least(*endpoints).alias("node"), greatest(*endpoints).alias("other"))
        .distinct()
    )
