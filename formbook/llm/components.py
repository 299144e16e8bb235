"""Connected components by iterative graph contraction, using only DataFrame operations.

Each round relabels every node as the lowest-ranked node in its neighbourhood and drops the
resulting self-loops. With random rankings, the number of rounds is logarithmic in component size
(Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local contractions", 2018).
Neighbours are only aggregated or joined, so a high-degree node's edges are never collected into a
single group.
"""

from __future__ import annotations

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

from formbook.sources.storage import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, a member node's ID.

    Edge direction and duplicates have no effect. Self-loops and edges with a null endpoint are
    ignored. Each round is checkpointed to ``scratch``, so losing an executor costs at most one round.
    """
    edges = edges.toDF("a", "b").where(col("a") != col("b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(scratch.store(_select_representatives(edges, len(mappings))))
        edges = scratch.store(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        final_component = coalesce("final", "component").alias("component")
        components = scratch.store(joined.select("node", final_component))
    return components


def _select_representatives(edges: DataFrame, round_no: int) -> DataFrame:
    def rank(column: str) -> Column:
        # Each ranking is used for two rounds, enough to collapse any star. Start with the natural
        # order, since many graphs are already stars centred on their smallest node.
        return col(column) if round_no < 2 else xxhash64(lit(round_no // 2), column)

    min_endpoint = when(rank("a") <= rank("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(
        min_by("first", rank("first")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    endpoints = least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias(
        "b"
    )
    return relabelled.where(col("new_a") != col("new_b")).select(*endpoints).distinct()
