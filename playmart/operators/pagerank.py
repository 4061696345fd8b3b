"""Weighted PageRank with one join and one aggregation per iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from playmart.operators.joins import enrich, repeated_lookups
from playmart.operators.numbering import with_sequential_ids
from playmart.operators.relational import literal_rows
from playmart.runtime.scratch import checkpoint, materialize
from playmart.runtime.session import fits_broadcast_limit

# Virtual node that holds the score component common to all nodes.
_TELEPORT_NODE_ID = -1
_ITERATIONS_PER_CHECKPOINT = 4


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute a ``score`` per ``node`` from edges with ``source``, ``target`` and ``weight``.

    Scores start uniform and sum to 1. A dangling node distributes its score over all nodes.

    The uniformly distributed score would need a global sum in every iteration, so it is tracked in
    a virtual teleport node instead. A score is the node's own component plus the teleport component,
    and the teleport node's edges carry what that component would contribute from all nodes.
    """
    indexed_nodes = with_sequential_ids(nodes, "id")
    node_count = indexed_nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))

    transitions = _build_transitions(indexed_nodes, edges, node_count, damping)
    teleport_transitions = transitions.groupBy("target").agg(
        F.sum("share").alias("share")
    )
    transitions = checkpoint(
        transitions.unionByName(
            teleport_transitions.withColumn("id", lit(_TELEPORT_NODE_ID))
        )
    )

    partial_scores = literal_rows(
        nodes.sparkSession, [(_TELEPORT_NODE_ID, 1 / node_count)], ["id", "part"]
    )
    partial_scores = partial_scores.withColumn("id", col("id").cast("bigint"))
    with repeated_lookups(
        transitions, "id", broadcast=fits_broadcast_limit(indexed_nodes)
    ) as join_transitions:
        for iteration in range(1, iterations + 1):
            contributions = join_transitions(partial_scores).groupBy(
                col("target").alias("id")
            )
            partial_scores = contributions.agg(
                F.sum(col("part") * col("share")).alias("part")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                partial_scores = checkpoint(partial_scores)

    teleport_score = (
        partial_scores.filter(col("id") == _TELEPORT_NODE_ID).select("part").scalar()
    )
    score = (zeroifnull("part") + teleport_score).alias("score")
    return indexed_nodes.join(partial_scores, "id", "left").select("node", score)


def _build_transitions(
    indexed_nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each node ``id`` to each ``target``."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    sources = materialize(
        indexed_nodes.toDF("id", "source").join(out_weights, "source", "left")
    )
    targets = indexed_nodes.toDF("target_id", "target")
    indexed_edges = enrich(edges, (sources, ["source"]), (targets, ["target"]))
    edge_transitions = indexed_edges.select(
        "id", "target_id", damping * col("weight") / col("total")
    )
    teleport_probability = (
        when(col("total").isNull(), 1.0).otherwise(1 - damping) / node_count
    )
    teleport_transitions = sources.select(
        "id", lit(_TELEPORT_NODE_ID), teleport_probability
    )
    return edge_transitions.union(teleport_transitions).toDF("id", "target", "share")
