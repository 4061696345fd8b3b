"""Connected components by star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and no step collects a node's neighbours on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from playmart.operators.joins import lookup_join
from playmart.operators.relational import union_by_name
from playmart.runtime.scratch import materialize


def find_connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``smallest`` node in its component, given a two-column edge list.

    The smallest node of each component has no row of its own.
    """
    node_cols = node_pairs.columns
    edges = node_pairs.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(edges))
        edges = materialize(_large_star(edges))
    return edges.toDF("node", "smallest")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges), ["high"])
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = union_by_name(
        [
            edges.select(col("high").alias("node"), lit(True).alias("is_high")),
            edges.select(col("low").alias("node"), lit(False).alias("is_high")),
        ]
    )
    not_converged = (bool_or("is_high") & (count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()
