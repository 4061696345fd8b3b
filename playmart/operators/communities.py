"""Community detection on a bipartite member-item graph, without generating item-item pairs.

Based on Barber, "Modularity and community detection in bipartite networks" (2007). Items and
members are alternately assigned to the community where their edge count most exceeds the count
expected by chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from playmart.functions.nulls import sum_or_zero
from playmart.operators.joins import lookup_join, repeated_lookups
from playmart.runtime.scratch import materialize
from playmart.runtime.session import fits_broadcast_limit

# Stop when an iteration gains less than this. Modularity is at most 1, so the loop terminates.
MIN_MODULARITY_GAIN = 0.01


def detect_item_communities(df: DataFrame, member_col: str, item_col: str) -> DataFrame:
    """Return each ``item`` with its ``community``, ``degree`` and internal degree (``inside``).

    A member and an item share an edge if they appear in the same row. The number of communities is
    not fixed: each member is initialised to the community of its most over-represented item, and
    weak communities disappear as nodes are reassigned.
    """
    edges = _build_weighted_edges(
        df.select(member_col, item_col).toDF("member", "item")
    )
    num_edges = max(edges.count(), 1)
    initial_community = F.min(struct(-col("excess"), "item"))["item"].alias("community")
    members = edges.groupBy("member", col("member_degree").alias("degree")).agg(
        initial_community
    )
    members = materialize(members)

    # The edge count is an upper bound on the node count of either side.
    can_broadcast = fits_broadcast_limit(edges)
    modularity = 0.0
    with (
        repeated_lookups(edges, "member", broadcast=can_broadcast) as join_member_edges,
        repeated_lookups(edges, "item", broadcast=can_broadcast) as join_item_edges,
    ):
        while True:
            items = _assign_communities(
                "item",
                join_member_edges(_with_community_volumes(members, "member")),
                num_edges,
            )
            new_modularity = items.agg(sum_or_zero("surplus")).first()[0] / num_edges
            if new_modularity - modularity < MIN_MODULARITY_GAIN:
                break
            modularity = new_modularity
            members = _assign_communities(
                "member",
                join_item_edges(_with_community_volumes(items, "item")),
                num_edges,
            )
    return items.select("item", "community", "degree", "inside")


def _build_weighted_edges(df: DataFrame) -> DataFrame:
    """Return each edge with its endpoint degrees and ``excess`` (observed minus expected rows)."""
    edges = materialize(df.groupBy("member", "item").count())
    enriched = edges
    for side in ("member", "item"):
        totals = edges.groupBy(side).agg(
            count("*").alias(f"{side}_degree"), F.sum("count").alias(f"{side}_rows")
        )
        enriched = lookup_join(enriched, totals, [side])
    expected = (
        col("member_rows") / edges.agg(F.sum("count")).scalar() * col("item_rows")
    )
    excess = (col("count") - expected).alias("excess")
    return materialize(
        enriched.select("member", "member_degree", "item", "item_degree", excess)
    )


def _with_community_volumes(nodes: DataFrame, side: str) -> DataFrame:
    """Return each node's community and that community's ``volume`` (total degree on this side)."""
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    return lookup_join(nodes.select(side, "community"), volumes, ["community"])


def _assign_communities(side: str, edges: DataFrame, num_edges: int) -> DataFrame:
    """Assign each node on one side to the neighbouring community that maximises modularity."""
    degree = col(f"{side}_degree").alias("degree")
    candidates = edges.groupBy(side, degree, "community", "volume").agg(
        count("*").alias("inside")
    )
    expected = col("degree") * (col("volume") / num_edges)
    surplus = (col("inside") - expected).alias("surplus")
    best = F.max(struct(surplus, "community", "inside")).alias("best")
    return materialize(
        candidates.groupBy(side, "degree").agg(best).select(side, "degree", "best.*")
    )
