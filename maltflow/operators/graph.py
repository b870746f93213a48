"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Up to so many links, a few megabytes, are kept in one partition and broadcast, so that no step shuffles.
FEW_LINKS = 100_000


def _links(*pairs) -> F.Column:
    """Rows (node, other) from pairs of columns; unlike a union this keeps the partitioning."""
    return F.inline(F.array(*(F.struct(F.col(n).alias("node"), F.col(o).alias("other")) for n, o in pairs)))


def _to_least(edges: DataFrame, neighbours: DataFrame, with_node: bool, few: bool) -> DataFrame:
    """Links the neighbour in every (node, neighbour) row to the least of the node's
    neighbourhood, the node included, and on request the node as well.  Links point to the smaller end."""
    least = neighbours.groupBy("node").agg(F.min("other").alias("_m")).select(
        F.col("node").alias("_n"), F.least("node", "_m").alias("_m"))
    moved = edges.join(F.broadcast(least) if few else least, F.col("node") == F.col("_n")).select("node", "other", "_m")
    return moved.select(_links(("other", "_m"), *([("node", "_m")] if with_node else []))).where("node > other").distinct()


def star_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another; the component is its smallest node.

    Star contraction: in turns, every node's larger neighbours, then its smaller
    ones, are linked to the least of the neighbourhood.  Each component becomes
    a star around its smallest node in a number of steps that grows with log(n),
    not with the diameter, and no neighbour list is ever gathered.  The end is
    seen from a count and a hash sum of the links, so no two link tables are
    compared.  Few links stay in one partition, as most graphs have few; more are
    spread over the cluster.  Links with a NULL end are ignored."""
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).where("node > other").distinct().checkpoint()
    few = links.limit(FEW_LINKS + 1).count() <= FEW_LINKS
    seen = None
    while True:
        if few:
            links = links.coalesce(1)
        both = links.select(_links(("node", "other"), ("other", "node")))
        links = _to_least(both.where("other > node"), both, with_node=False, few=few)
        links = _to_least(links, links, with_node=True, few=few).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("other").alias("component")).unionByName(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        seen = state
