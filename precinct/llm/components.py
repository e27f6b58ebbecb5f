"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm.common import join_hot, stored

MOST_HUBS = 1000        # nodes with so many neighbours that their smallest one is broadcast


def _with_least(edges: DataFrame, hub: float) -> DataFrame:
    """(u, v, m, n): each edge with the smallest neighbour of u and their number; nodes of over ``hub`` neighbours are spread."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    return join_hot(edges, least, "u", F.col("n") > hub)


def _large_star(edges: DataFrame, hub: float) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it."""
    both = edges.union(edges.select("v", "u"))
    return _with_least(both, hub).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(edges: DataFrame, hub: float) -> DataFrame:
    """Hang every smaller neighbour of a node, and the node, on the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    down = _with_least(edges, hub).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return down.union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v; long), root being the smallest node reachable.

    Alternates two star contractions until nothing moves, which takes about as many steps
    as the logarithm of the longest chain. Each step is a partially aggregated minimum and
    a join, so no node's neighbours are gathered in one place, and its result is stored
    before the next. Edges from a node to itself and repeated edges change nothing.
    """
    state = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    mark = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return state.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                state.select("v", "v").distinct())
        # Neither star sees more than two rows per edge, so at most MOST_HUBS nodes can have more.
        hub = 2 * now[0] / MOST_HUBS
        mark, state = now, stored(_small_star(stored(_large_star(state, hub)), hub))
