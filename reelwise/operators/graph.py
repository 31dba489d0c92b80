"""Connected components and PageRank on the movie nearest-neighbour graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lit

from reelwise.operators.skew import skew_aware_join
from reelwise.sources.storage import materialize

CHECKPOINT_INTERVAL = 10


def find_mutual_edges(edges: DataFrame) -> DataFrame:
    """Return a ``high, low`` edge for each pair linked in both directions. ``movie_id, neighbor_id`` must be distinct."""
    undirected = edges.selectExpr(
        "greatest(movie_id, neighbor_id) AS high", "least(movie_id, neighbor_id) AS low"
    )
    return undirected.groupBy("high", "low").count().filter("count = 2").drop("count")


def connected_components(edges: DataFrame, node_col: str = "movie_id") -> DataFrame:
    """Label each node in the ``high, low`` edges with its ``component_id`` (minimum node id) and ``component_size``.

    Alternates large-star and small-star steps until each component is a star centred on that id (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The iteration count is logarithmic in the path length.
    """
    edges = materialize(edges, "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    sizes = edges.groupBy("low").agg(expr("count(*) + 1 AS component_size"))
    members = skew_aware_join(edges, sizes, "low").selectExpr(
        f"high AS {node_col}", "low AS component_id", "component_size"
    )
    return members.union(sizes.select("low", "low", "component_size"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher-id neighbours to the minimum id among the node and its neighbours."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return skew_aware_join(edges, min_neighbors, "low", "left").selectExpr(
        "high", "nvl(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower-id neighbours to its minimum-id neighbour."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        skew_aware_join(edges, min_neighbors, "high")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every component is a star, i.e. every node with a lower-id neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def page_rank(edges: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """Run fixed-iteration PageRank on ``movie_id, neighbor_id`` edges and return ``movie_id, centrality, n_incoming``.

    Every movie must have a small, non-zero out-degree, as in a nearest-neighbour graph. Contributions to nodes with a
    high in-degree are aggregated map-side before the shuffle.
    """
    adjacency = materialize(
        edges.groupBy("movie_id").agg(collect_list("neighbor_id").alias("targets")),
        "nodes",
    )
    num_nodes = max(adjacency.count(), 1)
    ranks = adjacency.withColumn("centrality", lit(1 / num_nodes))
    agg_exprs = F.sum("share").alias("inflow"), count("*").alias("n_incoming")
    centrality = (1 - damping) / num_nodes + damping * expr("nvl(inflow, 0)")
    for iteration in range(1, rounds + 1):
        contributions = ranks.selectExpr(
            "explode(targets) AS movie_id", "centrality / size(targets) AS share"
        )
        inflow = contributions.groupBy("movie_id").agg(*agg_exprs)
        ranks = adjacency.join(inflow.hint("merge"), "movie_id", "left").withColumn(
            "centrality", centrality
        )
        if iteration % CHECKPOINT_INTERVAL == 0 and iteration < rounds:
            ranks = materialize(ranks, "centrality")
    return ranks.selectExpr(
        "movie_id", "centrality", "nvl(n_incoming, 0) AS n_incoming"
    )
