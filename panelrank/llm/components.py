"""Connected components using alternating large-star and small-star steps.

Each step links nodes to their minimum neighbour (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014). The minimum is aggregated and joined back, so no task has to hold the
adjacency list of a high-degree node in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from panelrank.llm.corpus import join_summary, store


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the minimum id in its component.

    Root nodes have no row of their own.
    """
    src, dst = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        edges_df = store(edges_df.filter("node != root").distinct())
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = join_summary(edges_df, min_neighbours_df, "root", how="left")
    return joined_df.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_summary(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.selectExpr("IF(root = least, node, root) AS node", "least AS root")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(node, 1 AS up), struct(root AS node, 0 AS up)))"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("up").alias("up"), count("*").alias("degree")
    )
    return degrees_df.filter("up = 1 AND degree > 1").count() == 0
