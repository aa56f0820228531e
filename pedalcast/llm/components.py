"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from pedalcast.llm.dataflow import Materializer


def connected_components(edges_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges_df`` has the same two columns, with the larger endpoint in ``node``. The steps never
    increase the edge count and use only aggregations and joins, so nodes may have any degree.
    """
    edges_df = materializer(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materializer(_small_star(_large_star(edges_df)))
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    neighbourhoods = _symmetrize_edges(edges_df).groupBy("centre")
    node_stats_df = neighbourhoods.agg(
        F.min("neighbour").alias("least"), count("*").alias("degree")
    )
    return node_stats_df.filter("least < centre AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = edges_df.join(min_neighbour_df, "root", "left")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    star_edges_df = edges_df.join(min_neighbour_df, "node").select(
        source_node.alias("node"), col("least").alias("root")
    )
    return star_edges_df.distinct()
