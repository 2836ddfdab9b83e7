"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step is an aggregation and a join and never adds edges, so a component of any size stays distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.tables import materialise


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges between ``node`` and ``other``.

    Root nodes have no row of their own.
    """
    directed_df = edges_df.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    edges_df = materialise(
        directed_df.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialise(_small_star(materialise(_large_star(edges_df))))
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    # Materialise so that the next join reads a plain input, which lets adaptive execution split skewed hub nodes.
    return materialise(
        edges_df.groupBy(F.col("node").alias("centre")).agg(
            F.min("root").alias("least")
        )
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df), F.col("root") == F.col("centre"), "left"
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df), F.col("node") == F.col("centre")
    )
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("upper")).union(
        edges_df.select("root", F.lit(False))
    )
    violations_df = endpoints_df.groupBy("node").agg(
        (F.bool_or("upper") & (F.count("*") > 1)).alias("fault")
    )
    return violations_df.filter("fault").isEmpty()
