"""Connected components by repeated hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from txflow.llm.shuffles import materialize_and_release_shuffles
from txflow.operators.joins import lookup


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Root nodes are omitted. The number of iterations is polylogarithmic in the size of the largest
    component. Each iteration is materialized, so at most one is recomputed after an executor loss.
    """
    edges_df = _canonicalize_edges(
        edges_df.toDF("one", "other").withColumn("moved", lit(True))
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = materialize_and_release_shuffles(
            edges_df.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        joined_df = lookup(
            lookup(edges_df, parents_df, "node"),
            parents_df.toDF("root", "above"),
            "root",
        )
        is_parent_edge = col("root") == col("parent")
        edges_df = _canonicalize_edges(
            joined_df.select(
                when(is_parent_edge, col("node")).otherwise(col("parent")).alias("one"),
                coalesce("above", "root").alias("other"),
                (~is_parent_edge | col("above").isNotNull()).alias("moved"),
            )
        )
    return edges_df.select("node", "root")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger id to the smaller, and deduplicate."""
    endpoints = greatest("one", "other").alias("node"), least("one", "other").alias(
        "root"
    )
    distinct_df = (
        edges_df.filter("one != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
    return materialize_and_release_shuffles(distinct_df, "edges")
