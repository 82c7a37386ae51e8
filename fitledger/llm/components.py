"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from fitledger.llm.frames import saved
from fitledger.session import temporary_folder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``root``, the smallest node in its component.

    Self-loops are ignored. Adjacency lists are never collected: minima are pre-aggregated and joined back, so a single
    component can safely span most of the graph. A chain of n nodes converges in about log n iterations.
    """
    directed_edges = input_edges.filter(col("a") != col("b")).select(
        greatest("a", "b"), least("a", "b")
    )
    with temporary_folder(input_edges.sparkSession, "components") as temp_dir:
        edges = saved(directed_edges.toDF("node", "root").distinct(), temp_dir)
        while not _has_converged(edges):
            edges = saved(_small_star(_large_star(edges)), temp_dir)
        return saved(edges.union(edges.select("root", "root").distinct()))


def _min_neighbors(edges: DataFrame) -> DataFrame:
    # Spark only splits skewed partitions when both sides are shuffled for the join. Deriving the join key from an
    # aggregate function stops it from reusing this groupBy's partitioning.
    minima = edges.groupBy(col("node").alias("key")).agg(
        F.min("node").alias("node"), F.min("root").alias("smallest")
    )
    return minima.drop("key")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbors, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to their minimum."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = edges.join(_min_neighbors(edges), "node")
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root points to another node."""
    endpoints = edges.select("node").union(edges.select("root").distinct())
    return endpoints.groupBy("node").count().filter(col("count") > 1).isEmpty()
