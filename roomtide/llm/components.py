"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm.frames import Workspace, aggregate_for_skew_join


def connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest id it is connected to. Component roots are omitted.

    ``pairs`` is an edge list with two id columns. The number of iterations is logarithmic in the component size,
    and no step collects all neighbours of a node in a single task.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = workspace.save(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _has_converged(edges):
        edges = workspace.save(_small_star(workspace.save(_large_star(edges))))
    return edges.toDF("node", "component")


def with_component_id(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component id of ``node_col`` as ``output_col``, defaulting to the node's own id."""
    joined_df = df.join(components.toDF(node_col, output_col), node_col, "left")
    return joined_df.withColumn(output_col, F.coalesce(output_col, node_col))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["high"], F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(_min_neighbours(edges).toDF("low", "lowest"), "low", "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(_min_neighbours(edges), "high")
        .select(source_node, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the graph consists only of stars, i.e. every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").count() == 0
