"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.sources.scratch import checkpoint_with_metrics, materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `a`, `b`, label each non-isolated `node` with its `component`'s smallest node.

    Edges are moved towards smaller nodes until every component is a star around its smallest
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Even a long path takes
    few iterations, the edge count never grows, and adjacency lists are never collected.
    """
    ordered = edges.select(
        F.least("a", "b").alias("parent"), F.greatest("a", "b").alias("child")
    )
    directed_edges = ordered.filter(F.col("parent") != F.col("child"))
    in_star = (F.col("n_links") == 1) | (F.col("component") == F.col("node"))
    while True:
        # A checkpoint would keep the planner's size estimate, which every iteration squares.
        directed_edges = materialize_to_parquet(directed_edges.distinct(), "links")
        nodes, metrics = checkpoint_with_metrics(
            _summarize_nodes(directed_edges), unsettled=F.count_if(~in_star)
        )
        nodes = nodes.drop("n_links")
        if metrics["unsettled"] == 0:
            return nodes
        directed_edges = _small_star(_large_star(directed_edges, nodes))


def add_component(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Add the `component` of the node in `column`. An isolated node is its own component."""
    joined = rows.join(components.withColumnRenamed("node", column), column, "left")
    return joined.withColumn("component", F.coalesce("component", column))


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's degree, and the smallest node among itself and its neighbours."""
    endpoints = edges.select(
        F.explode(F.array("parent", "child")).alias("node"), "parent"
    )
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("component"), F.count("*").alias("n_links")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reattach each node's children to the smallest node among itself and its neighbours."""
    joined = edges.join(nodes.withColumnRenamed("node", "parent"), "parent")
    return joined.select(F.col("component").alias("parent"), "child")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("smallest"))
    child = F.when(F.col("parent") == F.col("smallest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return (
        edges.join(min_parents, "child")
        .select("smallest", child)
        .toDF("parent", "child")
    )
