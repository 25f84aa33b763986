"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.corpus import materialised
from tablesync.operators.joins import skew_join
from tablesync.sinks.workspace import stage


@materialised
def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list, with the smallest node in its component as `component`.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are ignored. The iteration
    count is logarithmic in component size. Neighbours are never collected into lists, so high-degree nodes are safe.
    """
    src, dst = (links[name] for name in links.columns)
    oriented_edges = (
        links.filter(src != dst)
        .select(F.greatest(src, dst), F.least(src, dst))
        .toDF("node", "lower")
    )
    edges = stage(oriented_edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.union(edges.select("lower", "lower").distinct()).toDF(
        "node", "component"
    )


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add a `lowest` column with the minimum of the node in `endpoint_col` and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("lower")).toDF(endpoint_col, "lowest")
    )
    return skew_join(edges, min_neighbours, [endpoint_col], "left").withColumn(
        "lowest", F.coalesce("lowest", endpoint_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    return stage(
        _with_min_neighbour(edges, "lower").select(
            "node", F.col("lowest").alias("lower")
        ),
        "large_star",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    rewired_edges = (
        _with_min_neighbour(edges, "node")
        .select(F.explode(F.array("node", "lower")), "lowest")
        .toDF("node", "lower")
    )
    return stage(rewired_edges.filter("node != lower").distinct(), "small_star")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("degree")
    )
    return degrees.filter("is_upper = 1 AND degree > 1").count() == 0
