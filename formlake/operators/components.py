"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from formlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    Every edge must satisfy ``high > low``. Large-star and small-star steps alternate until the
    graph is a star forest (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    The number of edges never grows, and a chain converges in O(log n) steps.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _get_neighbours(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    nodes = (
        _get_neighbours(edges)
        .groupBy("node")
        .agg(expr("any(neighbour < node) AND count(*) > 1 AS is_inner"))
    )
    return nodes.filter("is_inner").isEmpty()


def _get_min_lower_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum lower neighbour.

    ``node`` is an aggregate to force a new shuffle in joins, which Spark needs to split the skewed
    partitions of high-degree nodes.
    """
    return (
        edges.groupBy("high")
        .agg(F.max("high").alias("node"), F.min("low").alias("least"))
        .drop("high")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum lower neighbour, if any."""
    joined = edges.join(_get_min_lower_neighbours(edges), expr("low = node"), "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    return (
        edges.join(_get_min_lower_neighbours(edges), expr("high = node"))
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )
