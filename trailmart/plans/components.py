"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, the number of edges never grows, and no step collects
a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize, materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(a, b)``; a component's ID is its minimum node."""
    oriented = edges.filter("a <> b").selectExpr(
        "greatest(a, b) as high", "least(a, b) as low"
    )
    edges = materialize(oriented.distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    roots = edges.select("low", "low").distinct()
    return edges.select("high", "low").union(roots).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return nodes.filter("leaf = 1 and degree > 1").isEmpty()


def _min_neighbour(edges: DataFrame, join_key: str) -> Lookup:
    return Lookup(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least"), join_key
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _min_neighbour(edges, "low").join(edges, "left", stored=True)
    return materialize(
        joined.select("high", coalesce("least", "low").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = _min_neighbour(edges, "high").join(edges, stored=True)
    rewired = joined.selectExpr("if(low = least, high, low) as high", "least as low")
    return materialize_as_table(rewired.distinct())
