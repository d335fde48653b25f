"""Connected components by hooking and shortcutting, with one aggregation per step.

Based on Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
Near-duplicate pairs already form shallow trees, so they converge to star graphs in a few steps. The
edge count never grows, and no step collects all of a node's neighbours in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least, lit

from trailmart.llm.documents import sized_for, materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for ``(a, b)`` pairs; ``component`` is the smallest node."""
    n_pairs = pairs.count()
    edges = _deduplicate_edges(pairs.withColumn("moved", lit(True)), n_pairs)
    while not edges.filter("moved").isEmpty():
        edges = _deduplicate_edges(
            _rewire_edges_to_parents(edges.filter("high <> low"), n_pairs), n_pairs
        )
    roots = edges.select("low", "low").distinct()
    return edges.select("high", "low").union(roots).toDF("node", "component")


def _deduplicate_edges(pairs: DataFrame, n_pairs: int) -> DataFrame:
    endpoints = [greatest("a", "b").alias("high"), least("a", "b").alias("low")]
    return materialize(
        sized_for(
            pairs.groupBy(endpoints).agg(bool_or("moved").alias("moved")), n_pairs
        )
    )


def _rewire_edges_to_parents(edges: DataFrame, n_pairs: int) -> DataFrame:
    """Redirect parent edges to the grandparent, and all other edges to their endpoints' parents.

    A node's parent is the smallest of its neighbours with a lower id. Parents are materialized
    first so that adaptive query execution can split the skewed join caused by a large star.
    """
    parents = materialize(
        sized_for(edges.groupBy("high").agg(F.min("low").alias("parent")), n_pairs)
    )
    return (
        edges.join(parents, "high")
        .join(parents.toDF("low", "parent_of_low"), "low", "left")
        .selectExpr(
            "if(low = parent, high, parent) as a",
            "coalesce(parent_of_low, low) as b",
            "low <> parent or parent_of_low is not null as moved",
        )
    )
