"""Connected components using only joins and aggregations.

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and edges to the root of a very large component are salted across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadmetrics.operators.joins import salted_left_join
from roadmetrics.storage import checkpoint


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given distinct edges from ``node`` to a smaller ``root``.

    The roots themselves have no row. Alternates large-star and small-star steps (Kiveris et al., 2014).
    """
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    with_min_root = salted_left_join(
        edges, _min_root_per_node(edges).toDF("root", "least"), "root", spread_by="node"
    )
    return with_min_root.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    with_min_root = edges.join(_min_root_per_node(edges), "node")
    return with_min_root.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(has_root) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
