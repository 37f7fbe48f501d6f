"""Fully distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.scratch import stored
from tocsin.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given ``edges`` with columns ``a`` and ``b``.

    The root is the smallest node in its component and has no output row. Edges point to the smaller
    node, and two steps alternate until each component is a star (Kiveris et al., 2014): large-star
    redirects each edge to its target's smallest neighbour, and small-star connects a node's targets
    to the smallest of them. The edge count never grows, and even long chains converge quickly.
    """
    endpoints = [F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")]
    edges = stored(edges.filter("a != b").select(*endpoints).distinct())
    while not _is_star_forest(edges):
        min_targets = _get_min_targets(edges).withColumnRenamed("node", "root")
        redirected = lookup_join(
            edges, min_targets, ["root"], salt=["node"], how="left"
        ).select("node", F.coalesce("smallest", "root").alias("root"))
        edges = stored(
            lookup_join(
                redirected, _get_min_targets(redirected), ["node"], salt=["root"]
            )
            .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
            .distinct()
        )
    return edges


def _get_min_targets(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and every target has none."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, leaves)")
    role_counts = endpoints.groupBy("node").agg(
        F.expr("sum(leaves) + max(1 - leaves) AS roles")
    )
    return role_counts.filter("roles > 1").count() == 0
