"""Model artifact schema and inference as a column expression.

The expression suits recursive forecasts and scoring a few rows per model. For many rows per model,
``tocsin.models.bulk`` produces the same predictions an order of magnitude faster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A prediction is the base score, plus one leaf value per tree, plus each slope times its feature.
# A tree's root is at index 0; a node with a null feature is a leaf.
NODE_TYPE = "STRUCT<feature: STRING, threshold: DOUBLE, lt_node: INT, ge_node: INT, leaf: DOUBLE>"
ARTIFACT_TYPE = (
    f"STRUCT<base_score: DOUBLE, trees: ARRAY<ARRAY<{NODE_TYPE}>>, "
    "slopes: ARRAY<STRUCT<feature: STRING, slope: DOUBLE>>>"
)
_TYPICAL_TREE_DEPTH = 8


def feature_map(features: dict[str, Column]) -> Column:
    """Build a map column from feature name to value."""
    values = F.array(*features.values()).cast("array<double>")
    return F.map_from_arrays(F.lit(list(features)).cast("array<string>"), values)


def predict(artifact: Column, features: Column) -> Column:
    """Return the unclipped prediction of ``artifact`` for the ``features`` map."""

    def compute_prediction(feature_values: Column) -> Column:
        tree_score = F.aggregate(
            artifact["trees"],
            artifact["base_score"],
            lambda acc, tree: acc + _leaf_value(tree, feature_values),
        )
        linear_score = F.aggregate(
            artifact["slopes"],
            F.lit(0.0),
            lambda acc, term: acc + term["slope"] * feature_values[term["feature"]],
        )
        return tree_score + F.coalesce(linear_score, F.lit(0.0))

    # Binding the map to a lambda variable builds it once instead of at every node.
    return F.transform(F.array(features), compute_prediction)[0]


def _leaf_value(tree: Column, feature_values: Column) -> Column:
    """Traverse ``tree`` from the root and return the value of the leaf reached.

    ``aggregate`` cannot exit early, so steps taken at a leaf are no-ops. Traversal first runs
    ``_TYPICAL_TREE_DEPTH`` steps, then one more per tree node only if no leaf has been reached.
    """

    def descend(node: Column, _: Column) -> Column:
        is_below_threshold = feature_values[node["feature"]] < node["threshold"]
        child = tree[
            F.when(is_below_threshold, node["lt_node"]).otherwise(node["ge_node"])
        ]
        return F.when(node["feature"].isNull(), node).otherwise(child)

    def finish_traversal(node: Column) -> Column:
        return F.when(node["feature"].isNull(), node).otherwise(
            F.aggregate(tree, node, descend)
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), _TYPICAL_TREE_DEPTH),
        tree[0],
        descend,
        finish_traversal,
    )["leaf"]
