"""Batch inference with models from the registry.

The registry grows with the data, so it is never broadcast. Rows are cogrouped with their model
version instead, and skewed versions are salted into shards of bounded size. Each model is then
shuffled once per shard, and tree traversal is vectorized over the shard's rows. Versions that no
row references are prefiltered at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType

from tocsin.operators.joins import prefilter_by_keys, with_shards
from tocsin.operators.registry import VERSION_KEY
from tocsin.session import materialize, repartition_for_compute

INPUTS_PER_SHARD = 100_000
# Number of (input, tree) pairs traversed per batch, small enough to fit in the CPU cache.
_TRAVERSALS_PER_BATCH = 1 << 15


def with_predictions(
    df: DataFrame,
    versions: DataFrame,
    salt_cols: Sequence[str],
    inputs_per_shard: int = INPUTS_PER_SHARD,
) -> DataFrame:
    """Replace each row's ``inputs``, a list of feature maps, with a list of ``predictions``.

    Every row must reference a loadable version. ``df`` is read twice and should be cheap to read.
    """
    counts = materialize(
        df.groupBy(*VERSION_KEY).agg(F.sum(F.size("inputs")).alias("count"))
    )
    used_versions = prefilter_by_keys(
        versions.select(*VERSION_KEY, "artifact"), counts, VERSION_KEY
    )
    total, max_count = (
        count or 0 for count in counts.agg(F.sum("count"), F.max("count")).first()
    )
    sides, keys = (df, used_versions), VERSION_KEY
    if max_count > inputs_per_shard:
        sides = with_shards(
            df, used_versions, counts, VERSION_KEY, salt_cols, inputs_per_shard
        )
        keys = [*VERSION_KEY, "_shard"]
    n_tasks = total // inputs_per_shard
    row_groups, model_groups = (
        repartition_for_compute(side, *keys, at_least=n_tasks).groupBy(*keys)
        for side in sides
    )
    schema = df.drop("inputs").schema.add("predictions", ArrayType(DoubleType()))
    arrow_schema = to_arrow_schema(schema)

    def score_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        if (
            not shard.num_rows
        ):  # An unused version that shares a bucket with a used one.
            return arrow_schema.empty_table()
        # Sort to make downstream sums deterministic, so that identical models tie exactly.
        shard = shard.sort_by([(name, "ascending") for name in salt_cols])
        inputs = shard["inputs"].combine_chunks()
        outputs = _predict_batch(model["artifact"][0], inputs.values)
        predictions = pa.ListArray.from_arrays(inputs.offsets, outputs)
        scored = shard.append_column("predictions", predictions)
        return scored.select(arrow_schema.names).cast(arrow_schema)

    return row_groups.cogroup(model_groups).applyInArrow(score_shard, schema)


def _predict_batch(artifact: pa.StructScalar, features: pa.MapArray) -> np.ndarray:
    """Return a prediction for each feature map. All trees are flattened into one node table."""

    def lookup(name: str) -> np.ndarray:
        return pc.map_lookup(features, name, "first").to_numpy(zero_copy_only=False)

    trees = artifact["trees"].values
    nodes = trees.flatten()
    sizes = trees.value_lengths().to_numpy()
    roots = np.cumsum(sizes) - sizes
    splits = nodes.field("feature").dictionary_encode()
    # Input column 0 is a placeholder for leaf nodes, whose children both point back to the leaf.
    inputs = np.column_stack(
        [np.zeros(len(features)), *map(lookup, splits.dictionary.to_pylist())]
    )
    split_columns = splits.indices.fill_null(-1).to_numpy() + 1
    threshold, leaf, *children = (
        nodes.field(name).fill_null(0).to_numpy()
        for name in ("threshold", "leaf", "lt_node", "ge_node")
    )
    left, right = np.where(
        split_columns, children + np.repeat(roots, sizes), np.arange(len(nodes))
    )

    outputs = np.full(len(features), artifact["base_score"].as_py())
    batch_size = 1 + _TRAVERSALS_PER_BATCH // max(len(roots), 1)
    for start in range(0, len(features), batch_size):
        batch = inputs[start : start + batch_size]
        node = np.repeat(roots[:, None], len(batch), axis=1)
        while (columns := split_columns[node]).any():
            is_below = batch[np.arange(len(batch)), columns] < threshold[node]
            node = np.where(is_below, left[node], right[node])
        for leaf_values in leaf[node]:
            outputs[start : start + batch_size] += leaf_values

    slopes = artifact["slopes"].as_py() or []
    return outputs + sum(term["slope"] * lookup(term["feature"]) for term in slopes)
