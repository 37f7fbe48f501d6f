"""Parallel fitting of iterative models: one task per series, or per series and trial.

Boosting and likelihood optimization make hundreds of passes over the data. An hourly series has a
few thousand rows regardless of event volume, so the work is distributed by model rather than row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin.operators import holdout
from tocsin.operators.features import TARGET
from tocsin.session import repartition_for_compute

# Takes a trial's parameters, the training counts and the full feature matrix, training rows first.
# Returns the holdout predictions and any additional output columns.
Learner = Callable[[Any, np.ndarray, np.ndarray], tuple[np.ndarray, dict[str, Any]]]

_FIT_SCHEMA = (
    "series_name STRING, trial_no INT, n_train BIGINT, n_test BIGINT, error STRING, "
    "hours ARRAY<BIGINT>, actuals ARRAY<BIGINT>, predictions ARRAY<DOUBLE>"
)


def fit_per_series(
    split_df: DataFrame,
    feature_cols: Sequence[str],
    learner: Learner,
    trials: Sequence[Any],
    details_schema: str,
) -> DataFrame:
    """Fit ``learner`` for every combination of series and trial, returning one row per fit.

    Holdout counts are never passed to the learner. A fit that fails or produces non-finite
    predictions records this in ``error`` without affecting other fits. ``trial_no`` is 1-based.
    """
    schema = StructType.fromDDL(f"{_FIT_SCHEMA}, {details_schema}")
    arrow_schema = to_arrow_schema(schema)

    def fit_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("epoch_second")
        series_name, trial_no, n_train = (value.as_py() for value in key)
        counts = group[TARGET].to_numpy().astype(float)
        inputs = np.array(
            [group[name].to_numpy() for name in feature_cols], dtype=float
        )
        result = {
            "series_name": series_name,
            "trial_no": trial_no,
            "n_train": n_train,
            "n_test": len(counts) - n_train,
        }
        try:
            predictions, details = learner(
                trials[trial_no - 1],
                counts[:n_train],
                inputs.reshape(-1, len(counts)).T,
            )
            if not np.isfinite(predictions).all():
                raise ArithmeticError("the predictions are not finite")
            hours, actuals = (
                group[name].to_numpy()[n_train:] for name in ("epoch_second", TARGET)
            )
            result.update(
                details, hours=hours, actuals=actuals, predictions=predictions
            )
        except (ArithmeticError, ValueError) as error:
            result["error"] = f"fit failed: {error}"
        return pa.Table.from_pylist([result], arrow_schema)

    trial_rows = split_df.selectExpr(
        "series_name",
        f"explode(sequence(1, {len(trials)})) AS trial_no",
        "n_train",
        "unix_seconds(hour_start) AS epoch_second",
        TARGET,
        *feature_cols,
    )
    groups = repartition_for_compute(trial_rows, "series_name", "trial_no").groupBy(
        "series_name", "trial_no", "n_train"
    )
    return groups.applyInArrow(fit_group, schema)


def holdout_predictions(fits: DataFrame, *detail_cols: str) -> DataFrame:
    """Return one row per fit and holdout hour. A failed fit has one row with a null prediction."""
    exploded = F.inline_outer(F.arrays_zip("hours", "actuals", "predictions"))
    return fits.select(
        *holdout.SPLIT_KEYS,
        *detail_cols,
        exploded.alias("hour_start", TARGET, "prediction"),
    ).withColumn("hour_start", F.timestamp_seconds("hour_start"))


def holdout_scores(fits: DataFrame, *detail_cols: str) -> DataFrame:
    """Return one row per fit with its ``detail_cols``, ``error`` and holdout metrics."""
    return holdout.score(
        holdout_predictions(fits, *detail_cols, "error"), *detail_cols, "error"
    )
