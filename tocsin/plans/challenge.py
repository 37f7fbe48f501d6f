"""A/B evaluation of two models, newly trained or registered, on the same holdout set."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.metrics import error_metrics, validate_metric
from tocsin.models import boosting, linear, per_series
from tocsin.operators import degradation, holdout, registry, serving
from tocsin.operators.features import TARGET, feature_names
from tocsin.operators.registry import VERSION_KEY
from tocsin.plans.stores import ModelRegistry
from tocsin.session import run_concurrently, materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks.reports import write_json_lines


class Contender(NamedTuple):
    """An A/B test variant. ``predict`` returns each series' holdout rows with a ``prediction``."""

    label: str
    predict: Callable[[DataFrame, Settings], DataFrame]


def fresh_linear(label: str) -> Contender:
    """Create a variant that fits a linear regression to each series' training rows."""
    return Contender(label, linear.holdout_predictions)


def fresh_trees(label: str, params: boosting.TreeParams | None = None) -> Contender:
    """Create a variant that trains boosted trees per series, with production params by default."""

    def predict(series: DataFrame, settings: Settings) -> DataFrame:
        fits = boosting.fit(
            series, [params or boosting.production_params(settings)], settings
        )
        return per_series.holdout_predictions(fits.filter("error IS NULL"))

    return Contender(label, predict)


def registered_variant(
    label: str,
    models: ModelRegistry,
    name: str | None = None,
    version: str | None = None,
) -> Contender:
    """Create a variant from the registry, defaulting to each series' model and serving version."""

    def predict(series: DataFrame, settings: Settings) -> DataFrame:
        pinned = registry.filter_loadable(models.versions()).filter(
            F.col("model_version") == version
        )
        selected_versions = models.serving() if version is None else pinned
        default_name = registry.model_name_for_series(settings.production_model)
        features = feature_names(settings.lags)
        _, test_rows = holdout.split_train_test(
            holdout.split_features(series, settings)
        )
        model_inputs = (
            test_rows.withColumn(
                "model_name", default_name if name is None else F.lit(name)
            )
            .join(selected_versions.select(*VERSION_KEY), "model_name")
            .select("series_name", "hour_start", TARGET, *VERSION_KEY, *features)
        )
        return serving.predict_rows(
            materialize(model_inputs), models.versions(), features
        )

    return Contender(label, predict)


def challenge(
    series: DataFrame,
    a: Contender,
    b: Contender,
    output_dir: str,
    primary_metrics: Sequence[str] = ("mae",),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare ``a`` and ``b`` on each of the ``primary_metrics`` and write ``ab_evaluation``.

    Only series that both variants can predict are compared.
    """
    for metric in primary_metrics:
        validate_metric(metric)

    def score(variant: Contender, suffix: str) -> DataFrame:
        by_series = variant.predict(series, settings).groupBy("series_name")
        scores = by_series.agg(F.struct(*error_metrics()).alias(f"metrics_{suffix}"))
        return materialize(scores.withColumn(f"label_{suffix}", F.lit(variant.label)))

    scores_a, scores_b = run_concurrently(
        series.sparkSession, lambda: score(a, "a"), lambda: score(b, "b")
    )
    paired_scores = scores_a.join(scores_b, "series_name").withColumn(
        "evaluation_type", F.lit("holdout_ab")
    )
    metric_comparisons = (
        degradation.compare(paired_scores, metric) for metric in primary_metrics
    )
    comparisons = reduce(DataFrame.unionByName, metric_comparisons)
    write_json_lines(comparisons, f"{output_dir}/ab_evaluation")
    return comparisons
