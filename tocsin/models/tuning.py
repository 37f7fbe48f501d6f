"""Seeded random search over boosted-tree parameters and seasonal ARIMA orders.

Trials are independent and run in parallel. They are evaluated on the holdout, so the best trial's
score is slightly optimistic.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import product
from random import Random
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.models import arima, boosting, per_series
from tocsin.models.arima import ArimaOrder
from tocsin.models.boosting import TreeParams
from tocsin.settings import DEFAULTS, Settings

TREES = "boosted_trees"
ARIMA = "seasonal_arima"
# Hyperparameters reported for each model family.
TUNED_PARAMS = {
    TREES: ("n_estimators", "max_depth", "learning_rate", "subsample"),
    ARIMA: ("p", "d", "q", "sp", "sq", "period"),
}


def sample_tree_trials(settings: Settings = DEFAULTS) -> list[TreeParams]:
    """Sample tree hyperparameters from the search space, with a log-uniform learning rate."""
    rng = Random(settings.seed)
    return [
        TreeParams(
            n_estimators=rng.randint(20, 200),
            max_depth=rng.randint(2, 8),
            learning_rate=math.exp(rng.uniform(math.log(0.01), math.log(0.3))),
            subsample=rng.uniform(0.6, 1.0),
            seed=settings.seed,
        )
        for _ in range(settings.tuning_trials)
    ]


def sample_order_trials(settings: Settings = DEFAULTS) -> list[ArimaOrder]:
    """Sample distinct ARIMA orders: half as many as there are tree trials, but at least 4."""
    search_space = [
        ArimaOrder(p=p, d=d, q=q, sp=sp, sq=sq, period=settings.season)
        for p, d, q, sp, sq in product(range(3), range(2), range(3), range(2), range(2))
    ]
    return Random(settings.seed).sample(
        search_space, max(4, settings.tuning_trials // 2)
    )


def get_tuned_params(family: str, trial: TreeParams | ArimaOrder) -> dict[str, Any]:
    """Return the tuned hyperparameter values of a trial."""
    return {name: getattr(trial, name) for name in TUNED_PARAMS[family]}


def search(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per series, family and trial, with JSON ``params`` and the holdout ``mae``.

    Failed trials have a null ``mae``. ``is_best`` marks the lowest-error trial per series and
    family, with ties going to the earliest. ``converged`` is false if likelihood optimization was
    cut off. ARIMA trials only cover series that are at least five hours longer than a season.
    """
    tree_trials = sample_tree_trials(settings)
    arima_trials = sample_order_trials(settings)
    tree_fits = boosting.fit(series, tree_trials, settings).withColumn(
        "converged", F.lit(True)
    )
    tree_scores = _score_trials(TREES, tree_trials, tree_fits)
    arima_scores = _score_trials(
        ARIMA, arima_trials, arima.fit(series, arima_trials, settings)
    )
    has_min_length = f"n_train + n_test >= {max(settings.season + 5, 10)}"
    rank_window = Window.partitionBy("series_name", "family").orderBy(
        F.asc_nulls_last("mae"), "trial_no"
    )
    is_best = (F.row_number().over(rank_window) == 1) & F.isnotnull("mae")
    return tree_scores.unionByName(arima_scores.filter(has_min_length)).withColumn(
        "is_best", is_best
    )


def _score_trials(
    family: str, trials: Sequence[TreeParams | ArimaOrder], fits: DataFrame
) -> DataFrame:
    params = F.lit([json.dumps(get_tuned_params(family, trial)) for trial in trials])
    return per_series.holdout_scores(fits, "trial_no", "converged").select(
        "series_name",
        F.lit(family).alias("family"),
        "trial_no",
        "n_train",
        "n_test",
        F.element_at(params, F.col("trial_no")).alias("params"),
        F.when(F.col("mae") < math.inf, F.col("mae")).alias("mae"),
        "converged",
    )
