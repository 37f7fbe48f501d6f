"""Autoregressive baselines without a constant, fitted by least squares on aggregated lag products.

Every model forecasts the entire holdout from the end of training: observed holdout counts are
never used as forecast inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from numpy.polynomial import Polynomial
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tocsin.functions.barrier import evaluate_once
from tocsin.models.least_squares import (
    gram_matrices,
    product_sums,
    solve_through_origin,
)
from tocsin.operators import holdout
from tocsin.operators.features import TARGET, series_time_window
from tocsin.settings import DEFAULTS, Settings

# Grid of (p, d, sp) orders to search: lags 1 to p, d differences, and sp seasonal lags.
CANDIDATE_ORDERS = tuple(product(range(3), range(2), range(2)))


def ar1_scores(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit and score ``y[t] = phi * y[t-1]`` on each series with at least 3 training rows."""
    series_window = Window.partitionBy("series_name")
    agg_exprs = {
        "cross": "sum(if(is_test, 0D, double(previous) * alert_count))",
        "square": "sum(if(is_test, 0D, double(previous) * previous))",
        "last_seen": "max(if(position = n_train, previous, NULL))",
    }
    predictions = (
        holdout.split(series, settings.test_share)
        .withColumn("previous", F.lag(TARGET).over(series_time_window()))
        .withColumns(
            {name: F.expr(expr).over(series_window) for name, expr in agg_exprs.items()}
        )
        .where("is_test AND n_train >= 3")
        .selectExpr("*", "coalesce(try_divide(cross, square), 0D) AS phi")
        .selectExpr(
            "*",
            "if(last_seen = 0, 0D, last_seen * pow(phi, position - n_train + 1)) AS prediction",
        )
    )
    return holdout.score(predictions, "phi")


def seasonal_ar_scores(
    series: DataFrame, settings: Settings = DEFAULTS, min_train: int | None = None
) -> DataFrame:
    """Fit and score ``y[t] = a*y[t-1] + b*y[t-s] - a*b*y[t-s-1]`` on each series.

    ``phi`` and ``seasonal_phi`` are the a and b that globally minimize ``train_sse``. By default a
    series needs one training row with all three lags. If a lower ``min_train`` allows a series with
    no such row, b is 0 and only a is fitted, on the rows where lag 1 is available.
    """
    season = settings.season
    max_lag = season + 1
    has_season = f"n_train > {max_lag}"
    seasonal = [f"if({has_season}, y_{lag}, 0)" for lag in (season, max_lag)]
    sums = product_sums(
        [TARGET, "y_1", *seasonal], _has_lags(f"if({has_season}, {max_lag}, 1)")
    )
    weight_expr = (
        f"if(k = 1, phi, 0D) + if(k = {season}, seasonal_phi, 0D)"
        f" - if(k = {max_lag}, phi * seasonal_phi, 0D)"
    )
    fits = (
        _with_lags(holdout.split(series, settings.test_share), [1, season, max_lag])
        .where(F.col("n_train") >= (min_train or max_lag + 1))
        .groupBy(*holdout.SPLIT_KEYS)
        .agg(F.expr(f"array({', '.join(sums)}) AS sums"), *_forecast_inputs(max_lag))
        .withColumn("fit", evaluate_once(_solve_seasonal("sums")))
        .selectExpr(
            "*", "fit[0] AS train_sse", "fit[1] AS phi", "fit[2] AS seasonal_phi"
        )
        .selectExpr(
            "*", f"transform(sequence(1, {max_lag}), k -> {weight_expr}) AS weights"
        )
    )
    return _score_recursive_forecast(fits, "train_sse", "phi", "seasonal_phi")


def order_scores(
    series: DataFrame,
    settings: Settings = DEFAULTS,
    orders: Sequence[tuple[int, int, int]] = CANDIDATE_ORDERS,
) -> DataFrame:
    """Score each ``(p, d, sp)`` order, with d of 0 or 1, on series long enough for all orders.

    A single aggregation computes the sums for all candidates, so rows are not duplicated for each.
    """
    lags_by_order = {
        (p, d, sp): sorted(
            {*range(1, p + 1), *(settings.season * (i + 1) for i in range(sp))}
        )
        for p, d, sp in orders
    }
    all_lags = sorted({1}.union(*lags_by_order.values()))
    required_lags = sorted({lag + d for lag in [0, *all_lags] for d in (0, 1)})
    max_lag = required_lags[-1]

    def build_candidate_expr(p: int, d: int, sp: int) -> str:
        order_lags = [0, *lags_by_order[p, d, sp]]
        lag_exprs = {
            lag: f"(y_{lag} - y_{lag + 1})" if d else f"y_{lag}" for lag in order_lags
        }
        # Lags the candidate does not use become zero columns, which get zero weight.
        columns = [lag_exprs.get(lag, "0") for lag in [*all_lags, 0]]
        sums = product_sums(columns, _has_lags(max(order_lags) + d))
        return f"({p} AS p, {d} AS d, {sp} AS sp, array({', '.join(sums)}) AS sums)"

    # Undoing the differencing multiplies the lag polynomial by (1 - B).
    weight_expr = (
        "coalesce(slope[k], 0D) + d * if(k = 1, 1D, -coalesce(slope[k - 1], 0D))"
    )
    candidates = ", ".join(build_candidate_expr(*order) for order in lags_by_order)
    fits = (
        _with_lags(holdout.split(series, settings.test_share), required_lags)
        .where(F.col("n_train") > max_lag)
        .groupBy(*holdout.SPLIT_KEYS)
        .agg(F.expr(f"array({candidates}) AS candidates"), *_forecast_inputs(max_lag))
        .selectExpr("* EXCEPT (candidates)", "inline(candidates)")
        .withColumn("slopes", evaluate_once(solve_through_origin("sums")))
        .withColumn("slope", F.map_from_arrays(F.lit(all_lags), "slopes"))
        .selectExpr(
            "*", f"transform(sequence(1, {max_lag}), k -> {weight_expr}) AS weights"
        )
    )
    return _score_recursive_forecast(fits, "p", "d", "sp")


def select_best_orders(scores: DataFrame) -> DataFrame:
    """Select the order with the lowest holdout MAE per series; ties go to the simplest order.

    Infinity and NaN sort after all finite values, so diverging candidates rank last.
    """
    best = scores.groupBy(*holdout.SPLIT_KEYS).agg(
        F.expr("min((mae, p, d, sp)) AS best")
    )
    return best.selectExpr(
        *holdout.SPLIT_KEYS, "best.p", "best.d", "best.sp", "best.mae best_mae"
    )


def _with_lags(split_rows: DataFrame, lags: Sequence[int]) -> DataFrame:
    window = series_time_window()
    return split_rows.withColumns(
        {f"y_{lag}": F.lag(TARGET, lag).over(window) for lag in lags}
    )


def _has_lags(max_lag: int | str) -> str:
    return f"NOT is_test AND position >= {max_lag}"


def _forecast_inputs(max_lag: int) -> list[Column]:
    """Build aggregates for the last ``max_lag`` training counts and holdout counts, in order."""
    filters = {
        "recent": f"NOT is_test AND position >= n_train - {max_lag}",
        "actuals": "is_test",
    }
    return [
        F.expr(
            f"sort_array(collect_list((position, {TARGET})) FILTER (WHERE {cond})).{TARGET}"
        )
        .cast("array<double>")
        .alias(name)
        for name, cond in filters.items()
    ]


def _score_recursive_forecast(fits: DataFrame, *detail_cols: str) -> DataFrame:
    forecasts = fits.withColumn(
        "forecast", _forecast_recursively("weights", "recent", "n_test")
    )
    pairs = F.inline(F.arrays_zip("actuals", "forecast")).alias(TARGET, "prediction")
    return holdout.score(
        forecasts.select(*holdout.SPLIT_KEYS, *detail_cols, pairs), *detail_cols
    )


@F.pandas_udf(ArrayType(DoubleType()))
def _forecast_recursively(
    weights: pd.Series, recent: pd.Series, steps: pd.Series
) -> pd.Series:
    """Forecast ``y[t] = sum(weights[k-1] * y[t-k])``, vectorized over the models in the batch."""
    reversed_weights = np.stack(weights.to_numpy())[:, ::-1]
    n_models, n_lags = reversed_weights.shape
    values = np.zeros((n_models, n_lags + steps.max()))
    for row, counts in zip(values, recent):
        row[n_lags - len(counts) : n_lags] = counts
    with np.errstate(over="ignore", invalid="ignore"):
        for step in range(steps.max()):
            values[:, n_lags + step] = np.vecdot(
                reversed_weights, values[:, step : n_lags + step]
            )
    return pd.Series(
        [row[n_lags : n_lags + horizon] for row, horizon in zip(values, steps)]
    )


@F.pandas_udf(ArrayType(DoubleType()))
def _solve_seasonal(sums: pd.Series) -> pd.Series:
    return pd.Series([_minimize_seasonal_sse(gram) for gram in gram_matrices(sums)])


def _minimize_seasonal_sse(gram: np.ndarray) -> list[float]:
    """Return the optimal ``[sse, a, b]`` given the Gram matrix of y and its lags 1, s and s+1.

    For a fixed b, the model regresses u = y - b*y_s on v = y_1 - b*y_(s+1), giving an SSE of
    uu - uv^2/vv. Each of these sums is quadratic in b, so all stationary points are roots of
    one degree-5 polynomial, and evaluating them all finds the global minimum.
    """

    def inner_product(i: int, j: int) -> Polynomial:
        return Polynomial(
            [gram[i, j], -gram[i, j + 2] - gram[i + 2, j], gram[i + 2, j + 2]]
        )

    uu = inner_product(0, 0)
    uv = inner_product(0, 1)
    vv = inner_product(1, 1)
    deriv_numerator = uu.deriv() * vv**2 - 2 * uv * uv.deriv() * vv + uv**2 * vv.deriv()
    # The extra candidates cover the cases where the SSE is constant in b or v is zero.
    b = np.concatenate(
        [[0.0, 0.5], uu.deriv().roots().real, deriv_numerator.roots().real]
    )
    v_is_nonzero = vv(b) > 1e-9 * (gram[1, 1] + b**2 * gram[3, 3])
    a = np.divide(uv(b), vv(b), out=np.zeros_like(b), where=v_is_nonzero)
    sse = np.maximum(uu(b) - a * uv(b), 0.0)
    # Penalize each candidate by its rounding error so that a huge, spurious root is not selected.
    best = np.argmin(sse + 1e-13 * (1 + a**2) * (1 + b**2) * gram.max())
    return [sse[best], a[best], b[best]]
