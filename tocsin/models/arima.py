"""Seasonal ARIMA of any order, without a constant, fitted to each series by maximum likelihood.

The Gaussian likelihood is exact in the moving-average (MA) part and conditional on the first rows
in the autoregressive (AR) part, which therefore need not be stationary. Lag polynomials are
coefficient arrays that begin with 1, so multiplying and applying them are both convolutions.

Each optimizer step needs the likelihood at a parameter vector and at its finite-difference
perturbations. These are evaluated as a batch, so the first axis of most arrays indexes models.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.models import per_series
from tocsin.operators import holdout
from tocsin.settings import DEFAULTS, Settings

COEFFICIENTS = ("ar", "seasonal_ar", "ma", "seasonal_ma")
DETAILS = (*COEFFICIENTS, "sigma2", "log_likelihood", "aic", "converged", "degenerate")
_DETAILS_SCHEMA = (
    "ar ARRAY<DOUBLE>, seasonal_ar ARRAY<DOUBLE>, ma ARRAY<DOUBLE>, seasonal_ma ARRAY<DOUBLE>, "
    "sigma2 DOUBLE, log_likelihood DOUBLE, aic DOUBLE, converged BOOLEAN, degenerate BOOLEAN"
)
# An AR and an MA term nearly cancel along a likelihood ridge that can have several local maxima.
# These (ar, ma) pairs are starting points near the ends of the ridge and between them.
_RIDGE_STARTS = (
    (0.999, -0.99),
    (0.97, -0.95),
    (0.75, -0.7),
    (-0.75, 0.75),
    (-0.99, 0.98),
)
# Recurrences are solved one block at a time by multiplying with a triangular matrix.
_BLOCK_SIZE = 16
_STEPS = np.arange(_BLOCK_SIZE)
_DISTANCES = _STEPS - _STEPS[:, None]
_CAUSAL_MASK = (_DISTANCES >= 0).astype(float)


@dataclass(frozen=True)
class ArimaOrder:
    """A seasonal ARIMA order, ``(p, d, q)(sp, sd, sq, period)``."""

    p: int = 0
    d: int = 0
    q: int = 0
    sp: int = 0
    sd: int = 0
    sq: int = 0
    period: int = 24

    def __str__(self) -> str:
        return (
            f"({self.p},{self.d},{self.q})({self.sp},{self.sd},{self.sq},{self.period})"
        )


def fit(
    series: DataFrame, orders: Sequence[ArimaOrder], settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each order to each series and forecast its holdout; see ``per_series.fit_per_series``.

    A fit has ``converged`` unless its best optimizer run stalled or hit ``max_iterations``. It is
    ``degenerate`` if its residual variance is effectively zero, as on an all-zero series; its
    likelihood is then null.
    """
    fit_fn = partial(_fit_and_forecast, settings.max_iterations)
    split_rows = holdout.split(series, settings.test_share)
    return per_series.fit_per_series(split_rows, [], fit_fn, orders, _DETAILS_SCHEMA)


def holdout_scores(
    series: DataFrame, order: ArimaOrder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each series' parameter estimates, likelihood and holdout metrics for ``order``."""
    fits = fit(series, [order], settings).withColumn("arima_order", F.lit(str(order)))
    return per_series.holdout_scores(fits, "arima_order", *DETAILS)


def _fit_and_forecast(
    max_iterations: int, order: ArimaOrder, counts: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, dict[str, Any]]:
    n_params = order.p + order.sp + order.q + order.sq
    n_used = len(counts) - order.p - order.d - (order.sp + order.sd) * order.period
    if len(counts) < 3 or n_used <= n_params:
        raise ValueError(f"{len(counts)} training rows are too few for this order")

    params, converged = _maximize_likelihood(order, counts, max_iterations)
    coefficients = _unpack_coefficients(order, params)
    ar, ma = _build_lag_polynomials(order, *coefficients)
    shocks, log_determinant = _Likelihood(order, counts).shocks(params)
    sigma2 = shocks @ shocks / n_used
    degenerate = bool(sigma2 <= 1e-20 * np.mean(counts**2))
    log_likelihood = aic = None
    if not degenerate:
        log_likelihood = (
            -(n_used * (np.log(2 * np.pi * sigma2) + 1) + log_determinant) / 2
        )
        aic = 2 * (n_params + 1 - log_likelihood)
    details = [*coefficients, sigma2, log_likelihood, aic, converged, degenerate]
    return _forecast(counts, shocks, ar, ma, len(inputs) - len(counts)), dict(
        zip(DETAILS, details)
    )


def _maximize_likelihood(
    order: ArimaOrder, counts: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, bool]:
    """Optimize from the best AR-only fit, restart along each ridge, and keep the best result."""

    def optimize(
        fit_order: ArimaOrder, start: np.ndarray
    ) -> tuple[float, np.ndarray, bool]:
        return _minimise(
            _Likelihood(fit_order, counts).residuals, start, max_iterations
        )

    _, ar_params, _ = optimize(replace(order, q=0, sq=0), np.zeros(order.p + order.sp))
    best = optimize(order, np.pad(ar_params, (0, order.q + order.sq)))
    ma_start = order.p + order.sp
    seasonal_ridge = [[order.p, ma_start + order.q]] if order.sp and order.sq else []
    nonseasonal_ridge = [[0, ma_start]] if order.p and order.q else []
    for ridge_indices in seasonal_ridge + nonseasonal_ridge:
        for ar, ma in _RIDGE_STARTS:
            start = best[1].copy()
            start[ridge_indices] = ar, np.arcsin(ma)
            best = min(best, optimize(order, start), key=lambda result: result[0])
    return best[1:]


def _unpack_coefficients(order: ArimaOrder, params: np.ndarray) -> list[np.ndarray]:
    ma_start = order.p + order.sp
    ar = params[..., : order.p]
    seasonal_ar = params[..., order.p : ma_start]
    ma = params[..., ma_start : ma_start + order.q]
    seasonal_ma = params[..., ma_start + order.q :]
    return [ar, seasonal_ar, _to_invertible_ma(ma), _to_invertible_ma(seasonal_ma)]


def _to_invertible_ma(params: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to MA coefficients with no root inside the unit circle.

    This loses no generality: every other MA model has such an equivalent with the same likelihood.
    """
    coefficients = np.sin(params)
    for k in range(1, params.shape[-1]):
        previous = coefficients[..., :k]
        reflection = coefficients[..., k, None]
        previous += reflection * previous[..., ::-1]
    return coefficients


def _build_lag_polynomials(
    order: ArimaOrder, *coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the AR lag polynomial, including differencing, and the MA lag polynomial."""

    def factor(terms: Sequence[float], step: int = 1) -> np.ndarray:
        polynomial = np.zeros(len(terms) * step + 1)
        polynomial[::step] = [1.0, *terms]
        return polynomial

    ar, seasonal_ar, ma, seasonal_ma = coefficients
    differences = [factor([-1.0])] * order.d + [factor([-1.0], order.period)] * order.sd
    return (
        reduce(
            np.convolve, [factor(-ar), factor(-seasonal_ar, order.period), *differences]
        ),
        np.convolve(factor(ma), factor(seasonal_ma, order.period)),
    )


class _Likelihood:
    """Likelihood evaluator for one series and order, with time and memory linear in series length.

    The series is reshaped into a matrix with a column per season and a row per phase, such as the
    hour of the day. Seasonal terms only link values within the same row.
    """

    def __init__(self, order: ArimaOrder, counts: np.ndarray):
        for lag in [1] * order.d + [order.period] * order.sd:
            counts = counts[lag:] - counts[:-lag]
        lags = [
            i + j * order.period
            for i in range(order.p + 1)
            for j in range(order.sp + 1)
        ]
        n_presample = order.q + order.sq * order.period
        self.order = order
        self.n_used = len(counts) - lags[-1]
        length = n_presample + self.n_used
        n_phases = order.period if order.sq else _BLOCK_SIZE
        times = np.arange(length + -length % (_BLOCK_SIZE * n_phases))
        self.in_series = (times < length).reshape(-1, n_phases).T
        self.row_ends = self.in_series.sum(axis=1) - 1
        self.full_seasons, self.longer_rows = divmod(length, n_phases)
        self.lagged = np.zeros((len(lags), len(times)))
        for row, lag in zip(self.lagged, lags):
            row[n_presample:length] = counts[lags[-1] - lag : len(counts) - lag]

    def shocks(self, params: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the most likely shocks, including presample shocks, and the log-determinant."""
        (shock_matrix,), (log_determinant,) = self._folded_shocks(params[None])
        return shock_matrix.T[self.in_series.T], log_determinant

    def residuals(self, param_batch: np.ndarray) -> np.ndarray:
        """Return residuals scaled so that least squares maximizes the likelihood."""
        shocks, log_determinant = self._folded_shocks(param_batch)
        scale = np.exp(log_determinant / (2 * self.n_used))
        return shocks.reshape(len(param_batch), -1) * scale[:, None]

    def _folded_shocks(self, param_batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ar, seasonal_ar, ma, seasonal_ma = _unpack_coefficients(self.order, param_batch)
        n_models, (n_phases, n_seasons) = len(param_batch), self.in_series.shape
        sq = self.order.sq
        n_basis = self.order.sq + self.order.q
        weights = np.ones((n_models, self.order.p + 1, self.order.sp + 1))
        weights[:, 1:] = -ar[:, :, None]
        weights[:, :, 1:] *= -seasonal_ar[:, None]
        ma_part = (weights.reshape(n_models, -1) @ self.lagged)[:, None]

        # In every row, a presample value's effect is a combination of the same few basis vectors.
        phase_powers = _matrix_powers(_companion_matrices(ma), n_phases + 1)
        season_powers = _matrix_powers(phase_powers[:, -1], n_seasons - sq)
        rows = np.zeros((n_models, n_basis + n_phases, n_seasons))
        rows[:, :sq, :sq] = np.eye(sq)
        if self.order.q:
            rows[:, sq:n_basis, sq:] = season_powers[:, :, 0].mT
        rows[:, n_basis:] = (
            _apply_inverse_ma_filter(ma_part, ma).reshape(n_models, -1, n_phases).mT
        )
        rows = _apply_inverse_ma_filter(rows, seasonal_ma)

        basis = rows[:, :n_basis]
        shocks = rows[:, n_basis:]
        self._clear_padding(shocks)
        coefs, log_determinant = self._unseen_mix(
            shocks, basis, phase_powers[:, :-1].astype(float)
        )
        shocks -= coefs @ basis
        self._clear_padding(shocks)
        return shocks, log_determinant

    def _clear_padding(self, shocks: np.ndarray) -> None:
        shocks[:, : self.longer_rows, self.full_seasons + 1 :] = 0
        shocks[:, self.longer_rows :, self.full_seasons :] = 0

    def _unseen_mix(
        self, shocks: np.ndarray, basis: np.ndarray, loadings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's basis coefficients for the presample effect, and the log-determinant.

        The shocks are linear in the presample values, so integrating those out is a least-squares
        problem. Seasonal presample values each affect one row and are eliminated per row.
        Non-seasonal ones affect all rows through ``loadings``.
        """
        q, sq = self.order.q, self.order.sq
        products = basis[:, :, None] * basis[:, None]
        gram = products.cumsum(axis=3).take(self.row_ends, axis=3).transpose(0, 3, 1, 2)
        rhs = np.vecdot(shocks[:, :, None], basis[:, None])
        row_systems = np.concatenate([gram, rhs[..., None]], axis=3)
        log_determinant = _eliminate(row_systems, sq).sum(axis=1)
        per_row = row_systems[:, :, :sq, sq:]
        shared = loadings.mT @ row_systems[:, :, sq:, sq:]
        shared[..., :q] = shared[..., :q] @ loadings
        global_system = shared.sum(axis=1)
        log_determinant += _eliminate(global_system, q)
        nonseasonal = loadings @ global_system[:, None, :, q:]
        seasonal = per_row[..., q:] - per_row[..., :q] @ nonseasonal
        return np.concatenate([seasonal, nonseasonal], axis=2)[..., 0], log_determinant


def _eliminate(systems: np.ndarray, n_unknowns: int) -> np.ndarray:
    """Run in-place Gauss-Jordan elimination on the first ``n_unknowns`` of the normal equations.

    Return the log-determinant of the eliminated block.
    """
    log_determinant = np.zeros(systems.shape[:-2])
    for i in range(n_unknowns):
        log_determinant += np.log(np.abs(systems[..., i, i]))
        pivot_row = systems[..., i, :] / systems[..., i, i, None]
        systems -= systems[..., i, None] * pivot_row[..., None, :]
        systems[..., i, :] = pivot_row
    return log_determinant


def _companion_matrices(ma: np.ndarray) -> np.ndarray:
    """Return the companion matrices that advance the homogeneous MA recurrence by one step."""
    n_models, q = ma.shape
    matrices = np.empty((n_models, q, q))
    matrices[:] = np.eye(q, k=1)
    matrices[:, -1:] = -ma[:, None, ::-1]
    return matrices


def _matrix_powers(matrices: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` powers of each matrix, starting with the identity."""
    if matrices.shape[-1] == 1:
        return np.vander(matrices.ravel(), count, increasing=True)[..., None, None]
    # Use extended precision because squaring loses accuracy near a repeated unit root.
    square = matrices[:, None].astype(np.longdouble)
    powers = np.broadcast_to(np.eye(matrices.shape[-1]), square.shape)
    while powers.shape[1] < count:
        powers = np.concatenate([powers, powers @ square], axis=1)
        square = square @ square
    return powers[:, :count]


def _apply_inverse_ma_filter(rows: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Apply the inverse MA filter along ``rows``, one root at a time. May overwrite ``rows``."""
    ratios = (
        -ma
        if ma.shape[1] < 2
        else np.linalg.eigvals(_companion_matrices(np.nan_to_num(ma)))
    )
    return reduce(_decayed_sums, ratios.T, rows).real


def _decayed_sums(rows: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Solve the recurrence ``sums[t] = rows[t] + ratio * sums[t - 1]``. May overwrite ``rows``."""
    n_models, n_rows, length = rows.shape
    powers = ratio[:, None] ** _STEPS
    decay = powers.take(_DISTANCES, axis=1) * _CAUSAL_MASK
    if length <= _BLOCK_SIZE:
        return rows @ decay[:, :length, :length]
    if length % _BLOCK_SIZE:
        rows = np.concatenate(
            [rows, np.zeros((n_models, n_rows, -length % _BLOCK_SIZE))], axis=2
        )
    blocks = rows.astype(ratio.dtype, copy=False).reshape(n_models, -1, _BLOCK_SIZE)
    # The block-end sums follow the same recurrence, and each carries into the next block.
    block_ends = (blocks @ decay[..., -1:]).reshape(n_models, n_rows, -1)
    carry = (
        ratio[:, None, None]
        * _decayed_sums(block_ends, powers[:, -1] * ratio)[..., :-1]
    )
    blocks.reshape(rows.shape)[..., _BLOCK_SIZE::_BLOCK_SIZE] += carry
    return (blocks @ decay).reshape(rows.shape)[..., :length]


def _minimise(
    residual_fn: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    max_iterations: int,
) -> tuple[float, np.ndarray, bool]:
    """Run Levenberg-Marquardt from ``params`` and return ``(sse, best_params, converged)``."""
    damping, identity = 1e-3, np.eye(len(params))
    offsets = 1e-6 * np.eye(len(params) + 1, len(params), -1)

    def evaluate(base_params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residuals = residual_fn(base_params + offsets)
        return residuals[0], residuals[1:]

    current, perturbed = evaluate(params)
    for _ in range(max_iterations if len(params) else 0):
        deltas = perturbed - current
        gradient = deltas @ current / 1e-6
        hessian = np.vecdot(deltas[:, None], deltas) / 1e-12
        scale = identity * (np.trace(hessian) / len(params) + 1e-12)
        sse = current @ current
        while True:
            step = np.linalg.solve(hessian + damping * scale, -gradient)
            trial, perturbed = evaluate(params + step)
            if trial @ trial < sse:
                break
            damping *= 10
            if damping > 1e6:
                return (
                    sse,
                    params,
                    bool(np.isfinite(hessian).all() and np.isfinite(sse)),
                )
        params = params + step
        current = trial
        damping = max(damping / 10, 1e-12)
        if sse - current @ current <= 1e-8 * sse:
            return current @ current, params, True
    return current @ current, params, len(params) == 0


def _forecast(
    counts: np.ndarray, shocks: np.ndarray, ar: np.ndarray, ma: np.ndarray, steps: int
) -> np.ndarray:
    """Forecast ``steps`` ahead with all future shocks set to their expected value, 0."""
    ma_tail = np.convolve(shocks, ma)[len(shocks) :]
    values = np.concatenate([counts, np.pad(ma_tail, (0, steps))[:steps]])
    weights = -ar[:0:-1]
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(len(counts), len(values)):
            values[t] += weights @ values[t - len(weights) : t]
    return values[len(counts) :]
