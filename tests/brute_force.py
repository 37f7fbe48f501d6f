"""Single-machine reference implementations used to validate the Spark results."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np

KYIV = ZoneInfo("Europe/Kyiv")
FEATURES = [
    "hour",
    "day_of_week",
    "is_weekend",
    "alert_count_lag_1",
    "alert_count_lag_24",
]


def calendar(instant: datetime) -> list[int]:
    local_time = instant.astimezone(KYIV)
    return [local_time.hour, local_time.weekday(), int(local_time.weekday() >= 5)]


def feature_rows(
    hours: list[datetime], counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = [
        [*calendar(hours[t]), counts[t - 1], counts[t - 24]]
        for t in range(24, len(hours))
    ]
    return np.array(features, dtype=float), np.array(counts[24:], dtype=float)


def error_metrics(actual: np.ndarray, predicted: np.ndarray) -> list[float]:
    error = np.abs(np.asarray(actual) - predicted)
    return [
        error.mean(),
        np.sqrt((error**2).mean()),
        100 * (error / np.maximum(actual, 1)).mean(),
    ]


def fit_linear_model(features: np.ndarray, target: np.ndarray):
    feature_means = features.mean(axis=0)
    coefficients = np.linalg.lstsq(features - feature_means, target - target.mean())[0]
    return lambda rows: (rows - feature_means) @ coefficients + target.mean()


def recursive_forecast(
    history: np.ndarray, weights: dict[int, float], steps: int
) -> np.ndarray:
    values = list(history)
    for _ in range(steps):
        values.append(sum(weight * values[-lag] for lag, weight in weights.items()))
    return np.array(values[len(history) :], dtype=float)


def order_mae(counts: np.ndarray, p: int, d: int, sp: int) -> float:
    train, test = np.split(np.asarray(counts, dtype=float), [int(0.8 * len(counts))])
    differenced = np.diff(train, d)
    lags = [*range(1, p + 1), *[24] * sp]
    weights = {}
    if lags:
        features = np.column_stack([differenced[lags[-1] - lag : -lag] for lag in lags])
        weights = dict(zip(lags, np.linalg.lstsq(features, differenced[lags[-1] :])[0]))
    forecast = recursive_forecast(differenced, weights, len(test))
    return error_metrics(test, train[-1] + forecast.cumsum() if d else forecast)[0]


def seasonal_sse(train: np.ndarray, ar: float, sar: float) -> float:
    residuals = (
        train[25:] - ar * train[24:-1] - sar * train[1:-24] + ar * sar * train[:-25]
    )
    return residuals @ residuals


def min_seasonal_sse(train: np.ndarray) -> float:
    """Return the minimum SSE over a fine grid of seasonal AR values, fitting AR(1) for each."""
    min_sse = np.inf
    for sar in np.linspace(-4, 4, 1601):
        y = train[25:] - sar * train[1:-24]
        x = train[24:-1] - sar * train[:-25]
        min_sse = min(
            min_sse, seasonal_sse(train, y @ x / (x @ x) if x.any() else 0.0, sar)
        )
    return min_sse


def predict_from_artifact(artifact: dict, features: dict[str, float]) -> float:
    score = artifact["base_score"]
    for tree in artifact["trees"]:
        node = tree[0]
        while node.get("feature") is not None:
            below_threshold = features[node["feature"]] < node["threshold"]
            node = tree[node["lt_node" if below_threshold else "ge_node"]]
        score += node["leaf"]
    return score + sum(
        s["slope"] * features[s["feature"]] for s in artifact.get("slopes") or []
    )


def simulate_rate_limiter(
    requests: list[tuple], limit: int, window_seconds: int
) -> list[tuple]:
    """Return ``(request_id, allowed, remaining, retry)`` per ``(request_id, client, time)`` row."""
    window = timedelta(seconds=window_seconds)
    allowed_times = defaultdict(list)
    decisions = []
    for request_id, client, timestamp in sorted(
        requests, key=lambda row: (row[2], row[0])
    ):
        in_window = [ts for ts in allowed_times[client] if timestamp - ts < window]
        if len(in_window) < limit:
            allowed_times[client].append(timestamp)
            decisions.append((request_id, True, limit - 1 - len(in_window), 0))
        else:
            wait_seconds = (window - (timestamp - in_window[0])) // timedelta(seconds=1)
            decisions.append((request_id, False, 0, wait_seconds + 1))
    return sorted(decisions)


def seasonal_arma_log_likelihoods(train: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Return the log-likelihood for each (AR, seasonal AR, MA, seasonal MA) row of ``params``.

    Conditions on the first 25 observations and uses a seasonal period of 24. The AR residuals
    have a banded covariance matrix, which is factored row by row.
    """
    ar, sar, ma, sma = params.T[:, :, None]
    residuals = (
        train[25:] - ar * train[24:-1] - sar * train[1:-24] + ar * sar * train[:-25]
    )
    lags = np.abs(np.subtract.outer(np.arange(26), np.arange(26)))
    autocovariance = np.zeros((len(params), 26))
    autocovariance[:, [0, 1]] = np.hstack([1 + ma**2, ma]) * (1 + sma**2)
    autocovariance[:, [23, 24, 25]] = np.hstack([ma, 1 + ma**2, ma]) * sma
    n = residuals.shape[1]
    band = autocovariance[:, lags]
    residuals = np.pad(residuals, [(0, 0), (0, 25)])
    weighted_sse = 0
    log_determinant = 0
    for t in range(n):
        variance = band[:, 0, 0].copy()
        column = band[:, 1:, 0].copy()
        weighted_sse += residuals[:, t] ** 2 / variance
        log_determinant += np.log(variance)
        multipliers = column / variance[:, None]
        residuals[:, t + 1 : t + 26] -= multipliers * residuals[:, t, None]
        band[:, :-1, :-1] = (
            band[:, 1:, 1:] - multipliers[:, :, None] * column[:, None, :]
        )
    return -(n * (np.log(2 * np.pi * weighted_sse / n) + 1) + log_determinant) / 2
