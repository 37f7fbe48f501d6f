"""Tests for the forecasting models on small series with known results and on degenerate series."""

import json
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests import brute_force
from tests.support import (
    HOUR,
    at,
    collect_dicts,
    collect_by_key,
    read_jsonl_report,
    read_report_text,
    make_series_df,
    collect_tuples,
)
from tocsin.models import arima, autoregressive, linear, naive, per_series
from tocsin.models.arima import ArimaOrder
from tocsin.operators import holdout
from tocsin.operators.resample import SeriesSet
from tocsin.operators.validation import ValidationError
from tocsin.plans import evaluate
from tocsin.settings import Settings

# Hourly alert counts from 06:00 Kyiv time on Saturday 1 June 2024, with no alerts overnight.
THREE_DAYS = [2, 1, 2, 2] + [1] * 13 + [0] * 6 + [1] * 18 + [0] * 7 + [1] * 17
# The same hours by region: each letter is one alert's region, and a dash means no alerts.
THREE_DAYS_BY_REGION = """
    aa b ca de a b c a d e a b c a d e a - - - - - -
    b a c d e a b c a d e a b c a d e a - - - - - - -
    b a c d e a b c a d e a b c a d e
""".split()


def run_baseline_evaluation(series_df, output_dir, *options):
    return evaluate.evaluate_baselines(
        SeriesSet.from_series(series_df), str(output_dir), *options
    )


def hours_from(start, count):
    return [at(start) + step * HOUR for step in range(count)]


def make_edge_case_series(length):
    rng = np.random.default_rng(length)
    return {
        "silent": np.zeros(length),
        "constant": np.full(length, 7),
        "periodic": np.resize(np.arange(24) % 5, length),
        "trend": np.arange(length),
        "huge": rng.poisson(2e9 + 1e9 * np.sin(np.arange(length) / 4)),
        **{
            f"spike{t}": np.eye(1, length, t)[0]
            for t in (0, 24, 25, length // 2, length - 1)
        },
        **{f"sparse{i}": rng.poisson(0.05 * i, length) for i in range(1, 20)},
    }


def tolerance_scale(series_name):
    """Return the absolute tolerance multiplier, raised for the series with counts in the billions."""
    return 1e8 if series_name == "huge" else 1


def test_baselines_match_expected_errors_on_three_day_sample(spark, tmp_path):
    series_df = make_series_df(spark, "2024-06-01 03:00", overall=THREE_DAYS)
    actual = collect_by_key(run_baseline_evaluation(series_df, tmp_path), "model")
    errors = {model: [row["mae"], row["rmse"]] for model, row in actual.items()}
    assert errors["seasonal_naive"] == [0, 0]
    assert errors["linear_regression"] == approx([0.0542426736, 0.0569978407])
    assert errors["ar1"] == approx([0.5035746825, 0.5437855648])
    assert errors["boosted_min_leaf"] == approx([0.21875, 0.21875])
    assert max(errors["boosted_trees"]) < 1e-3
    assert (
        json.loads(read_report_text(spark, tmp_path / "baseline_metrics"))["regional"]
        == {}
    )


def test_regional_baselines_match_expected_errors_on_three_day_sample(spark):
    counts = {
        region: [hour.count(region) for hour in THREE_DAYS_BY_REGION]
        for region in "abcde"
    }
    assert list(map(sum, zip(*counts.values()))) == THREE_DAYS
    dashboard_df = evaluate.regional_dashboard(
        make_series_df(spark, "2024-06-01 03:00", **counts)
    )
    _, naive_maes, boosted_maes, _ = zip(*collect_tuples(dashboard_df))
    assert naive_maes == approx([9 / 13, 4 / 13, 4 / 13, 4 / 13, 5 / 13])
    assert boosted_maes == approx(
        [0.416667, 0.208333, 0.232639, 0.291667, 0.291667], abs=1e-6
    )


def test_summary_reports_partial_and_non_converged_fits(spark, tmp_path):
    counts = 100 + np.arange(31) % 7
    settings = Settings(arima_seasonal_order=(0, 0, 1), max_iterations=1)
    actual = collect_by_key(
        run_baseline_evaluation(
            make_series_df(spark, overall=counts), tmp_path, settings
        ),
        "model",
    )
    phi = counts[1:24] @ counts[:23] / (counts[:23] @ counts[:23])
    forecast = brute_force.recursive_forecast(counts[:24], {1: phi}, 7)
    assert actual["seasonal_ar"]["mae"] == approx(
        brute_force.error_metrics(counts[24:], forecast)[0]
    )
    *_, convergence_note, partial_fit_note = read_report_text(
        spark, tmp_path / "evaluation_summary"
    ).splitlines()
    assert convergence_note == "- `ar1`: the likelihood search did not converge."
    assert (
        partial_fit_note.startswith("- `seasonal_ar`")
        and "only the first lag" in partial_fit_note
    )


def test_evaluation_requires_thirty_hours_overall_and_skips_short_regions(
    spark, tmp_path
):
    with pytest.raises(ValidationError, match="seasonal_naive"):
        run_baseline_evaluation(make_series_df(spark, overall=range(29)), tmp_path)

    series_df = make_series_df(
        spark, overall=range(30), **{'"Київ"': range(30), "short": range(28)}
    )
    settings = Settings(arima_order=(1, 0, 1))
    extended_df = make_series_df(spark, overall=np.arange(100) % 24)
    scores_df = run_baseline_evaluation(series_df, tmp_path, settings, extended_df)
    assert collect_tuples(scores_df.filter("n_train = 80"), "model") == [
        ("seasonal_ar",)
    ]
    skipped = read_jsonl_report(spark, tmp_path / "skipped")
    assert [(row["series_name"], row["skip_reason"]) for row in skipped] == [
        ("short", "series too short")
    ] * 2
    summary = read_report_text(spark, tmp_path / "evaluation_summary").splitlines()
    assert [line for line in summary if line.startswith("#")] == [
        "# Alert forecasts — Evaluation Summary",
        "## Global Baselines",
        "## Regional boosted_min_leaf (Holdout)",
        "## Regional seasonal_naive (Holdout)",
        "## Notes",
    ]
    assert (
        summary[summary.index("## Notes") - 2]
        == '| "Київ" | 24.000 | 24.000 | 90.945 |'
    )


def test_naive_forecast_repeats_last_season(spark):
    forecast_df = naive.forecast(
        make_series_df(spark, a=[9, 1, 2, 3], b=[1, 2]), horizon=7, season=3
    )
    assert collect_tuples(forecast_df) == [
        ("a", step, at("2024-01-01") + (3 + step) * HOUR, count)
        for step, count in enumerate([1, 2, 3, 1, 2, 3, 1], 1)
    ]


@pytest.mark.parametrize("length", [27, 31, 60, 400])
def test_linear_fit_uses_minimum_norm_solution_when_rank_deficient(spark, length):
    counts = make_edge_case_series(length)
    hours = hours_from("2024-01-04 18:00", length)
    series_df = make_series_df(spark, "2024-01-04 18:00", **counts)
    actual = collect_by_key(
        holdout.score(linear.holdout_predictions(series_df)), "series_name"
    )
    for name, values in counts.items():
        features, target = brute_force.feature_rows(hours, values)
        n_train = int(0.8 * len(target))
        predicted = brute_force.fit_linear_model(features[:n_train], target[:n_train])(
            features[n_train:]
        )
        expected = brute_force.error_metrics(target[n_train:], predicted)[0]
        assert actual[name]["mae"] == approx(
            expected, abs=1e-7 * tolerance_scale(name)
        ), name


@pytest.mark.parametrize("length", [33, 35, 70, 300])
def test_ar_models_match_brute_force_on_degenerate_series(spark, length):
    counts = make_edge_case_series(length)
    series_df = make_series_df(spark, short=range(32), **counts)
    seasonal_scores = collect_by_key(
        autoregressive.seasonal_ar_scores(series_df), "series_name"
    )
    assert seasonal_scores.keys() == counts.keys()
    for name, row in seasonal_scores.items():
        train = counts[name][: row["n_train"]].astype(float)
        tolerance = 1e-9 * (1 + train @ train)
        fitted_sse = brute_force.seasonal_sse(train, row["phi"], row["seasonal_phi"])
        assert row["train_sse"] == approx(fitted_sse, abs=tolerance), name
        assert fitted_sse <= brute_force.min_seasonal_sse(train) + tolerance, name

    candidates = collect_dicts(autoregressive.order_scores(series_df))
    assert len(candidates) == 12 * len(counts)
    for row in candidates:
        expected = brute_force.order_mae(
            counts[row["series_name"]], row["p"], row["d"], row["sp"]
        )
        assert row["mae"] == approx(
            expected, abs=1e-6 * tolerance_scale(row["series_name"])
        ), row


def test_diverging_order_is_not_selected(spark):
    counts = np.zeros(4000)
    counts[3198:3200] = 1, 1000
    scores_df = autoregressive.order_scores(make_series_df(spark, a=counts))
    assert not all(np.isfinite(mae) for (mae,) in collect_tuples(scores_df, "mae"))
    assert collect_tuples(
        autoregressive.select_best_orders(scores_df), "p", "d", "sp", "best_mae"
    ) == [(0, 0, 0, 0)]


def test_arima_recovers_seasonal_process_coefficients(spark):
    shocks = np.random.default_rng(0).normal(0, 1000, 6000)
    values = np.convolve(shocks, np.convolve([1, 0.4], [1, *[0] * 23, -0.3]))[:6000]
    for t in range(25, 6000):
        values[t] += 0.5 * values[t - 1] + 0.7 * values[t - 24] - 0.35 * values[t - 25]
    series_df = make_series_df(spark, a=values.cumsum())
    (fit,) = collect_dicts(
        arima.holdout_scores(series_df, ArimaOrder(p=1, d=1, q=1, sp=1, sq=1))
    )
    estimates = [fit[name][0] for name in arima.COEFFICIENTS]
    assert estimates == approx([0.5, 0.7, 0.4, -0.3], abs=0.05)
    assert fit["converged"] and fit["sigma2"] == approx(1e6, rel=0.05)


def test_arima_matches_exact_gaussian_likelihood_and_forecast(spark):
    shocks = np.random.default_rng(1).normal(0, 100, 77)
    values = np.convolve(shocks, [1, 0.7, 0.3], "valid").astype(int)
    train = values[:60]

    def covariance(theta):
        loadings = sum(
            weight * np.eye(75, 77, 2 - lag) for lag, weight in enumerate([1, *theta])
        )
        return loadings @ loadings.T

    def log_likelihood(theta):
        train_cov = covariance(theta)[:60, :60]
        sigma2 = train @ np.linalg.solve(train_cov, train) / 60
        return (
            -(60 * (np.log(2 * np.pi * sigma2) + 1) + np.linalg.slogdet(train_cov)[1])
            / 2
        )

    (fit,) = collect_dicts(
        arima.fit(make_series_df(spark, a=values), [ArimaOrder(q=2)])
    )
    grid = np.linspace(-1.5, 1.5, 31)
    assert fit["log_likelihood"] == approx(log_likelihood(fit["ma"]))
    assert fit["log_likelihood"] >= max(
        log_likelihood([a, b]) for a in grid for b in grid
    )
    joint_cov = covariance(fit["ma"])
    expected = joint_cov[60:, :60] @ np.linalg.solve(joint_cov[:60, :60], train)
    assert fit["predictions"] == approx(expected.tolist(), abs=1e-6)


@pytest.mark.parametrize("length", [96, 331])
@pytest.mark.parametrize(
    "order",
    [
        ArimaOrder(p=2, sp=1),
        ArimaOrder(p=1, q=1, sp=1, sq=1),
        ArimaOrder(d=1, q=3),
        ArimaOrder(sd=1, sq=2, period=7),
        ArimaOrder(p=2, q=2, sq=2, period=5),
        ArimaOrder(q=3, sq=1, period=2),
    ],
    ids=str,
)
def test_arima_shocks_match_minimum_norm_solution(order, length):
    rng = np.random.default_rng(length)
    counts = rng.poisson(3, length).astype(float)
    n_params = order.p + order.sp + order.q + order.sq
    unit_root = np.append(np.full(n_params - 1, 0.3), -np.pi / 2)
    param_vectors = np.vstack(
        [np.zeros(n_params), unit_root, rng.normal(0, 0.6, (3, n_params))]
    )
    likelihood = arima._Likelihood(order, counts)
    for params, residuals in zip(param_vectors, likelihood.residuals(param_vectors)):
        ar, ma = arima._build_lag_polynomials(
            order, *arima._unpack_coefficients(order, params)
        )
        ar_filtered = np.convolve(counts, ar, "valid")
        loadings = np.array(
            [np.convolve(row, ma[::-1]) for row in np.eye(len(ar_filtered))]
        )
        min_norm_shocks = np.linalg.lstsq(loadings, ar_filtered)[0]
        expected_log_det = np.linalg.slogdet(loadings @ loadings.T)[1]
        shocks, log_determinant = likelihood.shocks(params)
        assert shocks == approx(min_norm_shocks, abs=1e-7)
        assert log_determinant == approx(expected_log_det, abs=1e-7)
        assert residuals @ residuals == approx(
            min_norm_shocks
            @ min_norm_shocks
            * np.exp(expected_log_det / len(ar_filtered))
        )


def test_arima_peak_memory_is_bounded_for_long_seasonal_period():
    counts = np.random.default_rng(6).poisson(3, 5000).astype(float)
    tracemalloc.start()
    try:
        arima._maximize_likelihood(
            ArimaOrder(p=1, q=1, sp=1, sq=1, period=168), counts, max_iterations=1
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 * counts.nbytes


def test_arima_handles_degenerate_series_and_reports_short_series(spark):
    series_df = make_series_df(spark, short=range(30), **make_edge_case_series(200))
    actual = collect_by_key(
        arima.holdout_scores(series_df, ArimaOrder(1, 1, 1, 1, 1, 1)), "series_name"
    )
    assert "too few" in actual["short"]["error"]
    assert [
        actual[name]["mae"] for name in ("silent", "constant", "periodic", "trend")
    ] == [0] * 4
    assert actual["silent"]["degenerate"] and actual["silent"]["log_likelihood"] is None
    assert not actual["sparse9"]["degenerate"]
    assert all(
        (row["mae"] is None) != (row["error"] is None) for row in actual.values()
    )


def test_fit_failures_are_isolated_per_series(spark, tmp_path):
    def fit_predict(_, counts, features):
        return np.full(len(features) - len(counts), 1 / int(counts[0])), {}

    series_df = make_series_df(spark, good=[1] * 5, bad=[0] * 5, short=[1])
    fits_df = per_series.fit_per_series(
        holdout.split(series_df), [], fit_predict, [None], "unused INT"
    )
    scores_df = evaluate.report_skipped(
        per_series.holdout_scores(fits_df), series_df, str(tmp_path)
    )
    assert collect_tuples(scores_df, "series_name", "mae") == [("good", 0)]
    assert sorted(
        tuple(row.values()) for row in read_jsonl_report(spark, tmp_path / "skipped")
    ) == [
        ("bad", "fit failed: division by zero"),
        ("short", "series too short"),
    ]


def test_tuning_is_optional_and_handles_short_series(spark, tmp_path):
    def run_tuning(n_hours):
        series_df = make_series_df(spark, overall=np.arange(n_hours) % 7)
        trials_df = evaluate.tune(series_df, str(tmp_path), Settings(tuning=True))
        return trials_df, json.loads(
            read_report_text(spark, tmp_path / "tuning_results")
        )

    assert (
        evaluate.tune(make_series_df(spark, overall=range(99)), str(tmp_path)) is None
    )
    assert not any(tmp_path.iterdir())
    _, report = run_tuning(28)
    assert (
        report["seasonal_arima"]["skipped"] and not report["boosted_trees"]["skipped"]
    )
    trials_df, report = run_tuning(29)
    assert (
        0
        < report["seasonal_arima"]["n_failed"]
        < report["seasonal_arima"]["n_trials"]
        == 5
    )
    assert trials_df.filter(F.col("is_best")).count() == 2
