"""Check queries with no SQL equivalent using brute force, error bounds and holdout accuracy."""

import json
import math
import re
from bisect import bisect_left
from itertools import repeat

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.support import (
    HOUR,
    collect_dicts,
    collect_by_key,
    read_jsonl_report,
    read_report_text,
    run_duckdb_query,
)
from tocsin.models import arima
from tocsin.operators.resample import regional_series
from tocsin.queries import (
    common_sql,
    forecasting,
    inference,
    ingestion,
    lifecycle,
    service,
)
from tocsin.queries.forecasting_sql import AR1_HOLDOUT, SEASONAL_NAIVE_HOLDOUT


@pytest.fixture(scope="module")
def series(data_dir):
    """Map each series name to its hourly timestamps and alert counts."""
    rows = select(
        data_dir,
        f"{common_sql.EVENTS}, {common_sql.SERIES}",
        "series_name, list(hour_start ORDER BY hour_start), list(alert_count ORDER BY hour_start) "
        "FROM series GROUP BY ALL",
    )
    return {
        name: (hours, np.array(counts, dtype=float)) for name, hours, counts in rows
    }


def select(data_dir, ctes, select_sql):
    result = run_duckdb_query(data_dir, f"WITH {ctes} SELECT {select_sql}")
    return list(zip(*(column.to_pylist() for column in result.columns)))


def metrics(row):
    return [row["mae"], row["rmse"], row["mape"]]


def split_features(hours, counts):
    features, target = brute_force.feature_rows(hours, counts)
    n_train = int(0.8 * len(target))
    return features[:n_train], target[:n_train], features[n_train:], target[n_train:]


def brute_force_predictions(artifact, feature_matrix):
    unique_rows, inverse_indices = np.unique(
        feature_matrix, axis=0, return_inverse=True
    )
    feature_dicts = (
        dict(zip(brute_force.FEATURES, row)) for row in unique_rows.tolist()
    )
    return np.array(
        [
            brute_force.predict_from_artifact(artifact, features)
            for features in feature_dicts
        ]
    )[inverse_indices]


def get_model_name(series_name):
    return "boosted_global" if series_name == "*" else f"boosted_{series_name}"


def test_seasonal_ar_holdout(spark, data_dir, series):
    actual = collect_by_key(
        forecasting.seasonal_ar_holdout(spark, data_dir), "series_name"
    )
    assert actual.keys() == series.keys()
    for name, row in actual.items():
        train, test = np.split(series[name][1], [row["n_train"]])
        phi = row["phi"]
        seasonal_phi = row["seasonal_phi"]
        assert row["train_sse"] == approx(
            brute_force.seasonal_sse(train, phi, seasonal_phi)
        )
        assert row["train_sse"] <= brute_force.min_seasonal_sse(train) + 1e-6
        forecast = brute_force.recursive_forecast(
            train, {1: phi, 24: seasonal_phi, 25: -phi * seasonal_phi}, len(test)
        )
        assert metrics(row) == approx(brute_force.error_metrics(test, forecast))


def test_seasonal_arima_holdout(spark, data_dir, series):
    actual = collect_by_key(
        forecasting.seasonal_arima_holdout(spark, data_dir), "series_name"
    )
    naive_scores = collect_by_key(
        forecasting.seasonal_naive_holdout(spark, data_dir), "series_name"
    )
    assert actual.keys() == series.keys()
    assert all(
        row["converged"] and math.isfinite(row["rmse"]) for row in actual.values()
    )
    assert (
        np.median(
            [
                actual[name]["rmse"] / (naive_scores[name]["rmse"] or 1)
                for name in actual
            ]
        )
        < 0.95
    )

    # The estimate should maximize the likelihood, both locally and along either AR/MA ridge.
    ridge = [
        (ar, gap - ar)
        for ar in (-0.9, 0, 0.5, 0.9, 0.99, 1)
        for gap in (0.004, 0.02, 0.08)
    ]
    for name, row in actual.items():
        train = series[name][1][: row["n_train"]]
        assert row["degenerate"] == (not train[25:].any())
        if not row["degenerate"]:
            phi, seasonal_phi, theta, seasonal_theta = estimate = [
                row[term][0] for term in arima.COEFFICIENTS
            ]
            nearby_points = estimate + 0.003 * np.vstack([np.eye(4), -np.eye(4)])
            ridge_points = [
                point
                for ar, ma in ridge
                for point in (
                    [ar, seasonal_phi, ma, seasonal_theta],
                    [phi, ar, theta, ma],
                )
            ]
            points = np.vstack([estimate, nearby_points, ridge_points])
            fitted_loglik, *other_logliks = brute_force.seasonal_arma_log_likelihoods(
                train, points
            )
            assert row["log_likelihood"] == approx(fitted_loglik, abs=1e-3), name
            assert max(other_logliks) < fitted_loglik + 0.1, name


def test_ar_order_search(spark, data_dir, series):
    actual = collect_by_key(forecasting.ar_order_search(spark, data_dir), "series_name")
    assert actual.keys() == series.keys()
    for name, row in actual.items():
        counts = series[name][1]
        mae_by_order = {
            order: brute_force.order_mae(counts, *order)
            for order in np.ndindex(3, 2, 2)
        }
        assert row["best_mae"] == approx(min(mae_by_order.values()), abs=1e-9)
        assert row["best_mae"] == approx(
            mae_by_order[row["p"], row["d"], row["sp"]], abs=1e-9
        )


def test_linear_holdout_predictions(spark, data_dir, series, tmp_path):
    train_x, train_y, test_x, test_y = split_features(*series["*"])
    expected = brute_force.fit_linear_model(train_x, train_y)(test_x)
    predictions_df = forecasting.linear_holdout_predictions(
        spark, data_dir, str(tmp_path)
    )
    rows = collect_dicts(predictions_df, "hour_start")
    assert [row["alert_count"] for row in rows] == test_y.tolist()
    assert [row["prediction"] for row in rows] == approx(expected.tolist(), abs=1e-8)
    (report,) = read_jsonl_report(spark, tmp_path / "holdout_metrics")
    assert metrics(report) == approx(brute_force.error_metrics(test_y, expected))


def test_regional_linear_holdout(spark, data_dir, series):
    actual = collect_by_key(
        forecasting.regional_linear_holdout(spark, data_dir), "region"
    )
    assert actual.keys() == series.keys() - {"*"}
    for region, row in actual.items():
        train_x, train_y, test_x, test_y = split_features(*series[region])
        predicted = brute_force.fit_linear_model(train_x, train_y)(test_x)
        assert (row["n_train"], row["n_test"]) == (len(train_y), len(test_y))
        assert metrics(row) == approx(
            brute_force.error_metrics(test_y, predicted), abs=1e-9
        )


def test_regional_model_publish(spark, data_dir, series):
    actual = collect_by_key(lifecycle.regional_model_publish(spark, data_dir), "region")
    assert actual.keys() == series.keys() - {"*"}
    for region, row in actual.items():
        hours, counts = series[region]
        train_x, train_y, _, _ = split_features(hours, counts)
        next_hour_features = [
            *brute_force.calendar(hours[-1] + HOUR),
            counts[-1],
            counts[-24],
        ]
        assert row["model_name"] == f"linear_{region}"
        assert re.fullmatch(r"\d{8}T\d{6}\.\d{6}Z", row["model_version"])
        assert (row["n_train"], row["next_hour"]) == (len(train_y), hours[-1] + HOUR)
        expected = brute_force.fit_linear_model(train_x, train_y)(next_hour_features)
        assert row["prediction"] == approx(expected, abs=1e-9)


def test_daily_retrain_backtest(spark, data_dir, series):
    expected = {}
    for region in series.keys() - {"*"}:
        hours, counts = series[region]
        features, target = brute_force.feature_rows(hours, counts)
        for start, origin in enumerate(hours[24:]):
            if origin.hour == 3 and start >= 168:
                end = start + sum(
                    hour < origin + 24 * HOUR for hour in hours[24:][start:][:24]
                )
                model = brute_force.fit_linear_model(features[:start], target[:start])
                mae = brute_force.error_metrics(
                    target[start:end], model(features[start:end])
                )[0]
                expected[region, origin] = approx([start, end - start, mae], abs=1e-8)
    rows = collect_dicts(forecasting.daily_retrain_backtest(spark, data_dir))
    assert len(rows) == len(expected)
    for row in rows:
        assert [row["n_train"], row["n_test"], row["mae"]] == expected[
            row["region"], row["origin"]
        ]


def test_boosted_holdout_predictions_outperform_mean_baseline(spark, data_dir, series):
    _, train_y, test_x, test_y = split_features(*series["*"])
    rows = collect_dicts(
        forecasting.boosted_holdout_predictions(spark, data_dir), "hour_start"
    )
    predicted = np.array([row["prediction"] for row in rows])
    assert [row["hour_start"] for row in rows] == series["*"][0][-len(test_y) :]
    rmse, baseline_rmse = (
        brute_force.error_metrics(test_y, p)[1] for p in (predicted, train_y.mean())
    )
    assert rmse < 0.9 * baseline_rmse
    assert len(set(zip(map(tuple, test_x), predicted))) == len(set(map(tuple, test_x)))


def test_pooled_boosted_holdout_outperforms_regional_mean_baseline(
    spark, data_dir, series
):
    actual = collect_by_key(
        forecasting.pooled_boosted_holdout(spark, data_dir), "region"
    )
    assert actual.keys() == series.keys() - {"*"}
    splits = [split_features(*series[region]) for region in actual]
    total_baseline_mse = sum(
        np.mean((test_y - train_y.mean()) ** 2) for _, train_y, _, test_y in splits
    )
    assert sum(row["rmse"] ** 2 for row in actual.values()) < 0.95 * total_baseline_mse


def test_baseline_evaluation_job(spark, data_dir, series, tmp_path):
    rows = collect_dicts(
        forecasting.baseline_evaluation_job(spark, data_dir, str(tmp_path))
    )
    actual = {(row["series_name"], row["model"]): metrics(row) for row in rows}
    assert len(rows) == len(actual) == 2 * len(series) + 4
    for row in run_duckdb_query(data_dir, SEASONAL_NAIVE_HOLDOUT).to_pylist():
        assert actual[row["series_name"], "seasonal_naive"] == approx(metrics(row))
    (ar1,) = run_duckdb_query(
        data_dir, f"FROM ({AR1_HOLDOUT}) WHERE series_name = '*'"
    ).to_pylist()
    assert actual["*", "ar1"] == approx(metrics(ar1))

    report = json.loads(read_report_text(spark, tmp_path / "baseline_metrics"))
    sections = {"*": report["global"], **report["regional"]}
    assert {
        (name, model): metrics(sections[name][model])
        for name in sections
        for model in sections[name]
    } == actual


def test_tuning_job_is_deterministic_and_reports_best_trials(spark, data_dir, tmp_path):
    trials = collect_dicts(
        forecasting.tuning_job(spark, data_dir, str(tmp_path)), "family", "trial_no"
    )
    assert trials == collect_dicts(
        forecasting.tuning_job(spark, data_dir), "family", "trial_no"
    )
    report = json.loads(read_report_text(spark, tmp_path / "tuning_results"))
    for family, n_trials in {"boosted_trees": 10, "seasonal_arima": 5}.items():
        family_trials = [trial for trial in trials if trial["family"] == family]
        best_trial = min(family_trials, key=lambda trial: trial["mae"])
        assert [trial["trial_no"] for trial in family_trials] == list(
            range(1, n_trials + 1)
        )
        assert [trial for trial in family_trials if trial["is_best"]] == [best_trial]
        assert report[family]["best_params"] == json.loads(best_trial["params"])
        assert (report[family]["best_mae"], report[family]["n_trials"]) == (
            best_trial["mae"],
            n_trials,
        )


def test_analysis_run_job(spark, data_dir):
    local_alerts_sql = "SELECT DISTINCT started_at, region FROM csv_alerts WHERE source_type = 'local_csv'"
    ((counts, n_regions),) = select(
        data_dir,
        f"{common_sql.CSV_ROWS}, alerts AS ({local_alerts_sql}), {common_sql.SERIES}",
        "list(alert_count ORDER BY hour_start), (SELECT count(DISTINCT region) FROM alerts) "
        "FROM overall",
    )
    n_train = int(0.8 * len(counts))
    naive_mae = np.abs(np.subtract(counts[n_train:], counts[n_train - 24 : -24])).mean()
    (row,) = collect_dicts(forecasting.analysis_run_job(spark, data_dir))
    expected_counts = [sum(counts), len(counts), len(counts) - 24, n_regions]
    assert list(row.values())[:5] == [*expected_counts, approx(naive_mae)]
    assert row["best_mae"] <= row["seasonal_naive_mae"]


def test_retrain_jobs_compare_against_latest_scored_version(spark, data_dir, series):
    ((previous_version, previous_mae),) = select(
        data_dir,
        common_sql.VERSIONS,
        "max(model_version), arg_max(mae, model_version) FROM scored "
        "WHERE model_name = 'boosted_global'",
    )
    (untuned_run,) = collect_dicts(lifecycle.retrain_job(spark, data_dir))
    assert (untuned_run["previous_version"], untuned_run["previous_mae"]) == (
        previous_version,
        previous_mae,
    )
    assert (
        untuned_run["rows_processed"]
        == untuned_run["rows_features"] + 24
        == len(series["*"][0])
    )
    assert untuned_run["mae_degraded"] == (untuned_run["mae"] > 1.15 * previous_mae)
    assert untuned_run["winner"] == (
        "new" if untuned_run["mae"] < previous_mae else "previous"
    )

    (tuned_run,) = collect_dicts(lifecycle.retrain_tuned_job(spark, data_dir))
    assert (
        tuned_run["model_version"] > tuned_run["previous_version"] == previous_version
    )
    assert tuned_run["mae"] == tuned_run["tuning_mae"]
    assert tuned_run["n_trials"] == 10 and 20 <= tuned_run["n_estimators"] <= 200


def test_next_day_forecast(spark, data_dir, series):
    serving_rows = select(
        data_dir,
        common_sql.VERSIONS,
        "model_name, model_version, artifact FROM pointers NATURAL JOIN versions WHERE loads",
    )
    models = {name: (version, artifact) for name, version, artifact in serving_rows}
    expected = []
    for name in sorted(series):
        version, artifact = models.get(get_model_name(name), (None, None))
        values_by_hour = dict(zip(*series[name]))
        for step in range(1, 25 if version else 1):
            hour = series["*"][0][-1] + step * HOUR
            lags = [values_by_hour.get(hour - lag * HOUR, 0) for lag in (1, 24)]
            features = dict(
                zip(brute_force.FEATURES, brute_force.calendar(hour) + lags)
            )
            values_by_hour[hour] = brute_force.predict_from_artifact(artifact, features)
            expected.append([name, step, hour, version, approx(values_by_hour[hour])])
    rows = collect_dicts(
        inference.next_day_forecast(spark, data_dir), "series_name", "step"
    )
    assert expected and [list(row.values()) for row in rows] == expected


def test_challenger_ab_job(spark, data_dir, series):
    loadable_models_sql = (
        "model_name, artifact FROM pointers NATURAL JOIN versions WHERE loads"
    )
    artifacts = dict(select(data_dir, common_sql.VERSIONS, loadable_models_sql))
    expected = {}
    for name in (name for name in series if get_model_name(name) in artifacts):
        train_x, train_y, test_x, test_y = split_features(*series[name])
        challenger_metrics = brute_force.error_metrics(
            test_y, brute_force.fit_linear_model(train_x, train_y)(test_x)
        )
        serving_metrics = brute_force.error_metrics(
            test_y, brute_force_predictions(artifacts[get_model_name(name)], test_x)
        )
        for metric, a, b in zip(
            ["mae", "rmse", "mape"], challenger_metrics, serving_metrics
        ):
            winner = "challenger" if a < b else "serving" if b < a else "tie"
            expected[name, metric] = approx(
                [a, b, winner, b - a, (b - a) / (b or 1)], abs=1e-7
            )
    rows = [
        list(row.values())
        for row in collect_dicts(lifecycle.challenger_ab_job(spark, data_dir))
    ]
    assert len(rows) == len(expected) > 0
    assert {(name, metric): outcome for name, metric, *outcome in rows} == expected


def test_forecast_backfill_job(spark, data_dir, series):
    interval_columns = (
        "model_name, model_version, valid_from, valid_to, if(loads, artifact, NULL)"
    )
    history_sql = f"{interval_columns} FROM intervals LEFT JOIN versions USING (model_name, model_version)"
    series_by_model = {get_model_name(name): name for name in series}
    expected = {}
    features_by_series = {
        name: brute_force.feature_rows(*series[name]) for name in series
    }
    for model, version, valid_from, valid_to, artifact in select(
        data_dir, common_sql.VERSIONS, history_sql
    ):
        if name := series_by_model.get(model):
            hours, (features, counts) = series[name][0][24:], features_by_series[name]
            serving_slice = slice(
                bisect_left(hours, valid_from),
                valid_to and bisect_left(hours, valid_to),
            )
            predictions = (
                brute_force_predictions(artifact, features[serving_slice])
                if artifact
                else repeat(None)
            )
            for hour, count, prediction in zip(
                hours[serving_slice], counts[serving_slice], predictions
            ):
                expected[name, hour] = [version, count, prediction]
    rows = [
        list(row.values())
        for row in collect_dicts(inference.forecast_backfill_job(spark, data_dir))
    ]
    assert len(rows) == len(expected) > 0
    assert [row for row in rows if row[2:] != expected[row[0], row[1]]] == []


def test_approx_distinct_alerts(spark, data_dir):
    exact_counts = select(
        data_dir,
        "valid AS (FROM alert_events WHERE started_at IS NOT NULL AND region <> '')",
        "coalesce(region, '*'), count(*), count(DISTINCT (started_at, region)) FROM valid "
        "GROUP BY ROLLUP (region)",
    )
    actual = collect_by_key(
        ingestion.approx_distinct_alerts(spark, data_dir), "series_name"
    )
    assert len(actual) == len(exact_counts)
    for name, row_count, distinct_count in exact_counts:
        assert (
            1
            <= actual[name]["estimated_events"]
            <= actual[name]["row_count"]
            == row_count
        )
        assert actual[name]["estimated_events"] == approx(
            distinct_count, rel=0.03, abs=2
        )


def test_approx_latency_percentiles(spark, data_dir):
    duration_rows = select(
        data_dir,
        common_sql.REQUESTS,
        "url_path, requested_at::DATE, list(duration_s ORDER BY duration_s) FROM requests "
        "GROUP BY ALL",
    )
    durations = {(path, day): values for path, day, values in duration_rows}
    rows = collect_dicts(service.approx_latency_percentiles(spark, data_dir))
    assert len(rows) == len(durations)
    for row in rows:
        values = durations[row["url_path"], row["request_date"]]
        assert row["requests"] == len(values)
        for column, quantile in {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}.items():
            lower_index = max(math.floor((quantile - 0.002) * len(values)) - 1, 0)
            upper_index = min(
                math.ceil((quantile + 0.002) * len(values)), len(values) - 1
            )
            assert values[lower_index] <= row[column] <= values[upper_index]


def test_approx_active_clients(spark, data_dir):
    exact_counts = select(
        data_dir,
        f"{common_sql.REQUESTS}, limited AS (FROM requests SEMI JOIN attempts USING (request_id))",
        "grain, min(date_trunc(if(grain = 'hour', 'hour', 'day'), requested_at)), "
        "count(DISTINCT client_key) FROM limited, unnest(['hour', 'day', 'all']) grains(grain) "
        "GROUP BY grain, date_trunc(replace(grain, 'all', 'century'), requested_at)",
    )
    rows = collect_dicts(service.approx_active_clients(spark, data_dir))
    assert len(rows) == len(exact_counts)
    assert {
        (row["grain"], row["period_start"]): row["active_clients"] for row in rows
    } == {
        (grain, start): approx(n_clients, rel=0.05, abs=2)
        for grain, start, n_clients in exact_counts
    }


def test_approx_heavy_clients(spark, data_dir):
    client_counts_sql = "client_key, count(*) FROM requests GROUP BY 1"
    exact_counts = dict(select(data_dir, common_sql.REQUESTS, client_counts_sql))
    total_requests = sum(exact_counts.values())
    actual = collect_by_key(service.approx_heavy_clients(spark, data_dir), "client_key")
    assert {
        client
        for client, count in exact_counts.items()
        if count > 0.005 * total_requests
    } <= actual.keys()
    for client, row in actual.items():
        assert exact_counts[client] >= 0.0025 * total_requests
        assert row["estimated_requests"] == approx(
            exact_counts[client], abs=math.ceil(0.001 * total_requests)
        )
