"""DuckDB SQL equivalents of the forecasting queries that have a closed-form solution."""

from tocsin.queries.common_sql import ARCHIVE_FEATURES, ERROR_METRICS

SEASONAL_NAIVE_HOLDOUT = f"""
WITH {ARCHIVE_FEATURES}
SELECT series_name, n_train, n_test, {ERROR_METRICS}
FROM (SELECT *, alert_count_lag_24 AS prediction FROM split_series)
WHERE is_test AND n_train >= 24 GROUP BY ALL
"""

SEASONAL_NAIVE_FORECAST = f"""
WITH {ARCHIVE_FEATURES}
SELECT series_name, (row_no + 24 - n_train - n_test)::INT AS step,
    last_hour + to_hours(step) AS hour_start, alert_count::DOUBLE AS prediction
FROM (SELECT *, max(hour_start) OVER (PARTITION BY series_name) AS last_hour FROM split_series)
WHERE step >= 1 AND n_train + n_test >= 24
"""

AR1_HOLDOUT = f"""
WITH {ARCHIVE_FEATURES},
fits AS (
    SELECT series_name, arg_max(alert_count, row_no) AS last_count,
        coalesce(sum(alert_count * alert_count_lag_1)
                 / nullif(sum(pow(alert_count_lag_1, 2)), 0), 0) AS phi
    FROM split_series WHERE NOT is_test GROUP BY ALL
)
SELECT series_name, n_train, n_test, phi, {ERROR_METRICS}
FROM (
    SELECT *, last_count * pow(phi, row_no - n_train) AS prediction
    FROM split_series JOIN fits USING (series_name) WHERE is_test AND n_train >= 3
)
GROUP BY ALL
"""

EVALUATION_REPORT_MARKDOWN = f"""
SELECT series_name,
    if(series_name = '*', 'Global Baselines', 'Regional seasonal_naive (Holdout)') AS section,
    row_number() OVER (PARTITION BY section ORDER BY series_name)::INT AS row_no, mae, rmse, mape,
    printf('| %s | %.3f | %.3f | %.3f |',
           if(series_name = '*', 'seasonal_naive', series_name), mae, rmse, mape) AS line_text
FROM ({SEASONAL_NAIVE_HOLDOUT})
"""
