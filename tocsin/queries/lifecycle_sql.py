"""DuckDB SQL equivalents of the registry and monitoring queries."""

from tocsin.queries.common_sql import (
    ARCHIVE_FEATURES,
    METRIC_CHANGES,
    MODEL_OUTPUTS,
    REQUESTS,
    VERSIONS,
)

ALL_METRIC_CHANGES = (
    f"{VERSIONS}, candidates AS (SELECT * FROM scored), {METRIC_CHANGES}"
)

REGISTRY_VERSIONS = f"""
WITH {VERSIONS}
SELECT model_name, model_version,
    row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC)::INT AS recency,
    created_at, feature_columns, mae, rmse, mape,
    CASE WHEN json_type(run_info, '$.tuned') = 'BOOLEAN'
         THEN (run_info ->> '$.tuned') = 'true' END AS tuned
FROM versions WHERE metrics IS NOT NULL
"""

REGISTRY_SERVING_STATUS = f"""
WITH {VERSIONS},
names AS (SELECT model_name FROM versions UNION SELECT model_name FROM pointers),
listings AS (
    SELECT model_name, list(model_version ORDER BY model_version DESC) AS listed
    FROM versions WHERE metrics IS NOT NULL GROUP BY ALL
)
SELECT model_name, model_version AS pointed_version,
    CASE WHEN model_version IS NULL THEN 'no_pointer' WHEN loads IS NULL THEN 'missing_version'
         WHEN NOT loads THEN 'incomplete' ELSE 'ok' END AS load_status,
    coalesce(len(listed), 0) AS listed_versions,
    listed[1] AS newest_version, listed[2] AS previous_version
FROM names
LEFT JOIN pointers USING (model_name)
LEFT JOIN versions USING (model_name, model_version)
LEFT JOIN listings USING (model_name)
"""

SERVING_MODEL_METADATA = f"""
WITH {VERSIONS}
SELECT model_name, model_version, promoted_at, origin, feature_columns, mae, rmse, mape, run_info
FROM intervals
JOIN model_promotions USING (promotion_id, model_name, model_version)
JOIN versions USING (model_name, model_version)
WHERE valid_to IS NULL AND loads
"""

REGISTRY_POINTER_HISTORY = f"""
WITH {VERSIONS}
SELECT *, coalesce(model_version < replaced_version, false) AS is_rollback FROM intervals
"""

METRIC_DEGRADATION_ALERTS = f"""
WITH {ALL_METRIC_CHANGES}
SELECT model_name, metric, model_version AS current_version, previous_version, previous_value,
    current_value, relative_change, 0.15::DOUBLE AS threshold, message
FROM paired JOIN degraded USING (model_name, model_version) WHERE is_last
"""

MONITORING_JOB = f"""
WITH {ALL_METRIC_CHANGES}
SELECT model_name, model_version, previous_version, mae, rmse, mape, alerts FROM checked
"""

ROLLBACK_JOB = f"""
WITH {VERSIONS}, candidates AS (SELECT * FROM scored WHERE loads), {METRIC_CHANGES}
SELECT model_name, model_version AS pointed_version, previous_version,
    coalesce(len(alerts) > 0 AND previous[1] < mae, false) AS rolled_back,
    if(rolled_back, previous_version, model_version) AS serving_version
FROM pointers LEFT JOIN checked USING (model_name, model_version)
"""

REGISTRY_AB_COMPARISON = f"""
WITH {ALL_METRIC_CHANGES}
SELECT model_name, model_name || '@' || model_version AS label_a,
    model_name || '@' || previous_version AS label_b, mae AS mae_a, previous[1] AS mae_b,
    CASE WHEN mae_a < mae_b THEN label_a WHEN mae_b < mae_a THEN label_b ELSE 'tie' END AS winner,
    mae_b - mae_a AS delta, if(mae_b = 0, delta, delta / mae_b) AS relative_delta
FROM paired WHERE previous_version IS NOT NULL
"""

HOLDOUT_AB_COMPARISON = f"""
WITH RECURSIVE {ARCHIVE_FEATURES}, {VERSIONS},
contenders AS (
    SELECT model_name, model_version,
        row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC) AS recency
    FROM versions WHERE loads QUALIFY recency <= 2
),
inputs AS (
    SELECT model_name || recency || hour_start AS input_id, contenders.*, alert_count,
        MAP {{
            'hour': hour, 'day_of_week': day_of_week, 'is_weekend': is_weekend,
            'alert_count_lag_1': alert_count_lag_1, 'alert_count_lag_24': alert_count_lag_24
        }} AS features
    FROM split_features JOIN contenders
        ON model_name = 'boosted_' || if(series_name = '*', 'global', series_name)
    WHERE is_test
),
{MODEL_OUTPUTS},
sides AS (
    SELECT model_name, model_version, recency, round(avg(abs(alert_count - prediction)), 11) AS mae
    FROM outputs GROUP BY ALL
)
SELECT model_name, a.model_version AS version_a, b.model_version AS version_b,
    a.mae AS mae_a, b.mae AS mae_b,
    CASE WHEN mae_a < mae_b THEN 'model_a' WHEN mae_b < mae_a THEN 'model_b' ELSE 'tie' END winner,
    mae_b - mae_a AS delta, if(mae_b = 0, delta, delta / mae_b) AS relative_delta
FROM sides a JOIN sides b USING (model_name) WHERE a.recency = 1 AND b.recency = 2
"""

RELEASE_CHECK_JOB = f"""
WITH {VERSIONS}, {REQUESTS},
observed AS (
    SELECT promotion_id, i.model_version, coalesce(loads, false) AS model_loads,
        count(*) FILTER (url_path = '/health' AND status_code <> 200) AS health_failures,
        count(*) FILTER (is_forecast) AS n,
        count(*) FILTER (is_forecast AND status_code >= 400) AS failed,
        list(duration_s ORDER BY duration_s) FILTER (is_forecast) AS durations
    FROM intervals i
    LEFT JOIN versions USING (model_name, model_version)
    LEFT JOIN (
        SELECT *, url_path IN ('/v1/predict', '/v1/predict/batch') AS is_forecast FROM requests
    ) ON valid_from <= requested_at AND requested_at < coalesce(valid_to, 'infinity')
    WHERE i.model_name = 'boosted_global' GROUP BY ALL
)
SELECT promotion_id, model_version, model_loads, health_failures, n AS requests,
    if(n = 0, 0, failed / n) AS error_rate,
    if(n = 0, 0, durations[1 + round_even(0.95::DOUBLE * (n - 1), 0)::BIGINT]) AS p95_s,
    CASE WHEN NOT model_loads OR health_failures > 0 OR p95_s > 0.5 OR error_rate > 0.01
         THEN 'failed' WHEN n = 0 THEN 'untested' ELSE 'passed' END AS verdict
FROM observed
"""
