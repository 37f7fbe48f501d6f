"""DuckDB SQL equivalents of the request scoring queries."""

from tocsin.queries.common_sql import (
    ERROR_METRICS,
    EVENTS,
    SCORED_REQUESTS,
    REQUEST_FEATURES,
)

BATCH_SCORING_JOB = f"""
WITH RECURSIVE {SCORED_REQUESTS}
SELECT scoring_id, item_no, region, model_name, model_version, prediction FROM outputs
"""

SCORING_REQUEST_VERDICTS = f"""
WITH RECURSIVE {SCORED_REQUESTS}
SELECT scoring_id, verdict, status_code,
    if(verdict = 'malformed', NULL, model_name) AS model_name,
    if(verdict = 'malformed', NULL, item_count) AS item_count
FROM answers
"""

SCORING_MISSING_FEATURES = f"""
WITH RECURSIVE {SCORED_REQUESTS}
SELECT scoring_id, item_no, model_name, model_version, missing_features
FROM items JOIN answers USING (scoring_id)
WHERE verdict = 'missing_features' AND len(missing_features) > 0
"""

SCORING_FEATURE_MEANS = f"""
WITH {REQUEST_FEATURES}
SELECT model_name, feature, count(value) AS n_values, count(*) - count(value) AS n_dropped,
    avg(value) AS mean_value
FROM sent_features GROUP BY ALL HAVING count(value) > 0
"""

SERVED_FORECAST_ACCURACY = f"""
WITH RECURSIVE {SCORED_REQUESTS}, {EVENTS}
SELECT model_name, model_version, count(*) AS forecasts, {ERROR_METRICS}
FROM (
    SELECT *, (
        SELECT count(*) FROM alerts
        WHERE alerts.region = outputs.region
          AND date_trunc('hour', started_at) = date_trunc('hour', received_at)
    ) AS alert_count
    FROM outputs WHERE is_batch AND region <> ''
)
GROUP BY ALL
"""
