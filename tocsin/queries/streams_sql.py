"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from tocsin.queries.common_sql import (
    CALENDAR,
    DRIFT,
    EVENTS,
    FEED,
    FIRING_TICKS,
    REQUESTS,
    SCORED_REQUESTS,
    SERIES,
)
from tocsin.queries.data_drift_sql import LATEST_STATS
from tocsin.queries.lifecycle_sql import ALL_METRIC_CHANGES
from tocsin.queries.service_sql import BUCKETS, RATE_LIMIT_DECISIONS

STREAM_FEED_INGEST = f"WITH {FEED} SELECT DISTINCT started_at, region FROM feed_alerts"

STREAM_EVENT_DEDUP = """
SELECT started_at, region, loaded_at, source_type
FROM alert_events WHERE started_at IS NOT NULL AND region <> ''
QUALIFY row_number() OVER (PARTITION BY started_at, region ORDER BY loaded_at, source_type) = 1
"""

STREAM_HOURLY_COUNTS = """
SELECT region, hour_start,
    count(DISTINCT started_at) FILTER (loaded_at < hour_start + INTERVAL 2 HOUR) AS alert_count,
    count(*) FILTER (loaded_at >= hour_start + INTERVAL 2 HOUR) AS late_rows
FROM (SELECT *, date_trunc('hour', started_at) AS hour_start FROM alert_events)
WHERE started_at IS NOT NULL AND region <> '' GROUP BY ALL
"""

STREAM_REGIONAL_FEATURES = f"""
WITH {EVENTS}, {SERIES}
SELECT region, hour_start, n AS alert_count, {CALENDAR},
    coalesce(lag_1, 0) AS alert_count_lag_1, coalesce(lag_24, 0) AS alert_count_lag_24
FROM busy
LEFT JOIN (SELECT region, hour_start + INTERVAL 1 HOUR AS hour_start, n AS lag_1 FROM busy)
    USING (region, hour_start)
LEFT JOIN (SELECT region, hour_start + INTERVAL 24 HOUR AS hour_start, n AS lag_24 FROM busy)
    USING (region, hour_start)
"""

STREAM_COUNT_DRIFT = f"""
WITH {EVENTS}, {LATEST_STATS},
days AS (
    SELECT region, started_at::DATE AS event_date, count(*) / 24 AS observed_mean
    FROM alerts GROUP BY ALL
)
SELECT days.*, stats.alert_count AS reference_mean, {DRIFT} AS relative_change
FROM days JOIN newest_stats ON region = series_name WHERE relative_change > 0.25
"""

STREAM_SCORING = f"""
WITH RECURSIVE {SCORED_REQUESTS}
SELECT scoring_id, status_code, if(verdict = 'ok', model_version, NULL) AS model_version,
    predictions
FROM answers LEFT JOIN (
    SELECT scoring_id, list(prediction ORDER BY item_no) AS predictions FROM outputs GROUP BY ALL
) USING (scoring_id)
"""

STREAM_DEGRADATION_MONITOR = f"""
WITH {ALL_METRIC_CHANGES}
SELECT model_name, model_version AS current_version, previous_version, degraded_metrics
FROM checked WHERE is_last
"""

STREAM_REQUEST_RATE = f"""
WITH {REQUESTS}
SELECT window_start, http_method, url_path, status_code, count(*) AS requests,
    count(*) / 300 AS request_rate, avg(duration_s) AS mean_duration_s
FROM requests GROUP BY 1, 2, 3, 4
"""

STREAM_ALERT_RULES = f"WITH {REQUESTS}, {FIRING_TICKS} SELECT * FROM firing"

STREAM_RATE_LIMIT = RATE_LIMIT_DECISIONS

STREAM_LATENCY_HISTOGRAM = f"""
WITH {REQUESTS}, {BUCKETS},
histograms AS (
    SELECT window_start, http_method, url_path, bucket_no, low, high, count(*) AS n,
        0.95::DOUBLE * count(*) AS wanted,
        count(*) FILTER (bucket_no > 1 AND duration_s <= low) AS below,
        count(*) FILTER (duration_s <= high) AS reached
    FROM requests, buckets GROUP BY ALL
)
SELECT window_start, http_method, url_path, n AS requests,
    list(reached ORDER BY bucket_no) AS cumulative_counts,
    arg_min(
        if(bucket_no = 15, 10, low + (high - low) * (wanted - below) / (reached - below)), bucket_no
    ) FILTER (reached >= wanted) AS p95_s
FROM histograms GROUP BY ALL
"""
