"""DuckDB reference SQL for the exact (non-approximate) service queries."""

from tocsin.queries.common_sql import DECISIONS, FIRING_TICKS, REQUESTS, VERSIONS

BUCKETS = """
buckets AS (
    SELECT *, le::DOUBLE AS high, lag(le::DOUBLE, 1, 0) OVER (ORDER BY bucket_no) AS low
    FROM (
        SELECT unnest(range(1, 16))::INT AS bucket_no, unnest([
            '0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0',
            '2.5', '5.0', '7.5', '10.0', '+Inf'
        ]) AS le
    )
)"""

REQUEST_COUNTERS = f"""
WITH {REQUESTS}
SELECT http_method, url_path, status_code, hour_start, count(*) AS requests,
    sum(count(*)) OVER (PARTITION BY http_method, url_path, status_code ORDER BY hour_start)::BIGINT
        AS requests_total
FROM requests GROUP BY 1, 2, 3, 4
"""

REQUEST_RATE_BY_STATUS = f"""
WITH {REQUESTS},
windows AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 5 MINUTE))
        AS window_start
    FROM requests
)
SELECT window_start, status_code, count(request_id) AS requests,
    count(request_id) / 300 AS request_rate
FROM (SELECT * FROM windows, (SELECT DISTINCT status_code FROM requests))
LEFT JOIN requests USING (window_start, status_code) GROUP BY 1, 2
"""

PREDICTION_COUNTERS = f"""
WITH {REQUESTS}
SELECT model_name, window_start, sum(prediction_count)::BIGINT AS predictions,
    sum(sum(prediction_count)) OVER (PARTITION BY model_name ORDER BY window_start)::BIGINT
        AS predictions_total
FROM requests WHERE model_name IS NOT NULL AND prediction_count IS NOT NULL GROUP BY 1, 2
"""

VERSION_TRAFFIC = f"""
WITH {REQUESTS}, {VERSIONS}
SELECT r.model_name, coalesce(model_version, 'unknown') AS model_version, count(*) AS requests,
    sum(prediction_count)::BIGINT AS predictions, avg(duration_s) AS mean_duration_s,
    min(requested_at) AS first_request_at, max(requested_at) AS last_request_at
FROM requests r
LEFT JOIN intervals i ON r.model_name = i.model_name
    AND valid_from <= requested_at AND requested_at < coalesce(valid_to, 'infinity')
WHERE r.model_name IS NOT NULL AND prediction_count IS NOT NULL GROUP BY 1, 2
"""

LATENCY_HISTOGRAM = f"""
WITH {REQUESTS}, {BUCKETS}
SELECT http_method, url_path, bucket_no, le,
    count(*) FILTER (duration_s <= high) AS cumulative_count, sum(duration_s) AS duration_sum_s
FROM requests, buckets GROUP BY ALL
"""

LATENCY_PERCENTILES = f"""
WITH {REQUESTS}
SELECT http_method, url_path, n AS requests, error_rate,
    durations[1 + round_even(0.50::DOUBLE * (n - 1), 0)::BIGINT] AS p50_s,
    durations[1 + round_even(0.95::DOUBLE * (n - 1), 0)::BIGINT] AS p95_s,
    durations[1 + round_even(0.99::DOUBLE * (n - 1), 0)::BIGINT] AS p99_s
FROM (
    SELECT http_method, url_path, count(*) AS n, avg((status_code >= 400)::INT) AS error_rate,
        list(duration_s ORDER BY duration_s) AS durations
    FROM requests GROUP BY ALL
)
"""

SLO_REPORT = f"""
WITH {REQUESTS}
SELECT url_path, hour_start, n AS requests, failed, failed / n AS error_rate,
    durations[1 + round_even(0.95::DOUBLE * (n - 1), 0)::BIGINT] AS p95_s,
    p95_s <= 0.5 AS latency_ok, error_rate <= 0.01 AS errors_ok, latency_ok AND errors_ok AS passed,
    if(latency_ok, [], [printf('p95 latency %.3fs exceeds SLO 0.500s', p95_s)])
        || if(errors_ok, [], [printf('error rate %.3f exceeds SLO 0.010', error_rate)])
        || if(passed, ['All SLO targets met.'], []) AS messages
FROM (
    SELECT url_path, hour_start, count(*) AS n, count(*) FILTER (status_code >= 400) AS failed,
        list(duration_s ORDER BY duration_s) AS durations
    FROM requests GROUP BY ALL
)
"""

SERVICE_DASHBOARD = f"""
WITH {REQUESTS}, {BUCKETS},
histograms AS (
    SELECT tick, bucket_no, low, high, 0.95::DOUBLE * count(*) AS wanted,
        count(*) FILTER (bucket_no > 1 AND duration_s <= low) AS below,
        count(*) FILTER (duration_s <= high) AS reached
    FROM last_five_minutes, buckets WHERE request_id IS NOT NULL GROUP BY ALL
),
quantiles AS (
    SELECT tick, arg_min(
        if(bucket_no = 15, 10, low + (high - low) * (wanted - below) / (reached - below)), bucket_no
    ) AS p95_s
    FROM histograms WHERE reached >= wanted GROUP BY tick
)
SELECT tick, count(request_id) / 300 AS request_rate,
    coalesce(sum(prediction_count), 0)::BIGINT AS predictions,
    count(*) FILTER (status_code = 429) AS rejections,
    count(*) FILTER (status_code = 401) AS auth_failures, p95_s
FROM last_five_minutes LEFT JOIN quantiles USING (tick) GROUP BY ALL
"""

SERVICE_ALERT_EPISODES = f"""
WITH {REQUESTS}, {FIRING_TICKS}
SELECT rule, severity, min(tick) AS fired_at, max(tick) AS last_tick, count(*)::INT AS ticks
FROM (
    SELECT *, tick - to_minutes(row_number() OVER (PARTITION BY rule ORDER BY tick)) AS episode
    FROM firing
)
GROUP BY rule, severity, episode
"""

CLIENT_ACTIVITY = f"""
WITH {REQUESTS}
SELECT client_key, count(*) AS requests, count(*) FILTER (status_code = 429) AS rejections,
    count(*) FILTER (status_code = 401) AS auth_failures,
    coalesce(sum(prediction_count), 0)::BIGINT AS predictions,
    min(requested_at) AS first_request_at, max(requested_at) AS last_request_at
FROM requests GROUP BY client_key
"""

TRAILING_REQUEST_COUNTS = f"""
WITH {REQUESTS}
SELECT request_id, client_key, count(*) OVER (
    PARTITION BY client_key ORDER BY micros RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
) AS attempts
FROM attempts
"""

RATE_LIMIT_DECISIONS = f"""
WITH RECURSIVE {REQUESTS}, limits AS (SELECT 60 AS max_requests), {DECISIONS}
SELECT request_id, client_key, len(slots) < 60 AS allowed,
    if(allowed, 59 - len(slots), 0)::INT AS remaining,
    if(allowed, 0, (60000000 - (micros - slots[1])) // 1000000 + 1)::INT AS retry_after_seconds
FROM decisions
"""

RATE_LIMIT_SIZING = f"""
WITH RECURSIVE {REQUESTS}, limits AS (SELECT unnest([30, 60, 120]) AS max_requests), {DECISIONS}
SELECT max_requests, count(*) AS requests, count(*) FILTER (len(slots) >= max_requests) AS denied,
    count(DISTINCT client_key) FILTER (len(slots) >= max_requests) AS clients_denied
FROM decisions GROUP BY max_requests
"""

RATE_LIMIT_AUDIT = f"""
WITH {REQUESTS}
SELECT hour_start, count(*) AS requests, count(*) FILTER (status_code = 429) AS refused,
    count(*) FILTER (NOT allowed) AS over_limit,
    count(*) FILTER (NOT allowed AND status_code <> 429) AS let_through,
    count(*) FILTER (allowed AND status_code = 429) AS wrongly_refused
FROM requests JOIN ({RATE_LIMIT_DECISIONS}) USING (request_id) GROUP BY hour_start
"""
