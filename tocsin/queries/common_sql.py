"""DuckDB common table expressions shared by the reference SQL queries.

The reference queries favor clarity and correctness over scalability, and assume a UTC session.
"""

EVENTS = """
alerts AS (
    SELECT DISTINCT started_at, region FROM alert_events
    WHERE started_at IS NOT NULL AND region <> ''
)"""

# Requires a preceding `alerts` CTE.
SERIES = """
busy AS (
    SELECT region, date_trunc('hour', started_at) AS hour_start, count(*) AS n
    FROM alerts GROUP BY ALL
),
axis AS (
    SELECT DISTINCT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
        AS hour_start
    FROM busy GROUP BY region
),
regional AS (
    SELECT region, hour_start, coalesce(n, 0) AS alert_count
    FROM (SELECT * FROM (SELECT DISTINCT region FROM busy), axis)
    LEFT JOIN busy USING (region, hour_start)
),
overall AS (
    SELECT hour_start, coalesce(sum(n), 0)::BIGINT AS alert_count
    FROM (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
            AS hour_start
        FROM busy
    )
    LEFT JOIN busy USING (hour_start) GROUP BY ALL
),
series AS (SELECT '*' AS series_name, * FROM overall UNION ALL SELECT * FROM regional)"""

CALENDAR = """
    hour(hour_start AT TIME ZONE 'Europe/Kyiv')::INT AS hour,
    (isodow(hour_start AT TIME ZONE 'Europe/Kyiv') - 1)::INT AS day_of_week,
    (isodow(hour_start AT TIME ZONE 'Europe/Kyiv') >= 6)::INT AS is_weekend"""

_SPLIT = """
    row_number() OVER (PARTITION BY series_name ORDER BY hour_start) AS row_no,
    count(*) OVER (PARTITION BY series_name) * 4 // 5 AS n_train,
    count(*) OVER (PARTITION BY series_name) - n_train AS n_test,
    row_no > n_train AS is_test"""

# Must follow SERIES.
FEATURES = f"""
lagged AS (
    SELECT *, {CALENDAR},
        lag(alert_count, 1) OVER timeline AS alert_count_lag_1,
        lag(alert_count, 24) OVER timeline AS alert_count_lag_24
    FROM series WINDOW timeline AS (PARTITION BY series_name ORDER BY hour_start)
),
features AS (SELECT * FROM lagged WHERE alert_count_lag_24 IS NOT NULL),
split_series AS (SELECT *, {_SPLIT} FROM lagged),
split_features AS (SELECT *, {_SPLIT} FROM features)"""

ARCHIVE_FEATURES = f"{EVENTS}, {SERIES}, {FEATURES}"

ERROR_METRICS = """
    avg(abs(alert_count - prediction)) AS mae,
    sqrt(avg(pow(alert_count - prediction, 2))) AS rmse,
    100 * avg(abs(alert_count - prediction) / greatest(alert_count, 1)) AS mape"""

DRIFT = """
    CASE WHEN reference_mean = 0 THEN observed_mean
         ELSE (observed_mean - reference_mean) / abs(reference_mean) END"""

_RFC_3339 = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"

CSV_ROWS = rf"""
csv_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM alert_csv_lines
),
csv_headers AS (
    SELECT file_id, source_type, len(fields) AS width,
        list_position(fields, if(source_type = 'local_csv', 'timestamp', 'began')) AS time_at,
        list_position(fields, if(source_type = 'local_csv', 'region', 'area')) AS region_at
    FROM csv_lines WHERE line_no = 1
),
csv_fields AS (
    SELECT file_id, line_no, source_type,
        coalesce(len(fields) = width, false) AS well_formed,
        CASE WHEN well_formed THEN fields[time_at] END AS time_text,
        CASE WHEN well_formed THEN fields[region_at] END AS region,
        CASE WHEN strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_text
             THEN try_cast(time_text AS TIMESTAMP) END AS wall
    FROM csv_lines JOIN csv_headers USING (file_id, source_type)
    WHERE line_no > 1 AND line_text <> ''
),
csv_rows AS (
    SELECT *,
        CASE WHEN source_type = 'local_csv' THEN if(len(instants) = 1, instants[1], NULL)
             WHEN regexp_full_match(time_text, '{_RFC_3339}')
             THEN try_cast(time_text AS TIMESTAMPTZ) END AS started_at
    FROM (
        SELECT *, [
            t FOR t IN [wall - INTERVAL 2 HOUR, wall - INTERVAL 3 HOUR]::TIMESTAMPTZ[]
            IF t AT TIME ZONE 'Europe/Kyiv' = wall
        ] AS instants
        FROM csv_fields
    )
),
csv_alerts AS (SELECT * FROM csv_rows WHERE started_at IS NOT NULL AND region <> '')"""

FEED = f"""
documents AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END::JSON AS document
    FROM (SELECT DISTINCT * FROM feed_payloads)
),
payloads AS (
    SELECT *,
        CASE WHEN json_type(document) = 'ARRAY' THEN 'list'
             WHEN json_type(document, '$.alerts') = 'ARRAY' THEN 'alerts'
             WHEN json_type(document, '$.data') = 'ARRAY' THEN 'data'
             WHEN json_type(document, '$.items') = 'ARRAY' THEN 'items' END AS envelope,
        json_extract(if(envelope = 'list', document, json_extract(document, envelope)), '$[*]')
            AS entries
    FROM documents
),
records AS (
    SELECT payload_id, entry_no::INT AS entry_no, envelope,
        (entry ->> 'id')::BIGINT AS alert_id,
        entry ->> 'location_title' AS location_title,
        entry ->> 'location_type' AS location_type,
        entry ->> 'location_oblast' AS location_oblast,
        entry ->> 'started_at' AS started_at,
        entry ->> 'finished_at' AS finished_at,
        entry ->> 'alert_type' AS alert_type
    FROM (
        SELECT payload_id, envelope, unnest(entries) AS entry, unnest(range(len(entries))) entry_no
        FROM payloads
    )
    WHERE json_type(entry) = 'OBJECT'
),
kept AS (
    SELECT payload_id, entry_no,
        CASE WHEN regexp_full_match(r.started_at, '{_RFC_3339}')
             THEN try_cast(r.started_at AS TIMESTAMPTZ) END AS started_at,
        coalesce(nullif(location_oblast, ''), location_title) AS region
    FROM records r WHERE alert_type = 'air_raid' AND r.started_at <> '' AND region <> ''
),
verdicts AS (
    SELECT payload_id, fetched_at, endpoint, region_uid,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'fetch_failed'
             WHEN document IS NULL THEN 'invalid_json'
             WHEN envelope IS NULL THEN 'unsupported'
             WHEN n_kept IS NULL THEN 'no_records'
             WHEN n_timed < n_kept THEN 'bad_timestamp'
             ELSE 'ok' END AS verdict,
        if(envelope IS NULL, NULL, coalesce(n_records, 0))::INT AS records,
        if(envelope IS NULL, NULL, coalesce(n_kept, 0))::INT AS kept_records
    FROM payloads
    LEFT JOIN (SELECT payload_id, count(*) n_records FROM records GROUP BY 1) USING (payload_id)
    LEFT JOIN (SELECT payload_id, count(*) n_kept, count(started_at) n_timed FROM kept GROUP BY 1)
        USING (payload_id)
),
feed_alerts AS (SELECT * FROM kept JOIN verdicts USING (payload_id) WHERE verdict = 'ok')"""

VERSIONS = """
versions AS (
    SELECT *, feature_columns IS NOT NULL AND artifact IS NOT NULL AS loads,
        coalesce(metrics.best_mae, metrics.mae) AS mae,
        if(metrics.best_mae IS NULL, metrics.rmse, coalesce(metrics.best_rmse, metrics.best_mae))
            AS rmse,
        if(metrics.best_mae IS NULL, metrics.mape, coalesce(metrics.best_mape, 0)) AS mape
    FROM model_versions
),
scored AS (SELECT * FROM versions WHERE mae + rmse + mape IS NOT NULL),
intervals AS (
    SELECT promotion_id, model_name, model_version, promoted_at AS valid_from,
        lead(promoted_at) OVER timeline AS valid_to,
        lag(model_version) OVER timeline AS replaced_version
    FROM model_promotions
    WINDOW timeline AS (PARTITION BY model_name ORDER BY promoted_at, promotion_id)
),
pointers AS (SELECT model_name, model_version FROM intervals WHERE valid_to IS NULL)"""

# Requires a preceding `candidates` CTE with the scored versions to compare.
METRIC_CHANGES = """
paired AS (
    SELECT model_name, model_version, mae, rmse, mape,
        lag(model_version) OVER timeline AS previous_version,
        lag([mae, rmse, mape]) OVER timeline AS previous,
        lead(model_version) OVER timeline IS NULL AS is_last
    FROM candidates WINDOW timeline AS (PARTITION BY model_name ORDER BY model_version)
),
degraded AS (
    SELECT *,
        if(previous_value = 0, current_value,
           (current_value - previous_value) / abs(previous_value)) AS relative_change,
        printf('%s degraded: %.4f -> %.4f (+%.1f%%)',
               upper(metric), previous_value, current_value, relative_change * 100) AS message
    FROM (
        SELECT model_name, model_version, unnest([1, 2, 3]) AS place,
            unnest(['mae', 'rmse', 'mape']) AS metric, unnest(previous) AS previous_value,
            unnest([mae, rmse, mape]) AS current_value
        FROM paired
    )
    WHERE relative_change > 0.15
),
checked AS (
    SELECT paired.*, coalesce(names, []) AS degraded_metrics, coalesce(messages, []) AS alerts
    FROM paired LEFT JOIN (
        SELECT model_name, model_version,
            list(metric ORDER BY place) AS names, list(message ORDER BY place) AS messages
        FROM degraded GROUP BY ALL
    ) USING (model_name, model_version)
)"""

# Must follow VERSIONS and an `inputs` CTE with an `input_id`, a version, and a `features` map.
# Requires WITH RECURSIVE.
MODEL_OUTPUTS = """
nodes AS (
    SELECT model_name, model_version, tree_no,
        unnest(range(len(tree))) AS node_no, unnest(tree, recursive := true)
    FROM (
        SELECT model_name, model_version,
            unnest(artifact.trees) AS tree, unnest(range(len(artifact.trees))) AS tree_no
        FROM versions
    )
),
walk AS (
    SELECT input_id, features, nodes.*
    FROM inputs JOIN nodes USING (model_name, model_version) WHERE node_no = 0
    UNION ALL
    SELECT input_id, features, n.*
    FROM walk w JOIN nodes n
      ON (n.model_name, n.model_version, n.tree_no) = (w.model_name, w.model_version, w.tree_no)
     AND n.node_no = if(w.features[w.feature] < w.threshold, w.lt_node, w.ge_node)
    WHERE w.feature IS NOT NULL
),
outputs AS (
    SELECT inputs.*, base_score + leaves AS prediction
    FROM inputs
    JOIN (SELECT model_name, model_version, artifact.base_score FROM versions)
        USING (model_name, model_version)
    JOIN (SELECT input_id, sum(leaf) AS leaves FROM walk WHERE feature IS NULL GROUP BY 1)
        USING (input_id)
)"""

REQUEST_FEATURES = """
bodies AS (
    SELECT scoring_id, received_at, is_batch,
        CASE WHEN json_valid(body) THEN body END::JSON AS document,
        coalesce(nullif(document ->> '$.model_name', ''), 'boosted_global') AS model_name,
        CASE WHEN is_batch THEN json_extract(document, '$.items[*]') ELSE [document] END AS items
    FROM (SELECT DISTINCT * FROM scoring_requests)
),
sent_items AS (
    SELECT scoring_id, model_name, unnest(range(len(items)))::INT AS item_no, unnest(items) AS item
    FROM bodies
),
sent_features AS (
    SELECT scoring_id, model_name, item_no, feature, if(isfinite(number), number, NULL) AS value
    FROM (
        SELECT *, try_cast(item ->> ('$.features."' || feature || '"') AS DOUBLE) AS number
        FROM (SELECT *, unnest(json_keys(item, '$.features')) AS feature FROM sent_items)
    )
)"""

# Must follow VERSIONS and REQUEST_FEATURES.
RESPONSES = """
resolved AS (
    SELECT b.*, v.model_version, v.feature_columns
    FROM bodies b
    LEFT JOIN intervals i ON b.model_name = i.model_name
        AND valid_from <= received_at AND received_at < coalesce(valid_to, 'infinity')
    LEFT JOIN versions v ON v.model_name = i.model_name AND v.model_version = i.model_version
        AND loads
),
items AS (
    SELECT scoring_id, item_no, if(is_batch, json_extract(item, '$.region'), NULL) AS sent_label,
        sent_label ->> '$' AS region, map(names, numbers) AS features,
        coalesce(json_type(item, '$.features') = 'OBJECT', false)
            AND coalesce(json_type(sent_label), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(all_numbers, true) AS is_valid,
        [name FOR name IN feature_columns IF NOT list_contains(coalesce(names, []), name)]
            AS missing_features
    FROM sent_items
    JOIN (SELECT scoring_id, is_batch, feature_columns FROM resolved) USING (scoring_id)
    LEFT JOIN (
        SELECT scoring_id, item_no, bool_and(value IS NOT NULL) AS all_numbers,
            list(feature ORDER BY feature) AS names, list(value ORDER BY feature) AS numbers
        FROM sent_features GROUP BY ALL
    ) USING (scoring_id, item_no)
),
answers AS (
    SELECT scoring_id, received_at, is_batch, model_name, model_version, item_count,
        CASE WHEN all_valid IS NOT TRUE
               OR json_type(document, '$.model_name') NOT IN ('VARCHAR', 'NULL') THEN 'malformed'
             WHEN model_version IS NULL THEN 'model_not_found'
             WHEN any_missing THEN 'missing_features'
             ELSE 'ok' END AS verdict,
        CASE verdict WHEN 'ok' THEN 200 WHEN 'model_not_found' THEN 404 ELSE 422 END AS status_code
    FROM resolved LEFT JOIN (
        SELECT scoring_id, count(*)::INT AS item_count, bool_and(is_valid) AS all_valid,
            bool_or(len(missing_features) > 0) AS any_missing
        FROM items GROUP BY ALL
    ) USING (scoring_id)
)"""

SCORED_REQUESTS = f"""
{VERSIONS}, {REQUEST_FEATURES}, {RESPONSES},
inputs AS (
    SELECT [scoring_id, item_no] AS input_id, *
    FROM items JOIN answers USING (scoring_id) WHERE verdict = 'ok'
),
{MODEL_OUTPUTS}"""

REQUESTS = """
requests AS (
    SELECT DISTINCT *,
        CASE WHEN forwarded_for <> '' THEN trim(split_part(forwarded_for, ',', 1), ' ' || chr(9))
             ELSE coalesce(nullif(client_host, ''), 'unknown') END AS client_key,
        date_trunc('hour', requested_at) AS hour_start,
        time_bucket(INTERVAL 5 MINUTE, requested_at) AS window_start
    FROM request_log
),
attempts AS (
    SELECT request_id, client_key, epoch_us(requested_at) AS micros
    FROM requests WHERE url_path NOT IN ('/health', '/metrics') AND status_code <> 401
),
ticks AS (
    SELECT unnest(generate_series(
        date_trunc('minute', min(requested_at)), max(requested_at), INTERVAL 1 MINUTE
    )) + INTERVAL 1 MINUTE AS tick
    FROM requests
),
last_five_minutes AS (
    SELECT * FROM ticks
    LEFT JOIN requests ON requested_at >= tick - INTERVAL 5 MINUTE AND requested_at < tick
)"""

# Must follow REQUESTS.
FIRING_TICKS = """
conditions AS (
    SELECT tick, unnest([
        {rule: 'rate_limit_rejections', hold: 5, met: count(*) FILTER (status_code = 429) > 10},
        {rule: 'auth_failures', hold: 5, met: count(*) FILTER (status_code = 401) > 5},
        {rule: 'latency_p95', hold: 10,
         met: count(*) FILTER (duration_s > 1) * 20 > count(request_id)}
    ], recursive := true)
    FROM last_five_minutes GROUP BY tick
    UNION ALL
    SELECT tick, 'no_predictions', 60, coalesce(requested_at < tick - INTERVAL 1 HOUR, true)
    FROM ticks ASOF LEFT JOIN (SELECT * FROM requests WHERE prediction_count IS NOT NULL)
        ON tick > requested_at
),
firing AS (
    SELECT rule, tick, if(rule = 'no_predictions', 'info', 'warning') AS severity
    FROM conditions
    WINDOW timeline AS (PARTITION BY rule ORDER BY tick)
    QUALIFY tick - to_minutes(hold) > coalesce(
        max(tick) FILTER (NOT met) OVER timeline, min(tick) OVER timeline - INTERVAL 1 MINUTE)
)"""

# Must follow REQUESTS and a `limits` CTE. Requires WITH RECURSIVE: one iteration per request.
DECISIONS = """
queue AS (
    SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY micros, request_id) AS turn
    FROM attempts
),
decisions AS (
    SELECT max_requests, queue.*, []::BIGINT[] AS slots FROM limits, queue WHERE turn = 1
    UNION ALL
    SELECT max_requests, q.*, [
        t FOR t IN if(len(slots) < max_requests, list_append(slots, d.micros), slots)
        IF q.micros - t < 60000000
    ]
    FROM decisions d JOIN queue q ON q.client_key = d.client_key AND q.turn = d.turn + 1
)"""
