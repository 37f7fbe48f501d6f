"""DuckDB SQL equivalents of the ingestion queries."""

from tocsin.queries.common_sql import CSV_ROWS, EVENTS, FEED

LOCAL_CSV_INGEST = f"""
WITH {CSV_ROWS}
SELECT started_at, region, count(*) AS copies
FROM csv_alerts WHERE source_type = 'local_csv' GROUP BY ALL
"""

REMOTE_CSV_INGEST = f"""
WITH {CSV_ROWS}
SELECT started_at, region,
    strftime(reading, '%Y-%m-%d %H:%M:%S')
        || printf('+%02d:00', date_diff('hour', started_at::TIMESTAMP, reading)) AS local_time,
    count(*) AS copies
FROM (SELECT *, started_at AT TIME ZONE 'Europe/Kyiv' AS reading FROM csv_alerts)
WHERE source_type = 'remote_csv' GROUP BY ALL
"""

_LOOSE_TIME = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?"

MIXED_TIME_CSV_INGEST = rf"""
WITH {CSV_ROWS},
any_headers AS (
    SELECT file_id, len(fields) AS width,
        coalesce(list_position(fields, 'timestamp'), list_position(fields, 'began')) AS time_at,
        coalesce(list_position(fields, 'region'), list_position(fields, 'area')) AS region_at
    FROM csv_lines WHERE line_no = 1
),
readings AS (
    SELECT fields[time_at] AS written, fields[region_at] AS region,
        CASE WHEN regexp_full_match(written, '{_LOOSE_TIME}')
             THEN try_cast(written AS TIMESTAMP) END AS wall,
        CASE WHEN regexp_full_match(written, '{_LOOSE_TIME}(Z|[+-]\d\d:\d\d)')
             THEN try_cast(written AS TIMESTAMPTZ) END AS zoned
    FROM csv_lines JOIN any_headers USING (file_id) WHERE line_no > 1 AND len(fields) = width
),
localized AS (
    SELECT *, [
        t FOR t IN [wall - INTERVAL 2 HOUR, wall - INTERVAL 3 HOUR]::TIMESTAMPTZ[]
        IF t AT TIME ZONE 'Europe/Kyiv' = wall
    ] AS instants
    FROM readings
)
SELECT if(len(instants) = 1, instants[1], zoned) AS started_at, region,
    count(wall) AS wall_lines, count(zoned) AS zoned_lines
FROM localized WHERE started_at IS NOT NULL AND region <> '' GROUP BY ALL
"""

CSV_FILE_VERDICTS = f"""
WITH {CSV_ROWS},
faults AS (
    SELECT file_id, time_at, region_at, count(line_no) AS data_lines,
        count(*) FILTER (NOT well_formed) AS malformed,
        count(*) FILTER (time_text <> '' AND wall IS NULL) AS bad_times,
        count(*) FILTER (time_text = '' OR region = '') AS blanks,
        count(*) FILTER (copies > 1) AS repeats,
        count(*) FILTER (started_at IS NULL) AS clock_faults
    FROM csv_headers LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY file_id, time_text, region) AS copies FROM csv_rows
    ) USING (file_id, source_type)
    WHERE source_type = 'local_csv' GROUP BY ALL
)
SELECT file_id, data_lines,
    CASE WHEN malformed > 0 THEN 'malformed' WHEN time_at IS NULL THEN 'no_time_column'
         WHEN bad_times > 0 THEN 'bad_timestamp' WHEN data_lines = 0 THEN 'empty'
         WHEN region_at IS NULL THEN 'no_region_column' WHEN blanks > 0 THEN 'nulls'
         WHEN repeats > 0 THEN 'duplicates' WHEN clock_faults > 0 THEN 'clock_fault'
         ELSE 'ok' END AS verdict,
    CASE verdict WHEN 'malformed' THEN malformed WHEN 'bad_timestamp' THEN bad_times
         WHEN 'nulls' THEN blanks WHEN 'duplicates' THEN repeats
         WHEN 'clock_fault' THEN clock_faults ELSE 0 END AS offending_lines
FROM faults
"""

LOCALIZE_WALL_TIMES = f"""
WITH {CSV_ROWS}
SELECT file_id, line_no, time_text AS wall_time,
    ['nonexistent', 'ok', 'ambiguous'][len(instants) + 1] AS clock_status, started_at,
    date_diff('minute', started_at::TIMESTAMP, wall)::INT AS utc_offset_minutes
FROM csv_rows WHERE source_type = 'local_csv' AND wall IS NOT NULL
"""

FEED_RECORDS = f"WITH {FEED} SELECT * FROM records"

FEED_PAYLOAD_VERDICTS = f"""
WITH {FEED} SELECT payload_id, endpoint, verdict, records, kept_records FROM verdicts
"""

ACTIVE_FEED_INGEST = f"""
WITH {FEED}
SELECT payload_id, entry_no, started_at, region,
    count(*) OVER (PARTITION BY payload_id, started_at, region) > 1 AS is_duplicate
FROM feed_alerts WHERE endpoint = 'active'
"""

HISTORY_FEED_INGEST = f"""
WITH {FEED}
SELECT started_at, region, first(payload_id ORDER BY fetched_at, payload_id) AS payload_id,
    count(*) AS copies
FROM feed_alerts WHERE endpoint = 'history' GROUP BY started_at, region
"""

HISTORY_LOAD_REPORT = f"""
WITH {FEED}
SELECT region_uid, region, count(payload_id) AS payloads,
    count(*) FILTER (verdict <> 'ok') AS failed,
    (SELECT count(DISTINCT (a.started_at, a.region)) FROM feed_alerts a
     WHERE a.endpoint = 'history' AND a.region_uid = feed_regions.region_uid) AS events,
    max(fetched_at) FILTER (verdict = 'ok') AS last_success_at
FROM feed_regions LEFT JOIN (SELECT * FROM verdicts WHERE endpoint = 'history') USING (region_uid)
GROUP BY feed_regions.region_uid, region
"""

SOURCE_MERGE = f"""
WITH {EVENTS}, {CSV_ROWS}, {FEED}
SELECT started_at, region, bool_or(origin = 'archive') AS in_archive,
    bool_or(origin = 'csv') AS in_csv, bool_or(origin = 'feed') AS in_feed
FROM (
    SELECT started_at, region, 'archive' AS origin FROM alerts
    UNION ALL SELECT started_at, region, 'csv' FROM csv_alerts
    UNION ALL SELECT started_at, region, 'feed' FROM feed_alerts
)
GROUP BY ALL
"""

LOAD_CONTRACT_REPORT = """
WITH loads AS (
    SELECT source_type, loaded_at::DATE AS load_date, started_at, nullif(region, '') AS name,
        count(*) OVER (PARTITION BY source_type, load_date, started_at, name) AS copies
    FROM alert_events
)
SELECT source_type, load_date, count(*) AS row_count,
    count(*) FILTER (started_at IS NULL) AS null_started_at,
    count(*) FILTER (name IS NULL) AS null_region,
    count(*) FILTER (copies > 1) AS duplicate_rows,
    count(DISTINCT (started_at, name)) FILTER (copies > 1) AS duplicate_keys,
    null_started_at + null_region + duplicate_rows + duplicate_keys = 0 AS passed
FROM loads GROUP BY source_type, load_date
"""

DUPLICATE_VIOLATIONS = """
SELECT started_at, nullif(region, '') AS region, count(*) AS copies,
    list(DISTINCT source_type ORDER BY source_type) AS source_types,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM alert_events GROUP BY 1, 2 HAVING count(*) > 1
"""

EXPLORATION_SUMMARY = """
SELECT region AS series_name, count(*) AS row_count, min(started_at) AS first_started_at,
    max(started_at) AS last_started_at, rank() OVER (ORDER BY count(*) DESC)::INT AS count_rank
FROM alert_events WHERE region <> '' GROUP BY region
UNION ALL
SELECT '*', count(*), min(started_at), max(started_at), NULL FROM alert_events
"""
