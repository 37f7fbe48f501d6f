"""DuckDB reference SQL for the time series queries."""

from tocsin.queries.common_sql import (
    ARCHIVE_FEATURES,
    CSV_ROWS,
    EVENTS,
    FEATURES,
    FEED,
    SERIES,
)

HOURLY_COUNTS = f"WITH {EVENTS}, {SERIES} SELECT * FROM overall"

REGIONAL_HOURLY_COUNTS = f"WITH {EVENTS}, {SERIES} SELECT * FROM regional"

REGIONAL_DAILY_COUNTS = f"""
WITH {EVENTS},
busy AS (
    SELECT region, (started_at AT TIME ZONE 'Europe/Kyiv')::DATE AS local_date, count(*) AS n
    FROM alerts GROUP BY ALL
),
axis AS (
    SELECT DISTINCT unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE
        AS local_date
    FROM busy GROUP BY region
)
SELECT region, local_date, local_date::TIMESTAMP AT TIME ZONE 'Europe/Kyiv' AS day_start,
    date_diff('hour', day_start, (local_date + 1)::TIMESTAMP AT TIME ZONE 'Europe/Kyiv')::INT
        AS day_hours,
    coalesce(n, 0) AS alert_count
FROM (SELECT * FROM (SELECT DISTINCT region FROM busy), axis)
LEFT JOIN busy USING (region, local_date)
"""

_REGION_COLUMNS = ", ".join(
    f"coalesce(sum(alert_count) FILTER (place = {rank}), 0)::BIGINT AS region_{rank:02d}"
    for rank in range(1, 25)
)
REGIONAL_COUNTS_WIDE = f"""
WITH {EVENTS}, {SERIES}
SELECT hour_start, {_REGION_COLUMNS},
    coalesce(sum(alert_count) FILTER (place IS NULL), 0)::BIGINT AS other_regions
FROM regional
LEFT JOIN (SELECT region, row_number() OVER (ORDER BY region_uid) AS place FROM feed_regions)
    USING (region)
GROUP BY hour_start
"""

HOURLY_COUNTS_UPSERT = """
SELECT region, date_trunc('hour', started_at) AS hour_start, count(*) AS alert_count,
    count(DISTINCT load_date)::INT AS revisions,
    min(load_date) AS first_load, max(load_date) AS last_load
FROM (
    SELECT started_at, region, min(loaded_at)::DATE AS load_date
    FROM alert_events WHERE started_at IS NOT NULL AND region <> '' GROUP BY ALL
)
GROUP BY ALL
"""

CALENDAR_AND_LAG_FEATURES = f"""
WITH {ARCHIVE_FEATURES} SELECT * EXCLUDE (series_name) FROM lagged WHERE series_name = '*'
"""

REGIONAL_FEATURE_MATRIX = f"""
WITH {ARCHIVE_FEATURES}
SELECT * RENAME (series_name AS region) FROM features WHERE series_name <> '*'
"""

HISTORY_PREPARE_JOB = f"""
WITH {FEED},
alerts AS (
    SELECT DISTINCT started_at, region FROM feed_alerts
    WHERE endpoint = 'history' AND region_uid IN (SELECT region_uid FROM feed_regions)
),
{SERIES}, {FEATURES}
SELECT * FROM features
"""

FEATURE_CSV_ROUNDTRIP = f"""
WITH {ARCHIVE_FEATURES}
SELECT hour_start,
    strftime(reading, '%Y-%m-%d %H:%M:%S')
        || printf('+%02d:00', date_diff('hour', hour_start::TIMESTAMP, reading)) AS time_text,
    * EXCLUDE (series_name, hour_start, reading)
FROM (SELECT *, hour_start AT TIME ZONE 'Europe/Kyiv' AS reading FROM features)
WHERE series_name = '*'
"""

PREPARE_SERIES_JOB = f"""
WITH {CSV_ROWS},
alerts AS (SELECT DISTINCT started_at, region FROM csv_alerts WHERE source_type = 'local_csv'),
{SERIES}, {FEATURES}
SELECT * EXCLUDE (series_name) FROM features WHERE series_name = '*'
"""

CHRONOLOGICAL_SPLIT = f"""
WITH {ARCHIVE_FEATURES}
SELECT series_name, basis, n_train, n_test,
    max(hour_start) FILTER (NOT is_test) AS train_end,
    min(hour_start) FILTER (is_test) AS test_start,
    sum(alert_count) FILTER (NOT is_test)::BIGINT AS train_events,
    sum(alert_count) FILTER (is_test)::BIGINT AS test_events
FROM (
    SELECT *, 'series' AS basis FROM split_series UNION ALL SELECT *, 'features' FROM split_features
)
WHERE n_train + n_test >= 3 GROUP BY ALL
"""
