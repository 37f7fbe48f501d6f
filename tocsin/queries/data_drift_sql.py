"""DuckDB SQL equivalents of the data drift queries."""

from tocsin.queries.common_sql import ARCHIVE_FEATURES, DRIFT

LATEST_STATS = """
newest_stats AS (
    SELECT series_name, reference_stats AS stats FROM drift_references
    QUALIFY generated_at = max(generated_at) OVER (PARTITION BY series_name)
)"""

_OUTCOMES = f"""
WITH {ARCHIVE_FEATURES}, {LATEST_STATS},
means AS (
    SELECT series_name, [avg(alert_count), avg(hour), avg(day_of_week), avg(is_weekend)] AS observed
    FROM features GROUP BY ALL
),
compared AS (
    SELECT series_name, list_count(saved) = 0 AS is_new,
        unnest(['alert_count', 'hour', 'day_of_week', 'is_weekend']) AS feature,
        unnest(observed) AS observed_mean, unnest(saved) AS reference_mean
    FROM (
        SELECT *, [stats.alert_count, stats.hour, stats.day_of_week, stats.is_weekend] AS saved
        FROM means LEFT JOIN newest_stats USING (series_name)
    )
),
outcomes AS (
    SELECT series_name AS region, feature, observed_mean, reference_mean,
        {DRIFT} AS relative_change,
        CASE WHEN is_new THEN 'seeded' WHEN reference_mean IS NULL THEN 'skipped'
             WHEN relative_change > 0.25 THEN 'alert' ELSE 'ok' END AS outcome
    FROM compared
)"""

DRIFT_CHECK_JOB = f"""
{_OUTCOMES}
SELECT * EXCLUDE (region),
    CASE WHEN outcome = 'alert' THEN printf('Drift on %s: %.4f -> %.4f (+%.1f%%)',
        feature, reference_mean, observed_mean, relative_change * 100) END AS message
FROM outcomes WHERE region = '*'
"""

REGIONAL_DRIFT_CHECK = f"{_OUTCOMES} SELECT * FROM outcomes WHERE region <> '*'"

WEEKLY_DRIFT_TIMELINE = f"""
WITH {ARCHIVE_FEATURES},
weeks AS (
    SELECT region, date_trunc('week', hour_start AT TIME ZONE 'Europe/Kyiv')::DATE AS week_start,
        count(*)::INT AS hours, avg(alert_count) AS observed_mean
    FROM regional GROUP BY ALL
)
SELECT weeks.*, reference_stats.alert_count AS reference_mean, {DRIFT} AS relative_change,
    relative_change > 0.25 AS drifted
FROM weeks ASOF LEFT JOIN drift_references
    ON region = series_name AND week_start::TIMESTAMP AT TIME ZONE 'Europe/Kyiv' >= generated_at
"""

WHAT_IF_DRIFT = f"""
WITH {ARCHIVE_FEATURES}, {LATEST_STATS},
means AS (
    SELECT series_name, avg(alert_count) AS observed_mean, avg(5 * alert_count) AS shifted_mean
    FROM features GROUP BY ALL
)
SELECT means.*, coalesce(stats.alert_count, observed_mean) AS reference_mean,
    if(reference_mean = 0, shifted_mean, (shifted_mean - reference_mean) / abs(reference_mean))
        AS relative_change,
    relative_change > 0.25 AS would_alert
FROM means LEFT JOIN newest_stats USING (series_name)
"""
