"""Data quality checks for alert rows, which can be reported or enforced."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tocsin.functions.clock import HOUR, period_index, utc_date

EVENT_KEY = ("started_at", "region")
_EXAMPLES = 5
# A partition is skewed if its row count exceeds both this minimum and this multiple of the mean
# number of distinct alerts per partition.
_CROWDED_ROWS = 10_000
_CROWDED_SHARE = 1.25


class ValidationError(ValueError):
    """Raised when data fails an enforced validation check."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise if any ``required`` columns are missing, listing them in sorted order."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValidationError(f"Required columns are missing: {missing}")


def require_timestamp_type(df: DataFrame, column: str) -> None:
    """Raise unless ``column`` is ``TimestampType``; localize strings and naive timestamps first."""
    actual_type = df.schema[column].dataType
    if not isinstance(actual_type, TimestampType):
        raise ValidationError(
            f"{column} has no time zone: its type is {actual_type.simpleString()}"
        )


def require_non_empty(df: DataFrame, message: str) -> None:
    """Raise with ``message`` if ``df`` is empty."""
    if df.isEmpty():
        raise ValidationError(message)


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise with ``message`` and a few example rows if there are any ``violations``."""
    examples = violations.take(_EXAMPLES)
    if examples:
        raise ValidationError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have a start time and a non-empty region."""
    return df.filter("started_at IS NOT NULL AND region != ''")


def invalid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that lack a start time or a region, with a ``reason`` column."""
    reason = F.when(F.isnull("started_at"), "empty_timestamp").otherwise("empty_region")
    invalid = df.filter("started_at IS NULL OR region IS NULL OR region = ''")
    return invalid.withColumn("reason", reason)


def deduplicate_events(df: DataFrame) -> DataFrame:
    """Return the distinct ``(started_at, region)`` pairs of the valid rows.

    Rows are partitioned by region and hour, so aggregating on those keys needs no second shuffle.
    Rows in skewed partitions (from bursts or many duplicates) are deduplicated map-side and shuffled
    by the full event key instead. Skew detection scans ``df``, so it should be cheap to read.
    """
    events = valid_rows(df).select(*EVENT_KEY)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(F.hash(*_region_and_hour()), F.lit(n_partitions))
    skewed_partitions = _find_skewed_partitions(events, partition_id, n_partitions)
    if not skewed_partitions:
        return _deduplicate_by_hour(events)
    if len(skewed_partitions) == n_partitions:
        return events.distinct()
    is_skewed = partition_id.isin(skewed_partitions)
    return _deduplicate_by_hour(events.filter(~is_skewed)).union(
        events.filter(is_skewed).distinct()
    )


def count_violations(
    df: DataFrame, group_by: Sequence[str] = (), key: Sequence[str] = EVENT_KEY
) -> DataFrame:
    """Count nulls and duplicates in ``key`` in one scan, per ``group_by`` group or overall.

    Empty strings count as null. ``duplicate_rows`` counts every row with a duplicated key,
    including the first occurrence.
    """
    require_columns(df, [*key, *group_by])
    key_counts = (
        _blanks_as_null(df, key)
        .groupBy(*group_by, *key)
        .agg(F.count("*").alias("_copies"))
    )
    checks = {f"null_{name}": f"{name} IS NULL" for name in key} | {
        "duplicate_rows": "_copies > 1"
    }
    counts = key_counts.groupBy(*group_by).agg(
        F.expr("sum(_copies) AS row_count"),
        *(
            F.expr(f"sum(if({condition}, _copies, 0)) AS {name}")
            for name, condition in checks.items()
        ),
        F.expr("count_if(_copies > 1) AS duplicate_keys"),
    )
    return counts.withColumn("passed", F.expr(" + ".join(checks)) == 0)


def require_checks_passed(counts: DataFrame) -> None:
    """Raise if any group in a ``count_violations`` result failed, reporting the counts."""
    require_no_violations(
        counts.filter("NOT passed"), "Alerts have missing values or duplicates"
    )


def check_loads(archive: DataFrame, enforcing: bool = False) -> DataFrame:
    """Run ``count_violations`` on each load: the rows from one source on one UTC date."""
    require_columns(archive, [*EVENT_KEY, "source_type", "loaded_at"])
    require_timestamp_type(archive, "started_at")
    require_non_empty(archive, "The alert archive is empty")
    loads = archive.withColumn("load_date", utc_date("loaded_at"))
    counts = count_violations(loads, ["source_type", "load_date"])
    if enforcing:
        require_checks_passed(counts)
    return counts


def find_duplicate_alerts(archive: DataFrame) -> DataFrame:
    """Return each duplicated event key with its row count, sources and load time range."""
    return (
        _blanks_as_null(archive, EVENT_KEY)
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.sort_array(F.collect_set("source_type")).alias("source_types"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("copies > 1")
    )


def _region_and_hour() -> list[Column]:
    return [F.col("region"), period_index("started_at", HOUR)]


def _find_skewed_partitions(
    events: DataFrame, partition_id: Column, n_partitions: int
) -> list[int]:
    """Return the IDs of the partitions whose row count would exceed the skew threshold."""
    distinct_alerts = F.approx_count_distinct(F.xxhash64(*EVENT_KEY), rsd=0.1)
    partition_stats = (
        events.groupBy(partition_id.alias("number"))
        .agg(F.count("*").alias("rows"), distinct_alerts.alias("alerts"))
        .collect()
    )
    mean_alerts = sum(stats.alerts for stats in partition_stats) / n_partitions
    threshold = max(_CROWDED_ROWS, _CROWDED_SHARE * mean_alerts)
    return [stats.number for stats in partition_stats if stats.rows > threshold]


def _deduplicate_by_hour(events: DataFrame) -> DataFrame:
    keys = _region_and_hour()
    previous = F.lag("started_at").over(Window.partitionBy(*keys).orderBy("started_at"))
    # Repartition explicitly: the window would otherwise shuffle on an internal column, and
    # downstream aggregations could not reuse that partitioning.
    return (
        events.repartition(*keys)
        .withColumn("_previous", previous)
        .filter("started_at IS DISTINCT FROM _previous")
        .drop("_previous")
    )


def _blanks_as_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    return df.withColumns({name: F.expr(f"nullif({name}, '')") for name in string_cols})
