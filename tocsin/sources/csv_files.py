"""CSV exports of alerts, parsed line by line so every error can be traced to its file and line.

Spark's CSV reader applies one column order to all files. These exports vary in column order and
may have extra columns, so each line is joined to the header of its own file.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions import clock
from tocsin.functions.barrier import evaluate_once
from tocsin.functions.parsing import csv_fields, unquote
from tocsin.operators.joins import lookup_join
from tocsin.operators.ordering import with_running_total
from tocsin.operators.validation import require_no_violations
from tocsin.session import materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sources.tables import is_table, read_table_from_path


def read_lines(
    spark: SparkSession, location: str | None, source_type: str | None
) -> DataFrame:
    """Read the CSV data at ``location`` as ``file_id``, ``line_no`` and ``line_text``.

    ``location`` is a CSV file, directory or glob on any Hadoop file system, or a Parquet landing
    table of raw lines, filtered by ``source_type`` if given. A plain file's ID is its path.
    """
    if not location:
        raise ValueError(
            f"No source location is given for {source_type or 'CSV files'}"
        )
    if is_table(location):
        landing_table = read_table_from_path(spark, location, "alert_csv_lines")
        filtered = (
            landing_table.filter(F.col("source_type") == source_type)
            if source_type
            else landing_table
        )
        return filtered.drop("source_type")

    lines = spark.read.text(location).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    numbered = with_running_total(
        lines, "line_no", F.lit(1), "file_id", ["read_order"], "split"
    )
    return materialize(numbered.select("file_id", "line_no", "line_text"))


def parse_lines(
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract ``timestamp`` and ``region`` as strings from each non-empty data line.

    If a file lacks a column, its aliases in ``column_map`` are tried. ``has_time`` and
    ``has_region`` indicate whether the column was found under any name. A field is null if its
    column is missing or the line is not ``well_formed`` (invalid quoting or wrong field count).
    """
    headers = _parse_headers(lines, settings, column_map)
    joined = lookup_join(lines, headers, ["file_id"], ["line_no"], "left")
    data_lines = joined.filter("line_no > 1 AND line_text != ''")
    tokenized = data_lines.withColumn(
        "fields", evaluate_once(csv_fields(F.col("line_text")))
    )
    well_formed = F.expr("coalesce(array_size(fields) = width, false)")

    def get_field(index_column: str) -> Column:
        return F.when(well_formed, unquote(F.get("fields", F.col(index_column))))

    has_region = F.isnotnull("region_at")
    region = get_field("region_at")
    if not settings.region_column:
        # Without a region column, use the whole line to distinguish simultaneous alerts.
        has_region = F.lit(True)
        region = F.when(well_formed, F.col("line_text"))
    return tokenized.select(
        *lines.columns,
        well_formed.alias("well_formed"),
        F.isnotnull("time_at").alias("has_time"),
        has_region.alias("has_region"),
        get_field("time_at").alias("timestamp"),
        region.alias("region"),
    )


def localize(
    raw: DataFrame,
    time_zone: str = DEFAULTS.time_zone,
    parse: Callable[[Column], Column] = clock.parse_clock_reading,
) -> DataFrame:
    """Parse ``timestamp`` as local time in ``time_zone``; add ``clock_status`` and ``started_at``.

    The status is null for invalid timestamps. ``started_at`` is null for ambiguous or nonexistent
    local times (DST overlaps and gaps), which are never shifted or guessed.
    """
    local_time = parse(F.col("timestamp"))
    utc_time = F.when(
        F.col("clock_status") == "ok", F.to_utc_timestamp("reading", time_zone)
    )
    return (
        raw.withColumn("reading", evaluate_once(local_time))
        .withColumn("clock_status", clock.clock_status(F.col("reading"), time_zone))
        .withColumn("started_at", utc_time)
        .drop("reading")
    )


def resolve_wall_times(
    raw: DataFrame, time_zone: str = DEFAULTS.time_zone, enforcing: bool = False
) -> DataFrame:
    """Return each parseable local time with its status, UTC timestamp and UTC offset.

    If ``enforcing`` is set, raise on ambiguous or nonexistent times.
    """
    offset_minutes = clock.utc_offset_seconds("started_at", time_zone) / clock.MINUTE
    resolved = (
        localize(raw, time_zone)
        .filter("clock_status IS NOT NULL")
        .select(
            "file_id",
            "line_no",
            F.col("timestamp").alias("wall_time"),
            "clock_status",
            "started_at",
            offset_minutes.cast("int").alias("utc_offset_minutes"),
        )
    )
    if enforcing:
        require_no_violations(
            resolved.filter("clock_status != 'ok'"),
            f"{time_zone} clocks skip or repeat times",
        )
    return resolved


def validate_rows(
    raw: DataFrame, time_format: str, time_zone: str = DEFAULTS.time_zone
) -> DataFrame:
    """Validate raw rows, adding ``started_at``, ``is_zoned`` and a rejection ``reason`` if invalid.

    ``time_format`` is ``wall`` for strict local times in ``time_zone`` or ``offset`` for RFC 3339.
    ``auto`` detects the format per row, accepting a space or ``T`` separator, optional fractional
    seconds and an optional time zone.
    """
    timestamp_text = F.col("timestamp")
    if time_format == "offset":
        parsed = raw.withColumn(
            "started_at", evaluate_once(clock.parse_instant(timestamp_text))
        )
        parsed = parsed.withColumn("clock_status", F.lit(None).cast("string"))
    elif time_format == "auto":
        utc_time = evaluate_once(
            F.coalesce("started_at", clock.parse_lenient_timestamp(timestamp_text))
        )
        parsed = localize(raw, time_zone, clock.parse_loose_reading).withColumn(
            "started_at", utc_time
        )
    else:
        parsed = localize(raw, time_zone)
    time_error = F.expr("coalesce(clock_status || '_time', 'bad_timestamp')")
    flagged = parsed.withColumn("is_zoned", F.isnull("clock_status"))
    return _with_rejection_reason(flagged, F.when(F.isnull("started_at"), time_error))


def validate_files(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Validate each file of local times, reporting its first failed rule and offending line count."""
    rows = localize(parse_lines(lines, settings), settings.time_zone)
    row_counts = rows.groupBy(
        "file_id", "timestamp", "region", "well_formed", "clock_status"
    ).agg(F.count("*").alias("n"))
    conditions = {
        "data_lines": "true",
        "malformed": "NOT well_formed",
        "bad_timestamp": "timestamp != '' AND clock_status IS NULL",
        "nulls": "timestamp = '' OR region = ''",
        "duplicates": "n > 1",
        "clock_fault": "clock_status != 'ok'",
    }
    counts_by_file = row_counts.groupBy("file_id").agg(
        *(
            F.expr(f"sum(if({condition}, n, 0))").alias(name)
            for name, condition in conditions.items()
        )
    )
    files = (
        _parse_headers(lines, settings)
        .join(counts_by_file, "file_id", "full")
        .fillna(0, list(conditions))
    )
    first_violation = F.expr("""
        CASE WHEN malformed > 0     THEN ('malformed' AS verdict, malformed AS n)
             WHEN time_at IS NULL   THEN ('no_time_column' AS verdict, 0L AS n)
             WHEN bad_timestamp > 0 THEN ('bad_timestamp' AS verdict, bad_timestamp AS n)
             WHEN data_lines = 0    THEN ('empty' AS verdict, 0L AS n)
             WHEN region_at IS NULL THEN ('no_region_column' AS verdict, 0L AS n)
             WHEN nulls > 0         THEN ('nulls' AS verdict, nulls AS n)
             WHEN duplicates > 0    THEN ('duplicates' AS verdict, duplicates AS n)
             WHEN clock_fault > 0   THEN ('clock_fault' AS verdict, clock_fault AS n)
             ELSE ('ok' AS verdict, 0L AS n) END
    """)
    return files.withColumn("fault", first_violation).selectExpr(
        "file_id", "data_lines", "fault.verdict", "fault.n AS offending_lines"
    )


def _parse_headers(
    lines: DataFrame, settings: Settings, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each file's column count (``width``) and the indexes of its time and region columns."""

    def map_column_name(field: Column) -> Column:
        name = unquote(field)
        renamed = [F.when(name == old, new) for old, new in (column_map or {}).items()]
        return F.coalesce(*renamed, name)

    def find_column_index(name: str) -> Column:
        candidate_headers = (
            F.transform("names", normalize) for normalize in (unquote, map_column_name)
        )
        positions = (
            F.nullifzero(F.array_position(names, name)) for names in candidate_headers
        )
        return (F.coalesce(*positions) - 1).cast("int")

    return (
        lines.filter("line_no = 1")
        .withColumn("names", csv_fields(F.col("line_text")))
        .select(
            "file_id",
            F.array_size("names").alias("width"),
            find_column_index(settings.time_column).alias("time_at"),
            find_column_index(settings.region_column).alias("region_at"),
        )
    )


def _with_rejection_reason(df: DataFrame, time_error: Column) -> DataFrame:
    field_error = F.expr("""
        CASE WHEN NOT has_time    THEN 'no_time_column'
             WHEN NOT has_region  THEN 'no_region_column'
             WHEN NOT well_formed THEN 'malformed'
             WHEN timestamp = ''  THEN 'empty_timestamp'
             WHEN region = ''     THEN 'empty_region' END
    """)
    return df.withColumn("reason", F.coalesce(field_error, time_error)).selectExpr(
        "file_id",
        "line_no",
        "started_at",
        "region",
        "is_zoned",
        "reason",
        "if(reason IS NULL, NULL, line_text) AS line_text",
    )
