"""Timestamp and wall-clock time expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_WALL_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:[0-5]\d(\.\d+)?"
_OFFSET_PATTERN = r"[+-]([01]\d|2[0-3]):[0-5]\d"
_RFC_3339_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|{_OFFSET_PATTERN})\z"
)


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC-aligned period of ``seconds``."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` of elapsed time to ``timestamp``, regardless of DST transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the calendar date of ``timestamp`` in ``time_zone``."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def local_midnight(date: Column | str, time_zone: str) -> Column:
    """Return the timestamp at which ``date`` begins in ``time_zone``."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.unix_date(date).cast("long") * DAY), time_zone
    )


def utc_offset_seconds(timestamp: Column | str, time_zone: str) -> Column:
    """Return the UTC offset of ``time_zone`` at ``timestamp``, in seconds ahead of UTC."""
    return F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone)) - F.unix_seconds(
        timestamp
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """RFC 3339 to the microsecond, like ``2024-01-05T12:00:00.25Z``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    utc_text = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit("Z"))


def format_local_timestamp(timestamp: Column | str, time_zone: str) -> Column:
    """Format as local time with a UTC offset, e.g. ``2024-01-05 14:00:00+02:00``."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))
    wall_time = F.timestamp_add(
        "SECOND", local_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    offset = utc_offset_seconds(timestamp, time_zone)
    sign = F.when(offset < 0, "-").otherwise("+")
    minutes = F.floor(F.abs(offset) / MINUTE)
    return F.format_string(
        "%s%s%02d:%02d",
        wall_time.cast("string"),
        sign,
        F.floor(minutes / 60),
        minutes % 60,
    )


def calendar_features(timestamp: Column | str, time_zone: str) -> dict[str, Column]:
    """Return the local ``hour``, ``day_of_week`` (Monday is 0) and ``is_weekend`` (0 or 1)."""
    wall_time = F.from_utc_timestamp(timestamp, time_zone)
    day_of_week = F.weekday(utc_date(wall_time))
    return {
        "hour": F.pmod(period_index(wall_time, HOUR), F.lit(24)).cast("int"),
        "day_of_week": day_of_week,
        "is_weekend": (day_of_week >= 5).cast("int"),
    }


def parse_instant(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, returning null for any other input.

    A leap second is valid only at the end of a UTC month and maps to the following second.
    """
    timestamp = F.coalesce(
        F.upper(text).try_cast("timestamp"), _parse_rfc_3339_edge_cases(F.upper(text))
    )
    return F.when(text.rlike(_RFC_3339_PATTERN), timestamp)


def parse_clock_reading(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` wall-clock time as UTC, returning null if it is invalid."""
    return F.when(text.rlike(_WALL_TIME_PATTERN), _parse_as_utc(text))


def parse_loose_reading(text: Column) -> Column:
    """Parse like ``parse_clock_reading``, also allowing a ``T`` separator and fractional seconds."""
    return F.when(text.rlike(rf"\A{_DATETIME_PATTERN}\z"), _parse_as_utc(text))


def parse_lenient_timestamp(text: Column) -> Column:
    """Parse the ``parse_loose_reading`` format followed by ``Z`` or an offset; otherwise null."""
    has_offset = text.rlike(rf"\A{_DATETIME_PATTERN}(Z|{_OFFSET_PATTERN})\z")
    return F.when(has_offset, parse_instant(F.replace(text, F.lit(" "), F.lit("T"))))


def clock_status(wall_time: Column, time_zone: str) -> Column:
    """Classify a wall-clock time in ``time_zone`` as ``nonexistent``, ``ambiguous`` or ``ok``.

    Spark silently resolves DST gaps and overlaps. A time in a gap changes on a round trip through
    UTC; a time in an overlap is also valid under the offset in effect a day later.
    """
    earlier = F.to_utc_timestamp(wall_time, time_zone)
    later = add_seconds(
        wall_time, -utc_offset_seconds(add_seconds(earlier, DAY), time_zone)
    )
    return (
        F.when(F.from_utc_timestamp(earlier, time_zone) != wall_time, "nonexistent")
        .when(
            (later != earlier) & (F.from_utc_timestamp(later, time_zone) == wall_time),
            "ambiguous",
        )
        .when(wall_time.isNotNull(), "ok")
    )


def _parse_as_utc(wall_time: Column) -> Column:
    return F.concat(wall_time, F.lit("Z")).try_cast("timestamp")


def _parse_rfc_3339_edge_cases(text: Column) -> Column:
    """Parse RFC 3339 values that Spark's cast rejects: leap seconds and offsets over 18 hours."""
    wall_time = F.regexp_replace(text, rf"(Z|{_OFFSET_PATTERN})\z", "")
    offset = F.regexp_extract(text, rf"{_OFFSET_PATTERN}\z", 0).try_cast(
        "interval hour to minute"
    )
    is_leap_second = F.substring(text, 18, 2) == "60"
    shift_seconds = (
        is_leap_second.cast("int") - F.coalesce(offset.cast("int"), F.lit(0)) * MINUTE
    )
    clamped_time = F.when(
        is_leap_second, F.overlay(wall_time, F.lit("59"), 18)
    ).otherwise(wall_time)
    timestamp = add_seconds(_parse_as_utc(clamped_time), shift_seconds)
    month_start = F.unix_date(F.trunc(utc_date(timestamp), "month")).cast("long") * DAY
    return F.when(
        ~is_leap_second | (F.unix_seconds(timestamp) == month_start), timestamp
    )
