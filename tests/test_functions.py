"""Test column expressions against the Python standard library."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests import brute_force
from tests.support import at, collect_dicts, make_df
from tocsin.functions import clock, metrics, parsing


def evaluate(spark, expression, values, data_type="STRING"):
    df = make_df(spark, f"id INT, x {data_type}", list(enumerate(values)))
    return [
        row["y"]
        for row in collect_dicts(
            df.select("id", expression(F.col("x")).alias("y")), "id"
        )
    ]


@pytest.mark.parametrize(
    "zone", ["Europe/Kyiv", "America/St_Johns", "Australia/Lord_Howe"]
)
def test_clock_status_matches_zoneinfo_over_full_year(spark, zone):
    def get_expected_status(wall_time):
        offset_before, offset_after = (
            wall_time.replace(tzinfo=ZoneInfo(zone), fold=f).utcoffset() for f in (0, 1)
        )
        return (
            "ok"
            if offset_before == offset_after
            else "ambiguous" if offset_before > offset_after else "nonexistent"
        )

    wall_times = [
        datetime(2024, 1, 1) + timedelta(minutes=15 * step) for step in range(366 * 96)
    ]
    actual = evaluate(
        spark,
        lambda x: clock.clock_status(clock.parse_clock_reading(x), zone),
        map(str, wall_times),
    )
    assert actual == [get_expected_status(wall_time) for wall_time in wall_times]
    assert set(actual) == {"ok", "ambiguous", "nonexistent"}


def test_local_timestamp_format_and_calendar_features_over_full_year(spark):
    hours = [at("2023-10-01") + timedelta(hours=step) for step in range(366 * 24)]
    for zone in ("Europe/Kyiv", "America/St_Johns"):
        formatted = evaluate(
            spark,
            lambda x, zone=zone: clock.format_local_timestamp(x, zone),
            hours,
            "TIMESTAMP",
        )
        assert formatted == [str(hour.astimezone(ZoneInfo(zone))) for hour in hours]

    def build_calendar_array(timestamp):
        return F.array(*clock.calendar_features(timestamp, "Europe/Kyiv").values())

    assert evaluate(spark, build_calendar_array, hours, "TIMESTAMP") == list(
        map(brute_force.calendar, hours)
    )


def test_periods_before_the_epoch_are_floored(spark):
    timestamps = [at("1969-12-31 23:59:59.5")]
    actual = evaluate(
        spark, lambda x: clock.period_start(x, clock.HOUR), timestamps, "TIMESTAMP"
    )
    assert actual == [at("1969-12-31 23:00")]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2024-02-30 10:00:00",
        "2024-1-05 10:00:00",
        " 2024-01-05 10:00:00",
        "2024-01-05",
        "",
    ]
    invalid += [
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:00\n",
        "2024-01-05T10:00:00",
        "now",
        None,
    ]
    assert not any(evaluate(spark, clock.parse_clock_reading, invalid))
    assert not any(
        evaluate(spark, clock.parse_instant, [*invalid, "2023-02-29T10:00:00Z"])
    )
    valid = [
        "2024-01-05T10:00:00.250Z",
        "2024-01-05t10:00:00.25z",
        "2024-01-05T06:30:00.25-03:30",
    ]
    expected = datetime(2024, 1, 5, 10, 0, 0, 250_000, UTC)
    assert evaluate(spark, clock.parse_instant, valid) == [expected] * 3


def test_parses_leap_seconds_and_large_offsets(spark):
    cases = {
        "2016-12-31T23:59:60Z": at("2017-01-01"),
        "2016-12-31T15:29:60.5-08:30": at("2017-01-01 00:00:00.5"),
        "2024-01-05T23:30:00+23:30": at("2024-01-05"),
        "2024-01-05T00:00:00-19:00": at("2024-01-05 19:00"),
    }
    cases |= dict.fromkeys(
        ["2024-01-05T23:59:60Z", "2016-12-31T23:59:61Z", "2016-12-31T10:00:60Z"]
    )
    cases |= dict.fromkeys(["2024-01-05T10:00:00+24:00", "2024-02-30T10:00:00+20:00"])
    assert evaluate(spark, clock.parse_instant, cases) == list(cases.values())


def test_csv_fields_round_trip_with_csv_writer(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('ab ,"\\ї', k=rng.randrange(6)))
            for _ in range(rng.randint(2, 4))
        ]
        for _ in range(500)
    ] + [['x"' * 100_000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)

    def parse_fields(line):
        return F.transform(parsing.csv_fields(line), parsing.unquote)

    assert evaluate(spark, parse_fields, buffer.getvalue().splitlines()) == records
    assert (
        evaluate(spark, parse_fields, ['a,"cut', '"a"b,c', 'a"b,c', '"a""'])
        == [None] * 4
    )


def test_parses_only_finite_numbers(spark):
    assert evaluate(spark, parsing.finite_number, ["1", "-2.5e1", " .5 ", "3."]) == [
        1,
        -25,
        0.5,
        3,
    ]
    invalid = ["NaN", "inf", "1e999", "5d", "0x10", "true", "[1]", "", None]
    assert evaluate(spark, parsing.finite_number, invalid) == [None] * len(invalid)


def test_json_parsing_requires_single_complete_value(spark):
    cases = {" [1] ": "[1]", "null": "null", '{"a":1,"a":2}': '{"a":2}'}
    cases |= dict.fromkeys(
        ["", "[1] x", "[1]]", "1,2", "{}{}", '{"a":', "{'a':1}", "NaN", None]
    )
    parsed_df = parsing.with_json(
        make_df(spark, "x STRING", [(text,) for text in cases]), "y", F.col("x")
    )
    assert {
        row["x"]: row["y"]
        for row in collect_dicts(parsed_df.withColumn("y", F.to_json("y")))
    } == cases


def test_error_metrics_use_denominator_of_one_for_zero_actuals(spark):
    df = make_df(spark, "alert_count BIGINT, prediction DOUBLE", [(0, 3.0), (4, 3.0)])
    assert list(df.agg(*metrics.error_metrics()).first()) == approx([2, 5**0.5, 162.5])


def test_format_change_matches_python_formatting(spark):
    pairs = [[2.0, 2.5], [0.0, 0.3], [-2.0, 1.0], [0.03125, 12345.67895], [16.0, 21.0]]
    expected = [
        f"{old:.4f} -> {new:.4f} (+{((new - old) / abs(old) if old else new) * 100:.1f}%)"
        for old, new in pairs
    ]
    actual = evaluate(
        spark, lambda x: metrics.format_change(x[0], x[1]), pairs, "ARRAY<DOUBLE>"
    )
    assert actual == expected
