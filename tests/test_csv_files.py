"""Test validation and ingestion of CSV exports. The invalid lines are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import at, make_df, collect_tuples
from tocsin.operators.validation import ValidationError
from tocsin.plans import ingest
from tocsin.plans.prepare import prepare_series
from tocsin.settings import Settings
from tocsin.sinks.tables import read_published
from tocsin.sources import csv_files
from tocsin.sources.loaders import load_source

NOON = "2024-01-05 12:00:00"
SKIPPED = "2024-03-31 03:30:00"
REPEATED = "2024-10-27 03:30:00"
HEADER = "timestamp,region"


def make_lines_df(spark, files):
    rows = [
        (i, n, text) for i, lines in enumerate(files) for n, text in enumerate(lines, 1)
    ]
    return make_df(spark, "file_id BIGINT, line_no INT, line_text STRING", rows)


def write_files(directory, *files):
    directory.mkdir()
    for file_index, lines in enumerate(files):
        (directory / f"{file_index}.csv").write_text(
            "\r\n".join(lines), encoding="utf-8"
        )
    return str(directory)


def test_validation_reports_first_failed_rule_per_file(spark, huge_data):
    cases = [
        ([HEADER, f"{NOON},a", "", f"{NOON},A", f"{NOON},a "], 3, "ok", 0),
        (['"region",note,timestamp', f'"a, ""b""",,{NOON}'], 1, "ok", 0),
        (["Timestamp,region", f'{NOON},"cut', f"{NOON},a,b", "x,a"], 3, "malformed", 2),
        (["Timestamp,region"], 0, "no_time_column", 0),
        (["timestamp", "2024-02-30 10:00:00"], 1, "bad_timestamp", 1),
        (["timestamp,place", ""], 0, "empty", 0),
        (["timestamp,place", ",a"], 1, "no_region_column", 0),
        ([HEADER, ",a", ",a", f'{NOON},""'], 3, "nulls", 3),
        ([HEADER, f"{SKIPPED},a", f'{SKIPPED},"a"', f"{NOON},a"], 3, "duplicates", 2),
        ([HEADER, f"{SKIPPED},a", f"{REPEATED},a", f"{NOON},a"], 3, "clock_fault", 2),
    ]
    validation_df = csv_files.validate_files(
        make_lines_df(spark, [lines for lines, *_ in cases])
    )
    assert collect_tuples(validation_df) == [
        (i, *expected) for i, (_, *expected) in enumerate(cases)
    ]


def test_wall_times_use_given_time_zone_and_raise_on_dst_gap_when_enforcing(spark):
    raw_df = csv_files.parse_lines(
        make_lines_df(spark, [[HEADER, f"{SKIPPED},", "soon,a"]])
    )
    assert collect_tuples(csv_files.resolve_wall_times(raw_df)) == [
        (0, 2, SKIPPED, "nonexistent", None, None)
    ]
    kolkata_df = csv_files.resolve_wall_times(raw_df, "Asia/Kolkata", enforcing=True)
    assert collect_tuples(kolkata_df) == [
        (0, 2, SKIPPED, "ok", at("2024-03-30 22:00"), 330)
    ]
    with pytest.raises(ValidationError, match="skip or repeat"):
        csv_files.resolve_wall_times(raw_df, enforcing=True)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", *[[str(n) for n in range(1, 3001)]] * 2)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = csv_files.read_lines(session, input_dir, "local_csv")
    expected = [(n, str(n)) for n in range(1, 3001)]
    assert collect_tuples(lines_df, "line_no", "line_text") == sorted(expected * 2)


def test_local_files_load_with_bad_lines_quarantined(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        [
            "﻿" + HEADER,
            f"{NOON},Київ",
            "",
            f"{REPEATED},a",
            f"{NOON},",
            ",a",
            "x,a",
            "x",
        ],
        ["region,timestamp", f"Київ,{NOON}", f"a,{SKIPPED}"],
        ["timestamp,place", f"{NOON},a"],
    )
    events_df = ingest.ingest_local_csv(spark, input_dir, f"{tmp_path}/out")
    assert collect_tuples(events_df) == [(at("2024-01-05 10:00"), "Київ", 2)]
    assert collect_tuples(
        read_published(spark, f"{tmp_path}/out/quarantine"), "line_no", "reason"
    ) == [
        (2, "no_region_column"),
        (3, "nonexistent_time"),
        (4, "ambiguous_time"),
        (5, "empty_region"),
        (6, "empty_timestamp"),
        (7, "bad_timestamp"),
        (8, "malformed"),
    ]


@pytest.mark.parametrize(
    ("line", "problem"), [("x,a", "bad rows"), (f"{NOON},a", "duplicates")]
)
def test_strict_mode_fails_before_writing(spark, tmp_path, line, problem):
    input_dir = write_files(tmp_path / "in", [HEADER, f"{NOON},a", line])
    with pytest.raises(ValidationError, match=problem):
        ingest.ingest_local_csv(
            spark, input_dir, f"{tmp_path}/out", Settings(strict=True)
        )
    assert not (tmp_path / "out").exists()


def test_remote_files_are_mapped_and_cached_before_validation(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        [
            "when,region",
            "2024-07-01T09:00:00Z,a",
            "2024-07-01T04:00:00-05:00,a",
            f"{NOON},a",
        ],
    )
    settings = Settings(column_map={"when": "timestamp", "absent": "region"})
    events_df = ingest.ingest_remote_csv(
        spark, f"file://{input_dir}", f"{tmp_path}/out", settings
    )
    assert collect_tuples(events_df) == [
        (at("2024-07-01 09:00"), "a", "2024-07-01 12:00:00+03:00", 2)
    ]
    assert read_published(spark, f"{tmp_path}/out/raw").count() == 3


def test_files_without_regions_produce_only_overall_series(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", ["id,at", f"1,{NOON}", f"2,{NOON}", f"2,{NOON}"]
    )
    settings = Settings(time_column="at", region_column="")
    prepared = prepare_series(
        spark, "local_csv", input_dir, f"{tmp_path}/out", settings
    )
    assert collect_tuples(prepared.series.overall) == [("*", at("2024-01-05 10:00"), 2)]
    assert (
        collect_tuples(prepared.series.regional)
        == collect_tuples(prepared.series.regions)
        == []
    )


def test_timestamp_format_is_detected_per_row(spark, tmp_path):
    naive_times = [NOON, "2024-01-05T12:00:00", f"{NOON}.0000009"]
    offset_times = [
        f"{NOON}+02:00",
        "2024-01-05T10:00:00Z",
        "2024-01-05 05:00:00.000-05:00",
    ]
    invalid_times = [
        SKIPPED,
        f"{REPEATED}.5",
        f"{NOON} +02:00",
        f"{NOON}+02",
        "2024-02-30T10:00:00Z",
    ]
    input_dir = write_files(
        tmp_path / "in",
        [
            "began,area",
            *(
                f"{time},a"
                for time in [
                    *naive_times,
                    *offset_times,
                    *invalid_times,
                    f"{REPEATED}+02:00",
                ]
            ),
        ],
        ["began,area,timestamp,region", f"ignored,ignored,{NOON},a"],
    )
    events_df = ingest.ingest_mixed_csv(spark, input_dir, f"{tmp_path}/out")
    assert collect_tuples(events_df) == [
        (at("2024-01-05 10"), "a", 4, 3),
        (at("2024-10-27 01:30"), "a", 0, 1),
    ]
    reasons = collect_tuples(
        read_published(spark, f"{tmp_path}/out/quarantine"), "line_no", "reason"
    )
    expected = ["nonexistent_time", "ambiguous_time", *["bad_timestamp"] * 3]
    assert reasons == list(enumerate(expected, 8))
    with pytest.raises(ValidationError, match="bad rows"):
        ingest.ingest_mixed_csv(
            spark, input_dir, f"{tmp_path}/out", Settings(strict=True)
        )


@pytest.mark.parametrize(
    ("source_type", "time_format", "regions"),
    [
        ("remote_csv", "by_source", "z"),
        ("remote_csv", "wall", "w"),
        ("remote_csv", "auto", "wz"),
        ("local_csv", "offset", "z"),
        ("local_csv", "auto", "wz"),
    ],
)
def test_local_and_remote_loaders_respect_time_format(
    spark, tmp_path, source_type, time_format, regions
):
    input_dir = write_files(
        tmp_path / "in", [HEADER, f"{NOON},w", "2024-01-05T10:00:00Z,z"]
    )
    settings = Settings(time_format=time_format)
    cache_dir = tmp_path / "cache"
    loaded = load_source(
        spark, source_type, f"file://{input_dir}", settings, str(cache_dir)
    )
    assert collect_tuples(loaded.rows) == [
        (at("2024-01-05 10:00"), region) for region in regions
    ]
    assert cache_dir.exists() == (source_type == "remote_csv")


def test_missing_or_unknown_sources_raise(spark, tmp_path):
    with pytest.raises(ValueError, match="No source location"):
        ingest.ingest_remote_csv(spark, None, str(tmp_path))
    with pytest.raises(ValueError, match="Unknown source type"):
        load_source(spark, "telegraph", str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_source(spark, "local_csv", f"{tmp_path}/absent.csv")
