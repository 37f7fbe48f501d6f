"""Tests for alert validation rules and archive profiling."""

import pytest
from pyspark.sql import functions as F

from tests.support import HOUR, at, make_df, collect_tuples
from tocsin.operators import profiling, validation
from tocsin.operators.validation import ValidationError

TEN_AM = at("2024-01-05 10:00")


@pytest.fixture
def archive(spark):
    keys = [
        (TEN_AM, "a"),
        (TEN_AM, "a"),
        (TEN_AM, "a"),
        (TEN_AM, ""),
        (TEN_AM, None),
        (None, "b"),
        (TEN_AM, "A"),
    ]
    rows = [(*key, "local_csv", TEN_AM) for key in keys] + [
        (TEN_AM, "a", "active_feed", TEN_AM + 14 * HOUR)
    ]
    return make_df(spark, "alert_events", rows)


def test_counts_all_duplicate_rows_and_treats_blank_region_as_null(archive):
    assert collect_tuples(validation.check_loads(archive)) == [
        ("active_feed", at("2024-01-06").date(), 1, 0, 0, 0, 0, True),
        ("local_csv", TEN_AM.date(), 7, 1, 2, 5, 2, False),
    ]
    assert collect_tuples(
        validation.find_duplicate_alerts(archive), "region", "copies", "source_types"
    ) == [
        (None, 2, ["local_csv"]),
        ("a", 4, ["active_feed", "local_csv"]),
    ]


def test_count_violations_accepts_custom_key_columns(archive):
    counts_df = validation.count_violations(archive, key=["loaded_at"])
    assert counts_df.columns[1] == "null_loaded_at"
    assert collect_tuples(counts_df) == [(8, 0, 7, 1, False)]


def test_validation_errors_have_descriptive_messages(archive):
    with pytest.raises(ValidationError, match="'duplicate_rows': 5"):
        validation.check_loads(archive, enforcing=True)
    with pytest.raises(ValidationError, match=r"\['loaded_at', 'region'\]"):
        validation.check_loads(archive.drop("region", "loaded_at"))
    with pytest.raises(ValidationError, match="empty"):
        validation.check_loads(archive.limit(0))
    with pytest.raises(ValidationError, match="no time zone"):
        started_at_ntz = F.col("started_at").cast("timestamp_ntz")
        validation.check_loads(archive.withColumn("started_at", started_at_ntz))


def test_tied_regions_share_a_rank(archive):
    assert collect_tuples(profiling.summarize_archive(archive)) == [
        ("*", 8, TEN_AM, TEN_AM, None),
        ("A", 1, TEN_AM, TEN_AM, 2),
        ("a", 4, TEN_AM, TEN_AM, 1),
        ("b", 1, None, None, 2),
    ]


def test_distinct_count_estimates_are_within_three_percent_at_high_cardinality(spark):
    events_df = spark.range(900_000).selectExpr(
        "timestamp_seconds(id % 600000) AS started_at",
        "string(int(id % 3 = 0)) AS region",
    )
    assert collect_tuples(profiling.estimate_event_counts(events_df)) == [
        ("*", 900_000, pytest.approx(600_000, rel=0.03)),
        ("0", 600_000, pytest.approx(400_000, rel=0.03)),
        ("1", 300_000, pytest.approx(200_000, rel=0.03)),
    ]
