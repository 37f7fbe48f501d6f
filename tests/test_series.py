"""Tests for resampling, features, chronological splits and incremental counts from daily loads."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    HOUR,
    assert_same_table,
    at,
    make_df,
    make_series_df,
    run_duckdb_query,
    collect_tuples,
    write_table,
)
from tocsin.operators import features, holdout, resample
from tocsin.operators.validation import ValidationError
from tocsin.plans.daily_loads import HourlyCounts
from tocsin.queries.series_sql import HOURLY_COUNTS_UPSERT
from tocsin.sinks.tables import read_published
from tocsin.sources.tables import read_table

START = at("2024-01-01")


def events(spark, **hours):
    rows = [(START + hour * HOUR, region) for region in hours for hour in hours[region]]
    return make_df(spark, "started_at TIMESTAMP, region STRING", rows)


def test_regional_series_and_lags_skip_hours_outside_all_region_spans(spark):
    series_df = resample.all_series(events(spark, a=[0, 0.5, 2], b=[6]))
    lagged_df = features.add_features(series_df, [1])
    actual = collect_tuples(
        lagged_df, "series_name", "hour_start", "alert_count", "alert_count_lag_1"
    )
    hours = {"*": range(7), "a": [0, 1, 2, 6], "b": [0, 1, 2, 6]}
    counts = {"*": [2, 0, 1, 0, 0, 0, 1], "a": [2, 0, 1, 0], "b": [0, 0, 0, 1]}
    assert actual == [
        (name, START + hour * HOUR, count, previous_count)
        for name in hours
        for hour, count, previous_count in zip(
            hours[name], counts[name], [None, *counts[name]]
        )
    ]


def test_resamples_to_quarter_hours_and_local_days(spark):
    events_df = events(spark, a=[21.9, 22, 22.6])
    quarter_hourly_df = resample.overall_series(
        events_df, resample.every(900, "quarter")
    )
    assert [count for _, _, count in collect_tuples(quarter_hourly_df)] == [1, 1, 0, 1]
    daily_df = resample.regional_series(events_df, resample.local_days("Europe/Kyiv"))
    assert collect_tuples(daily_df) == [
        ("a", START.date(), 1),
        ("a", at("2024-01-02").date(), 2),
    ]


def test_gap_to_outlier_timestamp_is_filled_only_in_overall_series(spark):
    outlier_hour = (at("1790-01-01") - START) // HOUR
    series_df = resample.all_series(events(spark, a=[outlier_hour], b=[0]))
    assert collect_tuples(resample.filter_regional(series_df)) == [
        ("a", at("1790-01-01"), 1),
        ("a", START, 0),
        ("b", at("1790-01-01"), 0),
        ("b", START, 1),
    ]
    agg_exprs = "count(*)", "count(DISTINCT hour_start)", "sum(alert_count)"
    assert collect_tuples(
        resample.filter_overall(series_df).selectExpr(*agg_exprs)
    ) == [(1 - outlier_hour,) * 2 + (2,)]


def test_nested_adjacent_and_cross_block_spans_merge_into_one_time_axis(
    spark, monkeypatch
):
    monkeypatch.setattr(resample, "PERIODS_PER_BLOCK", 8)
    rng = random.Random(3)
    starts = [rng.randrange(-60, 60) for _ in range(25)]
    hours = {
        f"r{n:02d}": [s, s + rng.choice([0, 1, 2, 11])] for n, s in enumerate(starts)
    }
    time_axis = sorted(
        {hour for first, last in hours.values() for hour in range(first, last + 1)}
    )
    assert len(time_axis) < time_axis[-1] - time_axis[0]
    expected = [
        (name, START + h * HOUR, hours[name].count(h))
        for name in hours
        for h in time_axis
    ]
    events_df = events(spark, **hours)
    assert collect_tuples(resample.regional_series(events_df)) == expected
    series_set = resample.SeriesSet.from_counts(resample.regional_counts(events_df))
    assert collect_tuples(series_set.regional) == expected
    assert collect_tuples(series_set.overall) == collect_tuples(
        resample.overall_series(events_df)
    )


def test_pivot_zero_fills_regions_without_events(spark):
    regions_df = make_df(spark, "feed_regions", [(9, "a"), (3, "silent")])
    pivoted_df = resample.pivot_by_region(
        events(spark, a=[0], b=[0], c=[0, 1]), regions_df
    )
    assert pivoted_df.columns == [
        "hour_start",
        "region_01",
        "region_02",
        "other_regions",
    ]
    assert collect_tuples(pivoted_df) == [(START, 0, 1, 2), (START + HOUR, 0, 0, 1)]


def test_lag_parameters(spark):
    series_df = make_series_df(spark, a=[1, 2, 3])
    assert (
        features.add_features(series_df, []).columns[-2:]
        == features.feature_names()[-2:]
    )
    assert features.feature_matrix(series_df, [2]).count() == 1
    assert features.feature_matrix(series_df).count() == 0
    with pytest.raises(ValidationError, match="alert_count"):
        features.add_features(series_df.drop("alert_count"))
    with pytest.raises(ValueError, match="future"):
        features.add_features(series_df, [0])


@pytest.mark.parametrize("share", [0.2, 0.1, 0.3, 0.9])
def test_split_sizes_truncate_in_double_precision(spark, share):
    series_df = make_series_df(spark, **{f"{n:02d}": [1] * n for n in range(1, 41)})
    train_sizes = {n: int(n * (1 - share)) for n in range(3, 41)}
    summary_df = holdout.summarize_splits(holdout.split(series_df, share))
    assert collect_tuples(
        summary_df, "series_name", "train_events", "test_events", "test_start"
    ) == [
        (f"{n:02d}", n_train, n - n_train, START + n_train * HOUR)
        for n, n_train in train_sizes.items()
        if n_train
    ]


@pytest.mark.parametrize("share", [0, 1, -0.2])
def test_split_rejects_out_of_range_test_share(spark, share):
    with pytest.raises(ValueError, match="strictly between"):
        holdout.split(make_series_df(spark, a=[1, 2, 3]), share)


def test_out_of_order_and_interrupted_loads_produce_same_counts(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(
                [None, *(START + 0.5 * step * HOUR for step in (0, 1, 2, 3, 700, 701))]
            ),
            rng.choice(["a", "b", "c", "", None]),
            "local_csv",
            START + rng.randrange(72) * HOUR,
        )
        for _ in range(60)
    ]
    write_table(tmp_path, "alert_events", rows)
    archive_df = read_table(spark, tmp_path, "alert_events")
    hourly_counts = HourlyCounts(spark, f"{tmp_path}/out")

    hourly_counts.apply(archive_df.filter(F.col("loaded_at") >= START + 60 * HOUR))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(hourly_counts.counts, "write", lambda df: 1 / 0)
        hourly_counts.apply(archive_df, before=at("2024-01-02").date())
    hourly_counts.apply(archive_df)
    assert_same_table(
        hourly_counts.apply(archive_df).toArrow(),
        run_duckdb_query(tmp_path, HOURLY_COUNTS_UPSERT),
    )

    late_event = (START + 0.1 * HOUR, "a", "local_csv", START + 999 * HOUR)
    hourly_counts.apply(archive_df.union(make_df(spark, "alert_events", [late_event])))
    assert collect_tuples(
        read_published(spark, f"{tmp_path}/out/counts"), "region"
    ) == [("a",)]


def test_same_size_batches_of_one_load_are_each_counted_once(spark, tmp_path):
    hourly_counts = HourlyCounts(spark, str(tmp_path))
    for region in "aba":
        counts_df = hourly_counts.apply(
            make_df(spark, "alert_events", [(START, region, "local_csv", START)])
        )
    assert collect_tuples(counts_df, "region", "alert_count") == [("a", 1), ("b", 1)]
    assert hourly_counts.applied.read().count() == 2
