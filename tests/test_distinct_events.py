"""Test alert deduplication and the shuffles it requires. The alerts are synthetic."""

import re
from datetime import timedelta

import pytest

from tests.support import HOUR, at, make_df, collect_tuples
from tocsin.operators import resample, validation

SCHEMA = "started_at TIMESTAMP, region STRING"
START = at("2024-01-01")
MICROSECOND = timedelta(microseconds=1)
BACKGROUND_EVENTS = [
    (START + hour * HOUR, region) for hour in range(500) for region in "abcdefgh"
]


@pytest.fixture
def shuffle_keys(capsys):
    def get_leading_shuffle_keys(df):
        df.explain()
        return sorted(
            re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)
        )

    return get_leading_shuffle_keys


def test_alerts_are_deduplicated_and_counted_in_one_shuffle(
    spark, shuffle_keys, monkeypatch
):
    monkeypatch.setattr(resample, "materialize", lambda df: df)
    counts_df = resample.regional_counts(
        validation.deduplicate_events(make_df(spark, SCHEMA, BACKGROUND_EVENTS))
    )
    assert shuffle_keys(counts_df) == ["region"]


@pytest.mark.parametrize(
    "more, keys",
    [
        ([(START + n * HOUR / 2, "busy") for n in range(1000)], ["region"]),
        (
            [(START + n * MICROSECOND, "a") for n in range(1000)],
            ["region", "started_at"],
        ),
        ([(START, "a")] * 1000, ["region", "started_at"]),
        (BACKGROUND_EVENTS * 2, ["started_at"]),
    ],
    ids=["busy region", "burst", "one alert repeated", "all alerts repeated"],
)
def test_only_skewed_partitions_are_repartitioned_by_timestamp(
    spark, shuffle_keys, monkeypatch, more, keys
):
    monkeypatch.setattr(validation, "_CROWDED_ROWS", 0)
    events_df = validation.deduplicate_events(
        make_df(spark, SCHEMA, BACKGROUND_EVENTS + more)
    )
    assert shuffle_keys(events_df) == keys
    assert collect_tuples(events_df) == sorted({*BACKGROUND_EVENTS, *more})


def test_drops_null_empty_and_duplicate_rows_but_keeps_near_duplicates(spark):
    timestamps = [at("1790-01-01"), START - MICROSECOND, START, START + MICROSECOND]
    valid = [
        (timestamp, region) for timestamp in timestamps for region in ("a", "a ", "A")
    ]
    invalid = [(None, "a"), (START, None), (START, ""), (None, None)]
    for rows, expected in [
        ((valid + invalid) * 2, sorted(valid)),
        (invalid, []),
        ([], []),
    ]:
        events_df = validation.deduplicate_events(make_df(spark, SCHEMA, rows))
        assert (events_df.columns, collect_tuples(events_df)) == (
            ["started_at", "region"],
            expected,
        )
