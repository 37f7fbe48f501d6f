"""Tests for skew handling in joins, ordering and percentiles.

Size thresholds are lowered so that small inputs exercise the large-data code paths.
"""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, collect_dicts, make_df, collect_tuples
from tocsin.operators import as_of, joins, ordering
from tocsin.operators.percentiles import exact_percentiles


@pytest.fixture
def skewed(spark):
    return spark.range(300).selectExpr("id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key")


def test_hot_key_is_salted_and_only_its_lookup_rows_are_replicated(spark, skewed):
    lookup_df = spark.range(10).toDF("key")
    key_counts_df = skewed.groupBy("key").count()
    salted_df, replicated_df = joins.with_shards(
        skewed, lookup_df, key_counts_df, ["key"], ["id"], per_shard=20
    )
    assert (
        max(
            count
            for *_, count in collect_tuples(salted_df.groupBy("key", "_shard").count())
        )
        < 40
    )
    assert collect_tuples(replicated_df) == [(0, shard) for shard in range(5)] + [
        (key, 0) for key in range(1, 10)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sharded_join_matches_plain_join_with_mixed_key_types(
    spark, skewed, huge_data, how
):
    lookup_df = spark.range(100).selectExpr("int(id DIV 2) AS key", "id AS value")
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], ["id"], how)
    assert collect_tuples(joined_df) == collect_tuples(
        skewed.join(lookup_df, ["key"], how)
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert joins.can_broadcast(spark.range(100_000))
    assert not joins.can_broadcast(spark.range(40).selectExpr("repeat('x', 1000000)"))


@pytest.mark.parametrize("changes_are", ["few", "many", "crowded"])
def test_as_of_join_matches_latest_change(spark, request, monkeypatch, changes_are):
    if changes_are != "few":
        request.getfixturevalue("huge_data")
    if changes_are == "crowded":
        monkeypatch.setattr(as_of, "MAX_CHANGES_PER_HOUR", 1)
    rng = random.Random(1)

    def random_timestamp():
        return at("2024-01-01") + timedelta(minutes=20 * rng.randrange(30))

    changes = [
        (rng.choice("ab"), random_timestamp(), i, rng.choice([None, i]))
        for i in range(30)
    ]
    rows = [
        (i, rng.choice(["a", "a", "b", "c", None]), random_timestamp())
        for i in range(400)
    ]
    joined_df = as_of.as_of_join(
        make_df(spark, "id INT, key STRING, time TIMESTAMP", rows),
        make_df(spark, "key STRING, since TIMESTAMP, serial INT, value INT", changes),
        "key",
        "time",
        ["since", "serial"],
        ["value"],
        ["id"],
    )
    assert collect_tuples(joined_df, "id", "value") == [
        (
            i,
            max((c for c in changes if c[0] == key and c[1] <= time), default=[None])[
                -1
            ],
        )
        for i, key, time in rows
    ]


def test_adjacent_rows_and_row_numbers_span_range_partitions(spark, huge_data):
    values = {"a": sorted(random.Random(2).sample(range(200), 40)), "b": [5]}
    df = make_df(
        spark, "key STRING, x INT", [(key, x) for key in values for x in values[key]]
    )
    adjacent_df = ordering.with_adjacent_rows(df, "key", ["x"], ["x"])
    assert collect_tuples(adjacent_df, "key", "x", "previous.x", "following.x") == [
        (key, *triple)
        for key, xs in values.items()
        for triple in zip(xs, [None, *xs], [*xs[1:], None])
    ]
    numbered_df = ordering.with_row_number(df, "place", "key", [F.desc("x")])
    assert collect_tuples(numbered_df) == [
        (key, x, len(xs) - index)
        for key, xs in values.items()
        for index, x in enumerate(xs)
    ]


@pytest.mark.parametrize("max_sorted", [3, 10_000])
def test_percentiles_are_exact_regardless_of_distribution(spark, max_sorted):
    rng = random.Random(3)
    groups = {
        "clustered": [1 + rng.random() * 1e-9 for _ in range(2000)]
        + [-5.0, 0.0, 1e3, 1e305],
        "tied": [float(rng.randrange(5)) for _ in range(500)],
        **{f"n{n}": [rng.random() for _ in range(n)] for n in (1, 2, 4, 11, 31, 51)},
    }
    df = make_df(
        spark, "key STRING, value DOUBLE", [(k, v) for k in groups for v in groups[k]]
    )
    percentiles = {"p0": 0, "p50": 50, "p95": 95, "p99": 99, "p100": 100}
    actual = collect_dicts(exact_percentiles(df, ["key"], percentiles, max_sorted))
    assert len(actual) == len(groups)
    for row in actual:
        values = sorted(groups[row.pop("key")])
        last_index = len(values) - 1
        assert row == {
            name: values[round(p / 100 * last_index)] for name, p in percentiles.items()
        }
