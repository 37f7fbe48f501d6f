"""Resample alert events into gap-filled count series.

Series tables use long format: ``series_name``, a period column such as ``hour_start``, and
``alert_count``. Events are reduced to counts by partial aggregation before any grouping by series.
After that, the size of a series depends only on its time range, not its event volume, so there is
no skew between regions. This lets downstream operators use one window or one model fit per series.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions import clock
from tocsin.session import materialize, repartition_for_compute

OVERALL = "*"
PERIODS_PER_BLOCK = 8192


class Period(NamedTuple):
    """A resampling rule that maps timestamps to period indexes, and indexes to labels."""

    column: str
    number: Callable[[str], Column]
    label: Callable[[Column], Column]


def every(seconds: int, column: str) -> Period:
    """Return a rule for fixed-length periods, aligned to UTC and labelled by start time."""
    return Period(
        column,
        lambda timestamp: clock.period_index(timestamp, seconds),
        lambda index: F.timestamp_seconds(index * seconds),
    )


def local_days(time_zone: str) -> Period:
    """Return a rule for calendar days in ``time_zone``, which may not be 24 hours long."""
    return Period(
        "local_date",
        lambda timestamp: clock.period_index(
            F.from_utc_timestamp(timestamp, time_zone), clock.DAY
        ),
        lambda index: F.date_from_unix_date(index.cast("int")),
    )


HOURS = every(clock.HOUR, "hour_start")


class SeriesSet(NamedTuple):
    """Overall and regional series for repeated use, split so each step reads only what it needs.

    ``regions`` holds the ``series_name`` of each ``regional`` series.
    """

    overall: DataFrame
    regional: DataFrame
    regions: DataFrame

    @classmethod
    def from_counts(cls, counts: DataFrame, with_regions: bool = True) -> SeriesSet:
        """Build from hourly ``regional_counts``.

        Only the overall series is materialized after gap filling.
        """
        overall = fill_gaps(
            _overall_counts(counts), "series_name", _overall_span(counts)
        )
        regional = counts if with_regions else counts.limit(0)
        spans = materialize(_shared_spans(regional))
        return cls(
            # A single partition avoids shuffles for windows and aggregates over this series.
            materialize(_label_periods(overall, HOURS)).coalesce(1),
            _label_periods(fill_gaps(regional, "series_name", spans), HOURS),
            spans.select("series_name").distinct(),
        )

    @classmethod
    def from_series(cls, series: DataFrame) -> SeriesSet:
        """Build from a table that already contains the overall and regional series."""
        regional = filter_regional(series)
        return cls(
            filter_overall(series), regional, regional.select("series_name").distinct()
        )


def regional_counts(
    events: DataFrame, period: Period = HOURS, *extra_aggs: Column
) -> DataFrame:
    """Materialize the event ``count`` and any ``extra_aggs`` per region and non-empty period."""
    keys = F.col("region").alias("series_name"), period.number("started_at").alias(
        "period"
    )
    return materialize(
        events.groupBy(*keys).agg(F.count("*").alias("count"), *extra_aggs)
    )


def overall_series(events: DataFrame, period: Period = HOURS) -> DataFrame:
    """Return the ``*`` series: total events per period, zero-filled from first to last event."""
    counts = events.groupBy(period.number("started_at").alias("period")).count()
    overall = materialize(counts.withColumn("series_name", F.lit(OVERALL)))
    return _label_periods(
        fill_gaps(overall, "series_name", _series_spans(overall)), period
    )


def regional_series(events: DataFrame, period: Period = HOURS) -> DataFrame:
    """Return one zero-filled series per region on a shared time axis.

    The axis is the union of the regions' first-to-last spans. Periods outside every span were not
    observed, so they are omitted rather than filled with 0.
    """
    counts = regional_counts(events, period)
    return _label_periods(
        fill_gaps(counts, "series_name", _shared_spans(counts)), period
    )


def all_series(events: DataFrame, period: Period = HOURS) -> DataFrame:
    """Build the regional and overall series in a single pass over the events."""
    regional = regional_counts(events, period)
    spans = _shared_spans(regional).unionByName(_overall_span(regional))
    return _label_periods(
        fill_gaps(_with_overall(regional), "series_name", spans), period
    )


def nonzero_counts(events: DataFrame, period: Period = HOURS) -> DataFrame:
    """Return the rows of ``all_series`` that have a nonzero count."""
    return _label_periods(_with_overall(regional_counts(events, period)), period)


def filter_overall(series: DataFrame) -> DataFrame:
    """Return the rows of the overall series."""
    return series.filter(F.col("series_name") == OVERALL)


def filter_regional(series: DataFrame) -> DataFrame:
    """Return the rows of the regional series."""
    return series.filter(F.col("series_name") != OVERALL)


def fill_gaps(counts: DataFrame, key: str, spans: DataFrame) -> DataFrame:
    """Zero-fill the periods missing from ``(key, period, count)`` rows within each key's spans.

    ``spans`` holds disjoint ``(key, first, last)`` intervals that cover the counts. Only input rows
    are shuffled; zero rows are generated afterwards. The result is partitioned by ``key``, so
    per-key windows and model fits need no further shuffle.
    """
    boundaries = spans.selectExpr(
        key, "stack(2, first, 0L, last + 1, NULL) AS (period, count)"
    )
    next_period = F.lead("period").over(
        Window.partitionBy(key).orderBy("period", "count")
    )
    # Each count or span start is followed by zeros up to the next count or span boundary.
    intervals = (
        repartition_for_compute(
            counts.select(*boundaries.columns).union(boundaries), key
        )
        .select(
            key, "count", F.col("period").alias("start"), (next_period - 1).alias("end")
        )
        .filter("count IS NOT NULL AND start <= end")
    )
    periods = explode_periods(intervals, F.col("start"), F.col("end"), "period")
    return periods.selectExpr(key, "period", "if(period = start, count, 0) AS count")


def explode_periods(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row into one row per index from ``first`` to ``last``, a block at a time."""
    block_starts = F.explode(F.sequence(first, last, F.lit(PERIODS_PER_BLOCK)))
    block = F.sequence("_start", F.least(F.col("_start") + PERIODS_PER_BLOCK - 1, last))
    return (
        df.withColumn("_start", block_starts)
        .withColumn(name, F.explode(block))
        .drop("_start")
    )


def pivot_by_region(
    events: DataFrame, regions: DataFrame, period: Period = HOURS
) -> DataFrame:
    """Pivot the regional series to one column per listed region, plus one for all other regions.

    Columns are numbered in ``region_uid`` order, since region names make poor column names.
    """
    region_names = [
        row.region for row in sorted(regions.select("region_uid", "region").collect())
    ]
    counts = regional_counts(events, period)
    time_axis = explode_periods(
        _axis_intervals(counts), F.col("first"), F.col("last"), "period"
    )
    region = F.col("series_name")
    count = F.col("count")
    conditions = {
        f"region_{index:02d}": region == name
        for index, name in enumerate(region_names, 1)
    }
    conditions["other_regions"] = ~region.isin(region_names)
    return (
        counts.unionByName(time_axis, allowMissingColumns=True)
        .groupBy(period.label(F.col("period")).alias(period.column))
        .agg(
            *(
                F.sum(F.when(condition, count)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .fillna(0)
    )


def _overall_counts(regional: DataFrame) -> DataFrame:
    overall = regional.groupBy("period").agg(F.sum("count").alias("count"))
    return overall.withColumn("series_name", F.lit(OVERALL))


def _with_overall(regional: DataFrame) -> DataFrame:
    return regional.unionByName(_overall_counts(regional))


def _series_spans(counts: DataFrame) -> DataFrame:
    bounds = F.min("period").alias("first"), F.max("period").alias("last")
    return counts.groupBy("series_name").agg(*bounds)


def _overall_span(regional: DataFrame) -> DataFrame:
    return _series_spans(regional.withColumn("series_name", F.lit(OVERALL)))


def _axis_intervals(counts: DataFrame) -> DataFrame:
    """Merge the spans of all series into disjoint intervals within each block."""
    block_size = PERIODS_PER_BLOCK
    blocks = F.explode(
        F.sequence(
            F.floor(F.col("first") / block_size), F.floor(F.col("last") / block_size)
        )
    )
    block_spans = (
        _series_spans(counts)
        .withColumn("block", blocks)
        .groupBy("block", F.expr(f"greatest(first, block * {block_size}) AS first"))
        .agg(F.expr(f"max(least(last, (block + 1) * {block_size} - 1)) AS last"))
    )
    block_window = Window.partitionBy("block").orderBy("first")
    max_previous_end = F.max("last").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_start = F.when(F.col("first") <= max_previous_end + 1, None).otherwise(
        F.col("first")
    )
    return (
        block_spans.withColumn("opening", interval_start)
        .withColumn("first", F.max("opening").over(block_window))
        .groupBy("block", "first")
        .agg(F.max("last").alias("last"))
        .drop("block")
    )


def _shared_spans(counts: DataFrame) -> DataFrame:
    """Pair every series with every interval of the shared time axis.

    Apart from one interval per block, there are fewer intervals than series, and therefore fewer
    than the square root of the gap-filled row count. That is small enough to send to every task.
    """
    intervals = (
        _axis_intervals(counts).agg(F.collect_list(F.struct("first", "last"))).scalar()
    )
    series_names = counts.select("series_name").distinct()
    return series_names.withColumn("intervals", intervals).select(
        "series_name", F.inline("intervals")
    )


def _label_periods(counts: DataFrame, period: Period) -> DataFrame:
    return counts.select(
        "series_name",
        period.label(F.col("period")).alias(period.column),
        F.col("count").alias("alert_count"),
    ).sortWithinPartitions("series_name", period.column)
