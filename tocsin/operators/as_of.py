"""As-of (point-in-time) join: match each row to its key's state at the row's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import HOUR, period_start
from tocsin.operators.joins import lookup_join
from tocsin.operators.ordering import with_range_id

MAX_CHANGES_PER_HOUR = 100


def as_of_join(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    time: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    salt: Sequence[str],
) -> DataFrame:
    """Add to each row the ``value_cols`` of its key's latest change at or before ``time``.

    ``order_cols`` sorts a key's changes and must start with the effective timestamp. Rows before
    the first change get nulls; a null value never falls back to an older change. The ``salt``
    columns distinguish rows with the same key and time. ``rows`` should be cheap to read twice.

    Changes are usually rare, so each row is only compared with those in its own hour. If any key
    exceeds ``MAX_CHANGES_PER_HOUR``, rows and changes are unioned and forward-filled instead.
    """
    states = changes.select(
        key,
        period_start(order_cols[0], HOUR).alias("_hour"),
        F.col(order_cols[0]).alias("_from"),
        F.struct(*order_cols).alias("_order"),
        F.struct(*value_cols).alias("_state"),
    )
    hot_hours = (
        states.groupBy(key, "_hour").count().filter(f"count > {MAX_CHANGES_PER_HOUR}")
    )
    join_strategy = _join_by_hour if hot_hours.isEmpty() else _merge_timelines
    return join_strategy(rows, states, key, time, salt).select(
        *rows.columns, "_state.*"
    )


def _join_by_hour(
    rows: DataFrame, states: DataFrame, key: str, time: str, salt: Sequence[str]
) -> DataFrame:
    """Join each row to its hour's initial state and changes, keeping the one valid at ``time``."""
    bucketed = rows.withColumn("_hour", period_start(time, HOUR))
    required_hours = (
        bucketed.select(key, "_hour").distinct().withColumn("_from", F.col("_hour"))
    )
    initial_states = (
        _get_latest_states(states, key, "_hour")
        .unionByName(required_hours, allowMissingColumns=True)
        .withColumn(
            "_state", _forward_fill_state([key], "_hour", F.asc_nulls_last("_from"))
        )
        .filter("_from IS NOT NULL")
    )
    hour_window = Window.partitionBy(key, "_hour").orderBy(F.asc_nulls_first("_order"))
    validity_intervals = (
        initial_states.unionByName(states, allowMissingColumns=True)
        .withColumn("_until", F.lead("_from").over(hour_window))
        .drop("_order")
    )
    is_outside_interval = (F.col(time) < F.col("_from")) | (
        F.col(time) >= F.col("_until")
    )
    joined = lookup_join(bucketed, validity_intervals, [key, "_hour"], salt, "left")
    return joined.filter(~is_outside_interval.eqNullSafe(True))


def _merge_timelines(
    rows: DataFrame, states: DataFrame, key: str, time: str, salt: Sequence[str]
) -> DataFrame:
    """Union rows and changes, sort by time with changes first on ties, and forward-fill state."""
    probe_rows = rows.withColumns({"_from": F.col(time), "_is_row": F.lit(True)})
    order_cols = ["_from", "_is_row", "_order"]
    timeline = with_range_id(
        states.unionByName(probe_rows, True), [key, *order_cols, *salt]
    )
    final_states = _get_latest_states(timeline, key, "_range").withColumn(
        "_state", _forward_fill_state([key], "_range")
    )
    # An initial state has a null timestamp, so it sorts first in its range.
    initial_states = final_states.withColumn(
        "_state", F.lag("_state").over(Window.partitionBy(key).orderBy("_range"))
    )
    return (
        timeline.unionByName(initial_states, allowMissingColumns=True)
        .withColumn("_state", _forward_fill_state([key, "_range"], *order_cols))
        .filter("_is_row")
    )


def _get_latest_states(states: DataFrame, key: str, bucket_col: str) -> DataFrame:
    return states.groupBy(key, bucket_col).agg(
        F.max_by("_state", "_order").alias("_state")
    )


def _forward_fill_state(keys: Sequence[str], *order_cols: Column | str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.last("_state", ignorenulls=True).over(running_window)
