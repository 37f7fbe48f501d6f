"""Service dashboard metrics and alert rules, evaluated every minute over trailing windows.

A tick is a minute boundary, numbered from the epoch, and is the exclusive end of its windows.
Requests are first aggregated to one row per tick. Ticks are then partitioned by day, and each day
gets a copy of the lookback ticks it needs, so no window partition spans the full history.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import DAY, MINUTE, period_index
from tocsin.operators.resample import explode_periods
from tocsin.operators.traffic import (
    LATENCY_BOUNDS,
    RATE_WINDOW,
    cumulative_buckets,
    histogram_quantile,
    deduplicate_requests,
)
from tocsin.session import materialize

TICKS_PER_DAY = DAY // MINUTE
MEASURED_COLUMNS = ("requested_at", "status_code", "duration_s", "prediction_count")
COUNTERS = {
    "requests": "count(*)",
    "rejections": "count_if(status_code = 429)",
    "auth_failures": "count_if(status_code = 401)",
    "slow_requests": "count_if(duration_s > 1)",
    "predictions": "coalesce(sum(prediction_count), 0)",
}
_BUCKETS = [f"bucket_{index}" for index in range(len(LATENCY_BOUNDS))]


class AlertRule(NamedTuple):
    """A rule that fires when its condition is met at a tick and the preceding ``hold`` ticks.

    The condition sums ``measure``, a SQL expression over the ``COUNTERS``, across the trailing
    ``minutes`` and applies the threshold comparison ``breach``.
    """

    name: str
    severity: str
    measure: str
    breach: str
    minutes: int
    hold: int


RULES = (
    AlertRule(
        "rate_limit_rejections", "warning", "rejections", "> 10", minutes=5, hold=5
    ),
    AlertRule("auth_failures", "warning", "auth_failures", "> 5", minutes=5, hold=5),
    # p95 latency exceeds one second when more than 1 in 20 requests take longer than that.
    AlertRule(
        "latency_p95",
        "warning",
        "20 * slow_requests - requests",
        "> 0",
        minutes=5,
        hold=10,
    ),
    AlertRule("no_predictions", "info", "predictions", "= 0", minutes=60, hold=60),
)


def tick_counters(requests: DataFrame) -> DataFrame:
    """Aggregate the ``COUNTERS`` and latency buckets over the minute before each tick.

    Minutes with no requests are omitted.
    """
    tick = period_index("requested_at", MINUTE) + 1
    return requests.groupBy(tick.alias("tick")).agg(
        *(F.expr(f"{counter} AS {name}") for name, counter in COUNTERS.items()),
        *(bucket.alias(name) for name, bucket in zip(_BUCKETS, cumulative_buckets())),
    )


def tick_days(counters: DataFrame) -> DataFrame:
    """Return one row per ``day`` from the ``first_tick`` to the ``last_tick`` of the counters."""
    span = counters.selectExpr("min(tick) AS first_tick", "max(tick) AS last_tick")
    first_day, last_day = (
        F.floor(F.col(column) / TICKS_PER_DAY) for column in span.columns
    )
    return explode_periods(span, first_day, last_day, "day")


def max_lookback_ticks(rules: Sequence[AlertRule] = RULES) -> int:
    """Return the number of preceding ticks needed to evaluate all ``rules``."""
    return max(rule.minutes - 1 + rule.hold for rule in rules)


def dashboard_metrics(log: DataFrame) -> DataFrame:
    """Compute request rate, counters and histogram p95 over each tick's trailing five minutes."""
    minutes = RATE_WINDOW // MINUTE
    counters = materialize(tick_counters(deduplicate_requests(log, *MEASURED_COLUMNS)))
    rolling_sums = (
        f"sum({name}) OVER {_trailing_window(minutes)} AS {name}"
        for name in [*COUNTERS, *_BUCKETS]
    )
    ticks = _fill_tick_gaps(counters, tick_days(counters), minutes - 1)
    totals = _drop_lookback_ticks(ticks.selectExpr("day", "tick", *rolling_sums))
    histograms = totals.selectExpr("*", f"array({', '.join(_BUCKETS)}) AS counts")
    return histograms.withColumn(
        "p95_s", histogram_quantile("counts", 0.95)
    ).selectExpr(
        f"timestamp_seconds(tick * {MINUTE}) AS tick",
        f"requests / {RATE_WINDOW} AS request_rate",
        "predictions",
        "rejections",
        "auth_failures",
        "p95_s",
    )


def firing_ticks(
    counters: DataFrame, days: DataFrame, rules: Sequence[AlertRule] = RULES
) -> DataFrame:
    """Return ``rule``, ``severity`` and ``tick`` for each firing in the given ``tick_days``."""
    breach_conditions = [
        f"sum({rule.measure}) OVER {_trailing_window(rule.minutes)} {rule.breach} AS met_{index}"
        for index, rule in enumerate(rules)
    ]
    hold_conditions = [
        f"count_if(met_{index}) OVER {_trailing_window(rule.hold + 1)} > {rule.hold}"
        for index, rule in enumerate(rules)
    ]
    evaluated = (
        _fill_tick_gaps(counters, days, max_lookback_ticks(rules))
        .selectExpr("day", "tick", *breach_conditions)
        .selectExpr("day", "tick", f"array({', '.join(hold_conditions)}) AS states")
    )
    rule_states = _drop_lookback_ticks(evaluated).selectExpr(
        "tick", "posexplode(states) AS (index, fires)"
    )
    return rule_states.filter("fires").select(
        F.lit([rule.name for rule in rules])[F.col("index")].alias("rule"),
        F.lit([rule.severity for rule in rules])[F.col("index")].alias("severity"),
        "tick",
    )


def alert_episodes(log: DataFrame, rules: Sequence[AlertRule] = RULES) -> DataFrame:
    """Return one row per rule and run of consecutive firing ticks."""
    requests = deduplicate_requests(log, *MEASURED_COLUMNS)
    counters = materialize(tick_counters(requests).select("tick", *COUNTERS))
    # Gaps and islands: tick minus row number is constant within a run of consecutive ticks.
    episode_id = F.col("tick") - F.row_number().over(
        Window.partitionBy("rule").orderBy("tick")
    )
    return (
        firing_ticks(counters, tick_days(counters), rules)
        .withColumn("episode", episode_id)
        .groupBy("rule", "severity", "episode")
        .agg(
            F.expr(f"timestamp_seconds(min(tick) * {MINUTE}) AS fired_at"),
            F.expr(f"timestamp_seconds(max(tick) * {MINUTE}) AS last_tick"),
            F.expr("int(count(*)) AS ticks"),
        )
        .drop("episode")
    )


def _fill_tick_gaps(
    counters: DataFrame, days: DataFrame, lookback_ticks: int
) -> DataFrame:
    """Return each day's ticks and the ``lookback_ticks`` before it, zero-filling empty minutes."""
    start_tick = f"greatest(first_tick, day * {TICKS_PER_DAY} - {lookback_ticks})"
    end_tick = f"least(last_tick, (day + 1) * {TICKS_PER_DAY} - 1)"
    grid = days.repartition("day").selectExpr(
        "day", f"explode(sequence({start_tick}, {end_tick})) AS tick"
    )
    return grid.join(counters, "tick", "left").fillna(0)


def _drop_lookback_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(f"tick >= day * {TICKS_PER_DAY}")


def _trailing_window(num_ticks: int) -> str:
    return f"(PARTITION BY day ORDER BY tick ROWS {num_ticks - 1} PRECEDING)"
