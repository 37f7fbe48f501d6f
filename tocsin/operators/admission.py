"""Compute which requests a sliding-window rate limiter admits, with minimal sequential work.

Each admission depends on earlier ones, so a client's requests cannot be partitioned arbitrarily.
Time is split into buckets of one window length, which allows three optimizations:

* If the combined count of a bucket and its predecessor is within the limit, all its requests are
  admitted regardless of history. Only *runs* of contended buckets are replayed, independently.
* The limiter's state consists only of its latest admissions. A long run is therefore replayed in
  bounded chunks (``leg``), each initialized with the admissions of the preceding bucket.
* In an overloaded bucket (``is_flood``), a slot is reused as soon as it expires, so at nearly the
  same offset in each bucket. Only the first requests after those offsets are replayed. If the
  replay needs a pruned request, it stops, and the next step resumes there with updated offsets.

The result is exact. The rows per task and the number of steps are bounded by the time span and the
limit, regardless of a client's request volume.

Requests have ``client_key``, ``request_id``, the timestamp ``at`` in microseconds, and ``bucket``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.operators.joins import lookup_join
from tocsin.operators.ordering import with_prefix_length
from tocsin.session import materialize, repartition_for_compute, temporary_folder

ROWS_PER_LEG = 4_000_000
# Number of requests beyond the limit to keep after each expected expiry, to allow for drift.
DRIFT_MARGIN = 256

BUCKET = ["client_key", "bucket"]
_RUN = ["client_key", "max_requests", "run"]
_REQUEST = [*_RUN, "bucket", "at", "request_id"]
_LONG_AGO = np.iinfo(np.int64).min


def find_contended_buckets(requests: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the buckets to replay per ``max_requests``, with their ``count``, ``run`` and ``leg``.

    A run starts with the uncontended bucket before its first contended one, if any, because that
    bucket initializes the limiter's state. The run ID is the number of its first bucket.
    """
    bucket_window = "PARTITION BY client_key, max_requests ORDER BY bucket"

    def build_adjacent_count_sql(direction: str) -> str:
        return f"coalesce(sum(count) OVER ({bucket_window} RANGE BETWEEN 1 {direction} AND 1 {direction}), 0)"

    is_run_start = "before = 0 OR count + before <= max_requests"
    capped_count = f"least(count, (max_requests + 1) * {max(limits) + DRIFT_MARGIN})"
    row_offset = f"sum({capped_count}) OVER (PARTITION BY {', '.join(_RUN)} ORDER BY bucket) - {capped_count}"
    return materialize(
        requests.groupBy(*BUCKET)
        .count()
        .withColumn("max_requests", F.explode(F.lit(list(limits))))
        .selectExpr(
            "*",
            f"{build_adjacent_count_sql('PRECEDING')} before",
            f"{build_adjacent_count_sql('FOLLOWING')} after",
        )
        .filter("count + greatest(before, after) > max_requests")
        .selectExpr(
            "*", f"max(if({is_run_start}, bucket, NULL)) OVER ({bucket_window}) AS run"
        )
        .selectExpr(
            "*",
            f"({row_offset}) DIV {ROWS_PER_LEG} leg",
            f"count > {capped_count} is_flood",
        )
        .drop("before", "after")
    )


def replay(requests: DataFrame, buckets: DataFrame, window_micros: int) -> DataFrame:
    """Return the admitted ``requests``. They must already be joined to the contended ``buckets``."""
    needs_chunking, max_limit, max_run_length = buckets.selectExpr(
        "any(leg > 0 OR is_flood)", "max(max_requests)", "max(bucket - run + 1)"
    ).first()
    if not needs_chunking:
        full_runs = requests.selectExpr(
            *_REQUEST, "bigint(NULL) AS gap_end", "false AS is_held"
        )
        return _admit(full_runs, window_micros).select(*_REQUEST)

    # Each step advances all runs. It reads only the ``leg`` partitions it needs and persists its
    # result, so losing an executor only requires recomputing part of one step.
    spark = buckets.sparkSession
    temp_dir = temporary_folder(spark, "admission")
    requests.hint("rebalance", "leg").write.partitionBy("leg").parquet(
        f"{temp_dir}/requests"
    )
    staged = spark.read.parquet(f"{temp_dir}/requests")
    start_buckets = buckets.filter("bucket = run")
    prior_admissions = staged.select(*_REQUEST).limit(0)
    for step in range(max_run_length + 1):
        first_chunk, last_chunk = start_buckets.selectExpr(
            "min(leg)", "max(leg)"
        ).first()
        if first_chunk is None:
            return (
                spark.read.parquet(f"{temp_dir}/admitted")
                .filter("NOT is_held")
                .select(*_REQUEST)
            )
        chunk_requests = staged.filter(F.col("leg").between(first_chunk, last_chunk))
        candidates = _select_candidates(
            chunk_requests, start_buckets, prior_admissions, window_micros, max_limit
        )
        _admit(candidates, window_micros).write.parquet(
            f"{temp_dir}/admitted/step={step}"
        )

        admitted = spark.read.parquet(f"{temp_dir}/admitted/step={step}")
        next_buckets = admitted.selectExpr(*_RUN, "next_bucket AS bucket").distinct()
        start_buckets = materialize(
            buckets.join(next_buckets, [*_RUN, "bucket"], "left_semi")
        )
        prior_admissions = admitted.filter("bucket = next_bucket - 1").join(
            start_buckets, _RUN, "left_semi"
        )
    raise AssertionError("Every step must complete at least one bucket of every run")


def _select_candidates(
    requests: DataFrame,
    start_buckets: DataFrame,
    prior_admissions: DataFrame,
    window_micros: int,
    max_limit: int,
) -> DataFrame:
    """Return ``prior_admissions`` plus each run's requests from its start bucket to the chunk end.

    An overloaded bucket is split into segments (``stretch``) at the offsets where prior admissions
    expire. Only the first requests of each segment are kept, up to a cap. The request that reaches
    the cap has ``gap_end`` set to the end of the segment.
    """
    expiry_offsets = prior_admissions.groupBy(*_RUN).agg(
        F.expr(f"sort_array(collect_set(pmod(at, {window_micros}))) points")
    )
    run_starts = start_buckets.selectExpr(*_RUN, "leg", "bucket AS start").join(
        expiry_offsets, _RUN, "left"
    )
    pending = lookup_join(requests, run_starts, [*_RUN, "leg"], ["request_id"]).filter(
        "bucket >= start"
    )

    max_per_segment = max_limit + DRIFT_MARGIN
    is_expired = f"{{}} <= pmod(at, {window_micros})"
    segment_window = Window.partitionBy(*_RUN, "bucket", "stretch").orderBy(
        "at", "request_id"
    )
    segment_end = (
        f"bucket * {window_micros} + coalesce(get(points, stretch), {window_micros})"
    )
    capped_requests = (
        with_prefix_length(
            pending.filter("is_flood"), "stretch", "points", is_expired, max_limit
        )
        .selectExpr(*_REQUEST, "stretch", f"{segment_end} AS stretch_end")
        .withColumn("place", F.row_number().over(segment_window))
        .filter(f"place <= {max_per_segment}")
        .selectExpr(
            *_REQUEST,
            f"if(place = {max_per_segment}, stretch_end, NULL) AS gap_end",
            "false is_held",
        )
    )
    uncapped_requests = pending.filter("NOT is_flood").selectExpr(
        *_REQUEST, "NULL", "false"
    )
    return capped_requests.union(uncapped_requests).union(
        prior_admissions.selectExpr(*_REQUEST, "NULL", "true")
    )


def _admit(candidates: DataFrame, window_micros: int) -> DataFrame:
    """Replay each run from empty state; return admissions before the resume point, ``next_bucket``."""

    def replay_run(run: pa.Table) -> pa.Table:
        run = run.sort_by([("at", "ascending"), ("request_id", "ascending")])
        timestamps = run["at"].to_numpy()
        limit = run["max_requests"][0].as_py()
        gap_end = run["gap_end"].fill_null(_LONG_AGO).to_numpy()
        admitted, position = [], 0
        while position < len(timestamps):
            admitted.append(position)
            next_allowed_at = (
                timestamps[admitted[-limit]] + window_micros
                if len(admitted) >= limit
                else _LONG_AGO
            )
            position = max(position + 1, timestamps.searchsorted(next_allowed_at))
            if next_allowed_at < gap_end[position - 1]:
                # The next admission may be a pruned request, so this bucket must be reprocessed.
                next_bucket = timestamps[position - 1] // window_micros
                break
        else:
            next_bucket = timestamps[-1] // window_micros + 1
        finalized = run.take(
            [
                index
                for index in admitted
                if timestamps[index] < next_bucket * window_micros
            ]
        )
        return finalized.append_column(
            "next_bucket", [np.full(len(finalized), next_bucket)]
        )

    schema = candidates.withColumn("next_bucket", F.col("bucket")).schema
    return (
        repartition_for_compute(candidates, *_RUN)
        .groupBy(*_RUN)
        .applyInArrow(replay_run, schema)
    )
