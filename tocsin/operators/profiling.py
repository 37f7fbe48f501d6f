"""Data profiling for the raw archive, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators.ordering import with_row_number
from tocsin.operators.resample import OVERALL
from tocsin.operators.validation import EVENT_KEY, valid_rows
from tocsin.session import materialize

# 2^16 HyperLogLog registers give a standard error of 0.4% and use at most 64 KB per region.
_SKETCH_BITS = 16


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return raw row counts and time ranges per region and overall, ranking regions by count."""
    region_stats = materialize(
        archive.groupBy(F.col("region").alias("series_name")).agg(
            F.count("*").alias("row_count"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
        )
    )
    overall_stats = region_stats.selectExpr(
        f"'{OVERALL}' AS series_name",
        "coalesce(sum(row_count), 0) AS row_count",
        "min(first_started_at) AS first_started_at",
        "max(last_started_at) AS last_started_at",
    )
    summary = region_stats.filter("series_name != ''").unionByName(overall_stats)
    flagged = summary.withColumn("is_region", F.col("series_name") != OVERALL)
    numbered = with_row_number(
        flagged, "place", "is_region", [F.desc("row_count"), "series_name"]
    )
    ranks = (
        numbered.filter("is_region")
        .groupBy("is_region", "row_count")
        .agg(F.min("place").alias("count_rank"))
    )
    ranked = numbered.join(ranks, ["is_region", "row_count"], "left")
    return ranked.select(*summary.columns, "count_rank")


def estimate_event_counts(archive: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct alerts, per region and overall.

    Only HyperLogLog sketches and counts are shuffled.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(*EVENT_KEY), _SKETCH_BITS)
    estimate = F.least(F.hll_sketch_estimate(sketch), F.count("*"))
    region_counts = (
        valid_rows(archive)
        .groupBy("region")
        .agg(F.count("*").alias("row_count"), estimate.alias("estimated_events"))
    )
    # Each alert belongs to one region, so the regional estimates are additive.
    totals = region_counts.rollup("region").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("estimated_events").alias("estimated_events"),
    )
    return totals.withColumnRenamed("region", "series_name").fillna(
        OVERALL, ["series_name"]
    )
