"""Build validated hourly series and the forecasting feature matrix from a raw source."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.operators import resample, validation
from tocsin.operators.features import feature_matrix, target_renames
from tocsin.plans.ingest import require_clean
from tocsin.session import run_concurrently, materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks.csv_export import export_csv
from tocsin.sinks.reports import write_json
from tocsin.sinks.tables import publish
from tocsin.sources.loaders import load_source


class PreparedSeries(NamedTuple):
    """The hourly ``series``, the overall ``features``, and optional ``regional_features``."""

    series: resample.SeriesSet
    features: DataFrame
    regional_features: DataFrame | None


def prepare_series(
    spark: SparkSession,
    source_type: str,
    location: str,
    output: str,
    settings: Settings = DEFAULTS,
) -> PreparedSeries:
    """Load, validate and resample a source, and overwrite the prepared tables in ``output``.

    Writes ``hourly_counts``, ``features`` and a remote source's ``raw_cache`` as CSV;
    ``regional_counts``, ``quarantine`` and optionally ``regional_features`` as Parquet; and a
    ``validation`` report that accounts for every loaded row. Raises if the input has no valid
    rows or, in ``strict`` mode, if any row is invalid or duplicated.
    """
    loaded = load_source(spark, source_type, location, settings, f"{output}/raw_cache")
    validation.require_columns(loaded.rows, validation.EVENT_KEY)
    validation.require_timestamp_type(loaded.rows, "started_at")
    quarantine = publish(loaded.rejected, f"{output}/quarantine")
    if settings.strict:
        require_clean(loaded)

    events = loaded.rows.groupBy(*validation.EVENT_KEY).agg(
        F.count("*").alias("copies")
    )
    counts = resample.regional_counts(
        events, resample.HOURS, F.sum("copies").alias("copies")
    )
    series = resample.SeriesSet.from_counts(
        counts, with_regions=bool(settings.region_column)
    )
    error_message = f"{location} has no usable alert; see {output}/quarantine"
    validation.require_non_empty(series.overall, error_message)

    time_zone = settings.time_zone
    renames = target_renames(settings.target, settings.lags)
    features = feature_matrix(series.overall, settings.lags, time_zone)

    def write_overall(df: DataFrame, name: str) -> None:
        export_csv(
            df.drop("series_name").withColumnsRenamed(renames),
            f"{output}/{name}",
            time_zone,
        )

    def write_regional(df: DataFrame, name: str) -> DataFrame:
        renamed = df.withColumnsRenamed({"series_name": "region", **renames})
        return publish(renamed, f"{output}/{name}").toDF(*df.columns)

    def write_regional_features() -> DataFrame | None:
        matrix = feature_matrix(series.regional, settings.lags, time_zone)
        return (
            write_regional(matrix, "regional_features")
            if settings.regional_features
            else None
        )

    regional_features, *_ = run_concurrently(
        spark,
        write_regional_features,
        lambda: write_regional(series.regional, "regional_counts"),
        lambda: write_overall(series.overall, "hourly_counts"),
        lambda: write_overall(features, "features"),
        lambda: write_json(
            _summarize_row_counts(counts, quarantine), f"{output}/validation"
        ),
    )
    return PreparedSeries(series, features, regional_features)


def load_extended_series(
    spark: SparkSession,
    source_type: str,
    location: str | None,
    settings: Settings = DEFAULTS,
) -> DataFrame | None:
    """Load the overall series from the extended history at ``location``, if one is given."""
    if not location:
        return None
    events = validation.deduplicate_events(
        load_source(spark, source_type, location, settings).rows
    )
    series = materialize(resample.overall_series(events))
    validation.require_non_empty(series, f"{location} has no usable alert")
    return series


def _summarize_row_counts(counts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return one row with counts of events, dropped duplicates, and rejected rows by reason."""
    df = counts.selectExpr(
        "string(NULL) AS reason", "count AS events", "copies AS rows"
    ).union(quarantine.selectExpr("reason", "0", "1"))
    by_reason = df.groupBy("reason").agg(
        F.expr("sum(events) events"), F.expr("sum(rows) rows")
    )
    rejected_expr = "collect_list((reason, rows)) FILTER (WHERE reason IS NOT NULL)"
    return by_reason.coalesce(1).selectExpr(
        "sum(events) AS events",
        "sum(rows - events) FILTER (WHERE reason IS NULL) AS repeated_rows",
        f"map_from_entries(sort_array({rejected_expr})) AS rejected_rows",
    )
