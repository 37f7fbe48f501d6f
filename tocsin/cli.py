"""Command-line interface with one subcommand per job, for manual and scheduled runs.

A failed job exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.metrics import METRICS
from tocsin.operators.degradation import compare_versions
from tocsin.operators.features import (
    TARGET,
    feature_matrix,
    feature_schema,
    target_renames,
)
from tocsin.operators.registry import VERSION_KEY, serving_status
from tocsin.operators.resample import OVERALL, all_series, overall_series
from tocsin.operators.validation import deduplicate_events
from tocsin.plans import challenge, monitor
from tocsin.plans.analysis import run_analysis
from tocsin.plans.ingest import merge_sources
from tocsin.plans.prepare import prepare_series
from tocsin.plans.release import check_releases, require_latest_release_passed
from tocsin.plans.retrain import retrain
from tocsin.plans.score import backfill_forecasts, score_requests
from tocsin.plans.stores import DriftReferences, ModelRegistry
from tocsin.queries import (
    data_drift,
    forecasting,
    inference,
    ingestion,
    lifecycle,
    series,
    service,
    streams,
)
from tocsin.session import build_session
from tocsin.settings import Settings
from tocsin.sinks.csv_export import read_export
from tocsin.sinks.tables import publish
from tocsin.sources.loaders import LOADERS, load_source
from tocsin.sources.tables import read_table_from_path
from tocsin.streaming import alerts
from tocsin.streaming.live import LatencyHistogram
from tocsin.streaming.models import DegradationMonitor, Scorer
from tocsin.streaming.service import AlertRules, RateLimiter, RequestRate

_QUERY_MODULES = (
    ingestion,
    series,
    forecasting,
    lifecycle,
    data_drift,
    inference,
    service,
    streams,
)
_STREAM_JOBS = {
    "feed_ingest": alerts.FeedIngest,
    "event_dedup": alerts.EventDedup,
    "hourly_counts": alerts.OnTimeCounts,
    "regional_features": alerts.RegionalFeatures,
    "count_drift": alerts.CountDrift,
    "scoring": Scorer,
    "degradation_monitor": DegradationMonitor,
    "request_rate": RequestRate,
    "alert_rules": AlertRules,
    "rate_limit": RateLimiter,
    "latency_histogram": LatencyHistogram,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand, show the first rows of its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return 0
    try:
        settings = _load_settings(args)
        spark = spark or build_session(f"tocsin {args.command}")
        args.run(spark, args, settings).show(truncate=False)
    except ValueError as error:
        print(f"tocsin {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def _load_settings(given: argparse.Namespace) -> Settings:
    """Load settings from the file and environment; CLI options of the same name override them."""
    options = {
        setting.name: getattr(given, setting.name, None) for setting in fields(Settings)
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    return replace(Settings.load(getattr(given, "settings", None)), **overrides)


def _prepare(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Build validated hourly counts and features from a source."""
    prepared = prepare_series(
        spark, settings.source_type, given.input, given.output, settings
    )
    return prepared.features.withColumnsRenamed(
        target_renames(settings.target, settings.lags)
    )


def _analyze(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Prepare a source, evaluate the baselines and write the reports."""
    source = settings.source_type, given.input
    return run_analysis(spark, *source, given.output, settings, given.extended)


def _retrain(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Analyze a source, check drift, and register and monitor a new production model."""
    registry = ModelRegistry(spark, given.registry, given.data)
    references = DriftReferences(spark, given.registry, given.data)
    source = settings.source_type, given.input
    return retrain(
        spark, *source, registry, references, given.output, settings, given.extended
    )


def _merge(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Upsert a source's alerts into the stored event table."""
    return merge_sources(
        spark, {settings.source_type: given.input}, given.output, settings
    )


def _score(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Score a Parquet table of forecast requests with the active model versions."""
    registry = ModelRegistry(spark, given.registry, given.data)
    requests_df = read_table_from_path(spark, given.requests, "scoring_requests")
    return score_requests(
        requests_df, registry.versions(), registry.promotions(), given.output, settings
    )


def _monitor(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Check every model version for degradation and record the metrics history."""
    versions_df = ModelRegistry(spark, given.registry, given.data).versions()
    return monitor.monitor_registry(versions_df, given.output, settings)


def _rollback(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Roll back every degraded model to its better-performing previous version."""
    return monitor.roll_back(ModelRegistry(spark, given.registry, given.data), settings)


def _promote(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Promote the specified model version after verifying that it loads."""
    registry = ModelRegistry(spark, given.registry, given.data)
    target_df = spark.createDataFrame([(given.model, given.version)], VERSION_KEY)
    monitor.promote_verified(registry, target_df, "manual")
    status_df = serving_status(registry.versions(), registry.promotions())
    return status_df.filter(F.col("model_name") == given.model)


def _compare(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run an A/B comparison of two versions of a model using their stored metrics."""
    versions_df = ModelRegistry(spark, given.registry, given.data).versions()
    return compare_versions(versions_df, given.model, *given.version, given.metric)


def _challenge(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run an A/B comparison of any two models on the holdout set of each series in a source."""
    registry = ModelRegistry(spark, given.registry, given.data)
    variant_factories = {
        "linear": challenge.fresh_linear,
        "trees": challenge.fresh_trees,
    }

    def resolve_variant(label: str) -> challenge.Contender:
        if label in variant_factories:
            return variant_factories[label](label)
        name, version = label.rsplit("@", 1) if "@" in label else (label, None)
        return challenge.registered_variant(
            label, registry, None if name == "serving" else name, version
        )

    variants = map(resolve_variant, given.model)
    counts_df = _load_source_series(spark, given, settings)
    return challenge.challenge(
        counts_df, *variants, given.output, [given.metric], settings
    )


def _backfill(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Backfill hourly forecasts for a source using the model version active at each hour."""
    registry = ModelRegistry(spark, given.registry, given.data)
    counts_df = _load_source_series(spark, given, settings)
    features_df = feature_matrix(counts_df, settings.lags, settings.time_zone)
    return backfill_forecasts(
        features_df, registry.versions(), registry.promotions(), given.output, settings
    )


def _release(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Check every release against a Parquet request log, and fail if the latest one failed."""
    registry = ModelRegistry(spark, given.registry, given.data)
    log_df = read_table_from_path(spark, given.log, "request_log")
    verdicts_df = check_releases(
        log_df, registry.versions(), registry.promotions(), given.output, settings
    )
    require_latest_release_passed(verdicts_df)
    return verdicts_df


def _load_source_series(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    source = load_source(spark, settings.source_type, given.input, settings)
    build_series = all_series if settings.region_column else overall_series
    return build_series(deduplicate_events(source.rows))


def _drift(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Check an exported feature matrix for drift against the saved feature means."""
    exported_df = read_export(
        spark, given.features, feature_schema(settings.lags, settings.target)
    )
    features_df = exported_df.withColumns(
        {"series_name": F.lit(OVERALL), TARGET: F.col(settings.target)}
    )
    references = DriftReferences(spark, given.registry, given.data)
    return monitor.check_drift(features_df, references, given.output, settings)


def _stream(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run a streaming job on a data folder, either until it has caught up or continuously."""
    job_class = _STREAM_JOBS[given.job]
    registry_dir = given.registry or given.output
    job_args = []
    if job_class is Scorer:
        job_args.append(ModelRegistry(spark, registry_dir, given.data))
    if job_class is alerts.CountDrift:
        job_args.append(DriftReferences(spark, registry_dir, given.data))
    job = job_class(spark, given.output, *job_args, settings)
    job.start(given.data, given.every).awaitTermination()
    return job.result()


def _query(
    spark: SparkSession, given: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run a named query on a data folder and write its rows to OUTPUT/result."""
    query = get_named_queries()[given.name]
    available_kwargs = {"output": given.output, "settings": settings}
    signature = inspect.signature(query)
    kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in signature.parameters
    }
    result_df = query(spark, given.data, **kwargs)
    return publish(result_df, f"{given.output}/result")


def _build_parser() -> argparse.ArgumentParser:
    settings, output, source, modelling, registry, slo = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    settings.add_argument("--settings", help="TOML file of settings")
    output.add_argument("--output", required=True, help="folder for tables and reports")
    source.add_argument(
        "--input", required=True, help="file, folder, pattern or Parquet table"
    )
    source.add_argument(
        "--source-type", choices=list(LOADERS), help="default: local_csv"
    )
    modelling.add_argument(
        "--tuning", action="store_true", default=None, help="tune the models"
    )
    modelling.add_argument("--extended", help="longer history for the seasonal model")
    registry.add_argument(
        "--registry", required=True, help="folder of the model registry"
    )
    registry.add_argument(
        "--data", help="data folder whose registry tables it continues"
    )
    slo.add_argument("--production-model", help="name of the model that is released")
    slo.add_argument(
        "--slo-p95-seconds", type=float, help="highest allowed p95 latency"
    )
    slo.add_argument("--slo-error-rate", type=float, help="highest allowed error rate")

    parser = argparse.ArgumentParser(prog="tocsin", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("prepare", _prepare, source, output, settings)
    add_command("analyze", _analyze, source, output, modelling, settings)
    add_command("retrain", _retrain, source, registry, output, modelling, settings)
    add_command("merge", _merge, source, output, settings)
    add_command("score", _score, registry, output, settings).add_argument("requests")
    add_command("monitor", _monitor, registry, output, settings)
    add_command("rollback", _rollback, registry, settings)
    promote_parser = add_command("promote", _promote, registry)
    promote_parser.add_argument("model")
    promote_parser.add_argument("version")
    compare_parser = add_command("compare", _compare, registry)
    compare_parser.add_argument("model")
    compare_parser.add_argument("version", nargs=2)
    compare_parser.add_argument("--metric", choices=METRICS, default="mae")
    challenge_parser = add_command(
        "challenge", _challenge, source, registry, output, settings
    )
    challenge_parser.add_argument(
        "model", nargs=2, help="linear, trees, serving, NAME or NAME@VERSION"
    )
    challenge_parser.add_argument("--metric", choices=METRICS, default="mae")
    add_command("backfill", _backfill, source, registry, output, settings)
    release_parser = add_command("release", _release, registry, output, settings, slo)
    release_parser.add_argument("log")
    add_command("drift", _drift, registry, output, settings).add_argument("features")
    stream_parser = add_command("stream", _stream, output, settings)
    stream_parser.add_argument("job", choices=list(_STREAM_JOBS))
    stream_parser.add_argument("--data", required=True, help="folder of Parquet tables")
    stream_parser.add_argument(
        "--registry", help="folder of models and drift references saved since"
    )
    stream_parser.add_argument("--every", help="polling interval, such as '1 minute'")
    query_parser = add_command("query", _query, output, settings, slo)
    query_parser.add_argument("name", choices=list(get_named_queries()), metavar="NAME")
    query_parser.add_argument("--data", required=True, help="folder of Parquet tables")
    subparsers.add_parser("list", help="List the named queries.")
    return parser
