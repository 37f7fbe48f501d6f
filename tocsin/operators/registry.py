"""Queries over the model registry's versions and promotions.

Versions sort lexicographically. Promotions sort by ``(promoted_at, promotion_id)``, and the latest
one sets a model's active version. No operator here sorts all of a model's rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.metrics import METRICS, normalize_metrics
from tocsin.functions.parsing import with_json
from tocsin.operators.as_of import as_of_join
from tocsin.operators.ordering import with_adjacent_rows, with_row_number
from tocsin.operators.resample import OVERALL
from tocsin.settings import DEFAULTS

VERSION_KEY = ["model_name", "model_version"]
PROMOTION_ORDER = ("promoted_at", "promotion_id")
# Checking a single field of the artifact avoids reading its trees.
IS_LOADABLE = "feature_columns IS NOT NULL AND artifact.base_score IS NOT NULL"
_REGIONAL_PREFIX = "boosted_"


def model_name_for_series(production_model: str = DEFAULTS.production_model) -> Column:
    """Return the name of the model that forecasts ``series_name``."""
    regional_model = F.concat(F.lit(_REGIONAL_PREFIX), "series_name")
    return F.when(F.col("series_name") == OVERALL, production_model).otherwise(
        regional_model
    )


def with_series(
    models: DataFrame, production_model: str = DEFAULTS.production_model
) -> DataFrame:
    """Explode each row into one row per ``series_name`` that its model forecasts, if any."""
    region = F.substr("model_name", F.lit(len(_REGIONAL_PREFIX) + 1))
    candidates = F.explode(F.array_distinct(F.array(F.lit(OVERALL), region)))
    exploded = models.withColumn("series_name", candidates)
    return exploded.filter(
        model_name_for_series(production_model) == F.col("model_name")
    )


def filter_loadable(versions: DataFrame) -> DataFrame:
    """Return the versions that have both the metadata and the artifact needed for serving."""
    return versions.filter(IS_LOADABLE)


def scored_versions(versions: DataFrame) -> DataFrame:
    """Return the versions that have all three metrics, with metric names normalized."""
    normalized = versions.withColumns(normalize_metrics(F.col("metrics")))
    return normalized.select(*VERSION_KEY, *METRICS).dropna(subset=list(METRICS))


def latest_per_model(
    df: DataFrame, count: int, order: Sequence[str] = ("model_version",)
) -> DataFrame:
    """Return each model's latest ``count`` rows by ``order``, with ``recency`` 1 for the newest.

    Spark applies the window limit in each task before the shuffle, so large models cause no skew.
    """
    newest_first = Window.partitionBy("model_name").orderBy(*map(F.desc, order))
    return df.withColumn("recency", F.row_number().over(newest_first)).filter(
        f"recency <= {count}"
    )


def with_predecessor(scored: DataFrame) -> DataFrame:
    """Add a ``previous`` struct with the preceding scored version and its metrics, if any."""
    value_columns = ["model_version", *METRICS]
    with_adjacent = with_adjacent_rows(
        scored, "model_name", ["model_version"], value_columns
    )
    return with_adjacent.drop("following")


def latest_with_predecessor(scored: DataFrame) -> DataFrame:
    """Return the ``with_predecessor`` row for each model's latest version."""
    newest_first = Window.partitionBy("model_name").orderBy(F.desc("model_version"))
    previous = F.lead(F.struct("model_version", *METRICS)).over(newest_first)
    return (
        latest_per_model(scored, 2)
        .withColumn("previous", previous)
        .filter("recency = 1")
        .drop("recency")
    )


def latest_promotions(promotions: DataFrame) -> DataFrame:
    """Return the latest promotion for each model."""
    return latest_per_model(promotions, 1, PROMOTION_ORDER).drop("recency")


def serving_models(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return each model's active version if it is loadable, with no fallback to older versions."""
    return filter_loadable(versions).join(
        latest_promotions(promotions), VERSION_KEY, "left_semi"
    )


def with_active_version(
    df: DataFrame,
    promotions: DataFrame,
    time_column: str,
    id_column: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Add the ``model_version`` that was active for the row's model as of ``time_column``, if any.

    ``extra_columns`` lists other columns to add from the matching promotion.
    """
    value_columns = ["model_version", *extra_columns]
    return as_of_join(
        df,
        promotions,
        "model_name",
        time_column,
        PROMOTION_ORDER,
        value_columns,
        [id_column],
    )


def list_versions(versions: DataFrame) -> DataFrame:
    """List the versions that have metadata, ranked per model by ``recency``, newest first."""
    tuned = F.to_json(F.try_variant_get("run", "$.tuned", "variant"))
    detail_columns = ["created_at", "feature_columns", *METRICS, "tuned"]
    listed = (
        with_json(versions.filter("metrics IS NOT NULL"), "run", F.col("run_info"))
        .withColumns(normalize_metrics(F.col("metrics")))
        .withColumn("tuned", F.when(tuned.isin("true", "false"), tuned == "true"))
        .select(*VERSION_KEY, *detail_columns)
    )
    ranked = with_row_number(listed, "recency", "model_name", [F.desc("model_version")])
    return ranked.select(*VERSION_KEY, "recency", *detail_columns)


def serving_status(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return each model's active version, its load status and the two newest listed versions."""
    version_flags = versions.selectExpr(
        *VERSION_KEY, "metrics IS NOT NULL AS is_listed", f"{IS_LOADABLE} AS loads"
    )
    counts = version_flags.groupBy("model_name").agg(
        F.count_if("is_listed").alias("listed_versions")
    )
    latest_versions = (
        latest_per_model(version_flags.filter("is_listed"), 2)
        .groupBy("model_name")
        .agg(
            F.expr("max(model_version) AS newest_version"),
            F.expr("max(if(recency = 2, model_version, NULL)) AS previous_version"),
        )
    )
    load_status = """
        CASE WHEN model_version IS NULL THEN 'no_pointer'
             WHEN loads IS NULL THEN 'missing_version'
             WHEN loads THEN 'ok'
             ELSE 'incomplete' END
    """
    return (
        latest_promotions(promotions)
        .join(version_flags, VERSION_KEY, "left")
        .join(counts.join(latest_versions, "model_name", "left"), "model_name", "full")
        .selectExpr(
            "model_name",
            "model_version AS pointed_version",
            f"{load_status} AS load_status",
            "coalesce(listed_versions, 0) AS listed_versions",
            "newest_version",
            "previous_version",
        )
    )


def serving_metadata(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return the version, feature columns and metrics of each loadable active model."""
    active_versions = latest_promotions(promotions).join(
        filter_loadable(versions), VERSION_KEY
    )
    return active_versions.withColumns(normalize_metrics(F.col("metrics"))).select(
        *VERSION_KEY, "promoted_at", "origin", "feature_columns", *METRICS, "run_info"
    )


def pointer_intervals(promotions: DataFrame) -> DataFrame:
    """Return the validity interval of each promotion, with rollbacks flagged."""
    value_columns = ["model_version", "promoted_at"]
    return with_adjacent_rows(
        promotions, "model_name", PROMOTION_ORDER, value_columns
    ).selectExpr(
        "promotion_id",
        *VERSION_KEY,
        "promoted_at AS valid_from",
        "following.promoted_at AS valid_to",
        "previous.model_version AS replaced_version",
        "coalesce(model_version < previous.model_version, false) AS is_rollback",
    )
