"""Seasonal-naive baseline: each hour's forecast is the count from one season earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import HOUR, add_seconds
from tocsin.operators import holdout
from tocsin.operators.features import TARGET, series_time_window
from tocsin.settings import DEFAULTS, Settings


def holdout_scores(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score each series that has at least one full season of training rows.

    Predictions use the observed count from one season earlier, even if it falls in the holdout.
    """
    predictions = (
        holdout.split(series, settings.test_share)
        .withColumn(
            "prediction", F.lag(TARGET, settings.season).over(series_time_window())
        )
        .filter(f"is_test AND n_train >= {settings.season}")
    )
    return holdout.score(predictions)


def forecast(
    series: DataFrame, horizon: int = 24, season: int = DEFAULTS.season
) -> DataFrame:
    """Forecast ``horizon`` hours by repeating the last season; skip series shorter than a season."""
    latest_first_window = Window.partitionBy("series_name").orderBy(
        F.desc("hour_start")
    )
    series_window = Window.partitionBy("series_name")
    last_season = (
        series.withColumn("age", F.row_number().over(latest_first_window))
        .filter(f"age <= {season}")
        .withColumns(
            {
                "hours": F.count("*").over(series_window),
                "last_hour": F.max("hour_start").over(series_window),
                "first_step": season + 1 - F.col("age"),
            }
        )
        .filter(f"hours = {season} AND first_step <= {horizon}")
    )
    steps = F.explode(F.sequence("first_step", F.lit(horizon), F.lit(season)))
    return last_season.withColumn("step", steps).select(
        "series_name",
        "step",
        add_seconds("last_hour", F.col("step") * HOUR).alias("hour_start"),
        F.col(TARGET).cast("double").alias("prediction"),
    )
