"""Export alerts and hourly tables to CSV for spreadsheets and other tools, and read exports back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.clock import format_local_timestamp, format_utc_timestamp
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks.commits import OutputFolder

# RFC 4180 with a header and no whitespace trimming.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str, time_zone: str = DEFAULTS.time_zone) -> str:
    """Overwrite the export at ``path`` with ``df`` sorted by time and return the commit path.

    The first column, ``timestamp``, is ``hour_start`` converted to ``time_zone``. It includes the
    UTC offset to disambiguate the repeated hour when DST ends.
    """
    value_cols = [name for name in df.columns if name != "hour_start"]
    sorted_df = df.orderBy("hour_start")
    export_df = sorted_df.select(
        format_local_timestamp("hour_start", time_zone).alias("timestamp"), *value_cols
    )
    return OutputFolder(df.sparkSession, path).replace(
        export_df.write.options(**_DIALECT).csv
    )


def export_alerts(
    alerts_df: DataFrame, path: str, settings: Settings = DEFAULTS
) -> str:
    """Overwrite the export at ``path`` with alerts in CSV source format and return the commit path.

    Timestamps are written in UTC because local times are ambiguous when DST ends. Load the output
    with ``time_format`` set to ``offset`` or ``auto``.
    """
    export_df = alerts_df.select(
        format_utc_timestamp("started_at").alias(settings.time_column),
        F.col("region").alias(settings.region_column or "region"),
    )
    return OutputFolder(alerts_df.sparkSession, path).replace(
        export_df.write.options(**_DIALECT).csv
    )


def read_export(spark: SparkSession, path: str, value_schema: str) -> DataFrame:
    """Read an export as ``hour_start``, ``time_text`` and the columns of ``value_schema``.

    Fails on a missing export, a header mismatch or a value of the wrong type.
    """
    reader = spark.read.schema(f"timestamp STRING, {value_schema}")
    strict_reader = reader.options(mode="FAILFAST", enforceSchema=False, **_DIALECT)
    raw_df = strict_reader.csv(OutputFolder(spark, path).current())
    parsed_df = raw_df.select(F.to_timestamp("timestamp").alias("hour_start"), "*")
    return parsed_df.withColumnRenamed("timestamp", "time_text")
