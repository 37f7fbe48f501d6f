"""Alert feed responses: JSON arrays of alert records in one of several envelope formats.

Each response is parsed and validated within its own row. Redelivered payloads are deduplicated
afterwards, on the few columns the caller selects, to avoid shuffling whole response bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.barrier import evaluate_once
from tocsin.functions.clock import parse_instant
from tocsin.functions.parsing import with_json
from tocsin.settings import DEFAULTS
from tocsin.sources.tables import is_table, read_table_from_path

RECORDS_TYPE = (
    "ARRAY<STRUCT<id: BIGINT, location_title: STRING, location_type: STRING, "
    "location_oblast: STRING, started_at: STRING, finished_at: STRING, alert_type: STRING>>"
)
# JSON paths that may hold the record array, in order of precedence.
ENVELOPES = {"list": "$", "alerts": "$.alerts", "data": "$.data", "items": "$.items"}
PAYLOAD_COLUMNS = ("payload_id", "fetched_at", "endpoint", "region_uid", "http_status")


def read_payloads(
    spark: SparkSession, location: str | None, endpoint: str
) -> DataFrame:
    """Read ``endpoint`` responses from a Parquet table, or from files holding one response each.

    For files, ``region_uid`` is the numeric prefix of the file name, as in ``16.json``.
    """
    if not location:
        raise ValueError(f"No source location is given for the {endpoint} feed")
    if is_table(location):
        payloads = read_table_from_path(spark, location, "feed_payloads")
        return payloads.filter(F.col("endpoint") == endpoint)

    region_uid = F.regexp_extract("_metadata.file_name", r"^(\d+)", 1).try_cast(
        "bigint"
    )
    return spark.read.text(location, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("payload_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(endpoint).alias("endpoint"),
        region_uid.alias("region_uid"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def unwrap_payloads(payloads: DataFrame) -> DataFrame:
    """Add the ``envelope`` and its ``entries``, or an error code in ``fault`` if extraction fails.

    Entries that are not JSON objects become nulls, preserving array positions.
    """
    parsed = with_json(
        payloads, "document", F.when(F.col("http_status") == 200, F.col("body"))
    )
    with_envelopes = parsed.withColumns(
        {
            name: F.try_variant_get("document", path, RECORDS_TYPE)
            for name, path in ENVELOPES.items()
        }
    )
    entries = F.coalesce(*ENVELOPES)
    error_code = (
        F.when(~F.col("http_status").eqNullSafe(200), "fetch_failed")
        .when(F.isnull("document"), "invalid_json")
        .when(entries.isNull(), "unsupported")
    )
    return with_envelopes.select(
        *payloads.columns,
        F.coalesce(*(F.when(F.isnotnull(name), name) for name in ENVELOPES)).alias(
            "envelope"
        ),
        entries.alias("entries"),
        error_code.alias("fault"),
    )


def records(unwrapped: DataFrame) -> DataFrame:
    """Explode unwrapped responses into one row per record, keeping the raw field values."""
    return (
        unwrapped.select(
            "payload_id", "envelope", F.posexplode("entries").alias("entry_no", "r")
        )
        .filter("r IS NOT NULL")
        .select("payload_id", "entry_no", "envelope", "r.*")
        .withColumnRenamed("id", "alert_id")
    )


def validate_payloads(
    payloads: DataFrame, alert_type: str = DEFAULTS.alert_type
) -> DataFrame:
    """Validate each payload, adding its ``verdict``, record counts and ``alerts``.

    A record is kept if it matches ``alert_type`` and has a start time and a region. One unparseable
    start time rejects the whole payload. ``alerts`` is set only for ``ok`` payloads, and ``body``
    only for rejected ones.
    """

    def parse_alert(record: Column, index: Column) -> Column:
        oblast = F.nullif(record["location_oblast"], F.lit(""))
        region = F.coalesce(oblast, record["location_title"])
        is_eligible = (
            (record["alert_type"] == alert_type)
            & (record["started_at"] != "")
            & (region != "")
        )
        alert = F.struct(
            index.alias("entry_no"),
            parse_instant(record["started_at"]).alias("started_at"),
            region.alias("region"),
        )
        return F.when(is_eligible, alert)

    eligible_alerts = F.array_compact(F.transform("entries", parse_alert))
    validation_status = F.expr("""
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN size(kept) = 0 THEN 'no_records'
             WHEN exists(kept, alert -> alert.started_at IS NULL) THEN 'bad_timestamp'
             ELSE 'ok' END
    """)
    return (
        unwrap_payloads(payloads)
        .withColumn("kept", evaluate_once(eligible_alerts))
        .withColumn("verdict", validation_status)
        .selectExpr(
            *PAYLOAD_COLUMNS,
            "verdict",
            "array_size(array_compact(entries)) AS records",
            "array_size(kept) AS kept_records",
            "if(verdict = 'ok', kept, NULL) AS alerts",
            "if(verdict = 'ok', NULL, body) AS body",
        )
    )


def explode_alerts(validated: DataFrame) -> DataFrame:
    """Explode valid payloads into one row per alert. Redelivered payloads produce duplicates."""
    return validated.select(
        "payload_id", "fetched_at", "region_uid", F.inline("alerts")
    )


def failed_payloads(validated: DataFrame) -> DataFrame:
    """Return the distinct rejected payloads with their ``reason`` and body."""
    failed = validated.filter("verdict != 'ok'")
    return failed.select(
        *PAYLOAD_COLUMNS, F.col("verdict").alias("reason"), "body"
    ).distinct()


def snapshot_rows(validated: DataFrame) -> DataFrame:
    """Return each payload's alerts, flagging duplicates within a payload with ``is_duplicate``."""
    alert_window = Window.partitionBy("payload_id", "started_at", "region")
    return (
        validated.filter("verdict = 'ok'")
        .select("payload_id", "alerts")
        .distinct()
        .select("payload_id", F.inline("alerts"))
        .withColumn("is_duplicate", F.count("*").over(alert_window) > 1)
    )


def deduplicate_alerts(validated: DataFrame) -> DataFrame:
    """Deduplicate alerts, keeping the earliest payload's ID and counting ``copies``."""
    # Pack (fetched_at, payload_id) into one number with the same sort order, because a struct
    # would turn the hash aggregate into a sort aggregate.
    fetch_order = F.expr(
        f"CAST(unix_micros(fetched_at) AS DECIMAL(18)) * {2**64} + payload_id"
    )
    return (
        explode_alerts(validated)
        .distinct()
        .groupBy("started_at", "region")
        .agg(
            F.min_by("payload_id", fetch_order).alias("payload_id"),
            F.count("*").alias("copies"),
        )
    )


def fetch_report(validated: DataFrame, regions: DataFrame) -> DataFrame:
    """Summarize payloads, failures, distinct alerts and the latest success per configured region."""
    fetch_stats = (
        validated.select("payload_id", "region_uid", "fetched_at", "verdict")
        .distinct()
        .groupBy("region_uid")
        .agg(
            F.expr("count(*) AS payloads"),
            F.expr("count_if(verdict != 'ok') AS failed"),
            F.expr("max(if(verdict = 'ok', fetched_at, NULL)) AS last_success_at"),
        )
    )
    event_counts = (
        explode_alerts(validated)
        .select("region_uid", "started_at", "region")
        .distinct()
        .groupBy("region_uid")
        .agg(F.count("*").alias("events"))
    )
    return (
        regions.join(fetch_stats, "region_uid", "left")
        .join(event_counts, "region_uid", "left")
        .fillna(0, ["payloads", "failed", "events"])
        .select(
            "region_uid", "region", "payloads", "failed", "events", "last_success_at"
        )
    )
