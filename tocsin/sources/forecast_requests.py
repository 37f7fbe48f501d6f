"""Parse the JSON bodies of single and batch forecast requests into a common list-of-items schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.barrier import evaluate_once
from tocsin.functions.parsing import finite_number, with_json
from tocsin.settings import DEFAULTS

# Labels stay VARIANT until their type is validated. Feature values are read as strings, so
# quoted and unquoted numbers are treated the same.
BODY_TYPE = (
    "STRUCT<model_name: VARIANT, features: MAP<STRING, STRING>, "
    "items: ARRAY<STRUCT<region: VARIANT, features: MAP<STRING, STRING>>>>"
)


def parse_requests(
    requests: DataFrame, default_model: str = DEFAULTS.production_model
) -> DataFrame:
    """Deduplicate requests and parse them into ``model_name``, ``items`` and a ``well_formed`` flag.

    An item has a ``region`` label and a ``features`` map in which anything but a finite number is
    null. A non-batch request becomes one unlabeled item. Malformed requests keep any fields that
    can be parsed; ``model_name`` is null only if the body is not a JSON object.
    """
    parsed = with_json(
        requests.dropDuplicates(["scoring_id"]), "document", F.col("body")
    )
    typed = parsed.withColumn(
        "sent", evaluate_once(F.col("document").try_cast(BODY_TYPE))
    )
    raw_items = F.expr(
        "if(is_batch, sent.items, array(struct(CAST(NULL AS VARIANT) AS region, sent.features)))"
    )

    def parse_item(item: Column) -> Column:
        features = F.transform_values(
            item["features"], lambda _, text: finite_number(text)
        )
        return F.struct(
            item["region"].cast("string").alias("region"), features.alias("features")
        )

    raw_model_name = F.col("sent.model_name")
    well_formed = (
        _is_optional_text(raw_model_name)
        & (F.array_size("items") > 0)
        & F.forall(raw_items, lambda item: _is_optional_text(item["region"]))
        & F.forall(
            "items", lambda item: F.forall(F.map_values(item["features"]), F.isnotnull)
        )
    )
    model_name = F.coalesce(
        F.nullif(raw_model_name.cast("string"), F.lit("")), F.lit(default_model)
    )
    return typed.withColumn("items", F.transform(raw_items, parse_item)).select(
        "scoring_id",
        "received_at",
        F.when(F.isnotnull("sent"), model_name).alias("model_name"),
        "items",
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
    )


def _is_optional_text(value: Column) -> Column:
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
