"""Strict parsers for CSV lines, JSON and numbers. Malformed input yields null, never an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.barrier import evaluate_once

# One RFC 4180 field. Possessive quantifiers keep matching linear on very long lines.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def csv_fields(line: Column) -> Column:
    """Split an RFC 4180 line into fields, preserving quotes; return null for malformed quoting."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), raw_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field without trimming whitespace."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def finite_number(text: Column) -> Column:
    """Parse a decimal string as a double; return null for NaN, infinities and any other input."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def with_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse ``text`` into the variant column ``output_col``; null unless exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the text
    is wrapped in a two-element array with its own hash, which must parse as the second element.
    This also configures the session to allow duplicate keys, as JSON permits; the last value wins.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    parsed_df = df.withColumn(output_col, evaluate_once(F.try_parse_json(wrapped)))
    is_valid = F.try_variant_get(output_col, "$[1]", "bigint") == checksum
    return parsed_df.withColumn(
        output_col, F.when(is_valid, F.variant_get(output_col, "$[0]", "variant"))
    )
