"""Order-dependent columns for groups that are too large to sort in one task.

Rows are partitioned into ranges of bounded size, so a hot key spans many ranges. Window functions
run per key and range, and one summary row per range carries state across range boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.session import materialize

ROWS_PER_RANGE = 250_000


def with_range_id(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Add ``_range`` IDs, non-decreasing in sort order, with at most ``ROWS_PER_RANGE`` rows each.

    Spark picks sort partition boundaries by sampling, so materializing keeps them stable.
    """
    range_id = F.expr(f"monotonically_increasing_id() DIV {ROWS_PER_RANGE}")
    return materialize(df.orderBy(*order_cols).withColumn("_range", range_id))


def with_adjacent_rows(
    df: DataFrame, key: str, order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``following`` structs: the lag and lead of ``value_cols`` per key."""
    ranged_df = with_range_id(df, [key, *order_cols]).withColumns(
        {"_side": F.lit(0), "_own": F.struct(*value_cols)}
    )
    sort_key = F.struct(*order_cols)
    range_endpoints = ranged_df.groupBy(key, "_range").agg(
        F.min_by("_own", sort_key).alias("head"),
        F.max_by("_own", sort_key).alias("tail"),
    )
    key_window = Window.partitionBy(key).orderBy("_range")
    boundary_rows = range_endpoints.select(
        key,
        "_range",
        F.lag("tail").over(key_window).alias("before"),
        F.lead("head").over(key_window).alias("after"),
    ).selectExpr(key, "_range", "stack(2, -1, before, 1, after) AS (_side, _own)")

    range_window = Window.partitionBy(key, "_range").orderBy("_side", *order_cols)
    adjacent_exprs = {"previous": F.lag("_own"), "following": F.lead("_own")}
    return (
        ranged_df.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(range_window) for name, expr in adjacent_exprs.items()}
        )
        .filter("_side = 0")
        .select(*df.columns, *adjacent_exprs)
    )


def with_running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    key: str,
    order_cols: Sequence[Column | str],
    range_col: str | None = None,
) -> DataFrame:
    """Add each key's running total of ``weight`` by ``order_cols``, including the current row.

    ``range_col`` names an existing range ID column, which takes sort priority over ``order_cols``.
    """
    ranged_df = (
        df.withColumn("_range", F.col(range_col))
        if range_col
        else with_range_id(df, [key, *order_cols])
    )
    key_window = Window.partitionBy(key).orderBy("_range")
    offsets = (
        ranged_df.groupBy(key, "_range")
        .agg(F.sum(weight).alias("_size"))
        .withColumn("_offset", F.sum("_size").over(key_window) - F.col("_size"))
    )
    range_window = (
        Window.partitionBy(key, "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.col("_offset") + F.sum(weight).over(range_window)
    return ranged_df.join(offsets, [key, "_range"]).select(
        *df.columns, running_total.alias(name)
    )


def with_row_number(
    df: DataFrame, name: str, key: str, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``order_cols``."""
    numbered = with_running_total(df, name, F.lit(1), key, order_cols)
    return numbered.withColumn(name, F.col(name).cast("int"))


def with_prefix_length(
    df: DataFrame, name: str, array_col: str, condition: str, max_length: int
) -> DataFrame:
    """Add the number of leading elements of the sorted ``array_col`` that satisfy ``condition``.

    Arrays must have at most ``max_length`` elements. ``condition`` is a SQL template with ``{}``
    for the element. This is a binary search unrolled into projections, which Spark compiles; a
    higher-order function would be interpreted for every element.
    """
    df = df.selectExpr("*", f"0 AS {name}")
    for step in (1 << bit for bit in reversed(range(max_length.bit_length()))):
        predicate = condition.format(f"get({array_col}, {name} + {step - 1})")
        df = df.withColumn(name, F.expr(f"{name} + if({predicate}, {step}, 0)"))
    return df
