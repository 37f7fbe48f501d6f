"""Exact nearest-rank percentiles for groups of any size, using selection instead of a full sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators.joins import lookup_join
from tocsin.session import materialize

MAX_SORTED_ROWS = 200_000
# The value range is initially unknown, so the first histogram uses log bins that grow by about 3%.
# Later histograms split the remaining range into equal-width bins.
_LOG_BIN = "floor(signum(value) * log1p(abs(value) * 1e6) * 32)"
_EVEN_BIN = "floor((value - low) / (high - low) * 4096)"


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, float],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return one row per group with a column for each of the named ``percentiles`` of ``value``.

    Percentile p is the value at position ``p/100 * (n-1)``, rounded half to even. ``df`` is scanned
    multiple times and should be cheap to read.

    A histogram, which supports partial aggregation, locates the bin containing each target
    position. Bins with more than ``max_sorted_rows`` rows are subdivided unless all their values
    are equal. Only the distinct values of the final bins are sorted, so no task sorts a full group.
    """
    position_structs = ", ".join(
        f"('{name}' AS name, bigint(rint({percentile / 100}D * (total - 1))) AS position)"
        for name, percentile in percentiles.items()
    )
    bins = _build_histogram(df, keys, _LOG_BIN).selectExpr(
        "*", f"inline(array({position_structs}))"
    )
    target_bins = materialize(_bins_at_position(bins))

    def refine_bins(parent_bins: DataFrame, bin_expr: str) -> DataFrame:
        joined = lookup_join(df, parent_bins, keys, df.columns)
        in_range = joined.filter("value BETWEEN low AND high")
        return _bins_at_position(
            _build_histogram(in_range, [*keys, "name", "position"], bin_expr)
        )

    needs_refinement = F.expr(f"count > {max_sorted_rows} AND low < high")
    while not target_bins.filter(needs_refinement).isEmpty():
        refined_bins = refine_bins(target_bins.filter(needs_refinement), _EVEN_BIN)
        target_bins = materialize(
            target_bins.filter(~needs_refinement).unionByName(refined_bins)
        )

    percentile_cols = (
        F.expr(f"max(if(name = '{name}', low, NULL)) AS {name}") for name in percentiles
    )
    return refine_bins(target_bins, "value").groupBy(*keys).agg(*percentile_cols)


def _build_histogram(df: DataFrame, keys: Sequence[str], bin_expr: str) -> DataFrame:
    """Compute each bin's ``count``, value range, row count ``below`` it and group ``total``."""
    window_prefix = (
        f"PARTITION BY {', '.join(keys)} ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    return (
        df.groupBy(*keys, F.expr(f"{bin_expr} AS bin"))
        .agg(
            *map(
                F.expr, ["count(*) AS count", "min(value) AS low", "max(value) AS high"]
            )
        )
        .selectExpr(
            "* EXCEPT (bin)",
            f"sum(count) OVER ({window_prefix} AND CURRENT ROW) - count AS below",
            f"sum(count) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS total",
        )
    )


def _bins_at_position(bins: DataFrame) -> DataFrame:
    """Keep the bins that contain their target ``position``, and make it relative to the bin."""
    rebased = bins.selectExpr(
        "* EXCEPT (position, below, total)", "position - below AS position"
    )
    return rebased.filter("position >= 0 AND position < count")
