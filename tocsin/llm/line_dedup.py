"""Remove boilerplate lines that appear on many distinct sites.

Each task builds a HyperLogLog sketch of the sites for each line hash, and the sketches are merged
by aggregation, so even a line on every page costs only one small sketch per task. Exact distinct
counts are computed only for lines whose estimate is within the error margin of the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.corpus import TEXT_KEY, pack_rows, text_key, unpack_rows, text_or_empty
from tocsin.llm.expressions import let, index_range
from tocsin.llm.scratch import stored
from tocsin.operators.joins import lookup_join

MIN_SITES = 5
_SKETCH_BITS = 10
# Six standard errors of the HyperLogLog estimate.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / 2 ** (_SKETCH_BITS / 2)
_TRIM_CHARS = " \t\r\x0b\x0c"


def remove_boilerplate(
    docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``; add n_lines and n_removed.

    Lines are split on line feeds and trimmed for comparison. Blank lines are kept, as are lines on
    fewer sites, however often they repeat. Rows with a null ``site`` count as one site. Null text
    stays null and has zero lines. Every row is returned, even if all its lines are removed.
    """
    cleaned = _strip_boilerplate_lines(docs, site, min_sites)
    return unpack_rows(
        cleaned, **{name: F.col(name) for name in ("text", "n_lines", "n_removed")}
    )


def strip_boilerplate(
    docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Like ``remove_boilerplate``, but add no columns and drop rows left blank by the removal."""
    cleaned = _strip_boilerplate_lines(docs, site, min_sites)
    return unpack_rows(
        cleaned.filter(r"n_removed = 0 OR text RLIKE r'\S'"), text=F.col("text")
    )


def find_boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return the ``line`` hashes that occur with at least ``min_sites`` distinct ``site`` hashes.

    Any additional columns help salt the join, reducing skew from very common lines.
    """
    approx_sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_BITS))
    margin = max(_SKETCH_ERROR_MARGIN * min_sites, 1)
    estimates = stored(
        lines.groupBy("line")
        .agg(approx_sites.alias("sites"))
        .filter(F.col("sites") >= min_sites - margin)
    )
    is_above_margin = F.col("sites") > min_sites + margin
    borderline = estimates.filter(~is_above_margin).select("line")
    confirmed = (
        lookup_join(lines, borderline, ["line"], salt=lines.columns)
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return estimates.filter(is_above_margin).union(confirmed).select("line")


def _strip_boilerplate_lines(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    line_array = F.split(text_or_empty(), "\n")
    # Duplicate texts on the same site differ only by doc_id, so the joins need it as a salt.
    lines = stored(
        docs.select("doc_id", "text", F.xxhash64(site).alias("site"))
        .withColumns(text_key())
        .select(
            "doc_id",
            *TEXT_KEY,
            "site",
            F.posexplode(line_array).alias("position", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(_TRIM_CHARS)))
        .filter("line != ''")
        .withColumn("line", F.xxhash64("line"))
    )
    removals = (
        lookup_join(
            lines,
            find_boilerplate_lines(lines, min_sites),
            ["line"],
            salt=lines.columns,
        )
        .groupBy(*TEXT_KEY)
        .agg(F.collect_set("position").alias("removed"))
    )
    removed = F.col("removed")
    retained_lines = let(
        line_array,
        lambda all_lines: F.transform(
            F.array_except(index_range(F.size(all_lines)), removed),
            lambda i: all_lines[i],
        ),
    )
    joined = lookup_join(
        pack_rows(docs, **text_key()), removals, TEXT_KEY, ["doc_id"], "left"
    )
    return joined.withColumn("text", F.col("row.text")).select(
        "row",
        F.nvl2(removed, F.array_join(retained_lines, "\n"), F.col("text")).alias(
            "text"
        ),
        F.when(text_or_empty() != "", F.size(line_array))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        F.nvl2(removed, F.size(removed), F.lit(0)).cast("long").alias("n_removed"),
    )
