"""JSON and Markdown reports, rendered and written on executors. Each write overwrites the report.

Reports with an entry per model or series are JSON Lines, written in parallel. The evaluation
reports are single files with one line per series and model, rendered from stored scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.metrics import METRICS, format_fixed_point
from tocsin.operators.resample import OVERALL, filter_overall
from tocsin.operators.validation import require_non_empty
from tocsin.session import run_concurrently
from tocsin.settings import DEFAULTS
from tocsin.sinks.commits import OutputFolder

_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "false"}
_SUMMARY_NOTES = """
## Notes

- Every model is fitted on the earlier rows of a series and scored on the later ones.
- A regional series counts the region's alerts per hour, on an axis that all regions share.
- MAPE divides by 1 in hours without alerts.
- `seasonal_ar` is scored on the extended input when one is given."""


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write one JSON object per row and return the output directory."""
    return OutputFolder(df.sparkSession, path).replace(
        df.write.options(**_JSON_OPTIONS).json
    )


def write_json(df: DataFrame, path: str) -> str:
    """Write a single-row DataFrame as one JSON file and return its path."""
    line = F.to_json(F.struct("*"), _JSON_OPTIONS)
    return _write_document(df.select(line.alias("line")), ["line"], path, "json")


def format_summary_rows(scores: DataFrame) -> DataFrame:
    """Add the ``section``, ``label`` and ``line_text`` columns used in the Markdown summary."""
    is_overall = f"series_name = '{OVERALL}'"
    cells = F.concat_ws(
        " | ", "label", *(format_fixed_point(metric, 3) for metric in METRICS)
    )
    return scores.selectExpr(
        "*",
        f"if({is_overall}, 'Global Baselines', 'Regional ' || model || ' (Holdout)') AS section",
        f"if({is_overall}, model, series_name) AS label",
    ).withColumn("line_text", F.format_string("| %s |", cells))


def write_evaluation(
    scores: DataFrame,
    output_dir: str,
    project_name: str = DEFAULTS.project_name,
    notes: Sequence[str] = (),
) -> list[str]:
    """Write holdout scores as nested JSON and as Markdown with ``notes``; return both paths."""
    # A single task writes each file anyway, so coalescing up front avoids a shuffle at every step.
    scores = scores.coalesce(1)
    require_non_empty(
        filter_overall(scores),
        "An evaluation report needs metrics of the overall series",
    )
    return run_concurrently(
        scores.sparkSession,
        lambda: _write_nested_metrics(scores, f"{output_dir}/baseline_metrics"),
        lambda: _write_summary(
            scores, f"{output_dir}/evaluation_summary", project_name, notes
        ),
    )


def write_tuning(trials: DataFrame, families: Sequence[str], path: str) -> str:
    """Write each model family's best parameters and trial counts, or mark it as skipped."""

    def summarize_family(family: str) -> Column:
        in_family = f"family = '{family}'"
        return F.expr(f"""struct(
            count_if({in_family}) = 0 AS skipped,
            if(count_if({in_family}) = 0, 'The series is too short.', NULL) AS reason,
            count_if({in_family}) AS n_trials,
            count_if({in_family} AND mae IS NULL) AS n_failed,
            count_if({in_family} AND NOT converged) AS n_not_converged,
            bool_and(converged) FILTER (WHERE {in_family} AND is_best) AS best_converged,
            parse_json(max(params) FILTER (WHERE {in_family} AND is_best)) AS best_params,
            min(mae) FILTER (WHERE {in_family}) AS best_mae
        ) AS {family}""")

    return write_json(trials.agg(*map(summarize_family, families)), path)


def write_drift_alerts(
    outcomes: DataFrame, path: str, threshold: float, per_series: bool
) -> str:
    """Write drift alerts with a timestamp and count, either per series or as one document."""
    alerts = F.expr(f"""sort_array(collect_list((
        feature, observed_mean AS observed, reference_mean AS reference, relative_change,
        double({threshold}) AS threshold, message
    )) FILTER (WHERE outcome = 'alert')) AS alerts""")
    if per_series:
        return write_json_lines(
            _with_report_metadata(outcomes.groupBy("series_name").agg(alerts)), path
        )
    return write_json(_with_report_metadata(outcomes.coalesce(1).agg(alerts)), path)


def write_degradation_alerts(check_results: DataFrame, path: str) -> str:
    """Write degradation alerts with a timestamp and count for each checked model version."""
    entries = check_results.selectExpr(
        "model_name", "model_version AS current_version", "previous_version", "alerts"
    )
    return write_json_lines(_with_report_metadata(entries), path)


def _with_report_metadata(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "current_timestamp() AS generated_at_utc",
        "* EXCEPT (alerts)",
        "size(alerts) AS alert_count",
        "alerts",
    )


def _write_nested_metrics(scores: DataFrame, path: str) -> str:
    """Write ``{"global": {model: metrics}, "regional": {region: {model: metrics}}}`` as JSON."""
    metrics_by_model = (
        "map_from_entries(sort_array(collect_list((model, (mae, rmse, mape)))))"
    )
    series = (
        scores.groupBy("series_name")
        .agg(F.expr(f"{metrics_by_model} AS models"))
        .selectExpr(
            "*", f"(series_name != '{OVERALL}' AS is_region, series_name) AS place"
        )
    )
    is_last = F.col("place") == series.agg(F.max("place")).scalar()
    json_prefix = F.format_string('{"global": %s,\n"regional": {', F.to_json("models"))
    region_entry = F.regexp_extract(
        F.to_json(F.create_map("series_name", "models")), r"(?s)\{(.*)\}", 1
    )
    line = F.concat(
        F.when(F.col("place.is_region"), region_entry).otherwise(json_prefix),
        F.when(is_last, "\n}}").when(F.col("place.is_region"), ",").otherwise(""),
    )
    return _write_document(series.withColumn("line", line), ["place"], path, "json")


def _write_summary(
    scores: DataFrame, path: str, project_name: str, notes: Sequence[str]
) -> str:
    rows = format_summary_rows(scores).selectExpr(
        "1 AS part", "section", "label", "line_text AS line"
    )
    heading = F.format_string(
        "\n## %s\n\n| %s | MAE | RMSE | MAPE (%%) |\n|---|---:|---:|---:|",
        "section",
        F.when(F.col("section").startswith("Global"), "Model").otherwise("Region"),
    )
    # Headings have a null label, so they sort before the rows of their section.
    headings = rows.select("part", "section", heading.alias("line")).distinct()
    footer = "\n- ".join([_SUMMARY_NOTES, *notes])
    title_and_footer = scores.sparkSession.range(1).select(
        F.stack(
            *map(F.lit, [2, 0, f"# {project_name} — Evaluation Summary", 2, footer])
        )
    )
    lines = rows.unionByName(headings, True).unionByName(
        title_and_footer.toDF("part", "line"), True
    )
    return _write_document(lines, ["part", "section", "label"], path, "md")


def _write_document(
    lines: DataFrame, sort_columns: Sequence[str], path: str, extension: str
) -> str:
    """Sort the rows and write the ``line`` column to one UTF-8 file named after its directory."""
    folder = OutputFolder(lines.sparkSession, path)
    file_name = f"{path.rstrip('/').rpartition('/')[2]}.{extension}"

    def write_file(commit_path: str) -> None:
        lines.coalesce(1).sortWithinPartitions(*sort_columns).select("line").write.text(
            commit_path
        )
        folder.name_part_file(commit_path, file_name)

    return f"{folder.replace(write_file)}/{file_name}"
