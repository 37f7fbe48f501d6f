"""Test that queries on empty tables return no rows, return only summary rows, or raise ValidationError."""

import pytest

from tests.support import write_table
from tocsin.cli import get_named_queries
from tocsin.operators.validation import ValidationError
from tocsin.sources.tables import SCHEMAS

QUERIES_REQUIRING_ROWS = {
    "analysis_run_job",
    "baseline_evaluation_job",
    "boosted_holdout_predictions",
    "evaluation_report_markdown",
    "history_feed_ingest",
    "history_prepare_job",
    "linear_holdout_predictions",
    "load_contract_report",
    "pooled_boosted_holdout",
    "prepare_series_job",
    "retrain_job",
    "retrain_tuned_job",
}
SUMMARY_ROW_COUNTS = {"exploration_summary": 1, "rate_limit_sizing": 3}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(directory, name, [])
    return str(directory)


@pytest.mark.parametrize("name", get_named_queries())
def test_query_handles_empty_tables(spark, empty_dir, name):
    query = get_named_queries()[name]
    if name in QUERIES_REQUIRING_ROWS:
        with pytest.raises(ValidationError):
            query(spark, empty_dir)
    else:
        assert len(query(spark, empty_dir).collect()) == SUMMARY_ROW_COUNTS.get(name, 0)
