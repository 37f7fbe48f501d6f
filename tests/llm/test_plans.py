"""Test the shuffles and Python evaluation steps in each operator's physical plan."""

import re

import pytest

from tocsin.llm import fingerprints, queries
from tocsin.llm.corpus import read_documents


def sketches(spark, data_dir):
    return fingerprints.sketch_documents(read_documents(spark, data_dir))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("query", "n_shuffles", "n_python_steps"),
    [
        (queries.token_round_trip, 0, 1),
        (queries.toxicity_scores, 0, 1),
        (queries.exact_duplicate_groups, 0, 0),
        (queries.personal_data_spans, 0, 0),
        (sketches, 0, 0),
        (queries.shard_assignment, 1, 0),
    ],
)
def test_shuffle_and_python_step_counts(
    spark, data_dir, query, n_shuffles, n_python_steps
):
    plan = get_executed_plan(query(spark, data_dir))
    assert len(re.findall(r"- Exchange ", plan)) == n_shuffles
    assert len(re.findall(r"- \w*(Python|Pandas|Arrow)", plan)) == n_python_steps


def test_shard_assignment_does_not_shuffle_text(spark, data_dir):
    exchange_subplan = get_executed_plan(
        queries.shard_assignment(spark, data_dir)
    ).split("- Exchange ")[1]
    assert not re.search(r"[\[ ](row|text)#\d+[,\]]", exchange_subplan.splitlines()[1])
