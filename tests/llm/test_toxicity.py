"""Test that the toxicity model generalises, learns term interactions and has no label leakage."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text
from tests.support import collect_dicts, make_df, collect_by_key, collect_tuples
from tocsin.llm import queries, toxicity
from tocsin.llm.corpus import read_documents, read_labels
from tocsin.llm.factorization import FactorizationMachine, TrainingConfig

LABELS_SCHEMA = "doc_id LONG, toxic INT"


def test_held_out_accuracy(spark, data_dir):
    rows = collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    assert len(rows) == read_documents(spark, data_dir).count()
    for doc_id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    predictions_by_label = {0: [], 1: []}
    for label in pq.read_table(Path(data_dir, "labels.parquet")).to_pylist():
        if rows[label["doc_id"]]["held_out"]:
            predictions_by_label[label["toxic"]].append(
                rows[label["doc_id"]]["predicted"]
            )
    assert (
        np.mean(predictions_by_label[1]) >= 0.7
        and np.mean(predictions_by_label[0]) <= 0.02
    )


def test_held_out_labels_and_partitioning_do_not_change_the_model(spark, data_dir):
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    flipped_label = F.expr(
        "if(crc32(binary(string(doc_id))) % 3 = 1, 1 - toxic, toxic)"
    )
    baseline_model = queries.toxicity_model(docs, labels)
    perturbed_model = queries.toxicity_model(
        docs.repartition(5), labels.withColumn("toxic", flipped_label)
    )
    assert np.array_equal(baseline_model.terms, perturbed_model.terms)
    assert np.array_equal(
        baseline_model.machine.factors, perturbed_model.machine.factors
    )


def test_learns_term_interactions_where_linear_model_fails(spark):
    # Synthetic terms: each insult is toxic only when it co-occurs with its target group.
    pair_labels = {
        "grub elves": 1,
        "slag dwarves": 1,
        "grub dwarves": 0,
        "slag elves": 0,
        "": 0,
    }
    sampled_pairs = random.Random(1).choices(list(pair_labels), [1, 1, 1, 1, 6], k=1200)
    docs = documents(
        spark, [f"{random_text(n, 15)} {pair}" for n, pair in enumerate(sampled_pairs)]
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, pair_labels[pair]) for n, pair in enumerate(sampled_pairs[:900])],
    )

    def compute_accuracy(config):
        model = toxicity.fit_toxicity(docs, labels, fitting=config)
        held_out_df = toxicity.score_toxicity(docs.filter("doc_id >= 900"), model)
        return np.mean(
            [
                row["predicted"] == pair_labels[sampled_pairs[row["doc_id"]]]
                for row in collect_dicts(held_out_df)
            ]
        )

    assert compute_accuracy(TrainingConfig()) == 1
    assert compute_accuracy(TrainingConfig(rank=0)) < 0.92


def test_factorization_machine_matches_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    machine = FactorizationMachine(
        *(rng.normal(size=shape) for shape in (1, 6, (6, 3)))
    )
    rows = [np.array(row, int) for row in ([], [2], [0, 3, 5])]
    log_odds = [
        machine.bias[0]
        + machine.weights[row].sum()
        + sum(
            machine.factors[a] @ machine.factors[b] for a in row for b in row if a < b
        )
        for row in rows
    ]
    assert machine.probabilities(rows) == pytest.approx(
        1 / (1 + np.exp(-np.array(log_odds)))
    )


@pytest.mark.parametrize("n_terms", [0, 5])
def test_model_save_load_round_trip(spark, tmp_path, n_terms):
    rng = np.random.default_rng(0)
    machine = FactorizationMachine(
        *(rng.normal(size=n) for n in (1, n_terms, (n_terms, 3)))
    )
    model = toxicity.ToxicityModel(np.arange(n_terms, dtype=np.int32), machine)
    model.save(spark, str(tmp_path / "model"))
    loaded = toxicity.ToxicityModel.load(spark, str(tmp_path / "model"))
    np.testing.assert_array_equal(loaded.terms, model.terms, strict=True)
    for name, values in vars(machine).items():
        np.testing.assert_array_equal(
            getattr(loaded.machine, name), values, strict=True
        )


def test_handles_edge_cases_and_detects_toxic_term_at_end_of_long_text(spark):
    training_rows = [
        (100 + n, random_text(100 + n, 20) + " grub" * (n % 4 == 0), "a")
        for n in range(200)
    ]
    labels = [(doc_id, int(text.endswith("grub"))) for doc_id, text, _ in training_rows]
    labels += [
        (None, 1),
        (101, None),
        (100, 0),
        (100, 1),
        (999, 1),
        (1, 0),
        (5, 0),
        (6, 0),
    ]
    model = toxicity.fit_toxicity(
        documents(spark, EDGE_CASE_ROWS + training_rows),
        make_df(spark, LABELS_SCHEMA, labels),
        max_examples=150,
    )
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (50, random_text(50, 60_000) + " GRUB!", None)]
    )
    assert collect_tuples(toxicity.drop_toxic(docs, model)) == collect_tuples(
        documents(spark, EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(5, 0), (7, 0)], 0, 0.01)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, low, high):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = toxicity.fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
    ((score,),) = set(collect_tuples(toxicity.score_toxicity(docs, model), "score"))
    assert low <= score <= high
