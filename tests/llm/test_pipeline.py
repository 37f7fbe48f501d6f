"""Test each stage of the corpus pipeline on the output of the previous stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, SCHEMA, random_text, sha256
from tests.support import make_arrow_table, collect_dicts, write_table
from tocsin.llm.corpus import read_documents
from tocsin.llm.scratch import stored

FOOTER = "\nSubscribe to our newsletter"
CLEAN = {doc_id: random_text(doc_id, 40) for doc_id in range(100, 220)}
# "grub" is a placeholder for a toxic term.
TOXIC = {doc_id: f"{random_text(doc_id, 40)} grub" for doc_id in range(300, 340)}
DUPLICATES = {400: CLEAN[100], 401: CLEAN[100].replace("a", "A"), 402: ""}


def write_corpus(corpus_dir, rows, labels):
    rows_with_length = [(*row, len(row[1] or "")) for row in rows]
    write_table(
        corpus_dir,
        "documents",
        make_arrow_table(f"{SCHEMA}, n_chars LONG", rows_with_length),
    )
    write_table(
        corpus_dir, "labels", make_arrow_table("doc_id LONG, toxic INT", labels)
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows followed by each stage's output rows.

    The corpus includes stage-specific test cases, edge cases and conflicting column names.
    """
    test_rows = [
        (n, text + FOOTER, f"site {n % 6}")
        for n, text in (CLEAN | TOXIC | DUPLICATES).items()
    ]
    labels = [(n, int(n in TOXIC)) for n in [*CLEAN, *TOXIC] if n % 4] + [
        (None, 1),
        (101, None),
    ]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), EDGE_CASE_ROWS + test_rows, labels
    )
    conflicting_cols = [
        "row",
        "score",
        "root",
        "fingerprint",
        "size",
        "repeats",
        "n_removed",
        "text_hash",
    ]
    docs = read_documents(spark, corpus_dir).withColumns(
        dict.fromkeys(conflicting_cols, F.lit("mine"))
    )
    results = [collect_dicts(docs)]
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, corpus_dir))
        results.append(collect_dicts(docs))
    return results


def dropped_by(outputs, stage_index):
    before, after = (
        Counter(row["doc_id"] for row in rows)
        for rows in outputs[stage_index : stage_index + 2]
    )
    return before - after


def test_intermediate_stages_preserve_columns(outputs):
    for rows in outputs[1:-1]:
        assert list(rows[0]) == list(outputs[0][0])
        assert all(row["row"] == row["score"] == row["size"] == "mine" for row in rows)


def test_toxicity_stage_drops_only_toxic_documents(outputs):
    assert dropped_by(outputs, 0) == Counter(list(TOXIC))


def test_strips_footer_and_drops_boilerplate_only_document(outputs):
    assert dropped_by(outputs, 1) == {402: 1}
    cleaned = {row["doc_id"]: (row["text"], row["n_chars"]) for row in outputs[2]}
    assert all(cleaned[doc_id] == (text, len(text)) for doc_id, text in CLEAN.items())


def test_removes_near_duplicates(outputs):
    assert dropped_by(outputs, 2) == Counter([400, 401, 2, 3, None, 5, 7])


def test_upsamples_documents_and_tokenizes_every_row(outputs):
    *_, deduplicated, mixed, tokenized = outputs
    repeat_counts = Counter((row["doc_id"], sha256(row["text"])) for row in mixed)
    assert set(repeat_counts) <= {
        (row["doc_id"], sha256(row["text"])) for row in deduplicated
    }
    assert max(repeat_counts.values()) == 2
    assert (
        Counter((row["doc_id"], row["decoded_sha256"]) for row in tokenized)
        == repeat_counts
    )
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in tokenized)


def test_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(tmp_path, [(1, "text", "a")], [])
    started_stages = []

    def make_append_stage(name, suffix):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.withColumn("text", F.concat("text", suffix))

        return name, stage

    def run_pipeline(last_suffix):
        stages = [
            make_append_stage("first", F.lit(" 1")),
            make_append_stage("second", last_suffix),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return collect_dicts(
            corpus_pipeline.run_resumable(spark, corpus_dir, str(tmp_path / "out"))
        )

    with pytest.raises(Exception, match="stopped"):
        run_pipeline(F.raise_error("stopped"))
    assert [row["text"] for row in run_pipeline(F.lit(" 2"))] == ["text 1 2"]
    assert started_stages == ["first", "second", "second"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_dicts(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
    )
