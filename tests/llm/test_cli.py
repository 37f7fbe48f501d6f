"""Test that each CLI command applies its options and writes the operator's result."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.samples import documents, random_text
from tests.support import make_df, collect_tuples
from tocsin.llm import cli

PASSAGE = random_text(1, 200)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a helper that runs a command on the given documents and returns the output path."""

    def run_command(command, rows, *options):
        work_dir = tmp_path_factory.mktemp(command)
        documents(spark, rows).write.parquet(f"{work_dir}/in")
        cli.main([command, f"{work_dir}/in", f"{work_dir}/out", *options], spark)
        return f"{work_dir}/out"

    return run_command


# The email address is synthetic test data.
@pytest.mark.parametrize(
    ("command", "rows", "left"),
    [
        ("redact-pii", ["to ann@example.org"], ["to [EMAIL]"]),
        (
            "strip-boilerplate --min-sites 2",
            [(1, "menu\na", "x"), (2, "menu\nb", "y")],
            ["a", "b"],
        ),
        ("drop-exact-duplicates", ["a", "A", "a"], ["A", "a"]),
        ("drop-near-duplicates", ["a b c", "A  b c", "d"], ["a b c", "d"]),
        (
            "strip-repeats --min-length 20",
            [f"a{PASSAGE[:30]}", f"b{PASSAGE[:30]}"],
            ["a", "b"],
        ),
        (
            "mix --weight x=1 --volume 9 --max-epochs 3",
            [(1, "a", "x"), (2, "b", "y")],
            ["a"] * 3,
        ),
    ],
)
def test_commands_that_transform_the_corpus(spark, run, command, rows, left):
    name, *options = command.split()
    output_df = spark.read.parquet(run(name, rows, *options))
    assert output_df.columns == ["doc_id", "text", "source"]
    assert [text for (text,) in collect_tuples(output_df, "text")] == left


def test_toxicity_model_trained_on_one_corpus_filters_another(spark, run, tmp_path):
    # "grub" is a placeholder for a toxic term.
    labels = [(n, int(n % 4 == 0)) for n in range(100)]
    make_df(spark, "doc_id LONG, toxic INT", labels).write.parquet(f"{tmp_path}/labels")
    train_texts = [random_text(n, 10) + " grub" * toxic for n, toxic in labels]
    model_path = run("train-toxicity", train_texts, "--labels", f"{tmp_path}/labels")
    filtered_path = run("drop-toxic", ["you grub", "hello"], "--model", model_path)
    assert collect_tuples(spark.read.parquet(filtered_path), "text") == [("hello",)]


def test_commands_that_add_a_column(spark, run):
    tokens_path = run("tokenize", ["Hello world"])
    assert collect_tuples(spark.read.parquet(tokens_path), "token_ids") == [
        ([15496, 995],)
    ]
    shards_path = run("shard", [PASSAGE, random_text(2, 200)], "--shards", "2")
    assert collect_tuples(spark.read.parquet(shards_path), "shard") == [(0,), (1,)]
    scores_path = run(
        "containment", [PASSAGE, random_text(3, 200)], "--corpus", shards_path
    )
    assert collect_tuples(spark.read.parquet(scores_path), "doc_id", "containment") == [
        (0, 1.0),
        (1, 0.0),
    ]


def test_existing_output_is_not_overwritten(spark, run):
    output_path = run("tokenize", ["first"])
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["tokenize", output_path, output_path], spark)
    assert collect_tuples(spark.read.parquet(output_path), "text") == [("first",)]
