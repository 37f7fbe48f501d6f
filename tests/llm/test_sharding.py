"""Test that shards are balanced by byte size, have contiguous slots and are deterministic."""

import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, read_document_rows
from tests.support import collect_dicts, collect_by_key, collect_tuples
from tocsin.llm import queries
from tocsin.llm.sharding import Layout, assign_shards, write_shards


def assert_balanced(rows, layout):
    sizes = [0] * layout.n_shards
    slots = defaultdict(list)
    for row in rows:
        assert (
            row["size"] == len((row["text"] or "").encode()) + 16 and row["shard"] >= 0
        )
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    target_size = sum(sizes) / layout.n_shards
    max_deviation = max(
        layout.tolerance * target_size, max(row["size"] for row in rows) / 2
    )
    for shard_count, cumulative_size in enumerate(accumulate(sizes), 1):
        assert abs(cumulative_size - shard_count * target_size) <= max_deviation + 1e-6


def test_shard_assignment_on_full_corpus(spark, data_dir):
    assignments = collect_by_key(queries.shard_assignment(spark, data_dir), "doc_id")
    rows = [
        assignments[doc_id] | {"text": text}
        for doc_id, text, _ in read_document_rows(data_dir)
    ]
    assert_balanced(rows, queries.TRAINING_SHARDS)
    rows_by_text = defaultdict(list)
    for row in rows:
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
        assert row["text_crc32"] == zlib.crc32(row["text"].encode())
        rows_by_text[row["text"]].append(row)
    max_doc_size = max(row["size"] for row in rows)
    for group in rows_by_text.values():
        assert (
            len({row["shard"] for row in group}) == 1
            or len(group) * group[0]["size"] > max_doc_size
        )


@pytest.mark.parametrize("layout", [Layout(1), Layout(3, tolerance=0), Layout(40)])
def test_shards_are_balanced_for_edge_case_rows(spark, layout):
    rows = collect_dicts(assign_shards(documents(spark, EDGE_CASE_ROWS), layout))
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_balanced(rows, layout)


def test_hot_key_is_split_and_shards_span_multiple_tasks(spark):
    docs = documents(
        spark,
        [
            random_text(n, 1 + n % 30) if n % 2 else random_text(0, 20)
            for n in range(3000)
        ],
    )
    layout = Layout(7, bytes_per_task=10_000)
    sharded_df = assign_shards(docs, layout)
    assert sharded_df.rdd.getNumPartitions() > 3 * layout.n_shards
    assert_balanced(collect_dicts(sharded_df), layout)
    assert collect_tuples(assign_shards(docs.repartition(5), layout)) == collect_tuples(
        sharded_df
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, [random_text(n, 9) for n in range(90)]),
        Layout(3),
        f"{tmp_path}/out",
    )
    shards = [
        pq.read_table(tmp_path / "out" / f"shard={n}").to_pydict() for n in range(3)
    ]
    assert sorted(doc_id for shard in shards for doc_id in shard["doc_id"]) == list(
        range(90)
    )
    assert all(shard["slot"] == list(range(len(shard["slot"]))) for shard in shards)
