"""Test that every join salts the hot keys from duplicate texts when broadcasting is disabled."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, random_text
from tests.support import collect_dicts
from tocsin.llm import exact_dedup, fingerprints, line_dedup, mixing, queries, simhash
from tocsin.operators import joins

N_COPIES = 200
OPERATORS = {
    "lines": line_dedup.remove_boilerplate,
    "containment": lambda docs: fingerprints.with_containment(docs, docs),
    "exact": exact_dedup.exact_duplicates,
    "simhash": simhash.near_duplicates,
    "mixing": lambda docs: mixing.plan_mix(docs, queries.TRAINING_MIX),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_duplicate_texts_do_not_skew_joins(spark, huge_data, monkeypatch, name):
    max_shard_sizes = []
    original_with_shards = joins.with_shards

    def with_shards_spy(df, lookup_df, sizes, keys, *args):
        salted_df, replicated_df = original_with_shards(
            df, lookup_df, sizes, keys, *args
        )
        max_shard_sizes.append(
            salted_df.groupBy(*keys, "_shard").count().agg(F.max("count")).first()[0]
            or 0
        )
        return salted_df, replicated_df

    monkeypatch.setattr(joins, "with_shards", with_shards_spy)
    duplicates = [(n, f"Menu\n{random_text(1, 40)}", "hot") for n in range(N_COPIES)]
    unique = [(-n, f"Menu\n{random_text(n, 40)}", f"site {n}") for n in range(2, 6)]
    assert len(
        collect_dicts(OPERATORS[name](documents(spark, duplicates + unique)))
    ) == len(duplicates + unique)
    assert 0 < max(max_shard_sizes) < N_COPIES / 5
