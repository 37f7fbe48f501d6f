"""Test that Python workers receive small Arrow batches unless the session overrides the size."""

import pyarrow as pa
import pytest

from tocsin.llm.corpus import use_small_batches

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def session(spark):
    spark.conf.unset(BATCH_BYTES_CONF)
    yield spark
    spark.conf.unset(BATCH_BYTES_CONF)


def test_long_texts_use_small_batches_without_truncation(session):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    use_small_batches(session)
    df = session.range(100, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'a') AS text"
    )
    batch_sizes = [
        row.n_bytes for row in df.mapInArrow(get_batch_sizes, "n_bytes LONG").collect()
    ]
    assert max(batch_sizes) < 3_000_000 and sum(batch_sizes) >= 10_000_000


def test_respects_configured_batch_size(session):
    session.conf.set(BATCH_BYTES_CONF, "16777216")
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "16777216"
