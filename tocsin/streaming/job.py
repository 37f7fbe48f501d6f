"""Base class and helpers for checkpointed streaming jobs whose micro-batches update tables.

Most jobs must count arbitrarily late rows and drop duplicates however far apart they arrive. A
watermark cannot guarantee that, and without one Spark's state store would grow without bound. Job
state is therefore stored in time-partitioned tables, and a micro-batch reads only the days that
its rows fall in.

A micro-batch reads each table's pre-batch snapshot and tags its writes with the batch ID. When
replayed after a restart, it sees the same state and skips writes that were already committed, so
every row takes effect exactly once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin.session import materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks.tables import Table
from tocsin.sources.tables import stream_table


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one ``folder``."""

    # Source table, read oldest files first and `stream_batch_bytes` at a time.
    SOURCE: str
    OUTPUT_MODE = "append"
    # Whether `process` reads its batch more than once, in which case the batch is cached.
    REREADS_BATCH = True

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self.spark = spark
        self.folder = folder
        self.settings = settings

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations in the streaming plan itself, where they can prune the scan."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the rows processed so far."""

    def start(self, data_dir: str, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at interval ``every`` or, if unset, until caught up."""
        stream_df = stream_table(
            self.spark, data_dir, self.SOURCE, self.settings.stream_batch_bytes
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.OUTPUT_MODE)
            .foreachBatch(self._process_cached if self.REREADS_BATCH else self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, data_dir: str) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(data_dir).awaitTermination()
        return self.result()

    def _process_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_df.persist().count()
            self.process(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def _table(
        self, name: str, schema: str, keys: Sequence[str] = (), time: str | None = None
    ) -> Table:
        retention = self.settings.stream_retention_seconds
        return Table(self.spark, f"{self.folder}/{name}", schema, keys, time, retention)


def filter_unseen(
    df: DataFrame, table: Table, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Return the distinct rows whose ``keys`` no earlier batch has written to ``table``."""
    return df.distinct().join(
        table.read(batch_id, near=df, on=keys), list(keys), "left_anti"
    )


def append_unseen(
    df: DataFrame, table: Table, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Append the rows selected by ``filter_unseen`` to ``table`` and return them."""
    return table.read_commit(
        table.write(filter_unseen(df, table, keys, batch_id), batch_id)
    )


def add_stored_totals(
    increments: DataFrame, table: Table, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Return ``increments`` with the totals stored in ``table`` added to its non-key columns."""
    if table.is_unwritten(batch_id):
        return increments
    increments = materialize(increments)
    counter_cols = [name for name in increments.columns if name not in keys]
    stored = table.read(batch_id, near=increments, on=keys)
    previous_totals = stored.select(*keys, F.struct(*counter_cols).alias("old"))
    return increments.join(previous_totals, list(keys), "left").selectExpr(
        *keys, *(f"{name} + coalesce(old.{name}, 0) AS {name}" for name in counter_cols)
    )
