"""Parquet tables that support overwrite, append and upsert."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tocsin.functions.clock import HOUR, utc_date
from tocsin.sinks.commits import OutputFolder

_COMMITS_PER_COMPACTION = 16


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame over the written files."""
    spark = df.sparkSession
    commit_path = OutputFolder(spark, path).replace(df.write.parquet)
    return spark.read.schema(df.schema).parquet(commit_path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version published to ``path``."""
    return spark.read.parquet(OutputFolder(spark, path).current())


class Table:
    """A versioned table with idempotent writes: retrying a version adds no rows.

    With a ``key``, each write is an upsert: it stores only the changed rows, and readers see the
    latest row per key. With a ``time`` column, which the key must determine, files are partitioned
    by week and clustered by UTC day. A batch reads only the week partitions it needs, and skips
    their other days using Parquet statistics. See ``OutputFolder`` for ``retention_seconds``, which
    limits time travel to states before the last write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        time: str | None = None,
        retention_seconds: float = math.inf,
    ):
        self._spark = spark
        self._folder = OutputFolder(spark, path, retention_seconds)
        self._schema = schema
        self._fields = StructType.fromDDL(schema)
        self._key = list(key)
        self._time = time

    def read(
        self,
        before: int | None = None,
        near: DataFrame | None = None,
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version ``before``; empty if none exists.

        ``near`` must contain the table's time column. Only the days it covers are scanned, and
        only rows in the hours it covers are returned. ``on`` lists key columns for an additional
        semi-join with ``near``, so a small batch does not shuffle all the history it overlaps.
        """
        paths = [commit.path for commit in self._folder.live(before)]
        if not paths:
            null_columns = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._fields
            ]
            return self._spark.range(0).selectExpr(*null_columns).limit(0)
        if near is None:
            return self._scan(paths)
        time_filter = self._overlapping(near)

        def filter_rows(df: DataFrame) -> DataFrame:
            df = df.filter(time_filter)
            return (
                df.join(near.select(*on).distinct(), list(on), "left_semi")
                if on
                else df
            )

        return self._scan(paths, filter_rows)

    def is_unwritten(self, before: int) -> bool:
        """Return whether the table has no commits prior to version ``before``."""
        return not self._folder.live(before)

    def write(self, df: DataFrame, version: int | None = None) -> str:
        """Append or upsert ``df`` as ``version`` (default: the next) and return the commit path."""
        version = self._folder.next_number() if version is None else version
        commit_path = self._commit(df, version, version)
        self._fold(version)
        return commit_path

    def read_commit(self, commit_path: str) -> DataFrame:
        """Read the rows of a single commit."""
        return self._scan([commit_path])

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the whole table with ``df`` as of ``version``."""
        self._commit(df, 0, version)

    def _scan(
        self,
        paths: list[str],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read and merge the commits at ``paths`` (newest first), applying ``filter_rows``."""
        layout_schema = (
            "utc_day DATE, commit STRING, week DATE" if self._time else "commit STRING"
        )
        reader = self._spark.read.schema(f"{self._schema}, {layout_schema}")
        reader = reader.option("basePath", self._folder.path)
        if not self._key or len(paths) == 1:
            return filter_rows(reader.parquet(*paths)).select(*self._fields.names)

        # The oldest commit holds most rows, so it is only anti-joined against the later changes.
        base = filter_rows(reader.parquet(paths[-1]))
        changes = filter_rows(reader.parquet(*paths[:-1]))
        newest_first = Window.partitionBy(*self._key).orderBy(F.desc("commit"))
        latest_changes = changes.withColumn(
            "_age", F.row_number().over(newest_first)
        ).filter("_age = 1")
        unchanged = base.join(changes, self._key, "left_anti")
        return unchanged.unionByName(latest_changes.drop("_age")).select(
            *self._fields.names
        )

    def _commit(self, df: DataFrame, first_version: int, last_version: int) -> str:
        df = df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._fields
            )
        )
        if not self._time:
            return self._folder.commit(first_version, last_version, df.write.parquet)
        # Unlike a repartition, a rebalance splits a skewed day across as many tasks as needed.
        by_day = df.withColumn("utc_day", utc_date(self._time)).hint(
            "rebalance", "utc_day"
        )
        by_week = by_day.withColumn("week", F.trunc("utc_day", "week"))
        writer = by_week.sortWithinPartitions("week", self._time).write.partitionBy(
            "week"
        )
        return self._folder.commit(first_version, last_version, writer.parquet)

    def _fold(self, version: int) -> None:
        """Compact every 16 writes into one commit, then every 256, and so on, to limit file count."""
        tier_size = 1
        while (version + 1) % (tier_size * _COMMITS_PER_COMPACTION) == 0:
            tier_size *= _COMMITS_PER_COMPACTION
        if tier_size > 1:
            recent_commits = [
                commit
                for commit in self._folder.live()
                if commit.last > version - tier_size
            ]
            compacted = self._scan([commit.path for commit in recent_commits])
            self._commit(compacted, recent_commits[-1].first, recent_commits[0].last)

    def _overlapping(self, near: DataFrame) -> Column:
        """Build a predicate for the hours in ``near``, plus their days and weeks for pruning."""
        day = utc_date(self._time)
        hour = f"floor(unix_seconds({self._time}) / {HOUR})"
        periods = F.trunc(day, "week"), day, F.expr(hour)
        *date_sets, hours = near.agg(*map(F.collect_set, periods)).first()
        if not hours:
            return F.lit(False)
        weeks, days = (
            ", ".join(f"DATE '{date}'" for date in dates) for dates in date_sets
        )
        hours = ", ".join(map(str, hours))
        return F.expr(
            f"week IN ({weeks}) AND utc_day IN ({days}) AND {hour} IN ({hours})"
        )
