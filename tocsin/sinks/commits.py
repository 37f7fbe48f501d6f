"""Atomic writes on any Hadoop file system.

Each write goes to a new ``commit=...`` directory and becomes visible only once its marker file
exists. An interrupted job therefore leaves the previous output readable, and a rerun needs no
cleanup. A commit covers a range of write sequence numbers and supersedes the commits in that range.
Each output directory supports only one writer at a time.

A manifest lists the commits that must be retained, so reads and writes don't slow down as commits
accumulate. The markers remain the source of truth: if the manifest is missing or incomplete,
commits are discovered by listing the directory.
"""

from __future__ import annotations

import math
import re
import time
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_COMMIT_NAME = re.compile(r"commit=(?P<last>\d+)-from-(?P<first>\d+)-\w+")
_MARKER = "_COMMITTED"
_MANIFEST, _MANIFEST_END = "_MANIFEST", "end"


class Commit(NamedTuple):
    """A directory holding the output of writes ``first`` through ``last``, inclusive."""

    first: int
    last: int
    path: str


class OutputFolder:
    """An output directory made up of atomic commits.

    If ``retention_seconds`` is set, this instance deletes its own commits once they have been
    superseded for that long. It never deletes commits written by another run.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention_seconds: float = math.inf
    ):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._retention_seconds = retention_seconds
        self._own_expiries: dict[Commit, float] = {}

    def live(self, before: float | None = None) -> list[Commit]:
        """Return the live commits, newest first, optionally as of just before write ``before``."""
        before = math.inf if before is None else before
        return _live_commits(self._completed(before), before)

    def next_number(self) -> int:
        """Return the sequence number that follows the last completed write."""
        live_commits = self.live()
        return live_commits[0].last + 1 if live_commits else 0

    def current(self) -> str:
        """Return the path of the latest commit."""
        live_commits = self.live()
        if not live_commits:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return live_commits[0].path

    def superseded(self) -> list[str]:
        """Return the commit paths no longer needed for reads or for replaying the last write."""
        next_seq = self.next_number()
        retained = _commits_to_retain(self._completed(math.inf))
        return sorted(
            c.path for c in self._attempts() if c.last < next_seq and c not in retained
        )

    def commit(
        self, first_seq: int, last_seq: int, write_fn: Callable[[str], None]
    ) -> str:
        """Write a commit with ``write_fn`` unless its range is already committed; return its path."""
        completed = self._completed(last_seq)
        for commit in completed:
            if (commit.first, commit.last) == (first_seq, last_seq):
                return commit.path
        new_commit = self._named(
            f"commit={last_seq:09d}-from-{first_seq}-{uuid.uuid4().hex[:8]}"
        )
        write_fn(new_commit.path)
        retained = _commits_to_retain([*completed, new_commit])
        names = sorted(commit.path.rpartition("/")[2] for commit in retained)
        # Invalidate the manifest first so that a stale one can never hide a completed commit.
        self._put(self.path, _MANIFEST, "")
        self._put(new_commit.path, _MARKER, "")
        self._put(self.path, _MANIFEST, "\n".join([*names, _MANIFEST_END]))
        self._own_expiries[new_commit] = math.inf
        self._expire(retained)
        return new_commit.path

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Commit a write that supersedes all earlier ones."""
        return self.commit(0, self.next_number(), write_fn)

    def name_part_file(self, path: str, name: str) -> None:
        """Rename the single Spark part file in ``path`` to ``name``."""
        (part_file,) = self._files.globStatus(self._hadoop_path(path, "part-*"))
        if not self._files.rename(part_file.getPath(), self._hadoop_path(path, name)):
            raise OSError(f"Could not create {name} in {path}")

    def _completed(self, seq: float) -> list[Commit]:
        """Return completed commits, including all those needed just before and after write ``seq``."""
        manifest_commits = self._manifest()
        if manifest_commits and seq >= max(commit.last for commit in manifest_commits):
            return manifest_commits
        exists = self._files.exists
        return [
            c for c in self._attempts() if exists(self._hadoop_path(c.path, _MARKER))
        ]

    def _manifest(self) -> list[Commit]:
        """Return the manifest's commits, or ``[]`` if it is missing, truncated or being replaced."""
        path = self._hadoop_path(self.path, _MANIFEST)
        if not self._files.exists(path):
            return []
        try:
            with closing(self._files.open(path)) as stream:
                *names, footer = stream.readAllBytes().decode().split("\n")
        except Py4JJavaError:
            return []
        return [self._named(name) for name in names] if footer == _MANIFEST_END else []

    def _attempts(self) -> list[Commit]:
        root = self._hadoop_path(self.path)
        entries = self._files.listStatus(root) if self._files.exists(root) else []
        names = (entry.getPath().getName() for entry in entries)
        return [self._named(name) for name in names if not name.startswith((".", "_"))]

    def _named(self, name: str) -> Commit:
        if not (match := _COMMIT_NAME.fullmatch(name)):
            raise ValueError(
                f"Malformed output folder {self.path}: {name} is not a commit"
            )
        return Commit(int(match["first"]), int(match["last"]), f"{self.path}/{name}")

    def _put(self, folder: str, name: str, text: str) -> None:
        with closing(
            self._files.create(self._hadoop_path(folder, name), True)
        ) as stream:
            stream.writeBytes(text)

    def _expire(self, retained: set[Commit]) -> None:
        now = time.monotonic()
        for commit in self._own_expiries.keys() - retained:
            expiry = min(self._own_expiries.pop(commit), now + self._retention_seconds)
            if expiry <= now:
                self._files.delete(self._hadoop_path(commit.path), True)
            else:
                self._own_expiries[commit] = expiry


def _live_commits(completed: list[Commit], before: float) -> list[Commit]:
    live_commits = []
    for commit in sorted(completed, key=lambda commit: (-commit.last, commit.first)):
        if commit.last < before:
            live_commits.append(commit)
            before = commit.first
    return live_commits


def _commits_to_retain(completed: list[Commit]) -> set[Commit]:
    """Return the live commits, plus the last write's inputs and outputs so it can be replayed."""
    last_seq = max((commit.last for commit in completed), default=0)
    latest_commits = (commit for commit in completed if commit.last == last_seq)
    return {
        *_live_commits(completed, math.inf),
        *_live_commits(completed, last_seq),
        *latest_commits,
    }
