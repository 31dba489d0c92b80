"""Parquet tables with atomic commits.

Each write goes to a new directory and becomes visible only once a numbered entry in the table's ``_log`` references it.
Data is never overwritten or deleted, so an interrupted write leaves the table unchanged. Each write has a label that
acts as an idempotency key: labels that are already committed are skipped, so a batch is safe to retry. Writes never
list the table directory, so their cost does not grow with its history. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.sources.storage import child_names, exists, read_text, write_text

SNAPSHOT, DELTA = "snapshot", "delta"


class Commit(NamedTuple):
    """A commit log entry. A snapshot contains the full table, and a delta adds to the preceding commits."""

    number: int
    kind: str
    label: str
    folder: str
    layout: dict | None = None


class Table:
    """A table that supports atomic appends and full overwrites.

    Input columns are matched to the schema by name: extra columns are dropped, and missing ones are filled with null.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._known_commits = 0

    def latest(self) -> Commit | None:
        """Return the latest commit, found by exponential search from the last known log position."""
        step = 1
        while step:
            if exists(self.spark, self._log_file(self._known_commits + step - 1)):
                self._known_commits, step = self._known_commits + step, 2 * step
            else:
                step //= 2
        return self._logged(self._known_commits - 1)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._labelled(label) is not None

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows, unless this label is already committed."""
        self._commit(df, DELTA, label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table atomically. Readers see the previous version until the write is committed."""
        self._commit(df, SNAPSHOT, label or uuid.uuid4().hex)

    def start_with(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it has no commits yet."""
        if self.latest() is None:
            self.replace(df)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest version of the table, or the version preceding the commit labelled ``before``."""
        return self._scan(self._live_folders(self._version(before)))

    def written_by(self, label: str) -> DataFrame:
        """Read the rows written by the commit with this label."""
        commit = self._labelled(label)
        return self._scan([commit.folder] if commit else [])

    def unused_folders(self) -> list[str]:
        """List the directories not needed to read the table or retry its last write. Do not call during a write."""
        latest = self.latest()
        if latest is None:
            return []
        previous = self._logged(latest.number - 1)
        folders = [
            "_log",
            latest.folder,
            *self._live_folders(latest),
            *self._live_folders(previous),
        ]
        referenced = {folder.split("/")[0] for folder in folders}
        return [
            f"{self.path}/{name}"
            for name in child_names(self.spark, self.path)
            if name not in referenced
        ]

    def _version(self, before: str | None) -> Commit | None:
        cutoff_commit = before and self._labelled(before)
        return (
            self._logged(cutoff_commit.number - 1) if cutoff_commit else self.latest()
        )

    def _live_folders(self, commit: Commit | None) -> list[str]:
        folders = []
        while commit:
            folders.append(commit.folder)
            commit = (
                None if commit.kind == SNAPSHOT else self._logged(commit.number - 1)
            )
        return folders

    def _scan(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema or self.schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df if folders else df.limit(0)

    def _commit(self, df: DataFrame, kind: str, label: str, **options) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", label, re.ASCII):
            raise ValueError(
                f"A label may hold only letters and digits, and '_' and '-' after those, not {label!r}."
            )
        if self.has(label):
            return
        commit_no = latest.number + 1 if (latest := self.latest()) else 0
        commit = Commit(
            commit_no, kind, label, f"{label}/{commit_no}.{uuid.uuid4().hex}"
        )
        commit = self._write(df.to(self.schema), commit, **options)
        write_text(self.spark, self._log_file(commit_no), json.dumps(commit._asdict()))

    def _write(self, df: DataFrame, commit: Commit) -> Commit:
        df.write.parquet(f"{self.path}/{commit.folder}")
        return commit

    def _labelled(self, label: str) -> Commit | None:
        attempts = (
            self._logged(int(name.split(".")[0]))
            for name in child_names(self.spark, f"{self.path}/{label}")
        )
        return next(
            (commit for commit in attempts if commit and commit.label == label), None
        )

    def _logged(self, commit_no: int) -> Commit | None:
        text = (
            read_text(self.spark, self._log_file(commit_no)) if commit_no >= 0 else None
        )
        return Commit(**json.loads(text)) if text else None

    def _log_file(self, commit_no: int) -> str:
        return f"{self.path}/_log/{commit_no:010d}.json"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the :class:`Table` at ``path`` with ``df`` and return the stored rows."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written to ``path`` by :func:`publish`."""
    latest = Table(spark, path, StructType()).latest()
    if latest is None:
        raise FileNotFoundError(f"Nothing has been published to {path}.")
    return spark.read.parquet(f"{path}/{latest.folder}")
