"""Commit log that tracks which files make up a table.

Each write goes to new ``<partition>/write_id=<id>`` directories and becomes visible only when it
is committed, which takes a single atomic rename. An interrupted job leaves the table unchanged, a
rerun replaces its runs atomically, and readers always see a consistent snapshot. Jobs never delete
data from earlier jobs: ``superseded`` lists the directories that a retention policy may expire.
"""

import json
import posixpath
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from pathlib import PurePosixPath
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from closebook.storage.files import Folder

WRITE_ID = "write_id"

_COMMIT_LOCK = Lock()


@dataclass(frozen=True)
class StagedWrite:
    """Files that have been written but not yet committed.

    If the file format resolves columns ``by_name``, the write may add columns to the schema.
    """

    write_id: str
    partitions: list[str]
    schema: StructType
    by_name: bool = True


@dataclass
class CommitEntry:
    """A snapshot of a table's state as of a given commit.

    ``writes`` maps each partition to its write IDs, oldest first; the list is empty for a completed
    partition with no rows. ``notes`` holds per-partition metadata. ``marks`` holds the writing
    job's progress markers, which are committed atomically with the data.
    """

    number: int = 0
    schema: dict | None = None
    writes: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, dict] = field(default_factory=dict)
    marks: dict = field(default_factory=dict)


def _find_incompatibility(write: StagedWrite, commit: CommitEntry) -> str | None:
    """Describe any partitioning or schema mismatch with the committed data, or return None."""
    nonempty_partition = next(
        (name for name, ids in commit.writes.items() if ids), None
    )
    if nonempty_partition is None:
        return None
    if any(
        name.partition("=")[0] != nonempty_partition.partition("=")[0]
        for name in write.partitions
    ):
        return "is partitioned differently"
    existing_columns, incoming_columns = (
        [column.simpleString() for column in schema]
        for schema in (StructType.fromJson(commit.schema), write.schema)
    )
    is_compatible = (
        set(existing_columns) <= set(incoming_columns)
        if write.by_name
        else existing_columns == incoming_columns
    )
    return (
        None
        if is_compatible
        else f"has the columns {existing_columns}, not {incoming_columns}"
    )


def _commit_file_path(version: int) -> str:
    return f"_register/{version:08d}.json"


class CommitLog:
    """Numbered commits in a table's ``_register`` directory. The latest is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self._seen = 0

    def _last_number(self) -> int:
        """Return the latest version, listing the log once and then probing for newer commits."""
        version = self._seen
        if not version and (commit_files := self.root.glob("_register/*.json")):
            version = int(PurePosixPath(commit_files[-1]).stem)
        while self.root.exists(_commit_file_path(version + 1)):
            version += 1
        self._seen = version
        return version

    def entry(self, version: int) -> CommitEntry:
        """Return the table state at the given version."""
        return (
            CommitEntry(**json.loads(self.root.read_text(_commit_file_path(version))))
            if version
            else CommitEntry()
        )

    def latest(self) -> CommitEntry:
        """Return the latest commit, or an empty entry numbered 0 if there are no commits."""
        return self.entry(self._last_number())

    def new_write_id(self) -> str:
        """Generate a unique write ID that sorts after all committed write IDs."""
        return f"{self._last_number() + 1:08d}-{uuid.uuid4().hex[:8]}"

    def folder(self, partition: str, write_id: str) -> str:
        """Return the data directory for a partition and write ID."""
        return posixpath.join(self.root.path, partition, f"{WRITE_ID}={write_id}")

    def contents(
        self, partitions: Iterable[str] | None = None
    ) -> tuple[StructType, list[str]]:
        """Return the schema and current data directories, optionally filtered by partition."""
        commit = self.latest()
        if commit.schema is None:
            raise FileNotFoundError(f"nothing has been published at {self.root.path}")
        names = (
            commit.writes
            if partitions is None
            else set(partitions) & set(commit.writes)
        )
        paths = [
            self.folder(name, id_)
            for name in sorted(names)
            for id_ in commit.writes[name]
        ]
        return StructType.fromJson(commit.schema), paths

    def publish(
        self,
        write: StagedWrite | None = None,
        replaces: Iterable[str] = (),
        notes: Mapping[str, dict] | None = None,
        marks: Mapping | None = None,
    ) -> None:
        """Atomically truncate the partitions in ``replaces`` and commit the staged write.

        The write is rejected and discarded if, compared with the remaining data, it drops a column,
        changes a type, or is partitioned differently. Added columns are null for existing rows.
        """
        replaces = list(replaces)
        with _COMMIT_LOCK:
            while True:
                commit = self.latest()
                commit.number += 1
                commit.writes.update({name: [] for name in replaces})
                if write:
                    if incompatibility := _find_incompatibility(write, commit):
                        self.discard(write.write_id, write.partitions)
                        raise ValueError(f"{self.root.path} {incompatibility}")
                    commit.schema = write.schema.jsonValue()
                    for name in write.partitions:
                        commit.writes.setdefault(name, []).append(write.write_id)
                commit.notes.update(notes or {})
                commit.marks.update(marks or {})
                if self.root.create_text(
                    _commit_file_path(commit.number), json.dumps(vars(commit))
                ):
                    return

    def discard(self, write_id: str, partitions: Iterable[str]) -> None:
        """Delete directories that this run has staged and will not commit."""
        for name in partitions:
            self.root.remove_own(posixpath.join(name, f"{WRITE_ID}={write_id}"))

    def superseded(self) -> list[str]:
        """List replaced or uncommitted write directories. Call only while no job is writing."""
        writes = self.latest().writes
        active_paths = {
            self.folder(name, id_) for name, ids in writes.items() for id_ in ids
        }
        all_paths, pattern = [], "*=*"
        while matches := self.root.glob(pattern):
            all_paths += [
                f"{self.root.path}/{name}" for name in matches if f"{WRITE_ID}=" in name
            ]
            pattern += "/*=*"
        return sorted(set(all_paths) - active_paths)
