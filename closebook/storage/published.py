"""Register stored tables in the Spark catalog so that they can be queried with SQL.

The catalog table is external, and each partition's location points to the directory of its current
write. A rerun updates that location atomically, and a run that becomes empty has its partition
dropped. No files are copied or deleted, so in-flight queries finish on their original snapshot.

Every step is idempotent. The synced commit number is stored in the table properties and updated
last, so the next sync completes an interrupted one.
"""

import re
from collections.abc import Sequence
from itertools import batched
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from closebook.functions.columns import quote_name
from closebook.storage.register import CommitEntry, CommitLog

_SOURCE = "closebook.source"
_ENTRY = "closebook.entry"
_PARTITION_BATCH_SIZE = 500

_CATALOG_LOCK = Lock()


def _sql_literal(value: object) -> str:
    """Quote a SQL string literal, escaping braces to prevent ``${...}`` variable substitution."""
    return "'" + re.sub(r"(['\\{])", r"\\\1", str(value)) + "'"


def _partition_spec(partition: str) -> str:
    pairs = (segment.split("=", 1) for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {_sql_literal(value)}' for name, value in pairs)})"


def _partition_locations(commit_log: CommitLog, commit: CommitEntry) -> dict[str, str]:
    """Map each non-empty partition to its directory."""
    if any(len(write_ids) > 1 for write_ids in commit.writes.values()):
        raise ValueError(
            f"{commit_log.root.path} is appended to, so it has no one current folder"
        )
    return {
        name: commit_log.folder(name, ids[0])
        for name, ids in commit.writes.items()
        if ids
    }


class CatalogTable:
    """The external table ``<schema>.<name>``. Non-alphanumeric characters in name become ``_``."""

    def __init__(self, spark: SparkSession, schema: str, name: str):
        if not re.fullmatch(r"\w+", schema or "", re.ASCII):
            raise ValueError(f"{schema!r} cannot be the name of a catalog schema")
        self.spark = spark
        self.schema = quote_name(schema)
        self.name = (
            f"{self.schema}.{quote_name(re.sub(r'\W', '_', name, flags=re.ASCII))}"
        )

    def _properties(self) -> dict[str, str]:
        """Return the table properties, if any. Raise if this library did not create the table."""
        if not self.spark.catalog.tableExists(self.name):
            return {}
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if (
            _SOURCE not in properties
            or self.spark.catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{self.name} exists, and is not a table that this library published"
            )
        return properties

    def source(self) -> str | None:
        """Return the source table's path, or None if the catalog table does not exist."""
        with _CATALOG_LOCK:
            return self._properties().get(_SOURCE)

    def follow(
        self,
        commit_log: CommitLog,
        partition_by: Sequence[str] = (),
        take_over: bool = True,
    ) -> None:
        """Sync to a Parquet table's latest commit, creating the schema and table if needed.

        Only changed partitions are updated. Sessions that have already read the table see partition
        changes immediately, but need ``REFRESH TABLE`` for new columns or an unpartitioned table. A
        table that points to a different source is left unchanged unless ``take_over`` is set.
        """
        with _CATALOG_LOCK:
            properties = self._properties()
            same_source = properties.get(_SOURCE) == commit_log.root.path
            if properties and not (same_source or take_over):
                return
            synced = commit_log.entry(
                int(properties.get(_ENTRY, 0)) if same_source else 0
            )
            # Loop until caught up so that we don't revert another application's concurrent commit.
            while (
                latest := commit_log.latest()
            ).schema and latest.number != synced.number:
                synced = self._with_columns(
                    commit_log, synced, latest, list(partition_by)
                )
                self._relocate(
                    _partition_locations(commit_log, synced),
                    _partition_locations(commit_log, latest),
                )
                self._alter(f"SET TBLPROPERTIES ('{_ENTRY}' = '{latest.number}')")
                synced = latest

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _with_columns(
        self,
        commit_log: CommitLog,
        synced: CommitEntry,
        latest: CommitEntry,
        partition_by: list[str],
    ) -> CommitEntry:
        """Evolve or recreate the table with the latest schema and return the commit it reflects."""
        target_schema = StructType.fromJson(latest.schema).toNullable()
        if synced.schema:
            existing_fields = {
                field.simpleString() for field in self.spark.table(self.name).schema
            }
            if existing_fields <= {field.simpleString() for field in target_schema}:
                if new_fields := [
                    field
                    for field in target_schema
                    if field.simpleString() not in existing_fields
                ]:
                    self._alter(f"ADD COLUMNS ({StructType(new_fields).toDDL()})")
                return synced

        location = _partition_locations(commit_log, latest).get(
            "", commit_log.root.path
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(
            f"""CREATE TABLE {self.name} ({target_schema.toDDL()}) USING parquet {partition_clause}
            LOCATION {_sql_literal(location)}
            TBLPROPERTIES ('{_SOURCE}' = {_sql_literal(commit_log.root.path)})"""
        )
        return CommitEntry()

    def _relocate(self, old_paths: dict[str, str], new_paths: dict[str, str]) -> None:
        if "" in new_paths:
            self._alter(f"SET LOCATION {_sql_literal(new_paths[''])}")
            return
        existing = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        for names in batched(
            sorted(new_paths.keys() - existing), _PARTITION_BATCH_SIZE
        ):
            clauses = (
                f"{_partition_spec(name)} LOCATION {_sql_literal(new_paths[name])}"
                for name in names
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")
        for name in sorted(new_paths.keys() & existing):
            if new_paths[name] != old_paths.get(name):
                self._alter(
                    f"{_partition_spec(name)} SET LOCATION {_sql_literal(new_paths[name])}"
                )
        for names in batched(
            sorted(existing - new_paths.keys()), _PARTITION_BATCH_SIZE
        ):
            self._alter(f"DROP IF EXISTS {', '.join(map(_partition_spec, names))}")
