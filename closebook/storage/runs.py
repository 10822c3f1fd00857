"""Report storage partitioned by run: ``report=<name>/schedule_type=<name>/run_date=<date>``."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from closebook.operators.runs import RUN_COLUMNS
from closebook.storage.published import CatalogTable
from closebook.storage.register import CommitLog, StagedWrite
from closebook.storage.tables import Table, to_parquet_compatible

RUN_SCHEMA = "schedule_type string, run_date date"


class Run(NamedTuple):
    """A report run, identified by schedule type and run date."""

    schedule_type: str
    run_date: date

    @property
    def partition(self) -> str:
        """The run's partition path, relative to the report's root directory."""
        return f"schedule_type={self.schedule_type}/run_date={self.run_date}"


class StoredRun(NamedTuple):
    """A completed run's data directory (None if the run is empty) and metadata."""

    folder: str | None
    notes: dict


def finished_runs(commit_log: CommitLog) -> dict[Run, StoredRun]:
    """Return the completed runs in a commit log, including empty runs."""
    commit = commit_log.latest()
    runs = {}
    for partition, write_ids in sorted(commit.writes.items()):
        schedule_type, run_date = (
            segment.partition("=")[2] for segment in partition.split("/")
        )
        path = commit_log.folder(partition, write_ids[-1]) if write_ids else None
        run = Run(schedule_type, date.fromisoformat(run_date))
        runs[run] = StoredRun(path, commit.notes.get(partition, {}))
    return runs


class RunStore(Table):
    """Parquet table of one report's runs, partitioned by ``schedule_type`` and ``run_date``.

    If ``catalog_schema`` is set, the data is also exposed as the table ``<schema>.<report>``. The
    setting is persisted, so later jobs keep the catalog table in sync even if they omit it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        report: str,
        catalog_schema: str | None = None,
    ):
        super().__init__(spark, f"{root}/report={report}", RUN_COLUMNS)
        self.report = report
        self.catalog_schema = catalog_schema
        if catalog_schema is not None:
            # Fail fast on an invalid or conflicting name, before anything is written.
            CatalogTable(spark, catalog_schema, report).source()

    def finished(self) -> dict[Run, StoredRun]:
        """Return the completed runs, including empty runs."""
        return finished_runs(self.register)

    def read_runs(self, runs: Iterable[Run]) -> DataFrame:
        """Read the given runs without listing files in other partitions."""
        return self.read(run.partition for run in runs)

    def replace_runs(
        self,
        df: DataFrame,
        runs: Iterable[Run] = (),
        marks: dict | None = None,
        gathered: bool = False,
        **notes,
    ) -> None:
        """Overwrite only the runs that appear in ``df`` or are listed in ``runs``.

        A listed run with no rows becomes empty. Unchanged runs keep their existing files, so reruns
        are idempotent. ``notes`` are stored as metadata on each run.
        """
        self._publish(self.stage(df, gathered), runs, marks, notes)

    def replace_run(self, df: DataFrame, run: Run) -> None:
        """Overwrite one run with any query result. Different runs can be written concurrently."""
        run_columns = (lit(value).alias(name) for name, value in run._asdict().items())
        self._publish(
            self._stage_partition(
                to_parquet_compatible(df.select(*run_columns, "*")), run
            ),
            [],
            None,
            {},
        )

    def _publish(
        self, write: StagedWrite, runs: Iterable[Run], marks: dict | None, notes: dict
    ) -> None:
        partitions = {*write.partitions, *(run.partition for run in runs)}
        schema = self.catalog_schema or self.mark("catalog_schema")
        marks = {**(marks or {}), "catalog_schema": schema}
        self._replace(write, partitions, dict.fromkeys(partitions, notes), marks)
        if schema:
            table = CatalogTable(self.spark, schema, self.report)
            table.follow(
                self.register, self.partition_by, take_over=bool(self.catalog_schema)
            )

    def replace_since(
        self, df: DataFrame, schedules: Sequence[str], since: date | None
    ) -> None:
        """Overwrite the given schedules' runs on or after ``since``, or all of them if None."""
        start_date = since or date.min
        runs = [
            r
            for r in self.finished()
            if r.schedule_type in schedules and r.run_date >= start_date
        ]
        self.replace_runs(df.filter(col("run_date") >= since) if since else df, runs)

    def replace_schedules(self, df: DataFrame, *schedules: str) -> DataFrame:
        """Overwrite the full history of the given schedules and return the stored rows."""
        self.replace_since(df, schedules, None)
        return self.read_runs(
            run for run in self.finished() if run.schedule_type in schedules
        )


class CsvRunStore(RunStore):
    """One report's runs, stored as UTF-8 CSV files with a header and RFC 4180 quoting.

    Nulls are written as empty fields and empty strings as ``""``, so both round-trip unambiguously.
    """

    _DIALECT = {
        "header": True,
        "encoding": "UTF-8",
        "lineSep": "\n",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }

    def __init__(self, spark: SparkSession, root: str, report: str):
        super().__init__(spark, root, report, catalog_schema=None)

    def _publish(
        self, write: StagedWrite, runs: Iterable[Run], marks: dict | None, notes: dict
    ) -> None:
        # CSV columns are resolved by position, not by name.
        super()._publish(replace(write, by_name=False), runs, marks, notes)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(**self._DIALECT)

    def _reader(self) -> DataFrameReader:
        # Spark reads an unquoted empty field as null regardless of nullValue. Setting nullValue to
        # a sentinel that never occurs in the data keeps quoted empty fields as empty strings.
        return self.spark.read.format("csv").options(
            **self._DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
        )
