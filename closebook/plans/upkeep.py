"""Incrementally refresh a folder of workbooks, rendering only new, changed or damaged runs.

Rendering is the expensive part of an export: it sorts the rows, shuffles them again and zips their
XML. To skip it, each run's metadata stores a fingerprint of its rows, which takes one aggregation
to compare, and each file carries a write stamp, which takes one short read to check. A run is
re-rendered only if either has changed. The driver holds one fingerprint per run and no data rows.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from closebook import xlsx
from closebook.functions.labels import PAYMENT
from closebook.functions.periods import MONTHLY
from closebook.operators.runs import RUN_COLUMNS
from closebook.plans.backfills import payments_by_run
from closebook.session import create_local_df
from closebook.sources.tables import load_table
from closebook.storage.runs import RUN_SCHEMA, Run
from closebook.storage.scratch import materialize, output_folder
from closebook.storage.tables import checksums, to_parquet_compatible
from closebook.storage.workbooks import WorkbookStore

NEW = "new"
CHANGED = "changed"
DAMAGED = "damaged"
CURRENT = "current"

_FINGERPRINT_KEY = "fingerprint"
_FINDINGS_SCHEMA = "run_date date, found string, record_count bigint, parts int"


def expected_files(
    store: WorkbookStore, runs: Iterable[Run] | None = None
) -> DataFrame:
    """Return ``store.files`` with each file's expected ``stamp``, repartitioned over all cores."""
    runs, writes = (
        list(store.finished() if runs is None else runs),
        store.register.latest().writes,
    )
    stamps = [(*run, writes[run.partition][-1]) for run in runs]
    stamps_df = create_local_df(store.spark, stamps, f"{RUN_SCHEMA}, stamp string")
    num_partitions = store.spark.sparkContext.defaultParallelism
    return (
        store.files(runs)
        .join(stamps_df, RUN_COLUMNS)
        .repartition(num_partitions, "path")
    )


def with_file_state(files: DataFrame) -> DataFrame:
    """Add each expected file's ``state``: intact, missing, unreadable or replaced.

    A truncated file is unreadable. A file saved by another program or left by an interrupted rerun
    is replaced. Only the ZIP central directory at the end of the file is read, so corruption in
    the middle of an otherwise complete file is not detected.
    """
    schema = StructType(list(files.schema)).add("state", "string")
    return files.mapInArrow(xlsx.check_stamps, schema)


def _fingerprints(
    df: DataFrame, run_dates: Iterable[date], layout: tuple
) -> dict[date, str]:
    """Compute a digest, independent of row order, for each run in ``df`` or ``run_dates``."""
    run_checksums = dict.fromkeys(run_dates, [])
    run_checksums |= {
        date.fromisoformat(day): values
        for day, *values in checksums(df, ["run_date"]).collect()
    }
    return {
        day: sha256(repr((layout, values)).encode()).hexdigest()
        for day, values in run_checksums.items()
    }


def _get_run_metadata(store: WorkbookStore, schedule: str) -> dict[date, dict]:
    finished_runs = store.finished().items()
    return {
        run.run_date: stored.notes
        for run, stored in finished_runs
        if run.schedule_type == schedule
    }


def refresh_runs(
    store: WorkbookStore,
    df: DataFrame,
    schedule: str,
    order_by: Sequence[str],
    run_dates: Iterable[date] = (),
) -> DataFrame:
    """Sync a schedule's full history to ``df``, rewriting only the runs that differ.

    The arguments match ``WorkbookStore.write_runs``. Returns each ``run_date`` with its
    ``record_count``, its ``parts`` and its prior status in ``found``: new, changed, damaged or
    current. All but the current runs are written. A run counts as changed if its rows, schema,
    ordering or part size differ, or if another writer wrote it last. A run that no longer has any
    rows gets a header-only workbook. Rows with a null run date are ignored.
    """
    df = to_parquet_compatible(df.filter(col("run_date").isNotNull()))
    layout = (
        df.schema.simpleString(),
        list(order_by),
        store.rows_per_file,
        store.cut_long_text,
    )
    old_metadata = _get_run_metadata(store, schedule)
    files = with_file_state(
        expected_files(store, (Run(schedule, day) for day in old_metadata))
    )
    damaged_df = files.filter(col("state") != xlsx.INTACT).select("run_date").distinct()
    damaged_dates = {row.run_date for row in damaged_df.collect()}

    def classify_run(day: date, fingerprint: str) -> str:
        if day not in old_metadata:
            return NEW
        if old_metadata[day].get(_FINGERPRINT_KEY) != fingerprint:
            return CHANGED
        return DAMAGED if day in damaged_dates else CURRENT

    source_fingerprints = _fingerprints(df, [*run_dates, *old_metadata], layout)
    statuses = {
        day: classify_run(day, fingerprint)
        for day, fingerprint in source_fingerprints.items()
    }
    if stale_dates := [day for day in statuses if statuses[day] != CURRENT]:
        # The source may change concurrently, so fingerprint the same snapshot that is written.
        snapshot = materialize(df.filter(col("run_date").isin(stale_dates)))
        notes = {
            day: {_FINGERPRINT_KEY: digest}
            for day, digest in _fingerprints(snapshot, stale_dates, layout).items()
        }
        store.write_runs(snapshot, schedule, order_by, stale_dates, notes=notes)

    new_metadata = _get_run_metadata(store, schedule)
    summary = [
        (
            day,
            statuses[day],
            new_metadata[day]["record_count"],
            new_metadata[day]["parts"],
        )
        for day in statuses
    ]
    return create_local_df(store.spark, sorted(summary), _FINDINGS_SCHEMA)


def refresh_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_file: int = 5000,
    loaded_before: datetime | None = None,
    catalog_schema: str | None = None,
    refuse_surplus_parts: bool = False,
    keep_part_count: bool = False,
) -> DataFrame:
    """Refresh the monthly payment workbooks, writing only new, changed and damaged runs.

    Uses the same files as ``workbook_export``. If ``loaded_before`` is set, payments are reported
    as of that timestamp.
    """
    payments = load_table(spark, data_dir, "payments")
    if loaded_before:
        payments = payments.filter(col("loaded_at") < loaded_before)
    store = WorkbookStore(
        spark,
        f"{output_folder(spark, out_dir)}/workbooks",
        PAYMENT,
        rows_per_file=rows_per_file,
        catalog_schema=catalog_schema,
        refuse_surplus_parts=refuse_surplus_parts,
        keep_part_count=keep_part_count,
    )
    monthly_payments = payments_by_run(payments, [MONTHLY]).drop("schedule_type")
    return refresh_runs(store, monthly_payments, MONTHLY, ["paid_at", "payment_id"])
