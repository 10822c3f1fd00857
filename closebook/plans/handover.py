"""Export an immutable snapshot of the current reports for auditors and other file-only consumers.

The stores retain output superseded by reruns, so identifying the current version requires this
library or a catalog. A handover is a new folder with only the current output, in portable formats:

    rows/<report>/schedule_type=<name>/run_date=<date>/    Parquet
    workbooks/                                             exact copies of the current parts
    runs/                                                  CSV: each run's row count, even if 0
    manifest/                                              CSV: each file's size and SHA-256
    _COMPLETE                                              completion marker, written last

Report rows are never shuffled, and executors stream the files that they copy and checksum.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    struct,
    substr,
    when,
)

from closebook import task_files
from closebook.functions.labels import DEFAULT_PREFIX
from closebook.operators.runs import RUN_COLUMNS, union_all
from closebook.plans.reports import published_folder, workbook_folder
from closebook.plans.requests import PROD
from closebook.plans.upkeep import expected_files, with_file_state
from closebook.session import create_local_df
from closebook.storage.files import Folder, glob_escaped
from closebook.storage.runs import RUN_SCHEMA, Run, RunStore
from closebook.storage.scratch import materialize
from closebook.storage.tables import load_folders
from closebook.storage.workbooks import WorkbookStore
from closebook.xlsx import INTACT, MISSING

ALTERED, UNLISTED = "altered", "unlisted"

_COMPLETE = "_COMPLETE"
_CSV_OPTIONS = {"header": True, "escape": '"'}
_MANIFEST_SCHEMA = "path string, size bigint, sha256 string"


def _copy_rows(store: RunStore, runs: list[Run], root: str) -> DataFrame:
    """Copy the rows of the given runs and return per-run row counts read from the copy."""
    rows = store.read_runs(runs)
    path = f"{root}/rows/{store.report}"
    # Write empty data unpartitioned: a partitioned write would leave no file to hold the schema.
    rows.write.parquet(path, "errorifexists", None if rows.isEmpty() else RUN_COLUMNS)
    copied = store.spark.read.schema(RUN_SCHEMA).parquet(glob_escaped(path))
    counts = copied.groupBy(RUN_COLUMNS).agg(count("*").alias("record_count"))
    return (
        create_local_df(store.spark, runs, RUN_SCHEMA)
        .join(counts, RUN_COLUMNS, "left")
        .fillna(0)
    )


def _require_intact(files: DataFrame) -> None:
    error = when(col("state") != INTACT, concat_ws(" is ", "file_name", "state"))
    error_count, first_error = (
        with_file_state(files).agg(count(error), F.min(error)).first()
    )
    if error_count:
        raise ValueError(
            f"{error_count} workbooks are not as their runs wrote them: {first_error}"
        )


def _copy_workbooks(store: WorkbookStore, runs: list[Run], root: str) -> DataFrame:
    """Copy the runs' workbooks, checking the copies' write stamps to detect a concurrent rerun."""
    files = expected_files(store, runs)
    finished_runs = store.finished()
    target_path = concat(lit(f"{root}/workbooks/"), "file_name")
    copies = files.withColumnRenamed("path", "source").withColumn("path", target_path)
    _require_intact(copies.mapInArrow(task_files.copy_files, copies.schema))
    counts = [(*run, finished_runs[run].notes["record_count"]) for run in runs]
    return create_local_df(store.spark, counts, f"{RUN_SCHEMA}, record_count bigint")


def _compute_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Compute a manifest of the files currently in ``root``. Spark skips hidden and empty files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    paths = load_folders(spark, reader, [root]).select("path")
    data_paths = paths.filter(~col("path").startswith(f"{root}/manifest/"))
    digests = data_paths.mapInArrow(task_files.digest_files, _MANIFEST_SCHEMA)
    return digests.withColumn("path", substr("path", lit(len(root) + 2)))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the relative ``path``, ``size`` and ``sha256`` recorded for each handover file."""
    root = Folder(spark, folder)
    if not root.exists(_COMPLETE):
        raise FileNotFoundError(f"{root.path} is not a complete handover")
    return spark.read.csv(
        f"{glob_escaped(root.path)}/manifest",
        _MANIFEST_SCHEMA,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def create_handover(
    stores: Sequence[RunStore | WorkbookStore],
    folder: str,
    first_run: date | None = None,
    last_run: date | None = None,
) -> DataFrame:
    """Copy the stores' current runs, optionally within a date range, and return the manifest.

    The folder must be new or empty. A workbook that is missing, truncated or from a different write
    fails the job before anything is copied. If the job is interrupted, retry in a new folder: the
    partial one has no ``_COMPLETE`` marker, so it is never treated as a valid handover.
    """
    if not stores:
        raise ValueError("there is no report to hand over")
    spark = stores[0].spark
    start_date = first_run or date.min
    end_date = last_run or date.max
    root = Folder(spark, folder)
    task_files.split_path(root.path)
    if root.glob("*"):
        raise FileExistsError(f"{root.path} is not empty")
    runs_by_store = {
        s: [run for run in s.finished() if start_date <= run.run_date <= end_date]
        for s in stores
    }
    for store, runs in runs_by_store.items():
        if isinstance(store, WorkbookStore):
            _require_intact(expected_files(store, runs))

    def copy_store(store: RunStore | WorkbookStore) -> DataFrame:
        is_run_store = isinstance(store, RunStore)
        counts = (_copy_rows if is_run_store else _copy_workbooks)(
            store, runs_by_store[store], root.path
        )
        kind = lit("rows" if is_run_store else "workbooks").alias("kind")
        return counts.select(kind, lit(store.report).alias("report_type"), "*")

    union_all(*map(copy_store, runs_by_store)).hint("rebalance").write.csv(
        f"{root.path}/runs", **_CSV_OPTIONS
    )
    _compute_manifest(spark, root.path).hint("rebalance").write.csv(
        f"{root.path}/manifest", **_CSV_OPTIONS
    )
    root.create_text(_COMPLETE, "")
    return read_manifest(spark, folder)


def compare_with_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``path`` in a handover with its ``state``: intact, altered, missing or unlisted.

    A file truncated to zero bytes is reported as missing. The folder may have been moved or copied.
    """
    expected, actual = (
        manifest.select("path", struct("size", "sha256").alias(name))
        for name, manifest in (
            ("listed", read_manifest(spark, folder)),
            ("found", _compute_manifest(spark, Folder(spark, folder).path)),
        )
    )
    state = (
        when(isnull("found"), MISSING)
        .when(isnull("listed"), UNLISTED)
        .when(col("found") == col("listed"), INTACT)
        .otherwise(ALTERED)
    )
    return expected.join(actual, "path", "full").select("path", state.alias("state"))


def verify_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Check every file in a handover against its manifest and raise ``ValueError`` on a mismatch."""
    files = materialize(compare_with_manifest(spark, folder))
    error = when(col("state") != INTACT, concat_ws(" is ", "path", "state"))
    error_count, first_error = files.agg(count(error), F.min(error)).first()
    if error_count:
        raise ValueError(
            f"{error_count} files differ from the manifest of {folder}: {first_error}"
        )
    return files


def hand_over_reports(
    spark: SparkSession,
    out_dir: str,
    folder: str,
    environment: str = PROD,
    prefix: str = DEFAULT_PREFIX,
    report_dir: str | None = None,
    first_run: date | None = None,
    last_run: date | None = None,
) -> DataFrame:
    """Copy an environment's current report rows and workbooks to a new folder, with a manifest."""
    published_root = Folder(spark, published_folder(out_dir, environment))
    workbook_root = Folder(spark, workbook_folder(out_dir, environment, report_dir))

    def list_reports(root: Folder, path_prefix: str) -> list[str]:
        register_paths = root.glob(f"{glob_escaped(path_prefix)}*/_register")
        return [
            path.removeprefix(path_prefix).removesuffix("/_register")
            for path in register_paths
        ]

    stores = [
        RunStore(spark, published_root.path, report)
        for report in list_reports(published_root, "report=")
    ]
    for report in list_reports(workbook_root, f"_runs/{prefix}_"):
        stores.append(WorkbookStore(spark, workbook_root.path, report, prefix))
    return create_handover(stores, folder, first_run, last_run)
