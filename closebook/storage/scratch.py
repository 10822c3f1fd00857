"""Scratch space on the cluster's shared storage, so intermediate data survives executor loss."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from closebook.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)

# Shuffle files are not reused once the table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir and (sc.master == "local" or sc.master.startswith("local[")):
        shared_dir = spark.conf.get("spark.sql.warehouse.dir")
    if not shared_dir:
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return shared_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's directory on shared storage."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_shared_folder(spark)}/closebook/{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"
    )


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a new scratch path."""
    return str(out_dir) if out_dir else new_scratch_folder(spark, "output")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized inside the block."""
    with ExitStack() as stack:
        stack.callback(_SCOPE.reset, _SCOPE.set(stack))
        yield


def materialize(
    rows: DataFrame, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates the lineage, keeps nondeterministic results stable across retries, and gives
    downstream joins accurate size statistics. Each call uses a new directory, which is deleted when
    the enclosing ``scratch_scope`` exits or, outside a scope, when the application ends.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "rows")
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.mode("errorifexists").parquet(path, partitionBy=partition_by)

    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if scope := _SCOPE.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)
