"""Spark session configuration and helpers shared by the jobs."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# For stages dominated by per-file overhead rather than data size: use all cores on small inputs.
MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

_SETTINGS_LOCK = Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def session_builder(app_name: str = "closebook") -> SparkSession.Builder:
    """Return a builder with the job defaults. Cluster size and paths come from ``spark-submit``.

    The skew settings target joins in user templates. Above 2,000 shuffle partitions Spark averages
    block sizes by default, which hides hot keys from skew detection.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.shuffle.accurateBlockSkewedFactor", "5")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any settings the user hasn't set, unsetting each when the last thread using it exits."""
    with _SETTINGS_LOCK:
        managed_keys = [
            key
            for key in settings
            if _SETTING_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _SETTING_REF_COUNTS[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in managed_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def with_smaller_partitions(df: DataFrame, factor: int) -> DataFrame:
    """Return ``df`` in a cloned session whose advisory partition size is divided by ``factor``.

    Spark sizes tasks by shuffle read bytes and does not account for row growth from an explode.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_df = cloned_session.table(view_name)
    spark.catalog.dropTempView(view_name)
    size_conf = (
        spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    current_size = spark._jsparkSession.sessionState().conf().getConf(size_conf)
    cloned_session.conf.set(size_conf.key(), max(current_size // factor, 1))
    return cloned_df


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of driver-side parameters or metadata, with exact size statistics."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, width: int = 8
) -> list:
    """Call ``func`` on each item using ``width`` threads, so the Spark jobs run concurrently."""
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
