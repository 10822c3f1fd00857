"""Size estimation and skew detection. These affect only the query plan, never the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, struct
from pyspark.sql.types import StructType

from closebook.session import create_local_df

_TASK_BYTES = 16 << 20

# Hot key detection samples about a thousand rows per task and ignores small counts as noise.
_SAMPLE_BYTES_PER_TASK = 8 << 10
_MIN_SAMPLE_FRACTION = 0.001
_MIN_SAMPLE_HITS = 20


def _sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _estimated_bytes(df: DataFrame) -> int:
    return max(int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()), 1)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    return _estimated_bytes(df) <= _sql_conf(df).autoBroadcastJoinThreshold()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return _sql_conf(df).numShufflePartitions()


def task_count(df: DataFrame) -> int:
    """Choose a task count for a shuffle AQE won't coalesce: one per core, more for larger data."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(max(cores, _estimated_bytes(df) // _TASK_BYTES), shuffle_partitions(df))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys, including null, that would each fill over half a task; None if there are none.

    ``_share`` is each key's estimated fraction of the rows. There are fewer than two hot keys per
    shuffle partition, so the result can always be broadcast.
    """
    max_hot_keys = 2 * shuffle_partitions(df)
    df = df.select(*keys)
    sample_fraction = (
        shuffle_partitions(df) * _SAMPLE_BYTES_PER_TASK / _estimated_bytes(df)
    )
    top_counts = (
        df.sample(min(max(sample_fraction, _MIN_SAMPLE_FRACTION), 1.0), seed=0)
        .select(struct(*keys).alias("key"))
        .rollup("key")
        .agg(F.count("*").alias("seen"))
        .filter(col("seen") >= _MIN_SAMPLE_HITS)
        .orderBy(desc("seen"), asc_nulls_first("key"))
        .take(1 + max_hot_keys)
    )
    # The first row is the rollup's grand total.
    shares = ((key, count / top_counts[0].seen) for key, count in top_counts[1:])
    hot_keys = [(*key, share) for key, share in shares if share > 1 / max_hot_keys]
    schema = StructType(list(df.schema)).add("_share", "double")
    return create_local_df(df.sparkSession, hot_keys, schema) if hot_keys else None
