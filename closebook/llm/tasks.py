"""Run NumPy code inside Spark tasks, on size-bounded batches of text."""

import gc
import io
import pickle
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import closebook
from closebook.llm.arrays import lengths_to_offsets, iter_batch_slices
from closebook.operators.skew import shuffle_partitions
from closebook.storage.files import Folder
from closebook.storage.scratch import new_scratch_folder
from closebook.task_files import split_path

PORTION_BYTES = 1 << 20

# Added to each row's estimated size, which also bounds the number of rows per batch.
_ROW_OVERHEAD_BYTES = 512

_SHIP_LOCK = Lock()
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()

_WORKER_CACHE: dict[tuple, object] = {}


def get_worker_cached[T](factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, cached on the Python worker until it runs different work."""
    if (factory, args) not in _WORKER_CACHE:
        _clear_worker_cache()
        _WORKER_CACHE[factory, args] = factory(*args)
    return _WORKER_CACHE[factory, args]


def _release_unused_memory() -> None:
    """Return freed memory to the OS. The allocators would otherwise hold it until worker exit."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _clear_worker_cache() -> None:
    if _WORKER_CACHE:
        _WORKER_CACHE.clear()
        gc.collect()
        _release_unused_memory()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even where it isn't installed."""
    root = Path(closebook.__file__).parent
    context = spark.sparkContext
    with _SHIP_LOCK:
        # If the package isn't a directory, it came from an archive spark-submit already shipped.
        if context in _SHIPPED_CONTEXTS or not root.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in root.rglob("*.py"):
                archive.writestr(
                    file.relative_to(root.parent).as_posix(), file.read_bytes()
                )
        folder = Folder(spark, new_scratch_folder(spark, "code"))
        name = f"{uuid.uuid4().hex}.zip"
        folder.create(name, buffer.getvalue())
        context.addPyFile(f"{folder.path}/{name}")
        _SHIPPED_CONTEXTS.add(context)


def _estimate_sizes(values: pa.Array) -> np.ndarray:
    """Estimate each value's size in bytes, counting only variable-length data."""
    if pa.types.is_struct(values.type):
        return sum(map(_estimate_sizes, values.flatten()))
    if pa.types.is_nested(values.type):
        return 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_primitive(values.type):
        return np.zeros(len(values), np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy()


def rebatch_by_size(
    batches: Iterable[pa.Array | pa.RecordBatch],
    column: str | None = None,
    size: int = PORTION_BYTES,
) -> Iterator:
    """Split arrays, or record batches sized by ``column``, into batches of about ``size`` bytes."""
    for batch in batches:
        lengths = _estimate_sizes(batch[column] if column else batch)
        for rows in iter_batch_slices(
            lengths_to_offsets(lengths + _ROW_OVERHEAD_BYTES), size
        ):
            yield batch[rows]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, column: str, size: int
) -> Iterator[pa.Table]:
    """Apply ``rebatch_by_size`` to batches sorted by an integer ``key``, keeping groups intact."""
    pending: list[pa.RecordBatch] = []
    for batch in rebatch_by_size(batches, column, size):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], list],
    schema: str,
    size: int = PORTION_BYTES,
    before_filters: bool = False,
) -> DataFrame:
    """Add the columns that ``compute`` returns for each batch of the ``source`` column.

    Only that column is sent to Python, and only the new columns are sent back. Spark would evaluate
    the UDF once for a filter on those columns and again for the result; ``before_filters`` avoids
    this by marking it nondeterministic, which blocks all filter pushdown.
    """
    ship_package(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def compute_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_size(arrays, size=size):
            yield pa.record_batch(compute(batch), schema=arrow_schema).to_struct_array()
        _release_unused_memory()

    udf = arrow_udf(compute_batches, added_schema)
    temp_column = f"_{uuid.uuid4().hex}"
    result = (udf.asNondeterministic() if before_filters else udf)(source)
    columns = {field: col(temp_column)[field] for field in added_schema.names}
    return df.withColumn(temp_column, result).withColumns(columns).drop(temp_column)


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a generator that yields lists of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _clear_worker_cache()
        return (
            pa.record_batch(columns, schema=arrow_schema) for columns in work(batches)
        )

    return df.mapInArrow(map_partition, schema)


def map_in_tasks(spark: SparkSession, work: Callable, numbers: Sequence[int]) -> list:
    """Map ``work`` over ``numbers`` in Spark tasks and return the results in order.

    Intended for a few long computations with small results, such as the components of a model.
    """

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            yield [[index], [pickle.dumps(work(numbers[index]))]]

    n_tasks = max(min(len(numbers), spark.sparkContext.defaultParallelism), 1)
    indices = spark.range(0, len(numbers), numPartitions=n_tasks)
    rows = map_batches(indices, run_partition, "place long, result binary").collect()
    return [pickle.loads(result) for _, result in sorted(rows)]


def map_numbered_groups(
    dfs: Sequence[DataFrame],
    key: str,
    n_groups: int,
    work: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Call ``work(group_id, *tables)`` on each group of one DataFrame, or each cogroup of two.

    ``work`` returns the output columns. Groups must be bounded in size, with ids below
    ``n_groups``. They are assigned to tasks round-robin, which is more even than hash partitioning.
    """
    ship_package(dfs[0].sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    n_tasks = min(n_groups, shuffle_partitions(dfs[0]))
    first, *rest = (df.repartitionById(n_tasks, key).groupBy(key) for df in dfs)

    def apply_group(group_key: tuple, *tables: pa.Table) -> pa.Table:
        _clear_worker_cache()
        return pa.table(work(group_key[0].as_py(), *tables), schema=arrow_schema)

    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda k, left, right: apply_group(k, left, right), schema
        )
    return first.applyInArrow(lambda k, table: apply_group(k, table), schema)


def resolve_task_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve a folder whose files tasks will open, failing fast if they can't access it."""
    folder = Folder(spark, path)
    split_path(folder.path)
    return folder


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its full path. Raise if it exists and is not empty."""
    folder = resolve_task_folder(spark, path)
    if folder.glob("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    folder.make()
    return folder.path
