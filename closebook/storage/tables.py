"""Persistent Parquet tables with atomic commits."""

import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType

from closebook.functions.columns import quote_name
from closebook.session import (
    MAX_PARALLELISM_SETTINGS,
    create_local_df,
    session_settings,
)
from closebook.storage.files import glob_escaped
from closebook.storage.register import WRITE_ID, CommitLog, StagedWrite
from closebook.storage.scratch import materialize

# IDs are range-partitioned in blocks of about a million. Partition numbers wrap around after 1,024
# ranges, so sparse IDs don't each create a directory.
KEY_RANGE = "key_range"
_RANGE_BITS, _RANGES = 20, 1024


def load_folders(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load directories, limiting file listing to two tasks per core instead of one per path."""
    parallelism = str(2 * spark.sparkContext.defaultParallelism)
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with session_settings(spark, listing_settings):
        return reader.load(list(map(glob_escaped, paths)))


def to_parquet_compatible(df: DataFrame) -> DataFrame:
    """Adjust column names and types so that a query result can be written as Parquet.

    Duplicate or reserved names get an underscore suffix, and unsupported types are cast to string.
    """
    unique_names: dict[str, str] = {}
    for name in df.columns:
        while name.lower() in (*unique_names, WRITE_ID):
            name += "_"
        unique_names[name.lower()] = name
    renamed_df = df.toDF(*unique_names.values())
    unsupported_columns = [
        f.name
        for f in renamed_df.schema
        if f.dataType.simpleString() in ("void", "interval")
    ]
    return renamed_df.withColumns(
        {name: col(quote_name(name)).cast("string") for name in unsupported_columns}
    )


def checksums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute two order-independent checksums per key by summing row hashes."""
    hash_inputs = []
    for field in df.schema:
        column = col(quote_name(field.name))
        hash_inputs += [column.cast("string"), column.isNull()]
        # Casting complex types to string is ambiguous: ["a", "b"] and ["a, b"] look the same.
        if not isinstance(field.dataType, AtomicType):
            hash_inputs.append(to_json(array(column)))
    hash_sums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(38,0)"))
        for seed in (0, 1)
    )
    return df.groupBy([col(key).cast("string") for key in keys]).agg(*hash_sums)


class Table:
    """A single-writer table that supports appends and overwrites.

    Partition values must be dates or simple words. If ``ranged_by`` names an integer ID column, the
    table is range-partitioned on it instead, so small updates read and compact only the affected
    partitions. Keyword arguments to the write methods are progress markers (``marks``), which are
    committed atomically with the data and can be read back with ``mark``.
    """

    max_writes = 64

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        ranged_by: str | None = None,
    ):
        self.spark = spark
        self.ranged_by = ranged_by
        self.partition_by = [KEY_RANGE] if ranged_by else list(partition_by)
        self.register = CommitLog(spark, path)
        self.path = self.register.root.path

    def exists(self) -> bool:
        """Return whether any write, even an empty one, has been committed."""
        return self.register.latest().schema is not None

    def mark(self, name: str, default=None):
        """Return the last committed value of a progress marker."""
        return self.register.latest().marks.get(name, default)

    def partition(self, values: Sequence) -> str:
        """Return the partition name for the given partition values."""
        return "/".join(
            f"{n}={v}" for n, v in zip(self.partition_by, values, strict=True)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        if not self.ranged_by:
            return df
        range_index = shiftright(coalesce(self.ranged_by, lit(0)), _RANGE_BITS)
        return df.withColumn(KEY_RANGE, pmod(range_index, lit(_RANGES)))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows in ``df`` belong to."""
        if not self.partition_by:
            return [""]
        values_df = self._placed(df).select(
            [col(n).cast("string") for n in self.partition_by]
        )
        return list(map(self.partition, values_df.distinct().collect()))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        read_schema = StructType(list(schema)).add(WRITE_ID, "string")
        if not paths:
            return create_local_df(self.spark, [], read_schema)
        reader = self._reader().schema(read_schema).option("basePath", self.path)
        return load_folders(self.spark, reader, paths)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions, isolated from later writes."""
        schema, paths = self.register.contents(partitions)
        return self._scan(schema, paths).select(
            [quote_name(name) for name in schema.names]
        )

    def stage(self, df: DataFrame, gathered: bool = False) -> StagedWrite:
        """Write data without committing it. Spark splits large partitions across tasks.

        Set ``gathered`` to skip the shuffle if each partition's rows are already in a few tasks.
        """
        write_id = self.register.new_write_id()
        if not self.partition_by:
            self._writer(df).save(self.register.folder("", write_id))
            return StagedWrite(write_id, [""], df.schema)
        partitioned_df = self._placed(df)
        output_df = (
            partitioned_df
            if gathered
            else partitioned_df.hint("rebalance", *self.partition_by)
        )
        with session_settings(df.sparkSession, MAX_PARALLELISM_SETTINGS):
            writer = self._writer(output_df.withColumn(WRITE_ID, lit(write_id)))
            writer.partitionBy(*self.partition_by, WRITE_ID).mode("append").save(
                self.path
            )
        partition_glob = self.partition(["*"] * len(self.partition_by))
        paths = self.register.root.glob(f"{partition_glob}/{WRITE_ID}={write_id}")
        return StagedWrite(
            write_id, [path.rpartition("/")[0] for path in paths], df.schema
        )

    def _unchanged(self, write: StagedWrite) -> set[str]:
        """Return the partitions whose staged data matches the committed data by checksum."""
        writes = self.register.latest().writes
        if not (overlapping := [name for name in write.partitions if writes.get(name)]):
            return set()
        existing_df = self.read(overlapping)
        if existing_df.schema.simpleString() != write.schema.simpleString():
            return set()
        paths = [self.register.folder(name, write.write_id) for name in overlapping]
        staged_df = self._scan(write.schema, paths).select(
            *map(quote_name, existing_df.columns)
        )
        unchanged_df = checksums(existing_df, self.partition_by).intersect(
            checksums(staged_df, self.partition_by)
        )
        return {
            self.partition(row[: len(self.partition_by)])
            for row in unchanged_df.collect()
        }

    def _replace(
        self, write: StagedWrite, partitions: set[str], notes: dict, marks: dict | None
    ) -> None:
        """Overwrite the given partitions with a staged write, skipping unchanged partitions."""
        unchanged = self._unchanged(write)
        self.register.discard(write.write_id, unchanged)
        filtered_write = replace(
            write, partitions=sorted(set(write.partitions) - unchanged)
        )
        self.register.publish(filtered_write, partitions - unchanged, notes, marks)

    def overwrite(self, df: DataFrame, **marks) -> None:
        """Overwrite the whole table. Rewriting identical data does not store a second copy."""
        self._replace(self.stage(df), set(self.register.latest().writes), {}, marks)

    def _stage_partition(self, df: DataFrame, values: Sequence) -> StagedWrite:
        """Stage one partition, bypassing the temporary directory shared by table-level writes."""
        write = StagedWrite(
            self.register.new_write_id(), [self.partition(values)], df.schema
        )
        path = self.register.folder(write.partitions[0], write.write_id)
        self._writer(df.drop(*self.partition_by)).save(path)
        return write

    def replace_partition(self, df: DataFrame, values: Sequence) -> None:
        """Overwrite one partition. Different partitions can be written concurrently."""
        write = self._stage_partition(df, values)
        self.register.publish(write, write.partitions)

    def append(self, df: DataFrame, **marks) -> None:
        """Append rows to the table."""
        self.register.publish(self.stage(df), marks=marks)

    def compact(self) -> None:
        """Compact partitions that have accumulated more than ``max_writes`` writes."""
        writes = self.register.latest().writes
        if fragmented := [
            name for name, ids in writes.items() if len(ids) > self.max_writes
        ]:
            self.register.publish(self.stage(self.read(fragmented)), fragmented)

    def without_stored(self, df: DataFrame, key: str | list[str]) -> DataFrame:
        """Return rows whose key is not in the table, scanning only the partitions they map to."""
        if not self.exists():
            return df
        df = materialize(df) if self.partition_by else df
        existing_df = self.read(self.partitions_of(df))
        return df.join(existing_df.select(key), key, "left_anti").select(df.columns)

    def append_new(self, df: DataFrame, key: str | list[str]) -> None:
        """Append only rows whose key is not already in the table, so retries are idempotent."""
        self.append(self.without_stored(df, key))
        self.compact()


class KeyedTable(Table):
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only the changed rows. Reads merge these deltas with each partition's base
    write, and a partition is compacted only once per ``max_writes`` upserts that affect it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        ranged_by: str | None = None,
    ):
        super().__init__(spark, path, ranged_by=ranged_by)
        self.key = list(key)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the latest row for each key."""
        schema, paths = self.register.contents(partitions)
        base_paths = set(
            {posixpath.dirname(path): path for path in reversed(paths)}.values()
        )
        df = self._scan(schema, sorted(base_paths)).select(schema.names)
        if delta_paths := [path for path in paths if path not in base_paths]:
            value_struct = struct(
                *(name for name in schema.names if name not in self.key)
            )
            updates_df = (
                self._scan(schema, delta_paths)
                .groupBy(self.key)
                .agg(max_by(value_struct, WRITE_ID).alias("latest"))
                .select(*self.key, "latest.*")
            )
            df = df.join(updates_df, self.key, "left_anti").unionByName(updates_df)
        return df.select(schema.names)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return stored rows whose key appears in ``df``, scanning only the relevant partitions."""
        existing_df = self.read(self.partitions_of(df))
        return existing_df.join(df.select(self.key), self.key, "left_semi")

    def upsert(self, df: DataFrame, **marks) -> None:
        """Insert or replace rows by key. Keys in ``df`` must be unique and non-null."""
        self.append(df, **marks)
        self.compact()


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the stored rows."""
    table = Table(df.sparkSession, path)
    table.overwrite(df)
    return table.read()
