"""Exactly-once micro-batch writes to persistent tables.

Spark replays the last batch after an interruption. Every sink here is either naturally idempotent
or commits the batch ID with its data and skips a batch that it has already processed.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from closebook.functions.clock import to_utc_time
from closebook.functions.periods import WEEKLY, reporting_run_date
from closebook.session import create_local_df, session_settings
from closebook.storage.scratch import materialize, scratch_scope
from closebook.storage.tables import KeyedTable, Table

# Use RocksDB to keep state on executor disk instead of the heap, unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Batch ID of the empty batch that initializes the tables when no files have arrived yet.
_INITIAL_FILE_OFFSET = -1


def run_stream(
    stream_df: DataFrame,
    target: Table,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Pass a stream's new and updated rows to ``process_batch``, checkpointing under ``target``.

    Returns once all available data is processed. If ``every`` is set to a trigger interval, such as
    ``"1 minute"``, the query keeps polling at that interval until it is stopped.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_with_cleanup)
        .outputMode("update")
        .option("checkpointLocation", f"{target.path}/_checkpoint")
        .trigger(**trigger)
    )
    with session_settings(stream_df.sparkSession, _STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        process_with_cleanup(
            create_local_df(stream_df.sparkSession, [], stream_df.schema),
            _INITIAL_FILE_OFFSET,
        )


def add_to_totals(
    totals_table: KeyedTable,
    batch_df: DataFrame,
    aggregates: Sequence[Column],
    batch_id: int,
) -> None:
    """Merge a batch into the per-key totals, skipping it if it has already been applied.

    The batch has the table's columns, so the same aggregates apply to input rows and stored totals.
    """
    if totals_table.mark("batch") == batch_id:
        return
    updates_df = batch_df.groupBy(totals_table.key).agg(*aggregates)
    if totals_table.exists():
        updates_df = materialize(updates_df)
        updates_df = (
            totals_table.matching(updates_df)
            .unionByName(updates_df)
            .groupBy(totals_table.key)
            .agg(*aggregates)
        )
    totals_table.upsert(updates_df, batch=batch_id)


class RunningTotals(Table):
    """Merge-on-read totals for high-cardinality keys with sparse updates.

    An upsert appends per-key deltas without reading the table. Deltas are merged into the totals on
    read and when a key range is compacted, which happens once per ``max_writes`` upserts. The same
    ``aggregates`` apply to input rows, deltas and totals.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, aggregates: Sequence[Column]
    ):
        super().__init__(spark, path, ranged_by=key)
        self.aggregates = aggregates

    def _folded(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.ranged_by).agg(*self.aggregates)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the totals for each key."""
        return self._folded(super().read(partitions))

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch to the per-key totals, skipping it if it has already been applied."""
        if self.mark("batch") != batch_id:
            self.append(self._folded(batch_df), batch=batch_id)
        self.compact()


def run_deduplicated_totals(
    stream_df: DataFrame,
    id_column: str,
    totals_table: Table,
    update_totals: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Maintain totals over a stream in which duplicates can arrive arbitrarily late.

    No watermark can bound these duplicates, so seen IDs are stored in a table instead of the state
    store. Duplicates share the same ``loaded_at``, so each batch scans only its own load weeks.
    Totals are committed before IDs, so a failure between the two commits does not double-count.
    """
    seen_ids_table = Table(
        totals_table.spark, f"{totals_table.path}_ids", ["load_week"]
    )
    load_week = reporting_run_date(WEEKLY, to_utc_time("loaded_at"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        distinct_df = batch_df.distinct().withColumn("load_week", load_week)
        new_df = materialize(seen_ids_table.without_stored(distinct_df, id_column))
        update_totals(new_df, batch_id)
        seen_ids_table.append(new_df.select(id_column, "load_week"))
        seen_ids_table.compact()

    run_stream(stream_df, totals_table, process_batch, every)
