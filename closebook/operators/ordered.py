"""Running sums, row numbers and lag/lead values over groups of any size.

A window function sends each group to a single task, which fails for groups as large as a month of
payments or a fleet customer. These operators range-partition the rows into evenly sized partitions
instead. Windows run within each partition, and groups that span partitions are combined using one
summary row per partition. The results are identical to a window over the whole group.
"""

from collections import Counter
from collections.abc import Sequence
from math import ceil
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)

from closebook.functions.columns import to_column
from closebook.operators.joins import join_null_safe
from closebook.operators.skew import find_hot_keys, task_count
from closebook.session import create_local_df
from closebook.storage.scratch import materialize

_SLICE, _POSITION = "_slice", "_position"

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33

# A task buffers its partition once per sort and window, totalling a few hundred bytes per row.
_ROWS_PER_PARTITION = 500_000


class WindowMeasure(NamedTuple):
    """An aggregate over the rows strictly before, or strictly after, a row in its group."""

    value: Column
    summed: bool
    before: bool

    def over(
        self, values: Column, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Build the window expression. Following rows are scanned in reverse for linear runtime."""
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(asc if self.before else desc, order)
        )
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        if self.summed:
            return coalesce(F.sum(values).over(frame), lit(0))
        return last(values, ignorenulls=True).over(frame)

    def of_slice(self) -> Column:
        """Return the partial aggregate that one partition carries over to the rest of its group."""
        if self.summed:
            return F.sum(self.value)
        agg_func = max_by if self.before else min_by
        return agg_func(self.value, when(self.value.isNotNull(), col(_POSITION)))

    def combine(self, local_value: Column, carry: Column) -> Column:
        """Merge the partition-local result with the carry from the group's other partitions."""
        if self.summed:
            return local_value + coalesce(carry, lit(0))
        return coalesce(local_value, carry)


def sum_before(value: Column | str) -> WindowMeasure:
    """Sum the group's preceding rows; 0 if there are none."""
    return WindowMeasure(to_column(value), summed=True, before=True)


def sum_after(value: Column | str) -> WindowMeasure:
    """Sum the group's following rows; 0 if there are none."""
    return WindowMeasure(to_column(value), summed=True, before=False)


def last_before(value: Column | str) -> WindowMeasure:
    """Take the last non-null value among the group's preceding rows."""
    return WindowMeasure(to_column(value), summed=False, before=True)


def first_after(value: Column | str) -> WindowMeasure:
    """Take the first non-null value among the group's following rows."""
    return WindowMeasure(to_column(value), summed=False, before=False)


def _sort_partition_count(rows: DataFrame) -> int:
    """Choose a partition count that bounds the rows per task, regardless of session config.

    Counts the rows, because Spark's estimate uses compressed file sizes and ignores explodes.
    """
    return max(task_count(rows), ceil(rows.count() / _ROWS_PER_PARTITION))


def _range_sort(
    rows: DataFrame, num_partitions: int, *columns: str, distinct: bool = False
) -> DataFrame:
    """Sort into partitions balanced by row count. ``orderBy`` would balance compressed bytes."""
    partitioned_df = rows.repartitionByRange(num_partitions, *columns)
    return (
        partitioned_df.distinct() if distinct else partitioned_df
    ).sortWithinPartitions(*columns)


def _materialize_positions(sorted_df: DataFrame) -> DataFrame:
    """Materialize each row's partition id and position, since a re-sort would change the ranges."""
    position_cols = {
        _SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def scan_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure using a plain window. Each group must fit in one task.

    Null keys are grouped like any other value, and nulls sort first.
    """
    return rows.withColumns(
        {
            name: measure.over(measure.value, keys, order)
            for name, measure in measures.items()
        }
    )


def scan_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Like ``scan_small_groups``, for any group size. ``order`` must be unique within a group."""
    num_partitions = _sort_partition_count(rows)
    indexed_df = _materialize_positions(
        _range_sort(rows, num_partitions, *keys, *order)
    )

    # Only a group that starts a partition can span several, so both summaries have at most two
    # rows per partition, regardless of the number of rows and groups.
    is_first_row = col(_POSITION) == shiftleft(col(_SLICE).cast("bigint"), _ROW_BITS)
    boundary_keys = broadcast(indexed_df.filter(is_first_row).select(*keys))
    boundary_df = (
        join_null_safe(indexed_df, boundary_keys, keys, "left_semi")
        if keys
        else indexed_df
    )
    partials_df = boundary_df.groupBy(*keys, _SLICE).agg(
        *(measure.of_slice().alias(name) for name, measure in measures.items())
    )
    carry_cols = (
        m.over(col(name), keys, [_SLICE]).alias(name) for name, m in measures.items()
    )
    carry_df = partials_df.select(*keys, _SLICE, struct(*carry_cols).alias("_carried"))

    local_keys = [_SLICE, *keys]
    partitioned_df = indexed_df.repartitionById(num_partitions, _SLICE)
    local_df = scan_small_groups(partitioned_df, local_keys, [_POSITION], **measures)
    return join_null_safe(local_df, broadcast(carry_df), local_keys, "left").select(
        *rows.columns,
        *(m.combine(col(n), col("_carried")[n]).alias(n) for n, m in measures.items()),
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], source: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into small groups and large (hot key) groups; the latter is None if none exist.

    Group sizes are estimated from ``source``, the stored data that ``rows`` derives from.
    """
    hot_keys = find_hot_keys(source, keys)
    if hot_keys is None:
        return rows, None
    small_df, large_df = (
        join_null_safe(rows, broadcast(hot_keys), keys, how) for how in ("anti", "semi")
    )
    return small_df, large_df


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    source: DataFrame,
    **measures: WindowMeasure,
) -> DataFrame:
    """Like ``scan_large_groups``, but small groups use a plain window and skip the extra sort."""
    small_df, large_df = split_by_group_size(rows, keys, source)
    small_result = scan_small_groups(small_df, keys, order, **measures)
    if large_df is None:
        return small_result
    return small_result.unionByName(
        scan_large_groups(large_df, keys, order, **measures)
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str] = (),
    order: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Add a 1-based ``row_no`` per group. Without keys or order, the existing row order is kept.

    Intended for low-cardinality keys, such as runs: one offset is broadcast per group and
    partition. This avoids a window, since a row number is the position within the partition plus
    the group's row count in earlier partitions. ``distinct`` drops duplicates during the sort.
    """
    if (keys or distinct) and not order:
        raise ValueError("groups and copies need an order to be gathered by")
    sorted_df = (
        _range_sort(rows, _sort_partition_count(rows), *keys, *order, distinct=distinct)
        if order
        else rows
    )
    indexed_df = _materialize_positions(sorted_df)

    stats_df = indexed_df.groupBy(*keys, _SLICE).agg(
        count("*").alias("_rows"), F.max(_POSITION)
    )
    running_counts, offsets = Counter(), []
    for *key, partition_id, row_count, max_position in sorted(
        stats_df.collect(), key=itemgetter(_SLICE)
    ):
        running_counts[tuple(key)] += row_count
        offsets.append((*key, partition_id, running_counts[tuple(key)] - max_position))

    if keys:
        schema = stats_df.select(*keys, _SLICE, col("_rows").alias("_offset")).schema
        offsets_df = broadcast(create_local_df(rows.sparkSession, offsets, schema))
        indexed_df = join_null_safe(indexed_df, offsets_df, [_SLICE, *keys], "left")
        offset = col("_offset")
    else:
        offset_by_partition = dict(offsets)
        literals = (
            f"{offset_by_partition.get(n, 0)}L"
            for n in range(max(offset_by_partition, default=0) + 1)
        )
        offset = expr(f"array({', '.join(literals)})")[col(_SLICE)]
    return indexed_df.select(*rows.columns, (col(_POSITION) + offset).alias("row_no"))
