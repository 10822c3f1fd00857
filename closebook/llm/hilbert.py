"""Shard rows along a Hilbert curve over several columns, using only DataFrame functions.

Rows that are close on the curve are close in every column, so each shard has a small bounding box
and a filter on any of the columns can skip most files.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from closebook.functions.columns import quote_name
from closebook.llm.columns import pack_columns, select_with_added, unpack_columns
from closebook.operators.ordered import number_rows, scan_large_groups, sum_before

# Cut points are embedded in the query plan as literals, at most 2 ** MAX_BITS per column.
MAX_BITS = 12

# Metadata stored next to the shards and ignored by a normal scan: the shard bounding boxes, and an
# empty table that preserves the schema.
_BOUNDS = "_index/bounds"
_COLUMNS = "_index/columns"


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_cut_points(
    points_df: DataFrame, axes: list[str], bits: int, n_rows: int
) -> dict[str, list]:
    """Return the ``(cell, minimum value)`` pairs that split each axis into equal-frequency cells.

    The quantiles are exact and therefore deterministic. Each value is assigned to the cell of its
    middle rank, so a very frequent value leaves the neighbouring cells empty. Axes with no
    non-null values are omitted.
    """
    axis_structs = (
        struct(
            lit(axis).alias("axis"),
            *(when(lit(other == axis), col(other)).alias(other) for other in axes),
        )
        for axis in axes
    )
    counts_df = (
        points_df.select(inline(array(*axis_structs))).groupBy("axis", *axes).count()
    )
    ranked_df = scan_large_groups(counts_df, ["axis"], axes, before=sum_before("count"))
    cell = _div((2 * col("before") + col("count")) * (1 << bits), 2 * n_rows)
    minima_df = ranked_df.groupBy("axis", cell.alias("cell")).agg(
        *(F.min(a).alias(a) for a in axes)
    )
    minima = sorted(minima_df.collect(), key=lambda row: row.cell)
    cut_points = {
        a: [(row.cell, row[a]) for row in minima if row[a] is not None] for a in axes
    }
    return {axis: axis_cuts for axis, axis_cuts in cut_points.items() if axis_cuts}


def _quantise(df: DataFrame, cut_points: dict[str, list]) -> DataFrame:
    """Replace each axis value with its cell index, found by binary search. Nulls map to cell 0."""
    for axis, axis_cuts in cut_points.items():
        data_type = df.schema[axis].dataType
        boundaries = lit([value for _, value in axis_cuts]).cast(
            f"array<{data_type.simpleString()}>"
        )
        df = df.withColumn("passed", lit(0))
        for bit in reversed(range(len(axis_cuts).bit_length())):
            probe_index = col("passed") + (1 << bit)
            should_advance = try_element_at(boundaries, probe_index) <= col(axis)
            df = df.withColumn(
                "passed", when(should_advance, probe_index).otherwise(col("passed"))
            )
        cells = expr(
            f"array({', '.join(str(cell) for cell, _ in [(0, None), *axis_cuts])})"
        )
        df = df.withColumn(axis, cells[col("passed")]).drop("passed")
    return df


def with_curve_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace integer ``axes`` below ``2 ** bits`` with their Hilbert index, in column ``curve``.

    Implements Skilling's transform (2004). Each step is a separate projection, which keeps the
    size of the generated code linear in the number of bits.
    """
    if not axes:
        return df.withColumn("curve", lit(0).cast("long"))
    first_axis = axes[0]
    for level in reversed(range(1, bits)):
        bit = 1 << level
        for axis in axes:
            # Reflect the first axis if this axis's bit is set; otherwise swap their lower bits.
            is_set = f"({axis} & {bit}) != 0"
            swap_mask = f"({first_axis} ^ {axis}) & {bit - 1}"
            df = df.withColumns(
                {axis: expr(f"{axis} ^ if({is_set}, 0, {swap_mask})")}
                | {
                    first_axis: expr(
                        f"{first_axis} ^ if({is_set}, {bit - 1}, {swap_mask})"
                    )
                }
            )
    interleaved = " | ".join(
        f"shiftleft(bigint(bit_get({axis}, {level})), {level * len(axes) + offset})"
        for level in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    gray_code_df = df.withColumn("curve", expr(interleaved)).drop(*axes)
    decode_steps = (
        expr(f"curve ^ shiftright(curve, {1 << power})") for power in range(6)
    )
    return reduce(
        lambda acc, step: acc.withColumn("curve", step), decode_steps, gray_code_df
    )


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve`` index, zero-based ``shard`` and zero-based ``slot`` in that shard.

    ``dimensions`` are numeric, string, date or boolean columns, each quantised to ``2 ** bits``
    cells with nulls first. Rows are sorted globally by curve index, then by ``tie_breakers``, and
    split into contiguous shards whose row counts differ by at most one. This handles skew: a cell
    with a third of the rows is spread over a third of the tasks and shards. Rows with identical
    sort keys, such as duplicates, get consecutive slots. If there are fewer rows than shards, some
    shards are empty.
    """
    if (
        n_shards < 1
        or not 1 <= bits <= MAX_BITS
        or not 1 <= bits * len(dimensions) <= 63
    ):
        raise ValueError(
            f"need a shard, a dimension, 1 to {MAX_BITS} bits each and 63 in all"
        )
    axes = {f"axis{index}": name for index, name in enumerate(dimensions)}
    tie_columns = {f"tie{index}": name for index, name in enumerate(tie_breakers)}
    points_df = df.select(
        pack_columns(df.columns).alias("row"),
        *(
            col(quote_name(name)).alias(alias)
            for alias, name in (axes | tie_columns).items()
        ),
    )
    n_rows = max(points_df.count(), 1)
    cut_points = _compute_cut_points(points_df, list(axes), bits, n_rows)
    indexed_df = with_curve_index(
        _quantise(points_df, cut_points), list(cut_points), bits
    ).drop(*axes)
    numbered_df = number_rows(indexed_df, order=["curve", *tie_columns])

    row_index = col("row_no") - 1
    shard = _div(row_index * n_shards, n_rows)
    sharded_df = numbered_df.withColumns(
        {
            "shard": shard.cast("int"),
            "slot": row_index - _div(shard * n_rows + n_shards - 1, n_shards),
        }
    )
    return select_with_added(
        sharded_df, unpack_columns("row", df.columns), ["curve", "shard", "slot"]
    )


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and bounding box: ``low`` and ``high`` for every dimension."""
    low, high = (
        struct(*(agg_fn(quote_name(name)).alias(name) for name in dimensions))
        for agg_fn in (F.min, F.max)
    )
    return sharded_df.groupBy("shard").agg(
        count("*").alias("n_rows"), low.alias("low"), high.alias("high")
    )


def write_shards(sharded_df: DataFrame, path: str, dimensions: Sequence[str]) -> None:
    """Write Parquet partitioned by shard and sorted by slot. A large shard spans several tasks.

    The bounding boxes over ``dimensions`` are computed from the stored rows and written last, so
    their absence indicates an incomplete write.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
    stored_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    stored_df.limit(0).write.parquet(f"{path}/{_COLUMNS}")
    compute_shard_bounds(stored_df, dimensions).write.parquet(f"{path}/{_BOUNDS}")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within ``ranges``, a mapping of dimension name to ``(min, max)``.

    Only shards whose bounding box overlaps every range are listed and opened. Both bounds are
    inclusive, and None means unbounded. Null values never match a range. If ``ranges`` is empty,
    all rows are returned.
    """
    shard_filter = row_filter = lit(True)
    for name, (min_value, max_value) in ranges.items():
        low = col("low")[name]
        high = col("high")[name]
        value = col(quote_name(name))
        shard_filter = shard_filter & low.isNotNull()
        row_filter = row_filter & value.isNotNull()
        if min_value is not None:
            shard_filter = shard_filter & (high >= min_value)
            row_filter = row_filter & (value >= min_value)
        if max_value is not None:
            shard_filter = shard_filter & (low <= max_value)
            row_filter = row_filter & (value <= max_value)

    matching_shards = (
        spark.read.parquet(f"{path}/{_BOUNDS}")
        .filter(shard_filter)
        .select("shard")
        .collect()
    )
    empty_df = spark.read.parquet(f"{path}/{_COLUMNS}")
    if not matching_shards:
        return empty_df
    reader = spark.read.schema(empty_df.schema).option("basePath", path)
    return reader.parquet(
        *(f"{path}/shard={row.shard}" for row in matching_shards)
    ).filter(row_filter)
