"""Date interval operators, e.g. for the combined coverage period of a customer's policies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def merge_spans(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each key's overlapping and adjacent date intervals. ``end_col`` is exclusive.

    Every other column takes its maximum within the merged interval. Intervals are pre-aggregated
    to one per key and start date, so the number of dates bounds the window even for a hot key.
    """
    max_aggs = [
        F.max(name).alias(name)
        for name in spans.columns
        if name not in (*keys, start_col)
    ]
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, start_col)
        .agg(*max_aggs)
        .withColumn(
            "_opens",
            when(
                prev_max_end.isNull() | (prev_max_end < col(start_col)), col(start_col)
            ),
        )
        .withColumn(start_col, F.max("_opens").over(window))
        .groupBy(*keys, start_col)
        .agg(*max_aggs)
    )
