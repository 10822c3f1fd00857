"""Deduplication operators for sources that deliver some rows more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from closebook.operators.skew import find_hot_keys


def deduplicate_by_id(df: DataFrame, id_col: str, *columns: Column | str) -> DataFrame:
    """Return one row per id with the given columns. Rows sharing an id must be exact duplicates.

    Only these columns are shuffled, and duplicates are removed map-side, so a heavily duplicated
    id does not skew the shuffle.
    """
    return df.select(id_col, *columns).distinct()


def deduplicate_if_skewed(
    df: DataFrame, id_col: str, *columns: Column | str
) -> DataFrame:
    """Select the same columns as ``deduplicate_by_id``, but deduplicate only if an id is a hot key.

    Use before a sort that drops duplicates in its own shuffle, where a hot id would skew a task.
    """
    if find_hot_keys(df, [id_col]) is None:
        return df.select(id_col, *columns)
    return deduplicate_by_id(df, id_col, *columns)


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key in the given order.

    Uses an aggregate rather than a window, so each task keeps one row per key before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    latest_values = max_by(values, struct(*order))
    return df.groupBy(*keys).agg(latest_values.alias("_last")).select(*keys, "_last.*")
