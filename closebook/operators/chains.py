"""Resolve chains of linked rows, such as account merges or policy renewals, to any depth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, least, lit, struct, when

from closebook.operators.joins import join_lookup
from closebook.operators.runs import union_all
from closebook.storage.scratch import materialize


def _extend_paths(
    paths: DataFrame, known: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Extend each unresolved path by appending the known path of its successor.

    A path runs from ``id`` to ``last``, and ``next`` is its successor. ``lowest`` is the minimum
    id on the path, and ``lowest_ahead`` is the minimum id on the most recently appended segment.
    """
    successors = known.select(col("id").alias("next"), struct("*").alias("ahead"))
    return join_lookup(paths, successors, "next", "id").select(
        "id",
        col("ahead.next").alias("next"),
        coalesce("ahead.last", "last").alias("last"),
        least("lowest", "ahead.lowest").alias("lowest"),
        col("ahead.lowest").alias("lowest_ahead"),
        *(
            (col(name) + coalesce(f"ahead.{name}", lit(0))).alias(name)
            for name in sum_cols
        ),
        (
            col("ahead.next").isNull()
            | ~col("ahead.lowest").eqNullSafe(col("lowest_ahead"))
        ).alias("moved"),
    )


def resolve_chain_roots(
    df: DataFrame, key: str, link: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Follow ``link`` from each row to its root, the row whose link is null or dangling.

    Returns ``key``, ``root``, ``looped``, the chain's ``length`` and the sum of each column in
    ``sum_cols`` along it. If the chain enters a cycle, ``root`` is the minimum key in that cycle
    and the length and sums are null.

    Each iteration doubles the length of every unresolved path (pointer jumping), so a chain of n
    rows takes about log2(n) joins, and resolved paths are never rewritten. Iteration stops when no
    path reaches a root and no ``lowest_ahead`` changes. Chain lengths are contiguous, so only
    cycles remain at that point, and a minimum that is stable over a doubled segment is the cycle's.
    """
    total_cols = ["length", *sum_cols]
    paths = df.select(
        col(key).alias("id"),
        col(link).alias("next"),
        col(key).alias("last"),
        col(key).alias("lowest"),
        lit(None).cast(df.schema[key].dataType).alias("lowest_ahead"),
        lit(1).cast("bigint").alias("length"),
        *(coalesce(name, lit(0)).alias(name) for name in sum_cols),
    )
    is_unresolved = col("next").isNotNull()
    resolved_dfs = []
    while True:
        known = union_all(*resolved_dfs, paths).select(
            "id", "next", "last", "lowest", *total_cols
        )
        resolved_dfs.append(paths.filter(~is_unresolved))
        paths = materialize(
            _extend_paths(paths.filter(is_unresolved), known, total_cols)
        )
        if not all(paths.agg(bool_or(is_unresolved), bool_or("moved")).first()):
            break

    return union_all(*resolved_dfs, paths).select(
        col("id").alias(key),
        when(is_unresolved, col("lowest_ahead")).otherwise(col("last")).alias("root"),
        is_unresolved.alias("looped"),
        *(when(~is_unresolved, col(name)).alias(name) for name in total_cols),
    )
