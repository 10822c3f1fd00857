"""Distributed connected components, without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    least,
    struct,
)

from closebook.operators.joins import join_lookup
from closebook.storage.scratch import materialize


def _canonical_edge(src: Column | str, dst: Column | str) -> Column:
    return struct(greatest(src, dst).alias("high"), least(src, dst).alias("low"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Input edges have the columns ``one`` and ``other``.

    A node's parent is its smallest lower neighbor. Each iteration links the parents of every edge's
    endpoints and moves the edge to the smaller parent. This roughly halves the depth of every tree,
    and converges when each component is a star. Iterations use only aggregations and salted lookup
    joins, so a component of any size is spread across tasks. Each iteration is materialized to
    shared storage.
    """
    oriented = input_edges.select(inline(array(_canonical_edge("one", "other"))))
    edges = materialize(oriented.filter(col("high") != col("low")))
    while True:
        parents = edges.groupBy("high").agg(F.min("low"))
        with_high_parent = join_lookup(
            edges, parents.toDF("high", "of_high"), "high", "low"
        )
        with_parents = join_lookup(
            with_high_parent, parents.toDF("low", "of_low"), "low", "high", source=edges
        )

        high_parent = col("of_high")
        low_parent = coalesce("of_low", "low")
        next_edges = array(
            _canonical_edge("high", least(high_parent, low_parent)),
            _canonical_edge(high_parent, low_parent),
        )
        edges = materialize(
            with_parents.select(
                inline(next_edges), (high_parent != low_parent).alias("moved")
            )
            .filter(col("high") != col("low"))
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        if not edges.filter("moved").count():
            return edges.select(col("high").alias("node"), col("low").alias("root"))
