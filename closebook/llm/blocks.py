"""Deterministic partitioning of documents into blocks of a few megabytes.

Blocks are identical in every pass, so one pass can emit per-block side data and a later pass or a
task retry will see the same texts in the same order. Only ids and texts are sent to Python; other
columns stay in the JVM.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from closebook.llm.arrays import Ragged
from closebook.llm.columns import (
    pack_columns,
    select_with_added,
    unpack_columns,
    to_valid_utf8,
)
from closebook.llm.tasks import map_batches, map_numbered_groups
from closebook.storage.scratch import materialize

BLOCK_BYTES = 3 << 20

_ROW_OVERHEAD_BYTES = 128
_SLICES_PER_BLOCK = 8

# Takes a text and a target slice size in bytes, and returns the byte range of each slice.
Slicer = Callable[[np.ndarray, int], Iterable[slice]]


class TextBlock(NamedTuple):
    """A block of texts, sorted by ``doc_id``, ``row`` and ``start``, with null ids last."""

    number: int
    rows: pa.Table
    texts: Ragged


def _split_long_texts(texts: DataFrame, slicer: Slicer, slice_bytes: int) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                content = np.frombuffer(text.as_buffer(), np.uint8)
                for span in slicer(content, slice_bytes):
                    yield [[row], [doc_id], [span.start], [content[span].tobytes()]]

    is_long = (length("text") > slice_bytes).eqNullSafe(True)
    split_df = map_batches(
        texts.filter(is_long),
        split_batches,
        "row long, doc_id long, start long, text binary",
    )
    return texts.filter(~is_long).union(materialize(split_df))


class BlockPartitioner:
    """Hash-partition documents into blocks by ``row``, so duplicate texts do not cause skew.

    ``row`` is the document id. If any id is null or duplicated, the documents are materialized with
    surrogate keys instead. If ``slicer`` is given, long texts are split into slices that are
    partitioned independently, each with its ``start`` offset.
    """

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        slicer: Slicer | None = None,
    ):
        self._names = docs.columns
        self._others = [name for name in docs.columns if name.lower() != "text"]
        packed_df = docs.select(
            col("doc_id").cast("long"),
            to_valid_utf8().alias("text"),
            pack_columns(self._others).alias("others"),
        )
        sizes_df = packed_df.select("doc_id", octet_length("text").alias("bytes"))
        stats_df = sizes_df.agg(
            count_distinct("doc_id"), count("*"), F.sum("bytes"), F.max("bytes")
        )
        distinct_id_count, row_count, self.text_bytes, max_bytes = (
            stat or 0 for stat in stats_df.first()
        )
        if distinct_id_count == row_count:
            self.docs = packed_df.withColumn("row", col("doc_id"))
        else:
            self.docs = materialize(
                packed_df.withColumn("row", monotonically_increasing_id())
            )

        total_bytes = self.text_bytes + _ROW_OVERHEAD_BYTES * row_count
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            math.ceil(total_bytes / block_bytes),
            min(parallelism, 4 * total_bytes // block_bytes),
            1,
        )
        start = lit(0).cast("long").alias("start")
        slices_df = self.docs.select("row", "doc_id", start, col("text").cast("binary"))
        if slicer and max_bytes > (
            slice_bytes := math.ceil(block_bytes / _SLICES_PER_BLOCK)
        ):
            slices_df = _split_long_texts(slices_df, slicer, slice_bytes)
        block_id = pmod(xxhash64("row", "start"), lit(self.count)).cast("int")
        self._pieces = slices_df.withColumn("block", block_id)

    def map(self, func: Callable, schema: str, *side_inputs: DataFrame) -> DataFrame:
        """Apply ``func(block, *side_inputs)`` to each block and return its output columns.

        ``side_inputs`` is at most one DataFrame, cogrouped with the texts on its ``block`` column.
        """

        def process_block(
            block_id: int, rows: pa.Table, *side_tables: pa.Table
        ) -> list:
            rows = rows.sort_by(
                [(name, "ascending") for name in ("doc_id", "row", "start")]
            )
            return func(
                TextBlock(block_id, rows, Ragged.from_arrow(rows["text"])), *side_tables
            )

        return map_numbered_groups(
            [self._pieces, *side_inputs], "block", self.count, process_block, schema
        )

    def as_given(self, df: DataFrame, added_cols: list[str]) -> DataFrame:
        """Restore the original input columns for rows of ``docs``, and include ``added_cols``."""
        other_cols = unpack_columns("others", self._others)
        return select_with_added(
            df, {n: other_cols.get(n, col("text")) for n in self._names}, added_cols
        )
