"""Remove from each document the windows that also occur in a document with a smaller id.

This pipeline is shared by both substring deduplication strategies. Each one supplies its own
windows, prefilter and method of grouping equal windows.

1. A key-counting pass filters out most windows, but never a duplicated one.
2. The remaining candidates are shuffled as text segments to their key's bucket and grouped by
   content. A window is marked for removal in every document of its group except the first.
3. A hot key, one with hundreds of occurrences or more, is salted across as many buckets as it
   needs. The few windows that survive in those buckets are deduplicated in a final aggregation.
4. The duplicate spans are joined back to their documents and removed.

Until the last step, a long text is processed as overlapping slices spread over many tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, listagg, struct
from pyspark.sql.types import StructType

from closebook.llm.arrays import (
    Ragged,
    splitmix64,
    lengths_to_offsets,
    is_run_start,
    run_bounds,
)
from closebook.llm.blocks import TextBlock, BlockPartitioner
from closebook.llm.census import BUCKET_BITS, KeyCounter, KeyOccurrences
from closebook.llm.tasks import rebatch_by_group, map_batches, with_computed_columns
from closebook.operators.runs import union_all
from closebook.storage.scratch import materialize

# A bucket receives up to about 2 ** HOT_KEY_LEVEL occurrences of each key.
HOT_KEY_LEVEL = 8

_GROUP_BATCH_SIZE = 1 << 18


class Spans(NamedTuple):
    """Byte ranges in a batch of texts, with the index of the text each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    def take(self, indices: np.ndarray) -> "Spans":
        """Select spans by boolean mask or by index."""
        return Spans(*(field[indices] for field in self))

    def cut_from(self, texts: Ragged) -> Ragged:
        """Return the texts with these spans removed. The spans must be sorted and not overlap."""
        bounds = np.stack([self.starts, self.ends], axis=1).ravel()
        sizes = np.diff(bounds, prepend=0, append=len(texts.values))
        keep_mask = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        n_removed = np.bincount(
            self.owners, self.ends - self.starts, len(texts)
        ).astype(np.int64)
        return Ragged(
            texts.values[keep_mask], lengths_to_offsets(texts.lengths - n_removed)
        )


class DedupStrategy(Protocol):
    """Interface for a substring deduplication strategy."""

    census: KeyCounter
    added_columns: str

    def slices(self, text: np.ndarray, size: int) -> Iterable[slice]:
        """Split a text into slices of about ``size`` bytes, with each window in exactly one."""

    def group(self, segments: Ragged, buckets: np.ndarray) -> tuple[Spans, np.ndarray]:
        """Return all windows in order, with one group id per distinct window in each bucket."""

    def canonical(self, window: Column) -> Column:
        """Normalize a window's bytes so that equal windows have the same representation."""

    def cut(self, raw_texts: pa.Array, texts: Ragged, duplicates: Spans) -> list:
        """Compute the ``added_columns`` for a batch of texts, given the spans to remove."""


def _extract_candidate_spans(
    block: TextBlock, keys: KeyOccurrences, tickets: np.ndarray, crowd_level: int
) -> list:
    """Extract the text of each run of repeated keys in one bucket. Odd buckets hold hot keys."""
    n_with_id = len(block.rows) - block.rows["doc_id"].null_count
    (indices,) = (
        (tickets > 0) & (keys.starts < block.texts.offsets[n_with_id])
    ).nonzero()
    starts = keys.starts[indices]
    ends = keys.ends[indices]
    tickets = tickets[indices].astype(np.int64)
    row_ids = block.texts.rows_at(starts)

    n_salts = 1 << np.maximum((tickets >> BUCKET_BITS) - crowd_level, 0)
    salt = splitmix64((block.number << 32) + row_ids + (starts >> 12)).view(
        np.int64
    ) & (n_salts - 1)
    buckets = (salt << BUCKET_BITS | tickets % (1 << BUCKET_BITS)) << 1 | (n_salts > 1)
    run_starts, run_lengths = run_bounds(
        is_run_start(buckets, row_ids, indices - np.arange(len(indices)))
    )
    shifts = block.rows["start"].to_numpy() - block.texts.offsets[:-1]
    return [
        buckets[run_starts],
        block.rows["doc_id"].take(row_ids[run_starts]),
        block.rows["row"].take(row_ids[run_starts]),
        starts[run_starts] + shifts[row_ids[run_starts]],
        block.texts.cut(
            starts[run_starts], ends[run_starts + run_lengths - 1]
        ).to_arrow(),
    ]


def _merge_adjacent_spans(
    spans: Spans, is_group_start: np.ndarray
) -> tuple[Spans, np.ndarray]:
    """Merge adjacent or overlapping spans per group, and return each result's first input index."""
    is_start = is_group_start.copy()
    is_start[1:] |= spans.starts[1:] > spans.ends[:-1]
    run_starts, run_lengths = run_bounds(is_start)
    return (
        Spans(
            spans.starts[run_starts],
            spans.ends[run_starts + run_lengths - 1],
            spans.owners[run_starts],
        ),
        run_starts,
    )


def _resolve_duplicate_spans(rows: pa.Table, kind: DedupStrategy) -> Iterator[list]:
    """Yield the duplicate spans, then the surviving hot-key spans, each with its ``window``."""
    segments = Ragged.from_arrow(rows["content"])
    buckets = rows["bucket"].to_numpy()
    doc_ids = rows["doc_id"].to_numpy()
    shifts = rows["start"].to_numpy() - segments.offsets[:-1]

    def to_columns(spans: Spans, is_row_start: np.ndarray, window: pa.Array) -> list:
        merged, run_starts = _merge_adjacent_spans(spans, is_row_start)
        doc_bounds = (
            np.stack([merged.starts, merged.ends], axis=1) + shifts[merged.owners, None]
        )
        packed = Ragged(
            doc_bounds.ravel(),
            2 * lengths_to_offsets(run_bounds(is_row_start[run_starts])[1]),
        )
        sources = rows.select(["row", "doc_id"]).take(spans.owners[is_row_start])
        return [
            *(c.combine_chunks() for c in sources.columns),
            packed.to_arrow(),
            window,
        ]

    windows, group_ids = kind.group(segments, buckets)
    window_doc_ids = doc_ids[windows.owners]
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, window_doc_ids)
    is_duplicate = window_doc_ids > min_doc_ids[group_ids]

    duplicates = windows.take(is_duplicate)
    is_start = is_run_start(duplicates.owners)
    yield to_columns(duplicates, is_start, pa.nulls(is_start.sum()))

    (survivor_indices,) = (~is_duplicate & (buckets % 2 == 1)[windows.owners]).nonzero()
    survivor_indices = survivor_indices[
        np.argsort(group_ids[survivor_indices], kind="stable")
    ]
    survivors = windows.take(survivor_indices)
    is_start = is_run_start(group_ids[survivor_indices], survivors.owners)
    yield to_columns(
        survivors, is_start, segments.cut(*survivors.take(is_start)[:2]).to_arrow()
    )


def _remove_spans(rows: pa.StructArray, kind: DedupStrategy) -> list:
    """Merge each text's duplicate ``spans`` into maximal byte ranges and remove them."""
    raw_texts, packed_spans = rows.flatten()
    texts = Ragged.from_arrow(raw_texts)
    spans = Ragged.from_arrow(packed_spans, np.int64)
    bounds = (spans.values + texts.offsets[spans.owners]).reshape(-1, 2)
    starts, ends = bounds[np.argsort(bounds[:, 0])].T
    row_ids = texts.rows_at(starts)
    duplicates, _ = _merge_adjacent_spans(
        Spans(starts, np.maximum.accumulate(ends), row_ids), is_run_start(row_ids)
    )
    return kind.cut(raw_texts, texts, duplicates)


def remove_duplicate_spans(
    docs: DataFrame, kind: DedupStrategy, block_bytes: int, crowd_level: int
) -> DataFrame:
    """Return every document with its duplicate spans removed by the strategy ``kind``."""
    blocks = BlockPartitioner(docs, block_bytes, kind.slices)

    def resolve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in rebatch_by_group(batches, "bucket", "content", _GROUP_BATCH_SIZE):
            yield from _resolve_duplicate_spans(rows, kind)

    candidates = kind.census.run(
        blocks,
        partial(_extract_candidate_spans, crowd_level=crowd_level),
        "bucket long, doc_id long, row long, start long, content binary",
    )
    by_bucket = candidates.repartition("bucket").sortWithinPartitions("bucket")
    schema = "row long, doc_id long, spans binary, window binary"
    resolved = materialize(map_batches(by_bucket, resolve_partition, schema))

    is_survivor = col("window").isNotNull()
    survivors = resolved.filter(is_survivor).withColumn(
        "window", kind.canonical(col("window"))
    )
    shared_windows = (
        survivors.groupBy("window")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter(col("first") < col("last"))
    )
    hot_key_duplicates = survivors.join(shared_windows, "window").filter(
        col("doc_id") > col("first")
    )
    duplicates = union_all(
        resolved.filter(~is_survivor).drop("window"), hot_key_duplicates
    )
    spans_per_row = duplicates.groupBy("row").agg(listagg("spans").alias("spans"))
    deduplicated = with_computed_columns(
        blocks.docs.join(spans_per_row, "row", "left"),
        struct("text", "spans"),
        partial(_remove_spans, kind=kind),
        kind.added_columns,
        before_filters=True,
    )
    added_names = StructType.fromDDL(kind.added_columns).names
    return blocks.as_given(
        deduplicated, [name for name in added_names if name != "text"]
    )
