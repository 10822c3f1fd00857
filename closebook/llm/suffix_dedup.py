"""Remove duplicate byte strings using suffix arrays sorted only up to the minimum match length.

An MSD radix sort orders the suffixes by their first ``width`` bytes and then stops. The groups that
are still tied are exactly the duplicate strings.

There is one suffix array per bucket. Equal strings share a bucket because it is derived from the
string's *anchor* (minimizer): the minimum hash over its substrings of about two thirds its length.
A string whose anchor occurs only once cannot be a duplicate, so its suffix is never shuffled. See
``repeats`` for the full pipeline.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from closebook.llm.arrays import (
    Ragged,
    splitmix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from closebook.llm.blocks import BLOCK_BYTES
from closebook.llm.census import KeyCounter, KeyOccurrences
from closebook.llm.repeats import HOT_KEY_LEVEL, Spans, remove_duplicate_spans
from closebook.llm.words import sliding_int_view

_DIGIT_BYTES = 4
_HASH_BATCH_SIZE = 1 << 15
_ANCHORS_PER_SHARD = 500_000

# One anchor occurrence covers at most this many strings, even in repetitive text such as "aaaa".
_MAX_RUN_LENGTH = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sort_suffixes(
    content: np.ndarray, suffixes: np.ndarray, is_bucket_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket's suffixes by their first ``depth`` bytes, and flag where each group starts.

    Each pass splits the groups by their next digit, reordering only those in which it varies.
    """
    digits_at = sliding_int_view(content, f">u{_DIGIT_BYTES}").astype(np.uint32)
    suffixes = suffixes.copy()
    is_start = np.append(is_bucket_start, True)
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digits_at[offset:].take(suffixes)
        digits >>= 8 * max(offset + _DIGIT_BYTES - depth, 0)
        (mismatches,) = ((digits[1:] != digits[:-1]) & ~is_start[1:-1]).nonzero()
        (bounds,) = is_start.nonzero()
        groups = np.searchsorted(bounds, mismatches, "right") - 1
        groups = groups[is_run_start(groups)]
        sizes = bounds[groups + 1] - bounds[groups]

        indices = concat_ranges(bounds[groups], sizes)
        keys = np.repeat(groups << 8 * _DIGIT_BYTES, sizes) | digits[indices]
        order = np.argsort(keys)
        suffixes[indices] = suffixes[indices[order]]
        is_start[indices] = is_run_start(keys[order])
    return suffixes, is_start[:-1]


@dataclass(frozen=True)
class _ByteDedupStrategy:
    width: int

    added_columns = "kept binary, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>"

    @property
    def _anchor_bytes(self) -> int:
        return min(8 * max(self.width // 12, 1), self.width)

    @property
    def census(self) -> KeyCounter:
        bytes_per_anchor = (self.width - self._anchor_bytes + 2) // 2
        return KeyCounter(self._anchors, _ANCHORS_PER_SHARD * bytes_per_anchor)

    def slices(self, text: np.ndarray, size: int) -> Iterable[slice]:
        return (
            slice(start, start + size + self.width - 1)
            for start in range(0, len(text), size)
        )

    def _least_hashes(self, uint64_view: np.ndarray, count: int) -> np.ndarray:
        """Compute the anchors of the first ``count`` strings from the 8 bytes at each position."""
        n_substrings = self.width - self._anchor_bytes + 1
        chunk_hashes = (uint64_view << 8 * max(8 - self.width, 0)) * _HASH_MULTIPLIER
        chunk_hashes ^= chunk_hashes >> 32
        hashes = np.zeros(count + n_substrings - 1, np.uint64)
        for offset in range(0, self._anchor_bytes, 8):
            hashes += chunk_hashes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        covered = 1
        while covered < n_substrings:
            step = min(covered, n_substrings - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        return hashes

    def _anchors(self, texts: Ragged) -> KeyOccurrences:
        """Return one key for each run of consecutive strings that have the same anchor."""
        size = len(texts.values)
        stops = np.maximum(texts.offsets[1:] - self.width + 1, texts.offsets[:-1])
        uint64_view = sliding_int_view(
            np.append(texts.values, np.zeros(self.width, np.uint8)), "<u8"
        )
        anchors = np.empty(size + 1, np.uint64)
        for offset in range(0, size, _HASH_BATCH_SIZE):
            count = min(_HASH_BATCH_SIZE, size - offset)
            batch = uint64_view[offset : offset + count + self.width]
            anchors[offset : offset + count] = self._least_hashes(batch, count)

        is_start = is_run_start(anchors)
        is_start[texts.offsets] = is_start[stops] = True
        (bounds,) = is_start.nonzero()
        first_runs = np.searchsorted(bounds, texts.offsets[:-1])
        end_runs = np.searchsorted(bounds, stops)
        runs = concat_ranges(first_runs, end_runs - first_runs)
        n_splits = (
            bounds[runs + 1] - bounds[runs] + _MAX_RUN_LENGTH - 1
        ) // _MAX_RUN_LENGTH
        runs = np.repeat(runs, n_splits)
        starts = bounds[runs] + _MAX_RUN_LENGTH * concat_ranges(
            np.zeros_like(n_splits), n_splits
        )
        last_starts = np.minimum(starts + _MAX_RUN_LENGTH, bounds[runs + 1]) - 1
        return KeyOccurrences(
            splitmix64(anchors[starts]), starts, last_starts + self.width
        )

    def group(self, segments: Ragged, buckets: np.ndarray) -> tuple[Spans, np.ndarray]:
        counts = segments.lengths - self.width + 1
        starts = concat_ranges(segments.offsets[:-1], counts)
        is_bucket_start = is_run_start(np.repeat(buckets, counts))
        suffix_array, is_group_start = sort_suffixes(
            segments.values, starts, is_bucket_start, self.width
        )
        ranks = np.empty(len(segments.values), np.int32)
        ranks[suffix_array] = np.cumsum(is_group_start, dtype=np.int32) - 1
        row_ids = np.repeat(np.arange(len(counts)), counts)
        return Spans(starts, starts + self.width, row_ids), ranks[starts]

    def canonical(self, window: Column) -> Column:
        return window

    def cut(self, raw_texts: pa.Array, texts: Ragged, duplicates: Spans) -> list:
        deduplicated = duplicates.cut_from(texts)
        bounds = [
            bound - texts.offsets[duplicates.owners]
            for bound in (duplicates.starts, duplicates.ends)
        ]
        removed = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(duplicates.owners, minlength=len(texts))
            ).astype(np.int32),
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
        )
        return [
            deduplicated.to_arrow(),
            texts.lengths,
            texts.lengths - deduplicated.lengths,
            removed,
        ]


def remove_repeated_bytes(
    docs: DataFrame,
    width: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowd_level: int = HOT_KEY_LEVEL,
) -> DataFrame:
    """Find every substring of ``width`` bytes that also occurs under a smaller ``doc_id``.

    Adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``removed``, the maximal
    removed ranges as ``[start, end)``. A range can end inside a character, so ``kept`` is binary.
    Substrings are matched against the original input and never cross document boundaries.

    Every row is returned. A null text is treated as empty. Rows with the same id, such as duplicate
    rows, are not deduplicated against each other, and rows with a null id are excluded from
    matching. A very long text is searched in overlapping slices; only the removal step holds it
    whole, in a few copies. ``block_bytes`` and ``crowd_level`` tune the work per task and never
    affect the result.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    return remove_duplicate_spans(
        docs, _ByteDedupStrategy(width), block_bytes, crowd_level
    )
