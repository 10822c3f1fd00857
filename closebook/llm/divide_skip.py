"""T-occurrence search: find sets containing at least T query tokens (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from closebook.llm.arrays import Ragged

# The paper's coefficient for the cost of a binary search probe relative to a heap operation.
_MU = 0.0085

_ALL_ROWS = range(1 << 31)
_PROBE_BATCH_SIZE = 1 << 18


def merge_skip(
    row_ids: Sequence[int],
    posting_ranges: Iterable[tuple[int, int]],
    min_count: int,
    allowed_rows: Sequence[int] = _ALL_ROWS,
) -> Iterator[tuple[int, int]]:
    """Yield ``(row ID, count)`` for each row that occurs in at least ``min_count`` posting lists.

    Each posting list is a sorted, non-empty range of ``row_ids``. If the smallest ID occurs too
    few times, no ID below the ``min_count``-th smallest heap entry can qualify, so the lists skip
    ahead to it. They also skip IDs that are not in ``allowed_rows``, which must be sorted.
    """
    heap = [(row_ids[pos], pos, end) for pos, end in posting_ranges]
    heapify(heap)
    while len(heap) >= min_count and heap[0][0] <= allowed_rows[-1]:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            if allowed_rows[bisect_left(allowed_rows, min_id)] == min_id:
                yield min_id, len(popped)
            target = min_id + 1
        else:
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        if target > allowed_rows[-1]:
            return
        target = allowed_rows[bisect_left(allowed_rows, target)]
        for _, pos, end in popped:
            if (pos := bisect_left(row_ids, target, pos, end)) < end:
                heappush(heap, (row_ids[pos], pos, end))


class InvertedIndex:
    """Maps each token to a sorted posting list of the selected rows of ``sets`` that contain it."""

    def __init__(self, sets: Ragged, row_ids: Iterable[int]):
        row_ids = np.fromiter(row_ids, np.int32)
        self._postings = np.concatenate(
            [np.empty(0, np.int64), *map(sets.row, row_ids.tolist())]
        )
        self._postings <<= 32
        self._postings |= np.repeat(
            row_ids, sets.offsets[row_ids + 1] - sets.offsets[row_ids]
        )
        self._postings.sort()
        self._members = memoryview(self._postings.astype(np.int32))

    def search(
        self,
        tokens: np.ndarray,
        min_count: int,
        allowed_rows: Sequence[int] = _ALL_ROWS,
    ) -> list[tuple[int, int]]:
        """Return ``(row, count)`` for allowed rows with at least ``min_count`` distinct ``tokens``.

        Implements DivideSkip. Up to ``min_count - 1`` of the longest posting lists are set aside.
        The short lists are merged with a heap to find candidates that reach the remaining count,
        and only those candidates are looked up in the long lists by binary search.
        """
        token_keys = tokens.astype(np.int64) << 32
        starts = np.searchsorted(self._postings, token_keys).astype(np.int32)
        lengths = (
            np.searchsorted(self._postings, token_keys + (1 << 32)).astype(np.int32)
            - starts
        )
        n_nonempty = np.count_nonzero(lengths)
        if n_nonempty < min_count:
            return []
        longest_first = np.argsort(-lengths)[:n_nonempty]
        n_long = min(
            int(min_count / (_MU * math.log2(lengths.max()) + 1)), min_count - 1
        )
        long = longest_first[:n_long]
        short = longest_first[n_long:]

        posting_ranges = zip(
            starts[short].tolist(), (starts[short] + lengths[short]).tolist()
        )
        candidates = list(
            merge_skip(self._members, posting_ranges, min_count - n_long, allowed_rows)
        )
        rows, counts = np.array(candidates, np.int64).reshape(-1, 2).T
        batch_size = max(_PROBE_BATCH_SIZE // max(len(rows), 1), 1)
        for batch_start in range(0, n_long, batch_size):
            probes = (
                token_keys[long[batch_start : batch_start + batch_size], None] | rows
            )
            nearest = self._postings.take(
                np.searchsorted(self._postings, probes), mode="clip"
            )
            counts = counts + (nearest == probes).sum(axis=0)
        return [
            (row, n) for row, n in zip(rows.tolist(), counts.tolist()) if n >= min_count
        ]
