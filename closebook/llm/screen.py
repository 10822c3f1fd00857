"""Prune candidate document pairs using a few bytes per document, with no false negatives.

Pages built from one template share all their shingles with many others, so prefix filtering cannot
separate them. A bitmap signature can (Sandes, Teodoro and Melo, 2020): every shingle flips one bit,
so the Hamming distance of two signatures is at most the size of their sets' symmetric difference.
"""

from functools import cache

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import Ragged, lengths_to_offsets

# Per-document columns read by the filter. They don't depend on where the document is assigned.
FILTER_COLUMNS = ["n_shingles", "n_unique", "signature"]

_SHINGLES_PER_WORD = 32
_BIT_FLIP_BATCH_SIZE = 1 << 16


def compute_signatures(
    hashes: np.ndarray, set_ids: np.ndarray, set_sizes: np.ndarray
) -> Ragged:
    """Build a bitmap of 64-bit words for each set, flipping one bit per hash.

    The word count is a power of two, so a longer signature can be XOR-folded into a shorter one.
    """
    widths = (set_sizes > 0).astype(np.int64) << np.frexp(
        (set_sizes - 1) // _SHINGLES_PER_WORD
    )[1]
    offsets = lengths_to_offsets(widths)
    words = np.zeros(offsets[-1], np.uint64)
    for start in range(0, len(hashes), _BIT_FLIP_BATCH_SIZE):
        batch_hashes, batch_set_ids = (
            values[start : start + _BIT_FLIP_BATCH_SIZE] for values in (hashes, set_ids)
        )
        word_indices = offsets[batch_set_ids] + (
            (batch_hashes >> 6).view(np.int64) & widths[batch_set_ids] - 1
        )
        np.bitwise_xor.at(words, word_indices, np.uint64(1) << (batch_hashes & 63))
    return Ragged(words, offsets)


class CandidateFilter:
    """Filter candidate pairs among the rows of a batch of tiles, by size and signature.

    Each row has the ``FILTER_COLUMNS``, a ``reach`` (the largest set size it can match in the cell)
    and a ``side``. A signature excludes the ``n_unique`` shingles that no other document has. Rows
    with the same side are compared in another tile, unless that side is negative.
    """

    def __init__(self, rows: pa.Table, threshold_percent: int):
        self.sizes, self._unique, self._reach, self._sides = (
            rows[name].to_numpy()
            for name in ("n_shingles", "n_unique", "reach", "side")
        )
        self._percent = threshold_percent
        signatures = Ragged.from_arrow(rows["signature"], np.uint64)
        self._widths = widths = signatures.lengths
        self._distinct_widths = np.unique(widths).tolist()

        @cache
        def fold_signatures(width: int) -> tuple[np.ndarray, np.ndarray]:
            """Fold each wide enough signature into a column, and return each row's column index."""
            eligible = map(signatures.row, np.flatnonzero(widths >= width))
            columns = [
                np.bitwise_xor.reduce(words.reshape(-1, width)) for words in eligible
            ]
            return np.stack(columns, axis=1), np.cumsum(widths >= width) - 1

        self._folded = fold_signatures

    def partners(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that may still match ``row`` in this tile."""
        in_range = (self.sizes[candidates] <= self._reach[row]) & (
            self.sizes[row] <= self._reach[candidates]
        )
        candidates = candidates[
            in_range
            & ((self._sides[candidates] != self._sides[row]) | (self._sides[row] < 0))
        ]

        min_distances = self._unique[candidates] + self._unique[row]
        widths = np.minimum(self._widths[candidates], self._widths[row])
        for width in self._distinct_widths:
            if len(indices := np.flatnonzero(widths == width)):
                words, columns = self._folded(width)
                diff_bits = (
                    words.take(columns[candidates[indices]], axis=1)
                    ^ words[:, [columns[row]]]
                )
                min_distances[indices] += np.bitwise_count(diff_bits).sum(
                    axis=0, dtype=np.int32
                )
        total_sizes = self.sizes[candidates] + self.sizes[row]
        return candidates[
            min_distances * (100 + self._percent) <= total_sizes * (100 - self._percent)
        ]
