"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that scales beyond one machine.

To distinguish unique windows from repeated ones, a sketch needs several counters per window in the
corpus. The number of shards therefore scales with the corpus, and all of an item's counters are on
one small page of one shard. A 32-bit *address* identifies them all: it encodes the page and a
column in each of the ``DEPTH`` rows.

A partition updates few of the counters, so its sketch is stored sparsely, as addresses and
increments.
"""

import numpy as np

DEPTH = 3

_COLUMN_BITS = 5
_PAGE_BITS = 32 - DEPTH * _COLUMN_BITS

# Counters per row of a shard, and the item count at which one in a thousand is overestimated.
WIDTH = 1 << _PAGE_BITS + _COLUMN_BITS
CAPACITY = WIDTH // 12


def cells(addresses: np.ndarray, row: int) -> np.ndarray:
    """Return the counter index of each address in the given row."""
    pages = addresses >> DEPTH * _COLUMN_BITS
    columns = addresses >> row * _COLUMN_BITS & (1 << _COLUMN_BITS) - 1
    return (pages << _COLUMN_BITS | columns).astype(np.intp)


def merge_and_estimate(
    addresses: np.ndarray, increments: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a shard's per-partition sketches and estimate each entry's count and first position.

    The count estimate is the minimum of an item's counters, which is never below its true count.
    Each counter also tracks the earliest position that incremented it, and the maximum of those
    estimates where the item first occurs. Equal items get the same estimates for both.
    """
    estimates = np.full(len(addresses), np.iinfo(np.int64).max)
    counters = np.zeros(WIDTH, np.int64)
    for row in range(DEPTH):
        indices = cells(addresses, row)
        np.add.at(counters, indices, increments)
        np.minimum(estimates, counters[indices], out=estimates)
        counters[indices] = 0

    # Unique items keep their own position. Including them would only distort the other estimates.
    is_repeated = estimates > 1
    first_positions = np.where(is_repeated, 0, places)
    for row in range(DEPTH):
        indices = cells(addresses[is_repeated], row)
        counters[indices] = np.iinfo(np.int64).max
        np.minimum.at(counters, indices, places[is_repeated])
        first_positions[is_repeated] = np.maximum(
            first_positions[is_repeated], counters[indices]
        )
    return estimates, first_positions
