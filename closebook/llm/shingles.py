"""Build the word shingle sets of a batch of texts, one slice of text at a time.

Tokenizing and hashing take many times the memory of the text itself. Slicing bounds that cost, so
only a few bytes per word are retained for a long text. The slice size never affects the sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from closebook.llm.arrays import (
    Ragged,
    splitmix64,
    lengths_to_offsets,
    is_run_start,
    iter_batch_slices,
    concat_ranges,
)
from closebook.llm.words import (
    find_words,
    hash_ngrams,
    hash_words,
    is_space,
    factorize,
    iter_word_slices,
)

SLICE_SIZE = 1 << 18


def _lowercase_ascii(texts: Ragged) -> Ragged:
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return Ragged(texts.values | is_upper * np.uint8(0x20), texts.offsets)


def _iter_lowercase_slices(batch: Ragged, size: int, overlap: int) -> Iterator[Ragged]:
    """Yield a batch of short texts whole, or one long text in slices, with A-Z lowercased."""
    if len(batch.values) <= size:
        yield _lowercase_ascii(batch)
        return
    for part, _ in iter_word_slices(batch.values, size, overlap):
        yield _lowercase_ascii(
            Ragged(batch.values[part], lengths_to_offsets([part.stop - part.start]))
        )


def _hash_shingle_batch(texts: Ragged, width: int) -> Ragged:
    words = find_words(texts)
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    row_ids = np.repeat(np.arange(len(texts)), counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = hash_ngrams(
        hash_words(texts, words), starts, np.minimum(n_words, width)[row_ids]
    )
    dedup_keys = hashes + splitmix64(np.arange(len(texts)))[row_ids]
    order = np.argsort(dedup_keys)
    duplicates = order[~is_run_start(dedup_keys[order])]
    counts -= np.bincount(row_ids[duplicates], minlength=len(texts))
    return Ragged(np.delete(hashes, duplicates), lengths_to_offsets(counts))


def hashed_sets(texts: Ragged, width: int, size: int = SLICE_SIZE) -> Ragged:
    """Return each text's distinct shingles of ``width`` words as 64-bit hashes."""
    hashes = [np.empty(0, np.uint64)]
    counts = np.zeros(len(texts), np.int64)
    for rows in iter_batch_slices(texts.offsets, size):
        slices = _iter_lowercase_slices(texts.rows(rows), size, width - 1)
        shingles, *rest = (_hash_shingle_batch(part, width) for part in slices)
        if rest:
            merged = np.concatenate([part.values for part in (shingles, *rest)])
            merged.sort()
            merged = merged[is_run_start(merged)]
            shingles = Ragged(merged, lengths_to_offsets([len(merged)]))
        hashes.append(shingles.values)
        counts[rows] = shingles.lengths
    return Ragged(np.concatenate(hashes), lengths_to_offsets(counts))


def _encode_words(texts: Ragged, padding: int, size: int) -> Ragged:
    """Encode each text's words as ids starting at 1, followed by ``padding`` zeros."""
    tokens = []
    counts = np.zeros(len(texts), np.int64)
    for rows in iter_batch_slices(texts.offsets, size):
        for part in _iter_lowercase_slices(texts.rows(rows), size, 0):
            words = find_words(part)
            word_bytes = part.values[~is_space(part.values)]
            tokens.append(
                Ragged(
                    word_bytes, lengths_to_offsets(words.ends - words.starts)
                ).to_arrow()
            )
            counts[rows] += np.diff(words.offsets)
    # All chunks are encoded with one dictionary.
    chunks = pc.dictionary_encode(pa.chunked_array(tokens, pa.binary())).chunks
    tokens.clear()
    word_ids = np.concatenate(
        [np.empty(0, np.int32), *(part.indices.to_numpy() for part in chunks)]
    )
    word_ids += 1
    padded = np.insert(
        word_ids.view(np.uint32), np.repeat(np.cumsum(counts), padding), 0
    )
    return Ragged(padded, lengths_to_offsets(counts + padding))


def _factorize_shingles(shingles: np.ndarray) -> np.ndarray:
    """Assign ids to the distinct rows of a matrix, in order of first appearance."""
    arrow_type = pa.binary(shingles.shape[1] * shingles.itemsize)
    buffer = pa.py_buffer(np.ascontiguousarray(shingles).reshape(-1))
    return factorize(pa.Array.from_buffers(arrow_type, len(shingles), [None, buffer]))


def numbered_sets(texts: Ragged, width: int, size: int = SLICE_SIZE) -> Ragged:
    """Return each text's distinct shingles as sorted, collision-free ids.

    Hashing only partitions the shingles into buckets of about ``size``. Within a bucket, ids are
    assigned by comparing the actual words.
    """
    if not len(texts):
        return Ragged(np.empty(0, np.uint32), texts.offsets)
    words = _encode_words(texts, width, size)
    windows = sliding_window_view(words.values, width)
    is_shingle = (windows[:, 0] > 0) & (windows[:, -1] > 0)
    is_shingle[words.offsets[:-1]] = words.lengths > width

    # Deduplicate each slice of a long text first, so a frequent shingle can't skew its bucket.
    for row in np.flatnonzero(words.lengths > size):
        end = words.offsets[row + 1] - 2 * width + 1
        for start in range(words.offsets[row], end, size):
            part = slice(start, min(start + size, end))
            is_shingle[part] = is_run_start(
                np.maximum.accumulate(_factorize_shingles(windows[part]))
            )

    pairs = np.empty(np.count_nonzero(is_shingle), np.int64)
    bucket_bits = (len(pairs) // size).bit_length()
    buckets = np.zeros(len(windows), np.uint32)
    for column in windows.T:
        buckets += column
        buckets *= np.uint32(0x9E3779B1)
    buckets >>= 32 - bucket_bits

    n_pairs = next_id = 0
    for bucket in range(1 << bucket_bits):
        starts = np.flatnonzero(is_shingle & (buckets == bucket))
        local_ids = _factorize_shingles(windows[starts])
        bucket_pairs = np.sort(words.rows_at(starts) << 32 | local_ids + next_id)
        bucket_pairs = bucket_pairs[is_run_start(bucket_pairs)]
        pairs[n_pairs : n_pairs + len(bucket_pairs)] = bucket_pairs
        n_pairs = n_pairs + len(bucket_pairs)
        next_id = next_id + local_ids.max(initial=-1) + 1
    pairs = pairs[:n_pairs]
    pairs.sort()
    return Ragged(
        pairs.astype(np.uint32), np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    )
