"""Vectorized word splitting, hashing and comparison for batches of UTF-8 texts."""

import sys
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.arrays import (
    Ragged,
    splitmix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)

# Bit masks that select the low 0 to 8 bytes of an integer.
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The rolling hash needs a base that is invertible modulo 2 ** 64, which any odd number is.
_HASH_BASE = 0x9E3779B97F4A7C15

# Larger integer arrays are factorized by sorting, which takes a fifth of a hash table's memory.
_HASH_BATCH_SIZE = 1 << 19


class WordSpans(NamedTuple):
    """The byte range of each word, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def windows(self, ngram_size: int) -> Ragged:
        """Return the index of the first word of every n-gram, grouped by text."""
        counts = np.maximum(np.diff(self.offsets) - ngram_size + 1, 0)
        return Ragged(
            concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
        )


def is_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, tab, LF, VT, FF and CR."""
    return (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))


def find_words(
    texts: Ragged, inside: np.ndarray | None = None, breaks: np.ndarray | None = None
) -> WordSpans:
    """Find the maximal runs of bytes in the ``inside`` mask, by default all but ASCII whitespace.

    A word also ends before each byte offset in ``breaks``.
    """
    inside = ~is_space(texts.values) if inside is None else inside
    continues_word = np.zeros(len(inside) + 1, bool)
    continues_word[1:-1] = inside[1:] & inside[:-1]
    continues_word[
        texts.offsets if breaks is None else np.append(texts.offsets, breaks)
    ] = False
    starts = np.flatnonzero(inside & ~continues_word[:-1])
    ends = np.flatnonzero(inside & ~continues_word[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, texts.offsets))


def iter_word_slices(
    text: np.ndarray,
    size: int,
    overlap: int,
    word_finder: Callable[[Ragged], WordSpans] = find_words,
) -> Iterator[tuple[slice, int]]:
    """Yield slices of about ``size`` bytes of a text, each with the number of preceding words.

    Adjacent slices share ``overlap`` words, so every n-gram of ``overlap + 1`` words falls in
    exactly one slice.
    """
    start, word_offset, window_size = 0, 0, size
    while (stop := start + window_size) < len(text):
        while text[stop] & 0xC0 == 0x80:
            stop -= 1
        starts = (
            start
            + word_finder(
                Ragged(text[start:stop], lengths_to_offsets([stop - start]))
            ).starts
        )
        # The last word may be truncated, so defer it to the next slice.
        if (stride := len(starts) - 1 - overlap) > 0:
            yield slice(start, int(starts[-1])), word_offset
            start = int(starts[stride])
            word_offset = word_offset + stride
            window_size = size
        else:
            window_size *= 2
    yield slice(start, len(text)), word_offset


def sliding_int_view(content: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the integer starting at each byte, zero-padded at the end."""
    padded = np.concatenate([content, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(content) + 1, dtype, padded, strides=(1,))


def hash_words(texts: Ragged, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in 8-byte blocks."""
    blocks = sliding_int_view(texts.values, "<u8")
    lengths = words.ends - words.starts
    hashes = splitmix64(blocks[words.starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_blocks)
    byte_offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_blocks)
    tail_blocks = (
        blocks[words.starts[word_idx] + byte_offsets]
        & _BYTE_MASKS[(lengths[word_idx] - byte_offsets).clip(max=8)]
    )
    hashes[long_words] += np.add.reduceat(
        splitmix64(tail_blocks ^ splitmix64(byte_offsets)),
        lengths_to_offsets(n_tail_blocks)[:-1],
    )
    return splitmix64(hashes + lengths.view(np.uint64))


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a rolling hash of each n-gram from word hashes, in constant time per n-gram."""
    powers = np.full(len(hashes), _HASH_BASE, np.uint64).cumprod()
    inverses = np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    )


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, one per distinct value."""
    if isinstance(values, np.ndarray) and len(values) > _HASH_BATCH_SIZE:
        order = np.argsort(values)
        ranks = np.cumsum(is_run_start(values[order]), dtype=np.int32)
        codes = np.empty(len(values), np.int64)
        codes[order] = ranks - 1
        return codes
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)


def _factorize_words(texts: Ragged, words: WordSpans) -> np.ndarray:
    offsets = np.zeros(2 * len(words.starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = words.starts, words.ends
    gaps_and_words = Ragged(texts.values, offsets).to_arrow(pa.large_binary())
    return factorize(gaps_and_words.take(np.arange(1, len(gaps_and_words), 2)))


def factorize_ngrams(texts: Ragged, words: WordSpans, ngram_size: int) -> np.ndarray:
    """Encode the n-gram starting at each word as an integer code, one per distinct n-gram.

    N-grams are truncated at the end of their text. Prefix doubling avoids hash collisions: the
    codes of two adjacent or overlapping n-grams are paired and factorized to encode a longer one.
    """
    codes = _factorize_words(texts, words)
    n_remaining = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(codes)
    )
    prefix_length = 1
    while prefix_length < ngram_size:
        step = min(prefix_length, ngram_size - prefix_length)
        next_codes = np.where(n_remaining > step, np.roll(codes, -step) + 1, 0)
        codes = factorize(codes << 32 | next_codes)
        prefix_length += step
    return codes


def to_code_points(texts: Ragged) -> np.ndarray:
    """Return the Unicode code points of all texts as one flat array."""
    return np.frombuffer(texts.values.tobytes().decode().encode("utf-32-le"), np.uint32)


@cache
def character_table(test: np.ufunc) -> np.ndarray:
    """Build a per-code-point lookup table for a predicate such as ``np.strings.isalpha``."""
    return test(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
