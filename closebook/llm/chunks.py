"""Encode each distinct word once, for tokenizers that pre-tokenize with the GPT-2 pattern.

That pattern always splits between a visible character and whitespace, between a letter or digit
and punctuation, and before a space that precedes a visible character. Texts are split at those
boundaries into chunks, whose token ids don't depend on the adjacent chunks.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.arrays import Ragged
from closebook.llm.words import WordSpans, hash_words, is_space

# Token ids are always serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Size of the chunk cache per executor core, allocated outside the JVM heap.
CACHE_BYTES = 32 << 20
_MAX_CACHED_CHUNK_BYTES = 32

# Overhead per cached chunk: two offsets and an index entry, which holds the upper half of the
# chunk's hash in its high bits and the chunk's slot in its low bits.
_ENTRY_BYTES = 16
_FINGERPRINT_MASK = np.uint64(0xFFFFFFFF << 32)

# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def _build_boundary_table() -> np.ndarray:
    """Map each byte pair to whether a chunk starts at its first (bit 0) or second (bit 1) byte."""
    byte = np.arange(256)
    visible = (byte > 0x20) & (byte < 0x7F)
    alphanumeric = np.array([bytes([value]).isalnum() for value in range(256)])
    starts_visible = visible | (
        (byte >= 0xC0) & ~np.isin(byte, _UNICODE_SPACE_LEAD_BYTES)
    )
    at_first = np.outer(byte == 0x20, starts_visible)
    at_second = np.outer(visible, is_space(byte)) | np.outer(
        alphanumeric, visible & ~alphanumeric
    )
    return (at_first | at_second << 1).astype(np.uint8).ravel()


_BOUNDARY_TABLE = _build_boundary_table()


def _find_chunk_bounds(texts: Ragged) -> np.ndarray:
    content = texts.values
    pair_flags = _BOUNDARY_TABLE.take(content[:-1].astype(np.uint16) << 8 | content[1:])
    # Ignore byte pairs that span two texts.
    pair_flags[
        texts.offsets[(texts.offsets > 0) & (texts.offsets < len(content))] - 1
    ] = 0
    is_boundary = np.zeros(len(content) + 1, np.uint8)
    is_boundary[1:-1] = pair_flags >> 1
    is_boundary[:-2] |= pair_flags & 1
    is_boundary[texts.offsets] = 1
    return np.flatnonzero(is_boundary.view(bool))


def _fingerprint_chunks(chunks: Ragged) -> np.ndarray:
    starts = chunks.offsets[:-1]
    ends = starts + chunks.lengths.clip(max=_MAX_CACHED_CHUNK_BYTES)
    return (
        hash_words(chunks, WordSpans(starts, ends, np.arange(len(chunks) + 1)))
        & _FINGERPRINT_MASK
    )


class ChunkEncoder:
    """A caching text encoder that wraps a function from chunks to serialized token ids.

    Short chunks and their ids are cached in up to ``room`` bytes, without eviction: the first
    chunks seen tend to include the frequent ones. The cache uses flat arrays, which take a third
    of the memory of a dict. The hash only locates a candidate, which is then compared in full.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[bytes]], Iterable[bytes]],
        room: int = CACHE_BYTES,
    ):
        self._encode_chunks = encode_chunks
        self._room = room
        # Chunks and their ids are interleaved. The first is the empty chunk, a search sentinel.
        self._content = np.empty(room, np.uint8)
        self._bounds = np.zeros(3, np.int32)
        self._index = np.array([_FINGERPRINT_MASK])

    def _known(self, slots: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._content)]
        cached = pa.Array.from_buffers(pa.binary(), len(self._bounds) - 1, buffers)
        return cached.take(slots).cast(pa.large_binary())

    def _remember(
        self, chunks: pa.Array, ids: pa.Array, fingerprints: np.ndarray
    ) -> None:
        sizes = (
            pc.add(pc.binary_length(chunks), pc.binary_length(ids)).to_numpy()
            + _ENTRY_BYTES
        )
        if not (count := int(np.searchsorted(np.cumsum(sizes), self._room, "right"))):
            return
        self._room -= int(sizes[:count].sum())
        order = np.argsort(fingerprints[:count])
        interleaved = np.column_stack([order, order + len(chunks)]).ravel()
        added = Ragged.from_arrow(pa.concat_arrays([chunks, ids]).take(interleaved))
        end = int(self._bounds[-1])
        entries = fingerprints[order] | (
            len(self._bounds) - 1 + 2 * np.arange(count, dtype=np.uint64)
        )
        self._content[end : end + len(added.values)] = added.values
        self._bounds = np.concatenate(
            [self._bounds, end + added.offsets[1:]], dtype=np.int32
        )
        self._index = np.insert(
            self._index, np.searchsorted(self._index, entries), entries
        )

    def _ids(self, chunks: pa.Array) -> pa.Array:
        content = Ragged.from_arrow(chunks)
        fingerprints = _fingerprint_chunks(content)
        entries = self._index[np.searchsorted(self._index, fingerprints)]
        slots = entries & ~_FINGERPRINT_MASK
        is_miss = pc.not_equal(self._known(slots), chunks)
        uncached_chunks = chunks.filter(is_miss).to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            list(self._encode_chunks(uncached_chunks)), pa.large_binary()
        )
        ids = pc.replace_with_mask(self._known(slots + 1), is_miss, encoded)

        should_cache = (entries & _FINGERPRINT_MASK != fingerprints) & (
            content.lengths <= _MAX_CACHED_CHUNK_BYTES
        )
        self._remember(
            chunks.filter(should_cache),
            ids.filter(should_cache),
            fingerprints[should_cache],
        )
        return ids

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. A null text has no ids."""
        content = Ragged.from_arrow(texts)
        bounds = _find_chunk_bounds(content)
        dict_encoded = pc.dictionary_encode(Ragged(content.values, bounds).to_arrow())
        ids = self._ids(dict_encoded.dictionary.cast(pa.large_binary()))
        chunk_ids = Ragged.from_arrow(ids.take(dict_encoded.indices), ID_TYPE)
        return Ragged(
            chunk_ids.values,
            chunk_ids.offsets[np.searchsorted(bounds, content.offsets)],
        )
