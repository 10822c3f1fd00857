"""Patched frame-of-reference (PFOR) coding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block holds 128 values, stored as offsets from the block minimum and bit-packed at a width that
fits a given fraction of them. The rest are exceptions, whose high bits follow the packed data::

    minimum (4 bytes), width (1), number of exceptions (1), bytes per exception (1)
    the low ``width`` bits of all values, as one 16-byte bit plane per bit
    the position of each exception (1 byte each), then the high bits of each

Integers are little-endian. The last block is padded by repeating its last value.
"""

import math

import numpy as np

from closebook.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from closebook.llm.words import sliding_int_view

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)
_BIT_PLANE_BYTES = BLOCK_SIZE // 8


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1].astype(np.int64)


def _sliding_byte_view(buffer: np.ndarray, size: int) -> np.ndarray:
    """Return a sliding-window view of the ``size`` bytes starting at each byte offset."""
    return np.ndarray(max(len(buffer) - size + 1, 0), f"V{size}", buffer, strides=(1,))


class _BlockLayout:
    """Byte offsets of the sections of consecutive blocks, computed from their headers."""

    def __init__(self, headers: np.ndarray):
        self.widths, counts, patch_sizes = (
            headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
        )
        self.starts = lengths_to_offsets(
            _HEADER_DTYPE.itemsize
            + _BIT_PLANE_BYTES * self.widths
            + counts * (1 + patch_sizes)
        )
        self._planes = self.starts[:-1] + _HEADER_DTYPE.itemsize

        self.block = np.repeat(np.arange(len(headers)), counts)
        exception_indices = concat_ranges(np.zeros_like(counts), counts)
        exceptions_start = (self._planes + _BIT_PLANE_BYTES * self.widths)[self.block]
        self.position_at = exceptions_start + exception_indices
        self.patch_size = patch_sizes[self.block]
        self.patch_at = (
            exceptions_start + counts[self.block] + exception_indices * self.patch_size
        )

    def planes(self):
        """Yield each bit position, the blocks that store it and the offsets of its bit planes."""
        for bit in range(self.widths.max(initial=0)):
            (block_indices,) = (self.widths > bit).nonzero()
            yield bit, block_indices, self._planes[
                block_indices
            ] + bit * _BIT_PLANE_BYTES


def encode(values: np.ndarray, share: float = 0.9) -> Ragged:
    """Encode values as blocks of bytes. At least ``share`` of each block fits its bit width."""
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    block_values = (
        np.concatenate([values, padding])
        .astype("<u4", copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    headers = np.zeros(len(block_values), _HEADER_DTYPE)
    headers["minimum"] = block_values.min(axis=1)
    block_values -= headers["minimum"][:, None]

    sorted_values = np.sort(block_values, axis=1)
    widths = _bit_lengths(sorted_values[:, math.ceil(share * BLOCK_SIZE) - 1])
    exceptions = np.flatnonzero(
        block_values > ((1 << widths) - 1).astype(np.uint32)[:, None]
    )
    headers["width"] = widths
    headers["exceptions"] = np.bincount(
        exceptions // BLOCK_SIZE, minlength=len(block_values)
    )
    headers["patch"] = (_bit_lengths(sorted_values[:, -1]) - widths + 7) // 8

    layout = _BlockLayout(headers)
    buffer = np.zeros(layout.starts[-1], np.uint8)
    _sliding_byte_view(buffer, _HEADER_DTYPE.itemsize)[layout.starts[:-1]] = (
        headers.view(f"V{_HEADER_DTYPE.itemsize}")
    )
    byte_lanes = [(block_values >> 8 * lane).astype(np.uint8) for lane in range(4)]
    for bit, block_indices, offsets in layout.planes():
        plane = np.packbits(byte_lanes[bit // 8] & (1 << bit % 8), bitorder="little")
        _sliding_byte_view(buffer, _BIT_PLANE_BYTES)[offsets] = plane.view(
            f"V{_BIT_PLANE_BYTES}"
        )[block_indices]

    buffer[layout.position_at] = exceptions % BLOCK_SIZE
    high_bits = block_values.ravel()[exceptions] >> widths[layout.block]
    for byte in range(4):
        has_byte = layout.patch_size > byte
        buffer[layout.patch_at[has_byte] + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return Ragged(buffer, layout.starts)


def decode(blocks: Ragged) -> np.ndarray:
    """Decode consecutive blocks into their values, including any padding."""
    buffer = blocks.values
    headers = _sliding_byte_view(buffer, _HEADER_DTYPE.itemsize)[
        blocks.offsets[:-1]
    ].view(_HEADER_DTYPE)
    layout = _BlockLayout(headers)
    if not np.array_equal(layout.starts, blocks.offsets):
        raise ValueError("the blocks don't have the sizes that their index gives")

    byte_lanes = np.zeros((4, len(blocks) * BLOCK_SIZE), np.uint8)
    for bit, block_indices, offsets in layout.planes():
        plane = np.zeros(len(blocks), f"V{_BIT_PLANE_BYTES}")
        plane[block_indices] = _sliding_byte_view(buffer, _BIT_PLANE_BYTES)[offsets]
        byte_lanes[bit // 8] |= np.unpackbits(
            plane.view(np.uint8), bitorder="little"
        ) * (1 << bit % 8)
    block_values = sum(
        lane.astype("<u4") << 8 * index for index, lane in enumerate(byte_lanes)
    )
    block_values = block_values.reshape(-1, BLOCK_SIZE)

    high_bits = sliding_int_view(buffer, "<u4")[layout.patch_at] & (
        (1 << 8 * layout.patch_size) - 1
    )
    patches = (high_bits << layout.widths[layout.block]).astype(np.uint32)
    block_values[layout.block, buffer[layout.position_at]] |= patches
    return (block_values + headers["minimum"][:, None]).ravel()
