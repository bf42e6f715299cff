"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values has the following little-endian layout:

    header       the block's minimum (4 bytes), then one byte each for the bit width, the number of
                 exceptions and the byte size of an exception's high bits
    low bits     the low `width` bits of each value's delta from the minimum
    exceptions   for each delta wider than `width`: its index in the block (1 byte) and its high bits
"""

from __future__ import annotations

import math

import numpy as np

from gridcrest.llm.batches import expand_lengths, lengths_to_offsets

BLOCK_SIZE = 128
VALUE_DTYPE = np.dtype("<u4")
HEADER_DTYPE = np.dtype(
    [
        ("base", VALUE_DTYPE),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("high_bytes", "u1"),
    ]
)


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the encoded bytes and the block offsets.

    Each block's bit width covers `percentile` percent of its values. The last block is padded with its minimum.
    """
    padding = np.full(
        -len(values) % BLOCK_SIZE,
        values[len(values) // BLOCK_SIZE * BLOCK_SIZE :].min(initial=2**32 - 1),
        VALUE_DTYPE,
    )
    blocks = np.concatenate([values, padding]).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1
    headers["width"] = _bit_length(np.sort(deltas, axis=1)[:, rank])
    high_bits = deltas >> headers["width"][:, None]
    exception_blocks, exception_positions = np.divmod(
        np.flatnonzero(high_bits != 0), BLOCK_SIZE
    )
    headers["n_exceptions"] = np.bincount(exception_blocks, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    offsets = lengths_to_offsets(
        _exception_offsets(headers)
        + headers["n_exceptions"] * (1 + headers["high_bytes"].astype(int))
    )
    starts = offsets[:-1]
    data = np.zeros(offsets[-1], np.uint8)
    data[_spans(starts, HEADER_DTYPE.itemsize)] = headers.view(np.uint8)
    for width, block_indices, low_byte_offsets in _group_by_bit_width(headers, starts):
        bits = np.unpackbits(
            deltas[block_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        data[low_byte_offsets] = np.packbits(bits[:, :width], bitorder="little")
    _, entry_offsets, high_byte_offsets, byte_mask = _exception_layout(headers, starts)
    data[entry_offsets] = exception_positions
    data[high_byte_offsets] = (
        high_bits[exception_blocks, exception_positions]
        .view(np.uint8)
        .reshape(-1, 4)[byte_mask]
    )
    return data, offsets


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets `starts` in `data` into a flat array of values."""
    headers = data[_spans(starts, HEADER_DTYPE.itemsize)].view(HEADER_DTYPE)
    deltas = np.zeros((len(starts), BLOCK_SIZE), VALUE_DTYPE)
    for width, block_indices, low_byte_offsets in _group_by_bit_width(headers, starts):
        bits = np.zeros((len(block_indices) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(
            data[low_byte_offsets], bitorder="little"
        ).reshape(-1, width)
        deltas[block_indices] = (
            np.packbits(bits, bitorder="little")
            .view(VALUE_DTYPE)
            .reshape(-1, BLOCK_SIZE)
        )
    exception_blocks, entry_offsets, high_byte_offsets, byte_mask = _exception_layout(
        headers, starts
    )
    high_bits = np.zeros(byte_mask.shape, np.uint8)
    high_bits[byte_mask] = data[high_byte_offsets]
    deltas[exception_blocks, data[entry_offsets]] |= (
        high_bits.view(VALUE_DTYPE).ravel() << headers["width"][exception_blocks]
    )
    return (deltas + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _spans(starts: np.ndarray, length: int) -> np.ndarray:
    return (starts[:, None] + np.arange(length)).ravel()


def _exception_offsets(headers: np.ndarray) -> np.ndarray:
    return HEADER_DTYPE.itemsize + BLOCK_SIZE // 8 * headers["width"].astype(np.int64)


def _group_by_bit_width(
    headers: np.ndarray, starts: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return (width, block indices, byte offsets of the low bits) for each nonzero bit width."""
    blocks_by_width = {
        width: np.flatnonzero(headers["width"] == width)
        for width in np.unique(headers["width"]).tolist()
    }
    return [
        (
            width,
            block_indices,
            _spans(
                starts[block_indices] + HEADER_DTYPE.itemsize, BLOCK_SIZE // 8 * width
            ),
        )
        for width, block_indices in blocks_by_width.items()
        if width
    ]


def _exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, entry offset, high-byte offsets and mask of stored bytes (out of four)."""
    exception_blocks, entry_indices = expand_lengths(headers["n_exceptions"])
    sizes = headers["high_bytes"][exception_blocks].astype(np.int64)
    entry_offsets = (starts + _exception_offsets(headers))[
        exception_blocks
    ] + entry_indices * (1 + sizes)
    byte_mask = np.arange(4) < sizes[:, None]
    return (
        exception_blocks,
        entry_offsets,
        (entry_offsets[:, None] + 1 + np.arange(4))[byte_mask],
        byte_mask,
    )
