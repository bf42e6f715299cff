"""NumPy views of Arrow batches, for operators that process bytes on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the lengths of contiguous segments, return each element's segment id and index within its segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def bounded_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Group segments into (start, stop) ranges of at most `max_size` elements; a larger segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `max_bytes` of `text` to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in bounded_ranges(lengths_to_offsets(sizes), max_bytes):
            yield batch.slice(start, stop - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array, the inverse of `flatten_bytes`; `offsets` are measured in elements of `data`."""
    bounds = (offsets * data.itemsize).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(
    texts: pa.Array, stem_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's offset into it.

    A word is a case-insensitive run of ASCII letters, digits and non-ASCII characters. Null text has no words.
    If `stem_bytes` is set, only that many leading bytes of each word are hashed.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.insert(data, np.concatenate([offsets, np.full(8, len(data))]), 0)
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    if stem_bytes:
        ends = np.minimum(ends, starts + stem_bytes)

    # Read words in 8-byte chunks; the shift discards any bytes past the end of the word.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    n_chunks = (ends - starts + 7) >> 3
    word_idx, chunk_idx = expand_lengths(n_chunks)
    chunk_starts = starts[word_idx] + 8 * chunk_idx
    excess_bytes = np.maximum(chunk_starts + 8 - ends[word_idx], 0).astype(np.uint64)
    hashes = mix64(
        mix64(uint64_view[chunk_starts] << (excess_bytes << 3))
        + chunk_idx.astype(np.uint64)
    )
    hash_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return np.diff(hash_sums[lengths_to_offsets(n_chunks)]), np.searchsorted(
        starts, offsets + np.arange(len(offsets))
    )
