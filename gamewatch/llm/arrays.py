"""Vectorized NumPy and Arrow helpers for processing batches of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target size of a slice of texts, chosen so its temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Per-row overhead counted toward the slice size, which bounds the row count for very short texts.
_ROW_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``slice_bytes`` over ``texts``, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    for start, num_rows in zip(
        *runs(sizes_to_offsets(sizes)[:-1] // slice_bytes), strict=True
    ):
        yield slice(start, start + num_rows)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``texts`` as one UTF-8 byte buffer and its offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    block_counts = (sizes + 7) >> 3
    block_offsets = sizes_to_offsets(block_counts)
    byte_offsets = concat_ranges(0, block_counts) << 3
    blocks = uint64_windows(data)[np.repeat(starts, block_counts) + byte_offsets]
    blocks[block_offsets[1:] - 1] <<= ((-sizes & 7) << 3).astype(np.uint64)
    block_hashes = mix64(blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA)
    return mix64(segment_sums(block_hashes, block_offsets) + sizes.astype(np.uint64))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` modulo 2**64. Empty segments sum to 0."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def sliding_reduce(ufunc: np.ufunc, values: np.ndarray, window_size: int) -> np.ndarray:
    """Apply ``np.minimum`` or ``np.maximum`` over each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size += step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return the new starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted spans from ``to_byte_buffer`` output. Each span must lie within one text."""
    sizes = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    remaining_bytes = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    offset_shifts = sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(remaining_bytes, offsets - offset_shifts).cast(pa.binary())


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the bytes of each span as an Arrow binary array."""
    raw_bytes = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([raw_bytes[start:end] for start, end in spans], pa.binary())


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's parent row index and the elements."""
    return (
        sizes_to_parent_indices(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )
