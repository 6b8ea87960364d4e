"""NumPy helpers for ragged arrays stored as flat values plus offsets, the Arrow layout for strings and lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all spans."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, modulo 2 ** 64."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def flag_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def sorted_unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values and their offsets. Sorts the segments of `values` in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    keep_mask = flag_group_starts(values)
    keep_mask[offsets[offsets < len(values)]] = True
    return values[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def unpack_binary_array(
    array: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's data as `dtype` values and zero-based offsets. Nulls are treated as empty."""
    array = array.cast(pa.large_binary())
    if array.null_count:
        array = array.fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Wrap the segments in a large binary or large string array that shares memory with `values`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def iter_chunk_ranges(
    offsets: np.ndarray, max_values: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of whole segments with at most `max_values` values. An oversized segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def find_word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of true values within each segment. Return their starts, lengths and per-segment offsets."""
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    last_indices = np.flatnonzero(in_word & ~is_continuation[1:])
    return starts, last_indices + 1 - starts, np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each segment of uint64 values. Empty segments hash to 0."""
    positions = span_indices(
        np.ones(len(offsets) - 1, np.int64), np.diff(offsets)
    ).view(np.uint64)
    return segment_sums(mix64(values + positions * GOLDEN_RATIO), offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, read in 8-byte blocks. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data), "<u8", padded, strides=1)
    counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(counts)
    positions = span_indices(np.zeros_like(starts), counts)
    blocks = sliding_view[np.repeat(starts, counts) + 8 * positions]
    blocks[offsets[1:] - 1] &= _BYTE_MASKS[lengths - 8 * (counts - 1)]
    return mix64(
        segment_sums(mix64(blocks + positions.view(np.uint64) * GOLDEN_RATIO), offsets)
        + lengths.view(np.uint64)
    )
