"""NumPy helpers for variable-length segments stored in a single flat array.

``offsets`` always holds the start index of each segment, followed by the end of the last one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, in ascending value order, and each element's dense rank.

    Values must be non-negative.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)) << index_bits < 2**64:
        # Packing the index into the low bits and sorting is several times faster than argsort.
        sorted_values = values.astype(np.uint64) << index_bits
        sorted_values |= np.arange(len(values), dtype=np.uint64)
        sorted_values.sort()
        order = (sorted_values & (2**index_bits - 1)).view(np.int64)
        sorted_values >>= index_bits
    else:
        order = np.argsort(values)
        sorted_values = values[order]
    is_run_start = np.zeros(len(values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(is_run_start, out=sorted_values.view(np.int64))
    is_run_start[:1] = True
    return order.compress(is_run_start), ranks


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``.

    An element that exceeds the limit gets its own slice.
    """
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(totals, totals[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine uint64 columns into one hash per row. Column order affects the result."""
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes *= _STEP
        hashes += column
    return mix64(hashes)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of ``width`` values."""
    n_windows = max(len(values) - width + 1, 0)
    return combine_hashes(
        *(values[shift : shift + n_windows] for shift in range(width))
    )


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of windows that do not cross a segment boundary."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each byte span, in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(blocks + remaining.astype(np.uint64) * _STEP)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_extra)
    shift = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    extra_hashes = hash_blocks(starts[span] + shift, lengths[span] - shift)
    hashes[long_spans] += segment_sums(
        extra_hashes, lengths_to_offsets(n_extra), np.uint64
    )
    return hashes


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of an Arrow string or binary array, and its offsets."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    raw_offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = raw_offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each Arrow string."""
    data, offsets = string_bytes(strings)
    return span_hashes(data, offsets[:-1], np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(values: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within ``values.flatten()``."""
    return lengths_to_offsets(values.value_lengths().to_numpy())


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
