"""Task-local ragged arrays, stored as a flat NumPy array of values and an array of row offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_A
    values ^= values >> 27
    values *= MIX_B
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_rows(
    values: np.ndarray,
    offsets: np.ndarray,
    row_indices: np.ndarray,
    group_offsets: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Gather the selected rows in order, returning their values and the value offsets of each group.

    ``group_offsets`` splits ``row_indices`` into groups, each of which becomes one output row.
    """
    starts = offsets[row_indices]
    lengths = offsets[1:][row_indices] - starts
    return (
        values[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[group_offsets],
    )


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row's values with ``ufunc``. Empty rows reduce to 0."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    result[nonempty_rows] = ufunc.reduceat(values, offsets[nonempty_rows])
    return result


def value_counts_per_row(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts and the row offsets. Values must be below 2**31."""
    packed_keys, counts = np.unique(
        row_indices.astype(np.int64) << 32 | values.astype(np.int64), return_counts=True
    )
    return (
        packed_keys.astype(np.int32),
        counts,
        np.searchsorted(packed_keys, np.arange(n_rows + 1) << 32),
    )


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and the new row offsets. Sorts the input rows in place."""
    for start, end in pairwise(offsets):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading one 8-byte word at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    salts = (lengths.astype(np.uint64) + np.uint64(seed << 32)) * GOLDEN
    hashes = mix64((words[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + salts)

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_words = (lengths[long_spans] - 1) // 8
    word_indices = concat_ranges(1, n_tail_words)
    positions = np.repeat(starts[long_spans], n_tail_words) + 8 * word_indices
    tail_words = (
        words[positions]
        & LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_tail_words) - positions, 8)
        ]
    )
    hashes[long_spans] += reduce_rows(
        np.add,
        mix64(mix64(tail_words) + word_indices.astype(np.uint64) * GOLDEN),
        lengths_to_offsets(n_tail_words),
    )
    return hashes


def flatten_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array. Null lists are treated as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
