"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a binary or string array that has no nulls."""
    _, offset_buffer, data_buffer = values.buffers()
    is_large = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32, count)[
        values.offset :
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand sequence lengths into each element's sequence index and position in that sequence."""
    sequence_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        sequence_ids,
        np.arange(len(sequence_ids)) - counts_to_offsets(counts)[sequence_ids],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def singleton_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that occur exactly once."""
    order = np.lexsort(columns)
    is_run_start = run_start_mask(*(column[order] for column in columns))
    is_singleton = np.empty(len(order), bool)
    is_singleton[order] = is_run_start & np.roll(is_run_start, -1)
    return is_singleton


def occurrence_numbers(*columns: np.ndarray) -> np.ndarray:
    """Return the number of identical rows that precede each row."""
    order = np.lexsort(columns)
    rank = np.arange(len(columns[0]))
    is_run_start = run_start_mask(*(column[order] for column in columns))
    occurrences = np.empty_like(rank)
    occurrences[order] = rank - np.maximum.accumulate(rank * is_run_start)
    return occurrences


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from ``fields``. The first field determines its length."""
    result = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        result[name] = fields[name]
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each slice of ``data``. Slices must be non-empty."""
    chunks = sliding_uint64(data)
    lengths = ends - starts

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_slices] - 1) // 8
    slice_ids, chunk_ids = expand_counts(tail_chunk_counts)
    consumed = 8 * (chunk_ids + 1)
    tail_hashes = hash_chunks(
        starts[long_slices][slice_ids] + consumed,
        lengths[long_slices][slice_ids] - consumed,
    )
    hashes[long_slices] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes
