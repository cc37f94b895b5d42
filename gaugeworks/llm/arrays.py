"""Conversions between Arrow columns and flat NumPy arrays, plus vectorized array helpers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values using SplitMix64."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed = (mixed ^ mixed >> 30) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ mixed >> 27) * _MIX_MULTIPLIERS[1]
    return mixed ^ mixed >> 31


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's concatenated bytes and value offsets. Nulls are treated as empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset through `len(data)`, zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(keys))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > ends[:-1]
    return starts[is_first], ends[np.roll(is_first, -1)]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds `limit` by at most one item."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def pack(
    key_column: str, keys: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Build one row per key, packing each column's entries in order into a single binary value.

    Shuffling packed rows costs a few bytes per entry, compared with dozens for unpacked rows.
    """
    order = np.argsort(keys, kind="stable")
    starts, lengths = find_runs(keys[order])
    offsets = lengths_to_offsets(lengths)
    packed = {
        column: to_binary_array(values[order], offsets)
        for column, values in columns.items()
    }
    return {key_column: pa.array(keys[order[starts]].astype(np.int64)), **packed}


def unpack(table: pa.Table, column: str, dtype: np.dtype | type | str) -> np.ndarray:
    """Unpack all rows of a packed column into one flat array."""
    return flatten_bytes(table[column])[0].view(dtype)
