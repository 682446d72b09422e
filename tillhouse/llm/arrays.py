"""Ragged arrays for work inside tasks: many short lists held as one flat array and its bounds.

List `i` is `flat[bounds[i]:bounds[i + 1]]`, as in Arrow.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """A view of the 64-bit number that starts at each byte but the last seven."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive lists of these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of `range(start, start + length)`, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list, 0 for an empty one."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(bounds))
    totals[filled] = np.add.reduceat(values, bounds[filled], dtype=totals.dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it; true for the first."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def distinct_per_list(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each list sorted and without repeats, and the new bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    kept = run_start_mask(values)
    kept[bounds[bounds < len(values)]] = True
    return values[kept], lengths_to_offsets(segment_sums(kept, bounds))


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, places, -1)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices that exceed `limit` in size by one item at most."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as a single array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of the bytes between the bounds."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in an Arrow column of lists, and their bounds. A null list is empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def nest_by_key(rows: pa.Table, key: str) -> pa.Table:
    """One row per value of `key`, with every other column as a list.

    A shuffle moves such rows far faster than it would move their elements one by one.
    """
    rows = rows.sort_by(key)
    bounds = run_offsets(rows[key].to_numpy())
    others = {
        name: to_list_array(to_contiguous_array(rows[name]), bounds)
        for name in rows.column_names
    }
    return pa.table({**others, key: rows[key].take(bounds[:-1])})


def unnest_rows(rows: pa.Table | pa.RecordBatch, key: str) -> pa.Table:
    """The elements of `nested` rows, without their key."""
    names = [name for name in rows.column_names if name != key]
    return pa.table({name: pc.list_flatten(rows[name]) for name in names})
