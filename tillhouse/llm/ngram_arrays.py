"""Sorted n-gram count arrays and their compressed serialisation format.

N-grams are stored as matrix columns, with the language in the first row and word ids in the rest.
This allows ids of any size and avoids collisions. After sorting, n-grams that share a context are
contiguous, with at most one per word. Arrays are hash-partitioned by context, which co-locates
those n-grams and avoids skew from a dominant language.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard

from tillhouse.llm import arrays
from tillhouse.llm.shards import assign_buckets

BOUNDARY_ID = 0
MAX_ORDER = 3
ARRAY_SCHEMA = "n int, part int, grams binary, counts binary"
# Merge buffered partial counts above this many entries; each chunk adds CHUNK_ENTRIES of overhead.
MERGED_ENTRIES = 2**20
CHUNK_ENTRIES = 32


def _bits(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def narrow(ids: np.ndarray) -> np.ndarray:
    """Downcast ids to int32 if they fit, halving their memory use."""
    return ids.astype(np.int32) if _bits(ids) < 32 else ids


def of_words(
    words: np.ndarray, offsets: np.ndarray, languages: np.ndarray, n: int
) -> np.ndarray:
    """Build the n-gram ending at each word, left-padding each text with `BOUNDARY_ID`."""
    grams = np.empty((n + 1, len(words)), words.dtype)
    grams[0], grams[n] = np.repeat(languages, np.diff(offsets)), words
    for row in range(n - 1, 0, -1):
        grams[row, 1:] = grams[row + 1, :-1]
        grams[row, offsets[:-1]] = BOUNDARY_ID
    return grams


def _sort_keys(grams: np.ndarray) -> np.ndarray:
    """Encode n-grams as integer sort keys, using dense ranks where keys would exceed 63 bits."""
    keys = grams[0].astype(np.int64)
    for ids in grams[1:]:
        if _bits(keys) + _bits(ids) > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        if _bits(keys) + _bits(ids) > 63:
            ids = np.unique(ids, return_inverse=True)[1]
        keys <<= _bits(ids)
        keys |= ids
    return keys


def distinct(grams: np.ndarray, kind: str | None = None) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct n-grams, the argsort indices and the offsets of equal runs."""
    keys = _sort_keys(grams)
    order = np.argsort(keys, kind=kind)
    run_offsets = arrays.run_offsets(keys[order])
    return grams.take(order[run_offsets[:-1]], axis=1), order, run_offsets


def factorize_ngrams(grams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's zero-based dense rank, and one input index per distinct n-gram."""
    keys = _sort_keys(grams)
    index_bits = len(grams[0]).bit_length()
    if _bits(keys) + index_bits > 63:
        order = np.argsort(keys)
        keys = keys[order]
    else:
        # Packing each index into its key's low bits and sorting in place is faster than argsort.
        keys <<= index_bits
        keys |= np.arange(len(keys))
        keys.sort()
        order = keys & (1 << index_bits) - 1
        keys >>= index_bits
    is_run_start = arrays.run_start_mask(keys)
    codes = np.empty(len(keys), np.int32)
    codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return codes, order[is_run_start]


def context_start_mask(grams: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams whose context differs from the previous n-gram's."""
    return np.logical_or.reduce([arrays.run_start_mask(ids) for ids in grams[:-1]])


def group_by_partition(
    grams: np.ndarray, parts: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition by context and yield (partition id, n-gram indices) in partition order."""
    context_hashes = arrays.mix64(grams[0].astype(np.uint64))
    for ids in grams[1:-1]:
        context_hashes *= arrays.GOLDEN_RATIO
        context_hashes += ids.astype(np.uint64)
    partition_ids = assign_buckets(arrays.mix64(context_hashes), parts)
    order = np.argsort(partition_ids.astype(np.min_scalar_type(parts)), kind="stable")
    for start, end in pairwise(arrays.run_offsets(partition_ids[order]).tolist()):
        yield int(partition_ids[order[start]]), order[start:end]


def compress_arrays(*columns: np.ndarray) -> bytes:
    """Compress arrays of small non-negative integers, using one zstd frame per byte plane."""
    frames = []
    for values in columns:
        width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
        frames.append(bytes([width]))
        for byte_idx in range(width):
            frame = zstandard.compress(
                (values >> 8 * byte_idx).astype(np.uint8).tobytes(), 1
            )
            frames += [len(frame).to_bytes(4), frame]
    return b"".join(frames)


def decompress_arrays(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of `compress_arrays`."""
    columns, offset = [], 0
    while offset < len(packed):
        values = 0
        width = packed[offset]
        offset = offset + 1
        for byte_idx in range(width):
            end = offset + 4 + int.from_bytes(packed[offset : offset + 4])
            plane = np.frombuffer(
                zstandard.decompress(packed[offset + 4 : end]), np.uint8
            )
            values = values | plane.astype(np.int64) << 8 * byte_idx
            offset = end
        columns.append(values)
    return columns


def compress_ngrams(grams: np.ndarray) -> bytes:
    """Compress sorted distinct n-grams as a trie of group sizes and delta-encoded ids per level."""
    columns = []
    while len(grams) > 1:
        starts = np.flatnonzero(context_start_mask(grams))
        deltas = np.diff(grams[-1], prepend=0)
        deltas[starts] = grams[-1, starts]
        columns += [deltas, np.diff(starts, append=len(deltas))]
        grams = grams[:-1].take(starts, axis=1)
    return compress_arrays(*columns, grams[0])


def unpack_grams(packed: bytes) -> np.ndarray:
    """Decompress the output of `compress_ngrams`."""
    *columns, languages = decompress_arrays(packed)
    grams = narrow(languages)[np.newaxis]
    while columns:
        sizes, prefix_sums = columns.pop(), arrays.lengths_to_offsets(columns.pop())
        ids = prefix_sums[1:] - np.repeat(
            prefix_sums[arrays.lengths_to_offsets(sizes)[:-1]], sizes
        )
        grams = np.vstack([*(np.repeat(row, sizes) for row in grams), narrow(ids)])
    return grams


class Trie:
    """Binary-searchable trie of sorted distinct n-grams. Nodes are keyed by parent index and id."""

    def __init__(self, grams: np.ndarray):
        self._base = int(grams.max(initial=0)) + 2
        self._levels = []
        nodes = np.int64(0)
        for ids in grams:
            keys = nodes * self._base + ids
            is_run_start = arrays.run_start_mask(keys)
            self._levels.append(keys[is_run_start])
            nodes = np.cumsum(is_run_start) - 1

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each n-gram's context index and its own index. Each is -1 if not found."""
        contexts = nodes = np.int64(0)
        for keys, ids in zip(self._levels, grams):
            # Clamp out-of-range ids to a sentinel id that no node uses.
            lookup_keys = nodes * self._base + np.minimum(ids, np.int64(self._base - 1))
            contexts = nodes
            nodes = arrays.find(keys, lookup_keys)
        return contexts, nodes


class NgramArray(NamedTuple):
    """Sorted n-grams and their counts for order `n` and partition `part`."""

    n: int
    part: int
    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Self]:
        """Deserialise one array from each `ARRAY_SCHEMA` row."""
        for batch in batches:
            for n, part, grams, counts in zip(
                *(batch[name].to_pylist() for name in cls._fields)
            ):
                yield cls(n, part, unpack_grams(grams), *decompress_arrays(counts))

    @classmethod
    def merged(cls, chunks: Sequence[Self]) -> Self:
        """Merge arrays of the same order and partition, summing the counts of equal n-grams."""
        grams, order, run_offsets = distinct(
            np.hstack([chunk.grams for chunk in chunks]), "stable"
        )
        counts = arrays.segment_sums(
            np.concatenate([chunk.counts for chunk in chunks])[order], run_offsets
        )
        return cls(chunks[0].n, chunks[0].part, grams, counts)

    def row(self) -> pa.RecordBatch:
        """Serialise the array as a single `ARRAY_SCHEMA` row."""
        key_columns = (pa.array([value], pa.int32()) for value in (self.n, self.part))
        packed = (
            pa.array([blob])
            for blob in (compress_ngrams(self.grams), compress_arrays(self.counts))
        )
        return pa.record_batch([*key_columns, *packed], list(self._fields))


def count(grams: np.ndarray, n: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts, one row per partition."""
    grams, _, run_offsets = distinct(grams)
    counts = np.diff(run_offsets)
    for part, indices in group_by_partition(grams, parts):
        yield NgramArray(n, part, grams.take(indices, axis=1), counts[indices]).row()


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one array's partial counts incrementally, so memory scales with distinct n-grams."""
    buffer, pending_entries = [], 0
    for chunk in NgramArray.read(batches):
        buffer.append(chunk)
        pending_entries += len(chunk.counts) + CHUNK_ENTRIES
        if pending_entries > MERGED_ENTRIES:
            buffer = [NgramArray.merged(buffer)]
            pending_entries = 0
    yield NgramArray.merged(buffer).row()
