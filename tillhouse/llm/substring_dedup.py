"""Remove substrings that already occur in an earlier document, using partitioned suffix arrays.

A *window* is the `min_bytes`-byte substring at a given offset of a document. Its *anchor* (a
minimizer) is the smallest hash among its substrings of about half that length. Equal windows have
equal anchors, and adjacent windows usually share one, so the suffixes of a corpus can be
partitioned by anchor while their text is shuffled in *segments* of many windows each:

1. Count the documents per anchor. A window whose anchor is in only one document cannot repeat.
2. Shuffle the segments of all other anchors into buckets by anchor.
3. Build each bucket's suffix array. In a run of equal windows, all but those of the earliest
   document are repeats.
4. Join the repeats back to their documents and remove them.

Hashes are only used for partitioning. Windows are always compared by their bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tillhouse.llm import arrays
from tillhouse.llm.shards import (
    SHARD_BYTES,
    Shards,
    assign_buckets,
    grade,
    lookup_grades,
)
from tillhouse.llm.suffix_sort import sort_suffixes
from tillhouse.llm.texts import Texts

# To limit skew, windows whose anchor is in more documents than this are bucketed by their own hash.
HOT_DOCUMENTS = 2**15
# Batch size for computing anchors. It also bounds the length of a segment.
WINDOWS_PER_BATCH = 2**15
BUCKETS_PER_SHARD = 2
# A bucket deduplicates its buffered segments each time it has received this many new ones.
PIECES_AT_ONCE = 2**18

# A segment holds `windows` windows from byte `start` of its shard. `settled` segments are known
# repeats within their shard and are shuffled without bytes. The rest are compressed together.
_SEGMENTS_SCHEMA = """bucket int, shard array<int>, doc_id array<bigint>, start array<int>,
    windows array<int>, settled array<boolean>, bytes binary"""
_REPEATS_SCHEMA = "shard int, start array<int>, windows array<int>"
_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint, n_removed bigint,
    spans array<struct<start: bigint, end: bigint>>, kept binary"""


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    hot_documents: int = HOT_DOCUMENTS,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller id.

    Returns each row's `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (byte offsets,
    end-exclusive) and the `kept` bytes. `kept` is binary because a span may end inside a multi-byte
    character. Windows are matched against the original input and never cross document boundaries.

    Null text is treated as empty, and text shorter than a window is unchanged. Repeats within a
    document, or between rows with the same id, are kept. Null ids sort last. Other columns are
    ignored, and empty input produces empty output. `shard_bytes` and `hot_documents` only affect
    how the work is partitioned, never the result.
    """
    if min_bytes < 8:
        raise ValueError("repeats must be 8 bytes long at least")
    shards = Shards(docs, shard_bytes)
    num_buckets = BUCKETS_PER_SHARD * shards.count

    def partition_segments(rows: pa.Table, grade_table: pa.Table) -> pa.Table:
        segments = _Shard(rows, min_bytes).shared_pieces(grade_table, hot_documents)
        bucket_ids = assign_buckets(segments["key"].to_numpy(), num_buckets)
        return _pack_segments(
            segments.drop_columns("key").append_column("bucket", [bucket_ids])
        )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for repeats in _find_bucket_repeats(batches, min_bytes):
            locations = repeats.select(["shard", "start", "windows"])
            yield from arrays.nest_by_key(locations, "shard").to_batches()

    grades_df = shards.key_grades(lambda rows: _Shard(rows, min_bytes).anchors())
    repeats_df = (
        shards.visit(grades_df, partition_segments, _SEGMENTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_repeats, _REPEATS_SCHEMA)
    )
    return shards.visit(
        repeats_df,
        lambda rows, repeats: _Shard(rows, min_bytes).without(repeats),
        _RESULT_SCHEMA,
    )


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each offset. `length` must be a multiple of 8."""
    block_hashes = arrays.sliding_uint64_view(data) * arrays.MIX_MULTIPLIERS[0]
    block_hashes ^= block_hashes >> 32
    num_windows = len(data) - length + 1
    hashes = block_hashes[:num_windows]
    for offset in range(8, length, 8):
        hashes = (
            hashes * arrays.GOLDEN_RATIO + block_hashes[offset : offset + num_windows]
        )
    return hashes


def _compute_window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute each window's anchor as a sliding minimum whose width doubles on each pass."""
    length = max(8, window_size // 16 * 8)
    min_hashes = _hash_windows(data, length)
    width = 1
    target_width = window_size - length + 1
    while width < target_width:
        step = min(width, target_width - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def _pack_segments(segments: pa.Table) -> pa.Table:
    """Pack segments into one row per bucket, compressing their bytes."""
    payloads = pc.if_else(segments["settled"], b"", segments["bytes"])
    rows = arrays.nest_by_key(
        segments.drop_columns("bytes").append_column("bytes", payloads), "bucket"
    )
    compress = zstandard.ZstdCompressor().compress
    compressed = pa.array(
        map(compress, pc.binary_join(rows["bytes"], b"").to_pylist()), pa.binary()
    )
    return rows.drop_columns("bytes").append_column("bytes", compressed)


def _unpack_segments(batch: pa.RecordBatch, window_size: int) -> pa.Table:
    """Unpack the output of `_pack_segments` into one row per segment."""
    segments = arrays.unnest_rows(batch.drop_columns("bytes"), "bucket")
    sizes = np.where(
        segments["settled"].to_numpy(),
        0,
        segments["windows"].to_numpy() + window_size - 1,
    )
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, batch["bytes"].to_pylist())
    )
    return segments.append_column(
        "bytes", arrays.to_binary_array(data, arrays.lengths_to_offsets(sizes))
    )


def _flag_duplicate_segments(segments: pa.Table) -> np.ndarray:
    """Flag segments that are exact duplicates of a segment in an earlier document."""
    codes = (
        arrays.to_contiguous_array(segments["bytes"])
        .dictionary_encode()
        .indices.to_numpy()
    )
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


class _Shard:
    """A shard's texts, concatenated in the same order on every pass."""

    def __init__(self, rows: pa.Table, window_size: int):
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._texts = Texts(self._rows["text"], ending=b"")
        self._window = window_size

    def _runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run of windows sharing an anchor."""
        data = self._texts.data
        bounds = self._texts.bounds
        overlap = self._window - 1
        # Windows that start between an even-indexed boundary and the next lie within one text.
        start_limits = np.maximum(bounds[:-1], bounds[1:] - overlap)
        boundaries = np.column_stack([bounds[:-1], start_limits]).ravel()
        runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for offset in range(0, len(data) - overlap, WINDOWS_PER_BATCH):
            anchors = _compute_window_anchors(
                data[offset : offset + WINDOWS_PER_BATCH + overlap], self._window
            )
            is_run_start = arrays.run_start_mask(anchors)
            low, high = np.searchsorted(boundaries, [offset, offset + len(anchors)])
            is_run_start[boundaries[low:high] - offset] = True
            starts = np.flatnonzero(is_run_start)
            windows = np.diff(starts, append=len(anchors))
            is_valid = np.searchsorted(boundaries, starts + offset, "right") % 2 == 1
            starts = starts[is_valid]
            runs.append(
                (starts + offset, windows[is_valid], arrays.mix64(anchors[starts]))
            )
        return tuple(map(np.concatenate, zip(*runs)))

    def anchors(self) -> np.ndarray:
        """Return the distinct anchors of each document."""
        starts, _, anchors = self._runs()
        return arrays.distinct_per_list(
            anchors, np.searchsorted(starts, self._texts.bounds)
        )[0]

    def shared_pieces(self, grade_table: pa.Table, hot_documents: int) -> pa.Table:
        """Return the segments that may contain repeats, each with its partition `key`."""
        starts, windows, anchors = self._runs()
        grades = lookup_grades(anchors, grade_table)
        is_hot = grades > grade(hot_documents)
        is_shared = (grades > 0) & ~is_hot
        hot_starts = arrays.concat_ranges(starts[is_hot], windows[is_hot])
        window_hashes = np.zeros(len(hot_starts), np.uint64)
        for offset in (*range(0, self._window - 8, 8), self._window - 8):
            window_hashes = arrays.mix64(
                window_hashes
                + arrays.sliding_uint64_view(self._texts.data)[hot_starts + offset]
            )
        segments = self._pieces(
            np.concatenate([starts[is_shared], hot_starts]),
            np.concatenate([windows[is_shared], np.ones_like(hot_starts)]),
        ).append_column("key", [np.concatenate([anchors[is_shared], window_hashes])])
        return segments.append_column("settled", [_flag_duplicate_segments(segments)])

    def _pieces(self, starts: np.ndarray, windows: np.ndarray) -> pa.Table:
        sizes = windows + self._window - 1
        data = [np.empty(0, np.uint8)] + [
            self._texts.data[arrays.concat_ranges(starts[chunk], sizes[chunk])]
            for chunk in arrays.chunk_slices(sizes, 8 * WINDOWS_PER_BATCH)
        ]
        doc_ids = self._rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return pa.table(
            {
                "shard": pa.repeat(self._rows["shard"][0], len(starts)),
                "doc_id": doc_ids[
                    np.searchsorted(self._texts.bounds, starts, "right") - 1
                ],
                "start": starts.astype(np.int32),
                "windows": windows.astype(np.int32),
                "bytes": arrays.to_binary_array(
                    np.concatenate(data), arrays.lengths_to_offsets(sizes)
                ),
            }
        )

    def without(self, repeats: pa.Table) -> pa.Table:
        """Return the shard's documents with all bytes covered by repeated windows removed."""
        data = self._texts.data
        bounds = self._texts.bounds
        repeats = arrays.unnest_rows(repeats, "shard").sort_by("start")
        starts = repeats["start"].to_numpy().astype(np.int64)
        ends = starts + repeats["windows"].to_numpy() + self._window - 1
        doc_indices = np.searchsorted(bounds, starts, "right") - 1
        is_span_start = arrays.run_start_mask(doc_indices)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        doc_indices = doc_indices[is_span_start]

        span_bounds = np.searchsorted(doc_indices, np.arange(len(bounds)))
        n_removed = arrays.segment_sums(ends - starts, span_bounds)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        spans = pa.StructArray.from_arrays(
            [starts - bounds[doc_indices], ends - bounds[doc_indices]], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "n_bytes": np.diff(bounds),
                "n_removed": n_removed,
                "spans": arrays.to_list_array(spans, span_bounds),
                "kept": arrays.to_binary_array(
                    kept_bytes, arrays.lengths_to_offsets(np.diff(bounds) - n_removed)
                ),
            }
        )


def _find_bucket_repeats(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.Table]:
    """Yield the repeats among a bucket's segments.

    A passage that is common across the corpus arrives once from every shard. These duplicates are
    emitted incrementally, so memory grows only with the number of distinct segments.
    """
    buffered, num_retained = [], 0
    for batch in batches:
        segments = _unpack_segments(batch, window_size)
        yield segments.filter(segments["settled"])
        buffered.append(segments.filter(pc.invert(segments["settled"])))
        if sum(map(len, buffered)) > num_retained + PIECES_AT_ONCE:
            segments = pa.concat_tables(buffered)
            is_duplicate = _flag_duplicate_segments(segments)
            yield segments.filter(is_duplicate)
            buffered = [segments.filter(~is_duplicate)]
            num_retained = np.count_nonzero(~is_duplicate)
    yield _find_repeats_by_suffix_array(pa.concat_tables(buffered), window_size)


def _find_repeats_by_suffix_array(segments: pa.Table, window_size: int) -> pa.Table:
    """Return the runs of windows that also occur in an earlier document."""
    texts = Texts(segments["bytes"], ending=b"")
    suffixes = arrays.concat_ranges(texts.bounds[:-1], segments["windows"].to_numpy())
    suffix_array, run_bounds = sort_suffixes(texts.data, suffixes, window_size)
    doc_ids = np.repeat(segments["doc_id"].to_numpy(), np.diff(texts.bounds))[
        suffix_array
    ]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, run_bounds[:-1]), np.diff(run_bounds)
    )
    repeat_positions = np.sort(suffix_array[doc_ids > min_doc_ids])

    repeat_bounds = arrays.run_offsets(
        repeat_positions - np.arange(len(repeat_positions))
    )
    starts = repeat_positions[repeat_bounds[:-1]]
    segment_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    shard_offsets = (
        segments["start"].to_numpy()[segment_indices]
        + starts
        - texts.bounds[segment_indices]
    )
    return pa.table(
        {
            "shard": segments["shard"].take(segment_indices),
            "start": shard_offsets.astype(np.int32),
            "windows": np.diff(repeat_bounds).astype(np.int32),
        }
    )
