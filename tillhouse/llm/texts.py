"""Vectorised bytes, words and word n-grams for text batches, without a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.memory import release_memory

# Bytes of text processed at once, small enough for the derived arrays to stay in the CPU cache.
CHUNK_BYTES = 2**20
# Memory overhead per row, counted so that chunks of short texts are also bounded in size.
ROW_BYTES = 32

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"

# Translation tables applied before tokenising. Any byte mapped to a space is a word delimiter.
VERBATIM = bytes(SPACE if byte in WHITESPACE else byte for byte in range(256))
LOWER_CASE = VERBATIM.lower()
LETTERS_AND_DIGITS = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in LOWER_CASE
)

# `LEADING_BYTE_MASKS[n]` keeps the first n bytes of a little-endian integer.
LEADING_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of a text column of about `chunk_bytes` bytes each, never splitting a text."""
    return arrays.chunk_slices(
        pc.binary_length(column).fill_null(0).to_numpy() + ROW_BYTES, chunk_bytes
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most about `chunk_bytes` bytes of `text` each."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in iter_text_slices(batch["text"], chunk_bytes)
        )
    release_memory()


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split or coalesce batches of any size into blocks of about `block_bytes` bytes."""
    buffered, buffered_bytes = [], 0
    for chunk in iter_chunks(batches, min(block_bytes, CHUNK_BYTES)):
        buffered.append(chunk)
        buffered_bytes += chunk.nbytes + ROW_BYTES * len(chunk)
        if buffered_bytes >= block_bytes:
            block = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield block
            release_memory()
    if buffered:
        block, buffered = pa.concat_batches(buffered), []
        yield block
        release_memory()


class TextFunction(NamedTuple):
    """A function from texts to values of the SQL type `result`, applied in bounded-size chunks."""

    compute: Callable[[pa.Array], pa.Array]
    result: str

    def of(self, texts: pa.Array) -> pa.Array:
        """Apply the function directly to an Arrow array of texts inside a task."""
        return pa.concat_arrays(
            [self.compute(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    def __call__(self, text: Column | str) -> Column:
        @F.arrow_udf(self.result)
        def apply_to_texts(texts: pa.Array) -> pa.Array:
            values = self.of(texts)
            release_memory()
            return values

        return apply_to_texts(text)


class Texts:
    """Texts as one array of UTF-8 bytes, each followed by `ending`. Nulls are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, ending: bytes = b"\n"):
        filled = arrays.to_contiguous_array(column).cast(pa.binary()).fill_null(b"")
        terminated = pc.binary_join_element_wise(filled, b"", ending)
        self.bounds = arrays.lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(terminated.buffers()[2] or b"", np.uint8)[
            : self.bounds[-1]
        ]


class Words:
    """The start offsets, byte lengths and 64-bit hashes of the words in all texts."""

    def __init__(self, texts: Texts, translation_table: bytes = VERBATIM):
        padded = np.frombuffer(
            b" " + texts.data.tobytes().translate(translation_table) + b" " * 8,
            np.uint8,
        )
        is_word_byte = padded != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

        uint64_view = arrays.sliding_uint64_view(padded[1:])
        self.heads = (
            uint64_view[self.starts] & LEADING_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        self.hashes = arrays.mix64(
            self.heads + self.lengths.view(np.uint64) * arrays.GOLDEN_RATIO
        )
        self._hash_tails(uint64_view)

    def _hash_tails(self, uint64_view: np.ndarray) -> None:
        """Mix the remaining 8-byte blocks of words longer than 8 bytes into their hashes."""
        long_words = np.flatnonzero(self.lengths > 8)
        block_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, block_counts)
        offsets = 8 * arrays.concat_ranges(np.ones_like(block_counts), block_counts)
        remaining = self.lengths[word_indices] - offsets
        values = (
            uint64_view[self.starts[word_indices] + offsets]
            & LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        salted = values + remaining.view(np.uint64) * arrays.GOLDEN_RATIO
        np.add.at(self.hashes, word_indices, arrays.mix64(arrays.mix64(salted)))
        self.hashes[long_words] = arrays.mix64(self.hashes[long_words])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles in order, and their bounds per text.

        A text with fewer than `width` words forms a single shingle. A text with no words has none.
        """
        starts = self.bounds + (width - 1) * np.arange(len(self.bounds))
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[arrays.concat_ranges(starts[:-1], self.counts)] = self.hashes
        window_hashes = padded[: starts[-1]]
        for shift in range(1, width):
            window_hashes = (
                window_hashes * arrays.GOLDEN_RATIO + padded[shift : shift + starts[-1]]
            )
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return arrays.mix64(
            window_hashes[arrays.concat_ranges(starts[:-1], counts)]
        ), arrays.lengths_to_offsets(counts)


def flag_duplicate_hashes(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: hashes seen earlier in their list, and hashes it contains more than once."""
    salted = hashes + arrays.mix64(arrays.parent_indices(bounds).view(np.uint64))
    order = np.argsort(salted)
    run_bounds = arrays.run_offsets(salted[order])
    has_duplicates = np.empty(len(hashes), bool)
    has_duplicates[order] = np.repeat(np.diff(run_bounds) > 1, np.diff(run_bounds))
    seen_before = has_duplicates.copy()
    seen_before[np.minimum.reduceat(order, run_bounds[:-1])] = False
    return seen_before, has_duplicates


class Lines:
    """The lines of all texts, split at line feeds. An empty text is one empty line."""

    def __init__(self, texts: Texts, words: Words):
        self.byte_bounds = np.append(0, np.flatnonzero(texts.data == ord("\n")) + 1)
        self.word_bounds = np.searchsorted(words.starts, self.byte_bounds)
        self.bounds = np.searchsorted(self.byte_bounds, texts.bounds)
        self._data = texts.data

    def repeated(self) -> np.ndarray:
        """Flag lines that contain a word and duplicate an earlier line of the same text."""
        lines = arrays.to_binary_array(self._data, self.byte_bounds)
        codes = lines.dictionary_encode().indices.to_numpy().astype(np.uint64)
        seen_before, _ = flag_duplicate_hashes(codes, self.bounds)
        return seen_before & (np.diff(self.word_bounds) > 0)
