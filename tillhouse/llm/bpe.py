"""Byte-level BPE: encode text to token ids using a rank file, and decode them back.

Encoding is vectorised across words. Each task collects the distinct words in its partition and
applies the merges to all of them together, in training order: an inverted index maps each token
pair to its positions, pairs are merged in rank order, and only pairs adjacent to a merge are
reindexed. No shuffle is needed, and the result does not depend on how the corpus is partitioned.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.memory import release_memory
from tillhouse.llm.texts import Texts, iter_blocks, iter_text_slices

# Pre-tokenisation pattern that splits text into words for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points of letters and numbers added after Unicode 16. The `regex` package recognises them,
# but tiktoken 0.14 does not and splits them as symbols.
NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# Bytes of text to encode per batch.
ENCODE_BATCH_BYTES = 8 * 2**20
# Batch sizes for indexing token pairs and for decoding token ids.
INDEXED_PAIRS = 2**18
DECODE_BATCH_IDS = 2**19

_NONE = -1
_WORD_LIST_TYPE = pa.list_(pa.binary())
_NEWER_CODE_POINT_PATTERN = "[{}]".format(
    regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", NEWER_CODE_POINTS)
)


class Vocabulary:
    """Tokens and their ranks, which double as ids. A pair merges if its concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = left * self.size + right
        self._merged = np.append(merged, _NONE).astype(np.int32)

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Load a `.tiktoken` rank file from `folder`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        entries = (line.split() for line in path.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot merge."""
        return self._merged[
            arrays.find(self._pairs, left.astype(np.int64) * self.size + right)
        ]


class _BpeMerger:
    """Apply BPE merges to words stored as linked lists of tokens.

    A position identifies the pair formed by the token at that position and the next one.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        texts = Texts(words, ending=b"")
        self._vocabulary = vocabulary
        self._bounds = texts.bounds
        self._tokens = vocabulary.byte_ids[texts.data]
        self._next = np.arange(1, len(texts.data) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._next[texts.bounds[1:] - 1] = self._previous[texts.bounds[:-1]] = _NONE
        # A word in the vocabulary maps directly to its token, even if merges would not produce it.
        whole_word_ids = (
            pc.index_in(words, vocabulary.tokens).fill_null(_NONE).to_numpy()
        )
        starts = texts.bounds[:-1][whole_word_ids >= 0]
        lengths = np.diff(texts.bounds)[whole_word_ids >= 0]
        matched_positions = arrays.concat_ranges(starts, lengths)
        self._tokens[matched_positions] = self._next[matched_positions] = _NONE
        self._tokens[starts] = whole_word_ids[whole_word_ids >= 0]

        # The index uses lazy deletion: an entry is valid only while it matches `_pair_ranks`.
        self._pair_ranks = np.full(len(texts.data), _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for start in range(0, len(texts.data), INDEXED_PAIRS):
            has_next = self._next[start : start + INDEXED_PAIRS] >= 0
            self._index(np.flatnonzero(has_next).astype(np.int32) + start)

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[self._pair_ranks[positions] == rank]
            if len(positions):
                self._merge(rank, self._ready(rank, np.sort(positions)))
        has_token = self._tokens >= 0
        return arrays.to_list_array(
            self._tokens[has_token],
            arrays.lengths_to_offsets(arrays.segment_sums(has_token, self._bounds)),
        )

    def _index(self, positions: np.ndarray) -> None:
        left = self._tokens[positions]
        right = self._tokens[self._next[positions]]
        self._pair_ranks[positions] = ranks = self._vocabulary.merged(left, right)
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        offsets = arrays.run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank in self._positions:
                self._positions[rank].append(positions[start:end])
            elif rank != _NONE:
                self._positions[rank] = [positions[start:end]]
                heapq.heappush(self._due, rank)

    def _ready(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions where a batched merge matches sequential left-to-right merging."""
        overlaps = np.append(False, self._next[positions[:-1]] == positions[1:])
        if overlaps.any():
            # In a run such as `aaaaa`, every other pair merges.
            indices = np.arange(len(positions))
            run_starts = np.maximum.accumulate(np.where(overlaps, 0, indices))
            candidates = positions[(indices - run_starts) % 2 == 0]
        else:
            candidates = positions
        word_ends = self._bounds[np.searchsorted(self._bounds, candidates, "right")]
        not_last_in_word = np.flatnonzero(word_ends[:-1] == word_ends[1:])
        if not len(not_last_in_word):
            return candidates
        # If a merge creates a lower-rank pair, defer the remaining merges in the same word.
        blockers = not_last_in_word[
            self._makes_lower_rank(rank, candidates)[not_last_in_word]
        ]
        if not len(blockers):
            return candidates
        prev_blocker = np.searchsorted(candidates[blockers], positions) - 1
        is_deferred = (prev_blocker >= 0) & (
            positions < word_ends[blockers][prev_blocker]
        )
        self._index(positions[is_deferred])
        return np.intersect1d(candidates, positions[~is_deferred])

    def _makes_lower_rank(self, rank: int, positions: np.ndarray) -> np.ndarray:
        prev_positions = self._previous[positions]
        next_positions = self._next[self._next[positions]]
        merged_ids = np.full(len(positions), rank)
        follows_merge = np.append(False, next_positions[:-1] == positions[1:])
        left_ids = np.where(follows_merge, rank, self._tokens[prev_positions])
        left_ranks = self._vocabulary.merged(left_ids, merged_ids)
        right_ranks = self._vocabulary.merged(merged_ids, self._tokens[next_positions])
        return ((prev_positions >= 0) & (left_ranks >= 0) & (left_ranks < rank)) | (
            (next_positions >= 0) & (right_ranks >= 0) & (right_ranks < rank)
        )

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._tokens[positions], self._next[positions] = rank, next_positions
        self._tokens[right_positions] = self._pair_ranks[right_positions] = (
            self._pair_ranks[positions]
        ) = _NONE
        positions_with_next = positions[next_positions >= 0]
        self._previous[next_positions[next_positions >= 0]] = positions_with_next
        prev_positions = self._previous[positions]
        # Adjacent merges share one new pair, so index it only once.
        prev_positions[1:][prev_positions[1:] == positions[:-1]] = _NONE
        self._index(
            np.concatenate([prev_positions[prev_positions >= 0], positions_with_next])
        )


def _pretokenize(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Split each text into matches of `pattern`, treating `NEWER_CODE_POINTS` as symbols."""
    texts = texts.fill_null("")
    splitter = regex.compile(pattern)
    words = []
    for text, needs_masking in zip(
        texts, pc.match_substring_regex(texts, _NEWER_CODE_POINT_PATTERN).to_pylist()
    ):
        original = text.as_py()
        if needs_masking:
            masked = pc.replace_substring_regex(
                text, _NEWER_CODE_POINT_PATTERN, "\N{REPLACEMENT CHARACTER}"
            ).as_py()
            words.append(
                [
                    original[match.start() : match.end()]
                    for match in splitter.finditer(masked)
                ]
            )
        else:
            words.append(splitter.findall(original))
    return pa.array(words, _WORD_LIST_TYPE)


def encode_batches(
    texts: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Apply the merges once across all texts, then yield each row slice with its token ids."""
    row_slices = list(iter_text_slices(texts))
    word_offsets = []
    dict_arrays = []
    for row_slice in row_slices:
        words = _pretokenize(texts[row_slice], vocabulary.pattern)
        word_offsets.append(words.offsets)
        dict_arrays.append(words.values.dictionary_encode())
    dict_arrays = pa.chunked_array(dict_arrays).unify_dictionaries().chunks
    release_memory()
    word_token_ids = _BpeMerger(vocabulary, dict_arrays[0].dictionary).run()
    release_memory()
    for row_slice, offsets, words in zip(
        row_slices, word_offsets, dict_arrays, strict=True
    ):
        ids = word_token_ids.take(words.indices)
        yield row_slice, pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
    replay_bytes: int = ENCODE_BATCH_BYTES,
) -> DataFrame:
    """Tokenise each document and return its `doc_id`, `n_tokens` and token `ids`.

    With `packed`, the ids are serialised as little-endian 32-bit integers, the binary format used
    in training files. With `round_trip`, the same task also decodes them into a binary `decoded`
    column, which uses far less memory than calling `decode` afterwards.

    Special tokens are treated as ordinary text. Among equal pairs in a word, the leftmost merges
    first. Null or empty text produces no ids, and long text is not truncated. Null document ids
    and duplicate rows are preserved. Other columns are ignored, and empty input gives empty output.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, replay_bytes):
            for row_slice, ids in encode_batches(block["text"], vocabulary):
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"][row_slice],
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "ids": _pack_token_ids(ids) if packed else ids,
                        **(
                            {"decoded": decode_token_ids(ids, vocabulary)}
                            if round_trip
                            else {}
                        ),
                    }
                )

    schema = (
        f"doc_id bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    )
    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts_df.mapInArrow(
        encode_partition, schema + (", decoded binary" if round_trip else "")
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    flat_ids, offsets = arrays.flatten_lists(ids)
    return arrays.to_binary_array(flat_ids.astype("<u4").tobytes(), 4 * offsets)


def decode_token_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to bytes, or to null if it is null or has an unknown id."""
    chunks = [pa.array([], pa.binary())]
    for row_slice in arrays.chunk_slices(
        pc.list_value_length(ids).fill_null(0).to_numpy(), DECODE_BATCH_IDS
    ):
        flat_ids, offsets = arrays.flatten_lists(ids[row_slice])
        in_range = (flat_ids >= 0) & (flat_ids < vocabulary.size)
        tokens = vocabulary.tokens.take(
            pa.array(np.where(in_range, flat_ids, 0).astype(int), mask=~in_range)
        )
        decoded = pc.binary_join(arrays.to_list_array(tokens, offsets), b"")
        chunks.append(pc.if_else(ids[row_slice].is_null(), None, decoded))
    return pa.concat_arrays(chunks)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to bytes; a null array or an unknown id gives null."""

    @F.arrow_udf("binary")
    def decode_batch(column: pa.Array) -> pa.Array:
        return decode_token_ids(column, vocabulary)

    return decode_batch(ids)
