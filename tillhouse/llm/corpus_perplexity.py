"""Compute per-document perplexity under a Kneser-Ney model of the same corpus, with low disk usage.

The results match `KneserNeyModel.fit(docs).score(docs)`: every recurring word has an id and every
n-gram is counted. Because a block of documents contributes exactly the n-grams it needs to look up,
one shuffle per order handles both counting and lookup. Blocks emit sorted n-gram arrays with
partial counts, Spark partitions them by a hash of the full n-gram, and the aggregated counts are
returned to the blocks. Frequent contexts and languages therefore cause no partition skew.

Lower orders use continuation counts, which count *distinct* n-grams of the next higher order. To
avoid double counting, each n-gram is *owned* by one of the blocks that contain it, and only that
block adds it to the counts of its context and suffix.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillhouse.functions.sql import quoted
from tillhouse.llm import arrays
from tillhouse.llm.block_store import (
    CHUNK_SCHEMA,
    BlockStore,
    to_chunk_table,
    block_store,
)
from tillhouse.llm.kneser_ney import BLOCK_BYTES, estimate_discounts
from tillhouse.llm.memory import release_memory
from tillhouse.llm.ngram_arrays import (
    BOUNDARY_ID,
    MAX_ORDER,
    narrow,
    factorize_ngrams,
    compress_arrays,
    compress_ngrams,
    decompress_arrays,
    unpack_grams,
)
from tillhouse.llm.shards import assign_buckets
from tillhouse.llm.texts import ROW_BYTES, TextFunction, iter_blocks
from tillhouse.llm.word_ids import (
    FIRST_WORD,
    MIN_WORD_COUNT,
    UNKNOWN,
    encode_block,
    get_distinct_languages,
)
from tillhouse.scratch import released_shuffles, materialize

# Maximum number of passes per n-gram order. Each pass releases its shuffle files before the next.
TURNS = 3
# There are far fewer unigrams than longer n-grams, so their partition count is divided by this.
NGRAMS_PER_WORD = 4
# Discounts are estimated from counts below this cap.
MANY = 5

_HISTOGRAM_SCHEMA = (
    "n bigint, language bigint, times bigint, entries bigint, total bigint"
)


def _serialize_payload(keys: bytes, *values: np.ndarray) -> bytes:
    return len(keys).to_bytes(4) + keys + compress_arrays(*values)


def _deserialize_payload(data: bytes) -> tuple[bytes, list[np.ndarray]]:
    keys_end = 4 + int.from_bytes(data[:4])
    return data[4:keys_end], [*map(narrow, decompress_arrays(data[keys_end:]))]


def _group_by_partition(partition_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct partition id, in ascending order, with the indices of its entries."""
    sort_order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    for start, end in pairwise(arrays.run_offsets(partition_ids[sort_order]).tolist()):
        yield int(partition_ids[sort_order[start]]), sort_order[start:end]


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return narrow(np.bincount(indices, values, size).astype(np.int64))


def _build_histogram_chunk(
    n: int, partition_id: int, languages: np.ndarray, counts: np.ndarray
) -> tuple:
    """Build a chunk with a partition's number of entries and their total, by language and count."""
    bins = languages * (MANY + 1) + np.minimum(counts, MANY)
    bin_sizes = np.bincount(bins)
    nonempty = np.flatnonzero(bin_sizes)
    histogram = (
        *divmod(nonempty, MANY + 1),
        bin_sizes[nonempty],
        _sum_by_index(bins, counts, 0)[nonempty],
    )
    return (
        partition_id,
        partition_id,
        compress_arrays(np.full(len(nonempty), n), *histogram),
        "tally",
    )


def _assign_word_ids(chunks: pa.Table) -> pa.Table:
    """Assign globally unique ids to a partition's recurring words, most frequent first."""
    keys, values = zip(*map(_deserialize_payload, chunks["data"].to_pylist()))
    offsets = arrays.lengths_to_offsets([len(counts) for _, counts in values])
    language, counts = map(np.concatenate, zip(*values))
    keys = np.frombuffer(b"".join(keys), np.uint64)
    _, unique_indices, codes = np.unique(keys, return_index=True, return_inverse=True)
    language, counts = language[unique_indices], _sum_by_index(
        codes, counts, len(unique_indices)
    )
    sort_order = np.lexsort((-counts, language))
    ranks = np.empty(len(sort_order), np.int64)
    ranks[sort_order] = np.arange(len(sort_order)) - np.searchsorted(
        language[sort_order], language[sort_order]
    )
    partition_id, num_partitions = (
        chunks[name][0].as_py() for name in ("part", "parts")
    )
    ids = np.where(
        counts >= MIN_WORD_COUNT,
        FIRST_WORD + ranks * num_partitions + partition_id,
        UNKNOWN,
    )[codes]
    block_ranges = zip(chunks["block"].to_pylist(), pairwise(offsets))
    replies = [
        (block, partition_id, compress_arrays(ids[start:end]), "ids")
        for block, (start, end) in block_ranges
    ]
    return to_chunk_table(
        [*replies, _build_histogram_chunk(0, partition_id, language, counts)]
    )


def _aggregate_partition_counts(n: int, chunks: pa.Table) -> pa.Table:
    """Return aggregated n-gram counts for each block. The first array's low bit flags the owner."""
    ngrams, values = zip(*map(_deserialize_payload, chunks["data"].to_pylist()))
    offsets = arrays.lengths_to_offsets([len(columns[0]) for columns in values])
    ngrams = np.hstack([*map(unpack_grams, ngrams)])
    codes, unique_indices = factorize_ngrams(ngrams)
    counts, *stats = (
        _sum_by_index(codes, np.concatenate(partials), len(unique_indices))
        for partials in zip(*values)
    )
    is_owner = np.zeros(len(codes), bool)
    is_owner[unique_indices] = counts > 0
    partition_id = chunks["part"][0].as_py()
    replies = [
        _build_histogram_chunk(n, partition_id, ngrams[0, unique_indices], counts)
    ]
    for block, (start, end) in zip(chunks["block"].to_pylist(), pairwise(offsets)):
        block_codes = codes[start:end]
        packed = 2 * counts[block_codes].astype(np.int64) + is_owner[start:end]
        replies.append(
            (
                block,
                partition_id,
                compress_arrays(packed, *(sums[block_codes] for sums in stats)),
                f"order{n}",
            )
        )
    return to_chunk_table(replies)


class _NgramLevel(NamedTuple):
    """A block's sorted, distinct n-grams of one order.

    `at` maps each token position to its n-gram index. `contexts` and `suffixes` index into the
    next lower level, and `ids` holds the id of each n-gram's last word.
    """

    at: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray


class _NgramBlock:
    """The n-grams of a block up to a given order. Level 0 holds the languages.

    Each text is padded with two boundary tokens. The leading one is context only and not counted.
    """

    def __init__(self, chunks: pa.Table, order: int):
        self._pieces = chunks
        self.number = chunks["block"][0].as_py()
        vocab_indices, lengths, self.languages, language_ids, partition_ids = (
            decompress_arrays(*self.data("words"))
        )
        (ids,) = self.replies("ids", partition_ids) or [partition_ids]
        boundary_ids = np.full(len(lengths), BOUNDARY_ID)
        unigrams = narrow(
            np.array(
                [np.append(language_ids, self.languages), np.append(ids, boundary_ids)]
            )
        )
        unigram_codes, unique_indices = factorize_ngrams(unigrams)
        self.bounds = arrays.lengths_to_offsets(lengths + 2)
        self.starts = self.bounds[:-1]
        tokens = np.repeat(unigram_codes[len(ids) :], lengths + 2)
        tokens[arrays.concat_ranges(self.starts + 1, lengths)] = unigram_codes[
            vocab_indices
        ]
        language_ids, ids = unigrams[:, unique_indices]
        all_languages = np.arange(self.languages.max() + 1)
        self.levels = [
            _NgramLevel(
                None,
                None,
                None,
                narrow(all_languages),
                arrays.mix64(all_languages.view(np.uint64)),
            )
        ]
        self._add_level(tokens, language_ids, language_ids, ids)
        for _ in range(order - 1):
            suffixes = self.levels[-1].at
            contexts = np.roll(suffixes, 1)
            contexts[self.starts] = suffixes[self.starts]
            codes, unique_indices = factorize_ngrams([contexts, tokens])
            self._add_level(
                codes,
                contexts[unique_indices],
                suffixes[unique_indices],
                ids[tokens[unique_indices]],
            )

    def _add_level(self, codes, contexts, suffixes, ids) -> None:
        hashes = self.levels[-1].hashes[contexts] * arrays.GOLDEN_RATIO + ids.astype(
            np.uint64
        )
        self.levels.append(
            _NgramLevel(codes, contexts, suffixes, ids, arrays.mix64(hashes))
        )

    def data(self, step: str) -> list[bytes]:
        """Return the block's chunk payloads for a step, ordered by partition."""
        step_chunks = self._pieces.filter(pc.equal(self._pieces["step"], step))
        return step_chunks.sort_by("part")["data"].to_pylist()

    def replies(self, step: str, partition_ids: np.ndarray) -> list[np.ndarray]:
        """Reassemble the columns returned by the given partitions in the original entry order."""
        columns = []
        for (_, indices), reply in zip(
            _group_by_partition(partition_ids), self.data(step), strict=True
        ):
            reply_columns = decompress_arrays(reply)
            columns = columns or [
                np.empty(len(partition_ids), np.int64) for _ in reply_columns
            ]
            for column, values in zip(columns, reply_columns):
                column[indices] = values
        return columns

    def grams(self, n: int, indices: np.ndarray) -> np.ndarray:
        """Reconstruct the n-grams at the given indices of level `n`, prefixed by language id."""
        rows = []
        for level in self.levels[n:0:-1]:
            rows.append(level.ids[indices])
            indices = level.contexts[indices]
        return np.array([indices, *reversed(rows)])


@dataclass(frozen=True)
class _BlockProcessor:
    """Processing steps that run locally on each block of documents."""

    languages: pa.Array
    order: int
    ngram_parts: int

    def parts(self, n: int) -> int:
        """Return the number of partitions for n-grams of order `n`."""
        return (
            self.ngram_parts if n > 1 else math.ceil(self.ngram_parts / NGRAMS_PER_WORD)
        )

    def blocks(
        self,
        block_bytes: int,
        measure: TextFunction | None,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield chunks with each block's rows, dictionary-encoded words and partitioned lexicon."""
        first_block = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(iter_blocks(batches, block_bytes), first_block):
            rows = batch.select(["row"])
            sink = pa.BufferOutputStream()
            if measure:
                rows = rows.append_column("measured", measure.of(batch["text"]))
            with pa.ipc.new_stream(sink, rows.schema) as stream:
                stream.write(rows)
            encoded = encode_block(batch, self.languages)
            words, lexicon, word_stats = (
                encoded[key][0].as_py() for key in ("words", "lexicon", "tally")
            )
            keys, (language_ids, counts) = np.frombuffer(
                lexicon, np.uint64
            ), decompress_arrays(word_stats)
            partition_ids = assign_buckets(keys, self.parts(1))
            doc_metadata = (
                arrays.flatten_lists(encoded[name])[0]
                for name in ("lengths", "languages")
            )
            chunks = [
                (
                    block,
                    partition_id,
                    _serialize_payload(
                        keys[idx].tobytes(), language_ids[idx], counts[idx]
                    ),
                    "lexicon",
                )
                for partition_id, idx in _group_by_partition(partition_ids)
            ]
            chunks.append(
                (
                    block,
                    0,
                    words + compress_arrays(*doc_metadata, language_ids, partition_ids),
                    "words",
                )
            )
            chunks.append((block, 0, sink.getvalue().to_pybytes(), "rows"))
            yield from to_chunk_table(chunks).to_batches()

    def partial_counts(
        self, n: int, active_partitions: range, chunks: pa.Table
    ) -> pa.Table:
        """Return a block's n-grams and partial counts for the partitions in the current pass.

        Below the highest order, each n-gram also gets four context statistics: the number of its
        extensions with a count of 1, 2 and 3 or more, and the total count of that last group.
        """
        block = _NgramBlock(chunks, min(n + 1, self.order))
        level = block.levels[n]
        size = len(block.levels[n].ids)
        if n == self.order:
            values = [np.bincount(np.delete(level.at, block.starts), minlength=size)]
        else:
            next_level = block.levels[n + 1]
            packed = self._sums_of(block, n + 1)[0]
            owned = np.flatnonzero(packed & 1)
            contexts = next_level.contexts[owned]
            counts = packed[owned] >> 1
            is_frequent = counts > 2
            index_arrays = (
                next_level.suffixes[owned],
                contexts[counts == 1],
                contexts[counts == 2],
            )
            values = [
                _sum_by_index(indices, None, size)
                for indices in (*index_arrays, contexts[is_frequent])
            ]
            values.append(
                _sum_by_index(contexts[is_frequent], counts[is_frequent], size)
            )

        def serialize_counts(idx: np.ndarray) -> bytes:
            return _serialize_payload(
                compress_ngrams(block.grams(n, idx)),
                *(column[idx] for column in values),
            )

        partitions = _group_by_partition(assign_buckets(level.hashes, self.parts(n)))
        return to_chunk_table(
            (block.number, part, serialize_counts(idx), "counts")
            for part, idx in partitions
            if part in active_partitions
        )

    def interpolate(
        self, histogram: np.ndarray, totals: np.ndarray, chunks: pa.Table
    ) -> pa.Table:
        """Compute log perplexities by interpolating each order, starting from a uniform model."""
        block = _NgramBlock(chunks, self.order)
        discounts = estimate_discounts(histogram[..., :MANY])
        probs = 1 / (histogram[0, :, MIN_WORD_COUNT:].sum(axis=1) + FIRST_WORD)
        language_ids = np.arange(len(self.languages), dtype=np.int16)
        context_stats = (
            *histogram[1, :, 1:3].T,
            histogram[1, :, 3:].sum(1),
            totals[1, :, 3:].sum(1),
        )
        for n, level in enumerate(block.levels[1:], 1):
            total = context_stats[0] + 2 * context_stats[1] + context_stats[3]
            discount_mass = sum(
                discounts[n, language_ids, count] * context_stats[count - 1]
                for count in (1, 2, 3)
            )
            backoff_weights = np.where(
                total > 0, discount_mass / np.maximum(total, 1), 1
            )
            counts, *context_stats = self._sums_of(block, n)
            counts >>= 1
            language_ids = language_ids[level.contexts]
            discounted = counts - discounts[n, language_ids, np.minimum(counts, 3)]
            discounted /= np.maximum(total, 1)[level.contexts]
            probs = probs[level.suffixes] * backoff_weights[level.contexts] + discounted
        log_probs = np.log(probs)[block.levels[-1].at]
        unigrams = block.levels[1]
        log_probs[block.starts] = 0
        oov_vocab_sizes = np.maximum(histogram[0, :, :MIN_WORD_COUNT].sum(axis=1), 1)
        oov_counts = arrays.segment_sums(
            (unigrams.ids == UNKNOWN)[unigrams.at], block.bounds
        )
        oov_penalty = oov_counts * np.log(oov_vocab_sizes[block.languages])
        log_perplexity = (
            oov_penalty - arrays.segment_sums(log_probs, block.bounds)
        ) / (np.diff(block.bounds) - 1)
        rows = pa.ipc.open_stream(*block.data("rows")).read_all()
        return rows.append_column("log_perplexity", pa.array(log_perplexity))

    def _sums_of(self, block: _NgramBlock, n: int) -> list[np.ndarray]:
        return block.replies(
            f"order{n}", assign_buckets(block.levels[n].hashes, self.parts(n))
        )


def _aggregate_counts(n: int, partial_counts: DataFrame) -> DataFrame:
    def aggregate_partition(chunks: pa.Table) -> pa.Table:
        replies = _aggregate_partition_counts(n, chunks)
        release_memory()
        return replies

    return partial_counts.groupBy("part").applyInArrow(
        aggregate_partition, CHUNK_SCHEMA
    )


def _counts_of_counts(store: BlockStore, order: int, num_languages: int) -> np.ndarray:
    """Return entry counts and totals indexed by `[n, language, count]`; n=0 is the vocabulary."""

    def decode_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["data"].to_pylist():
                yield pa.record_batch(
                    decompress_arrays(data),
                    ["n", "language", "times", "entries", "total"],
                )

    grouped = (
        store.read("tally")
        .mapInArrow(decode_histograms, _HISTOGRAM_SCHEMA)
        .groupBy("n", "language", "times")
    )
    histograms = np.zeros((2, order + 1, num_languages, MANY + 1))
    for n, language, count, *sums in grouped.sum("entries", "total").collect():
        histograms[:, n, language, count] = sums
    return histograms


def fit_and_score(
    docs: DataFrame,
    order: int = MAX_ORDER,
    measure: TextFunction | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Materialize the equivalent of `KneserNeyModel.fit(docs, order).score(docs, measure=measure)`.

    Larger blocks shuffle fewer, longer arrays, so increase `block_bytes` with the corpus size as
    far as executor memory allows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    spark = docs.sparkSession
    passthrough = docs.drop("text", "log_perplexity", "measured")
    (total_bytes,) = docs.selectExpr(
        f"sum(coalesce(octet_length(text), 0) + {ROW_BYTES}L)"
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    num_passes = min(num_blocks, TURNS)
    parallelism = spark.sparkContext.defaultParallelism
    processor = _BlockProcessor(
        get_distinct_languages(docs), order, max(num_blocks, num_passes * parallelism)
    )
    output_schema = StructType().add("row", passthrough.schema)
    if measure:
        output_schema.add("measured", DataType.fromDDL(measure.result))
    output_schema.add("log_perplexity", "double")

    rows = docs.select(
        "lang", "text", F.struct(*map(quoted, passthrough.columns)).alias("row")
    )
    chunks = rows.mapInArrow(
        partial(processor.blocks, block_bytes, measure), CHUNK_SCHEMA
    )
    with released_shuffles(spark), block_store(
        chunks, 2 * max(num_blocks, parallelism)
    ) as store:
        lexicons = store.read("lexicon").withColumn("parts", F.lit(processor.parts(1)))
        store.add(lexicons.groupBy("part").applyInArrow(_assign_word_ids, CHUNK_SCHEMA))
        store.forget("lexicon")
        for n in range(order, 0, -1):
            stride = num_passes if n > 1 else 1
            for pass_index in range(stride):
                count_ngrams = partial(
                    processor.partial_counts,
                    n,
                    range(pass_index, processor.parts(n), stride),
                )
                store.add(
                    _aggregate_counts(
                        n, store.visit(["words", "ids", f"order{n + 1}"], count_ngrams)
                    )
                )
        histograms = _counts_of_counts(store, order, len(processor.languages))
        steps = ["rows", "words", "ids", *(f"order{n}" for n in range(1, order + 1))]
        scored = store.visit(
            steps, partial(processor.interpolate, *histograms), output_schema
        )
        return materialize(scored.select("row.*", *output_schema.names[1:]))
