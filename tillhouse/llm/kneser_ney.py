"""Per-language interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998).

Spark counts every n-gram in the corpus without pruning. The model grows with the corpus, so it is
stored as a table of sorted arrays and never broadcast. For scoring, the distinct n-grams of each
document block are shuffled to those arrays, where binary search finds the counts to interpolate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse.functions.sql import named_exprs, quoted
from tillhouse.llm import arrays
from tillhouse.llm import ngram_arrays as ngrams
from tillhouse.llm.memory import release_memory
from tillhouse.llm.ngram_arrays import ARRAY_SCHEMA, MAX_ORDER, NgramArray, Trie
from tillhouse.llm.texts import TextFunction, iter_blocks
from tillhouse.llm.word_ids import (
    BLOCK_SCHEMA,
    UNKNOWN,
    Vocabulary,
    encode_block,
    decode_block,
    get_distinct_languages,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.rows import union_all
from tillhouse.scratch import brief_stash, released_shuffles, materialize

# Approximate number of corpus words whose n-grams are stored in each array.
WORDS_PER_ARRAY = 2**22
# Bytes of text per document block during counting and scoring.
BLOCK_BYTES = 16 * 2**20
# Approximate number of n-gram lookups per task.
REQUESTS_PER_TASK = 2**23
# Discounts for counts 1, 2 and 3+, used when a language has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_REQUEST_SCHEMA = "block bigint, n bigint, part bigint, size bigint, grams binary"
_RESPONSE_SCHEMA = "block bigint, n bigint, part bigint, counts binary"


@dataclass(frozen=True)
class KneserNeyModel:
    """A materialized table of n-gram arrays for all orders, with its summary statistics."""

    word_ids: Vocabulary
    tables: DataFrame
    order: int
    parts: int
    discounts: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = MAX_ORDER,
        words_per_array: int = WORDS_PER_ARRAY,
    ) -> Self:
        """Fit a model on `text` for each `lang`, treating null as a separate language."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                encode_block(batch, languages)
                for batch in iter_blocks(batches, BLOCK_BYTES)
            )

        def count_occurrences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_single_row_batches(batches):
                yield from ngrams.count(
                    ngrams.of_words(*decode_block(block), order), order, num_partitions
                )

        def count_continuations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Count the distinct n-grams that end in each (n-1)-gram."""
            for n, _, grams, _ in NgramArray.read(batches):
                yield from ngrams.count(
                    np.delete(grams, 1, axis=0), n - 1, num_partitions
                )

        def merge_counts(partial_counts: DataFrame) -> DataFrame:
            return materialize(
                partial_counts.groupBy("part").applyInArrow(ngrams.add_up, ARRAY_SCHEMA)
            )

        spark = docs.sparkSession
        texts = docs.select("lang", "text")
        with released_shuffles(spark):
            languages = get_distinct_languages(texts)
            with brief_stash(
                _with_block_id(texts.mapInArrow(encode_blocks, BLOCK_SCHEMA))
            ) as blocks:
                vocab = Vocabulary.fit(blocks, languages)
                min_partitions = math.ceil(vocab.total_words / words_per_array)
                num_partitions = max(
                    min_partitions, spark.sparkContext.defaultParallelism
                )
                tables = [
                    merge_counts(
                        vocab.translate(blocks).mapInArrow(
                            count_occurrences, ARRAY_SCHEMA
                        )
                    )
                ]
            for _ in range(order - 1):
                tables.append(
                    merge_counts(
                        tables[-1].mapInArrow(count_continuations, ARRAY_SCHEMA)
                    )
                )
        counts_df = union_all(*tables)
        return cls(
            vocab,
            counts_df,
            order,
            num_partitions,
            _build_discount_table(counts_df, order, len(vocab.sizes)),
        )

    def score(
        self,
        docs: DataFrame,
        requests_per_task: int = REQUESTS_PER_TASK,
        measure: TextFunction | None = None,
    ) -> DataFrame:
        """Replace `text` with its per-word `log_perplexity`, including the end-of-text token.

        Out-of-vocabulary words share the unknown-word probability equally. Languages unknown to the
        model score NaN. If provided, `measure` is applied to the texts in the same pass and its
        result is returned as `measured`.
        """
        vocab = self.word_ids
        scorer = _BlockScorer(
            vocab.languages,
            vocab.sizes,
            vocab.unknown_words,
            self.order,
            self.parts,
            self.discounts,
        )
        passthrough_df = docs.drop("text", "log_perplexity", "measured")
        rows = docs.select(
            "lang", "text", F.struct(*map(quoted, passthrough_df.columns)).alias("row")
        )
        row_schema = StructType(list(passthrough_df.schema))
        if measure:
            row_schema.add("measured", DataType.fromDDL(measure.result))
        block_schema = StructType.fromDDL(BLOCK_SCHEMA).add(
            "rows", ArrayType(row_schema)
        )
        blocks = rows.mapInArrow(
            lambda batches: scorer.blocks(batches, measure), block_schema
        )
        with released_shuffles(docs.sparkSession):
            with brief_stash(_with_block_id(blocks)) as hashed_blocks:
                blocks = materialize(vocab.translate(hashed_blocks))
            requests = blocks.drop("rows").mapInArrow(scorer.requests, _REQUEST_SCHEMA)
            responses = materialize(self._replies(requests, requests_per_task))
        output_schema = (
            StructType().add("row", row_schema).add("log_perplexity", "double")
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        scored = cogrouped.applyInArrow(
            lambda block, counts: scorer.interpolate(block, counts), output_schema
        )
        return scored.select("row.*", "log_perplexity")

    def _replies(self, requests: DataFrame, requests_per_task: int) -> DataFrame:
        """Look up counts, salting requests and replicating arrays with hot contexts to limit skew."""
        replica_count_sql = f"least(count(*), ceil(sum(size) / {requests_per_task}))"
        replicas = materialize(
            requests.groupBy("n", "part")
            .agg(*named_exprs(copies=replica_count_sql))
            .filter("copies > 1")
        )

        def group_by_salted_key(df: DataFrame, salt_sql: str) -> GroupedData:
            join_keys = {name: F.col(name).cast("bigint") for name in ("n", "part")}
            joined = join_dimension(
                df.withColumns(join_keys), replicas, list(join_keys)
            ).fillna({"copies": 1})
            return joined.selectExpr("*", f"{salt_sql} AS copy").groupBy(
                *join_keys, "copy"
            )

        return (
            group_by_salted_key(requests, "pmod(xxhash64(block), copies)")
            .cogroup(
                group_by_salted_key(self.tables, "explode(sequence(0, copies - 1))")
            )
            .applyInArrow(_lookup_counts, _RESPONSE_SCHEMA)
        )


def _with_block_id(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch[i : i + 1]
            release_memory()


def _counts_of_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for n, _, grams, counts in NgramArray.read(batches):
        bins, frequencies = np.unique(
            (grams[0] * 5 + counts)[counts <= 4], return_counts=True
        )
        columns = {"language": bins // 5, "times": bins % 5, "ngrams": frequencies}
        yield pa.record_batch({"n": np.full(len(bins), n), **columns})


def _build_discount_table(tables: DataFrame, order: int, languages: int) -> np.ndarray:
    """Return discounts indexed by `[n, language, count]` for counts 0, 1, 2 and 3+."""
    histogram = np.zeros((order + 1, languages, 5))
    histogram_df = (
        tables.mapInArrow(
            _counts_of_counts, "n long, language long, times long, ngrams long"
        )
        .groupBy("n", "language", "times")
        .sum("ngrams")
    )
    for n, language, count, num_ngrams in histogram_df.collect():
        histogram[n, language, count] = num_ngrams
    return estimate_discounts(histogram)


def estimate_discounts(histogram: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from a histogram of n-gram counts 0 to 4."""
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = histogram[..., 1:2] / (histogram[..., 1:2] + 2 * histogram[..., 2:3])
        estimates = (
            counts - (counts + 1) * scale * histogram[..., 2:] / histogram[..., 1:4]
        )
    is_valid = ((estimates > 0) & (estimates < counts)).all(axis=-1, keepdims=True)
    return np.insert(np.where(is_valid, estimates, FALLBACK_DISCOUNTS), 0, 0, axis=-1)


def _lookup_counts(requests: pa.Table, ngram_table: pa.Table) -> pa.Table:
    """Return the count of each requested n-gram and four statistics per context.

    The statistics are the numbers of n-grams with counts 1, 2 and 3+, and the sum of the 3+ counts.
    """
    empty_grams = np.empty((MAX_ORDER + 1, 0), np.int64)
    *_, grams, counts = next(
        NgramArray.read(ngram_table.to_batches()), (empty_grams, empty_grams[0])
    )
    offsets = np.append(np.flatnonzero(ngrams.context_start_mask(grams)), len(counts))
    trie = Trie(grams)
    # The appended zeros are the defaults for unseen n-grams and contexts.
    ngram_stats = (counts == 1, counts == 2, counts > 2, counts * (counts > 2))
    context_stats = np.array(
        [np.append(arrays.segment_sums(values, offsets), 0) for values in ngram_stats]
    )
    counts = np.append(counts, 0)

    def build_response(packed: bytes) -> bytes:
        requested = ngrams.unpack_grams(packed)
        contexts, indices = trie.find(requested)
        return ngrams.compress_arrays(
            counts[indices],
            *context_stats[:, contexts[ngrams.context_start_mask(requested)]],
        )

    responses = pa.array(
        map(build_response, requests["grams"].to_pylist()), pa.binary()
    )
    return requests.select(["block", "n", "part"]).append_column("counts", responses)


@dataclass(frozen=True)
class _BlockScorer:
    """Scoring steps that run on the executors for each document block."""

    languages: pa.Array
    sizes: np.ndarray
    unknown_words: np.ndarray
    order: int
    parts: int
    discounts: np.ndarray

    def blocks(
        self, batches: Iterator[pa.RecordBatch], measure: TextFunction | None
    ) -> Iterator[pa.RecordBatch]:
        """Pack each block of documents into one row with dictionary-encoded words."""
        for batch in iter_blocks(batches, BLOCK_BYTES):
            rows = batch["row"]
            if measure:
                fields = [*rows.flatten(), measure.of(batch["text"])]
                rows = pa.StructArray.from_arrays(
                    fields, [*rows.type.names, "measured"]
                )
            packed_rows = arrays.to_list_array(rows, [0, len(batch)])
            yield encode_block(batch, self.languages).append_column("rows", packed_rows)

    def requests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield lookup requests for each block's distinct n-grams, one per order and partition."""
        for block in _iter_single_row_batches(batches):
            decoded, block_id = decode_block(block), block["block"][0].as_py()
            for n in range(1, self.order + 1):
                grams = ngrams.distinct(ngrams.of_words(*decoded, n))[0]
                rows = [
                    (
                        block_id,
                        n,
                        partition,
                        len(indices),
                        ngrams.compress_ngrams(grams.take(indices, axis=1)),
                    )
                    for partition, indices in ngrams.group_by_partition(
                        grams, self.parts
                    )
                ]
                names = ["block", "n", "part", "size", "grams"]
                yield pa.record_batch(list(map(pa.array, zip(*rows))), names)

    def interpolate(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute log perplexities, interpolating each order in turn from a uniform distribution."""
        words, offsets, languages = decode_block(block)
        probs = np.repeat(1 / self.sizes[languages], np.diff(offsets))
        for n in range(1, self.order + 1):
            grams, sort_indices, run_offsets = ngrams.distinct(
                ngrams.of_words(words, offsets, languages, n)
            )
            order_responses = (
                responses.filter(pc.equal(responses["n"], n))
                .sort_by("part")["counts"]
                .to_pylist()
            )
            discounted_probs, backoff_weights = self._smoothed(
                grams, order_responses, self.discounts[n]
            )
            inverse_indices = np.empty_like(sort_indices)
            inverse_indices[sort_indices] = arrays.parent_indices(run_offsets)
            probs *= backoff_weights[inverse_indices]
            probs += discounted_probs[inverse_indices]
        oov_counts = arrays.segment_sums(words == UNKNOWN, offsets)
        oov_penalty = oov_counts * np.log(self.unknown_words[languages])
        log_perplexity = (
            oov_penalty - arrays.segment_sums(np.log(probs), offsets)
        ) / np.diff(offsets)
        return pa.table(
            {"row": pc.list_flatten(block["rows"]), "log_perplexity": log_perplexity}
        )

    def _smoothed(
        self, grams: np.ndarray, responses: list[bytes], discounts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the discounted probability and backoff weight of each distinct n-gram."""
        discounted_probs, backoff_weights = np.empty((2, grams.shape[1]))
        for (_, indices), response in zip(
            ngrams.group_by_partition(grams, self.parts), responses
        ):
            requested = grams.take(indices, axis=1)
            counts, n1, n2, n3_plus, sum3_plus = ngrams.decompress_arrays(response)
            contexts = np.cumsum(ngrams.context_start_mask(requested)) - 1
            gram_discounts = discounts[requested[0]]
            total = (n1 + 2 * n2 + sum3_plus)[contexts]
            backoff_mass = (
                gram_discounts[:, 1:] * np.column_stack([n1, n2, n3_plus])[contexts]
            ).sum(axis=1)
            discounted_counts = (
                counts
                - gram_discounts[np.arange(len(gram_discounts)), np.minimum(counts, 3)]
            )
            discounted_probs[indices] = discounted_counts / np.maximum(total, 1)
            backoff_weights[indices] = np.where(
                total > 0, backoff_mass / np.maximum(total, 1), 1
            )
        return discounted_probs, backoff_weights
