"""Language model vocabulary that assigns an id to every word that recurs within its language.

The vocabulary grows with the corpus, so it is a table that is never collected or broadcast. Each
block of documents stores the 64-bit hashes of its distinct words and looks up their ids with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.functions.sql import named_exprs
from tillhouse.llm import arrays
from tillhouse.llm.ngram_arrays import (
    BOUNDARY_ID,
    narrow,
    compress_arrays,
    decompress_arrays,
)
from tillhouse.llm.texts import Texts, Words, iter_chunks
from tillhouse.scratch import brief_stash, materialize

UNKNOWN = BOUNDARY_ID + 1
FIRST_WORD = BOUNDARY_ID + 2
# Minimum frequency for a word to get an id, regardless of corpus size. Words that occur once are
# used to estimate the probability of out-of-vocabulary words.
MIN_WORD_COUNT = 2
MAX_LANGUAGES = 256

# `words` holds indices into the block's `lexicon`, which stores the hash of each distinct word.
# `tally` stores each entry's language and frequency. `languages` and `lengths` describe each text.
BLOCK_SCHEMA = """words binary, lexicon binary, tally binary, languages array<bigint>,
    lengths array<bigint>"""
_ENTRIES_SCHEMA = "block bigint, place int, key bigint, language bigint, uses bigint"


def get_distinct_languages(texts: DataFrame) -> pa.Array:
    """Return the sorted distinct values of `lang`."""
    languages = (
        texts.selectExpr("string(lang)").distinct().limit(MAX_LANGUAGES + 1).toArrow()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"one model takes {MAX_LANGUAGES} languages at most")
    return arrays.to_contiguous_array(languages[0]).sort()


def _encode_languages(languages: pa.Array, column: pa.Array) -> np.ndarray:
    """Return each row's index in `languages`, or `len(languages)` for an unknown language."""
    indices = pc.index_in(column.cast(pa.string()), languages).fill_null(len(languages))
    return indices.to_numpy().astype(np.int64)


def _compute_word_keys(
    batch: pa.RecordBatch, languages: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, salted by language, and each text's word count."""
    words = Words(Texts(batch["text"]))
    salts = arrays.mix64(_encode_languages(languages, batch["lang"]).view(np.uint64))
    return words.hashes + np.repeat(salts, words.counts), words.counts


def encode_block(batch: pa.RecordBatch, languages: pa.Array) -> pa.RecordBatch:
    """Dictionary-encode a batch of texts as a single `BLOCK_SCHEMA` row."""
    hashed_chunks = (
        _compute_word_keys(chunk, languages) for chunk in iter_chunks([batch])
    )
    keys, lengths = map(np.concatenate, zip(*hashed_chunks))
    encoded = pa.array(keys).dictionary_encode()
    language_ids = _encode_languages(languages, batch["lang"])
    indices = encoded.indices.to_numpy()
    lexicon = encoded.dictionary.to_numpy()
    frequencies = np.bincount(indices)
    word_languages = np.empty(len(lexicon), np.int64)
    word_languages[indices] = np.repeat(language_ids, lengths)
    # Give frequent words small indices, which compress well.
    order = np.argsort(-frequencies, kind="stable")
    return pa.record_batch(
        {
            "words": [compress_arrays(np.argsort(order)[indices])],
            "lexicon": [lexicon[order].tobytes()],
            "tally": [compress_arrays(word_languages[order], frequencies[order])],
            "languages": arrays.to_list_array(language_ids, [0, len(batch)]),
            "lengths": arrays.to_list_array(lengths, [0, len(batch)]),
        }
    )


def decode_block(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's word ids, text offsets and language ids. Each text ends with `BOUNDARY_ID`."""
    languages, lengths = (
        arrays.flatten_lists(block[name])[0] for name in ("languages", "lengths")
    )
    (indices,), (ids,) = (
        decompress_arrays(block[name][0].as_py()) for name in ("words", "ids")
    )
    word_ids = np.insert(
        narrow(ids).take(indices, mode="clip"), np.cumsum(lengths), BOUNDARY_ID
    )
    return word_ids, arrays.lengths_to_offsets(lengths + 1), languages


def _explode_lexicons(blocks: DataFrame) -> DataFrame:
    """Return one row per distinct word in each block."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, lexicon, word_stats in zip(*batch.columns):
                keys = np.frombuffer(lexicon.as_py(), np.int64)
                word_languages, frequencies = decompress_arrays(word_stats.as_py())
                indices = np.arange(len(keys), dtype=np.int32)
                columns = {
                    "place": indices,
                    "key": keys,
                    "language": word_languages,
                    "uses": frequencies,
                }
                yield pa.record_batch(
                    {"block": pa.repeat(block_id, len(keys)), **columns}
                )

    return blocks.select("block", "lexicon", "tally").mapInArrow(
        explode_batches, _ENTRIES_SCHEMA
    )


def _assign_word_ids(counts: DataFrame) -> DataFrame:
    """Assign word ids per language, frequent words first, avoiding a single-partition sort."""
    num_buckets = counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    words = counts.selectExpr(
        "*", "int(log2(uses)) AS grade", f"pmod(key, {num_buckets}) AS bucket"
    )
    group_cols = ["language", "grade", "bucket"]
    offset_expr = (
        "sum(count) OVER (PARTITION BY language ORDER BY grade DESC, bucket) - count"
    )
    index_expr = (
        "row_number() OVER (PARTITION BY language, grade, bucket ORDER BY key) - 1"
    )
    group_offsets = (
        words.groupBy(*group_cols)
        .count()
        .selectExpr(*group_cols, f"{offset_expr} AS before")
    )
    return words.join(group_offsets, group_cols).selectExpr(
        "key", f"{FIRST_WORD} + before + {index_expr} AS id"
    )


def _build_lexicon_ids(matches: pa.Table) -> pa.Table:
    """Map a block's lexicon indices to word ids. A trailing `UNKNOWN` covers all higher indices."""
    indices = matches["place"].to_numpy()
    ids = np.full(indices.max() + 2, UNKNOWN)
    ids[indices] = matches["id"].to_numpy()
    return pa.table({"block": matches["block"][:1], "ids": [compress_arrays(ids)]})


@dataclass(frozen=True)
class Vocabulary:
    """A materialized word `key` to `id` mapping, with id and unknown word counts per language."""

    languages: pa.Array
    ids: DataFrame
    sizes: np.ndarray
    unknown_words: np.ndarray
    total_words: int

    @classmethod
    def fit(cls, blocks: DataFrame, languages: pa.Array) -> Self:
        """Build the vocabulary from per-language word counts of materialized, numbered blocks."""
        word_counts = (
            _explode_lexicons(blocks)
            .groupBy("language", "key")
            .agg(*named_exprs(uses="sum(uses)"))
        )
        min_count_filter = f"uses >= {MIN_WORD_COUNT}"
        with brief_stash(word_counts) as counts:
            ids = materialize(_assign_word_ids(counts.filter(min_count_filter)))
            agg_exprs = named_exprs(
                words="sum(uses)",
                kinds="count(*)",
                known=f"count_if({min_count_filter})",
            )
            totals = counts.groupBy("language").agg(*agg_exprs).collect()
        known_counts = np.zeros(len(languages) + 1, int)
        distinct_counts = np.append([0] * len(languages), np.nan)
        for row in totals:
            known_counts[row.language], distinct_counts[row.language] = (
                row.known,
                row.kinds,
            )
        sizes = known_counts + FIRST_WORD
        unknown_counts = np.maximum(distinct_counts - known_counts, 1)
        return cls(
            languages, ids, sizes, unknown_counts, sum(row.words for row in totals)
        )

    def translate(self, blocks: DataFrame) -> DataFrame:
        """Replace the lexicon of each materialized, numbered block with its word `ids`."""
        matches = (
            _explode_lexicons(blocks)
            .join(self.ids, "key")
            .select("block", "place", "id")
        )
        ids = materialize(
            matches.groupBy("block").applyInArrow(
                _build_lexicon_ids, "block bigint, ids binary"
            )
        )
        default_ids_hex = compress_arrays(np.array([UNKNOWN])).hex()
        return (
            blocks.drop("lexicon", "tally")
            .join(ids.hint("merge"), "block", "left")
            .selectExpr("* EXCEPT (ids)", f"coalesce(ids, X'{default_ids_hex}') AS ids")
        )
