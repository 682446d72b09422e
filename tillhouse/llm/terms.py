"""Sets of words and word stems, and selection of predictive terms from labelled texts."""

from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.functions.sql import named_exprs
from tillhouse.llm import arrays
from tillhouse.llm.texts import (
    LEADING_BYTE_MASKS,
    LETTERS_AND_DIGITS,
    Texts,
    Words,
    iter_blocks,
    iter_chunks,
    flag_duplicate_hashes,
)
from tillhouse.scratch import materialize

# A stem is a word prefix of one of these byte lengths, used to match all of the word's inflections.
STEM_BYTES = (4, 5, 6, 7, 8)
MIN_PRECISION = 0.5
# Minimum log-likelihood ratio against the base rate for a term to be selected.
MIN_EVIDENCE = 8.0
COUNT_BLOCK_BYTES = 8 * 2**20

_FILTER_BITS = 18


def tokenise_normalised(column: pa.Array) -> Words:
    """Split texts into lowercase words, dropping ASCII punctuation."""
    return Words(Texts(pc.utf8_lower(column)), LETTERS_AND_DIGITS)


def _terms(
    words: Words, word_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and their term hashes: even for whole words, odd for stems."""
    yield word_indices, words.hashes[word_indices] & ~np.uint64(1)
    for length in STEM_BYTES:
        word_indices = word_indices[
            np.flatnonzero(words.lengths[word_indices] >= length)
        ]
        yield word_indices, (
            words.heads[word_indices] & LEADING_BYTE_MASKS[length]
        ) * arrays.GOLDEN_RATIO | 1


class TermSet:
    """Sorted term hashes, with a bitmap prefilter that quickly rejects nearly all other terms."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)

    @classmethod
    def of_words(cls, words: Iterable[str]) -> Self:
        """Build a term set from whole words, without stems."""
        return cls(
            tokenise_normalised(pa.array([" ".join(words)])).hashes & ~np.uint64(1)
        )

    def __len__(self) -> int:
        return len(self.hashes)

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and term index of each match."""
        bitmap = np.zeros(2**_FILTER_BITS, bool)
        bitmap[self.hashes >> (64 - _FILTER_BITS)] = True
        matches = []
        for word_indices, terms in _terms(words, np.arange(len(words.hashes))):
            candidates = np.flatnonzero(
                bitmap[(terms >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            term_indices = arrays.find(self.hashes, terms[candidates])
            matches.append(
                (
                    word_indices[candidates[term_indices >= 0]],
                    term_indices[term_indices >= 0],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))


def _aggregate_term_counts(
    terms: np.ndarray, positive_weights: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    terms, term_indices = np.unique(terms, return_inverse=True)
    return (
        terms,
        np.bincount(term_indices, positive_weights).astype(float),
        np.bincount(term_indices, counts).astype(int),
    )


def _count_chunk_terms(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    words = tokenise_normalised(chunk["text"])
    first_occurrences = np.flatnonzero(
        ~flag_duplicate_hashes(words.hashes, words.bounds)[0]
    )
    word_indices, terms = map(np.concatenate, zip(*_terms(words, first_occurrences)))
    soft_labels = np.repeat(chunk["belief"].to_numpy(), words.counts)[word_indices]
    return _aggregate_term_counts(
        terms.view(np.int64), soft_labels, np.ones(len(terms))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, COUNT_BLOCK_BYTES):
        partial_counts = map(
            np.concatenate, zip(*map(_count_chunk_terms, iter_chunks([block])))
        )
        yield pa.record_batch(
            list(_aggregate_term_counts(*partial_counts)), ["term", "positive", "uses"]
        )


def select_predictive_terms(examples_df: DataFrame) -> TermSet:
    """Select all terms whose presence in `text` predicts a high `belief` (soft label).

    Each word is counted at most once per text.
    """
    counts_df = materialize(
        examples_df.selectExpr("text", "double(belief) AS belief")
        .mapInArrow(_count_terms, "term bigint, positive double, uses bigint")
        .groupBy("term")
        .agg(*named_exprs(positive="round(sum(positive), 6)", uses="sum(uses)"))
    )
    (base_rate,) = counts_df.selectExpr(
        "round(try_divide(sum(positive), sum(uses)), 9)"
    ).first()
    if not 0 < (base_rate or 0) < 1:
        return TermSet(np.empty(0, np.uint64))
    log_likelihood_ratio = f"""positive * ln(precision / {base_rate}D)
        + coalesce((uses - positive) * ln((1 - precision) / {1 - base_rate}D), 0)"""
    predictive_df = (
        counts_df.selectExpr("*", "positive / uses AS precision")
        .selectExpr("*", f"{log_likelihood_ratio} AS evidence")
        .filter(
            f"precision >= {max(MIN_PRECISION, base_rate)} AND evidence >= {MIN_EVIDENCE}"
        )
        .select("term")
    )
    return TermSet(predictive_df.toArrow()["term"].to_numpy().view(np.uint64))
