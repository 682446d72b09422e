"""Score texts for toxicity using weak supervision (Ratner et al., "Data Programming", 2016).

1. Lexicon and regex labelling functions vote on every document in the corpus. Labelled documents,
   if available, supply additional labelling functions with terms in the corpus's own languages.
2. A label model estimates the labelling functions' accuracies and correlations from the votes, and
   converts each document's votes into the probability that it is toxic.
3. A logistic regression over words and stems is trained on those posterior labels. It generalises
   beyond the labelling functions because it also learns terms that co-occur with theirs.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import named_exprs
from tillhouse.llm import arrays
from tillhouse.llm.documents import sample_labelled_documents
from tillhouse.llm.label_model import LabelModel
from tillhouse.llm.optimise import minimise, sigmoid
from tillhouse.llm.terms import TermSet, tokenise_normalised, select_predictive_terms
from tillhouse.llm.texts import TextFunction
from tillhouse.llm.voters import (
    PRIOR_WEIGHTS,
    LABELLING_FUNCTION_NAMES,
    LabellingFunctions,
)
from tillhouse.scratch import materialize

# Number of MinHash values per example. Examples that match on any of them are near-duplicates.
NEAR_DUPLICATE_HASHES = 4
TERM_PENALTY = 2.0
SUMMARY_PENALTY = 0.01
NUM_SUMMARY_FEATURES = 6


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier and the label model that generated its training labels."""

    terms: TermSet
    weights: np.ndarray
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_examples: int = 15_000,
    ) -> Self:
        """Fit the model on a corpus and a partial, possibly empty, set of labels (1 = toxic).

        The label model uses the vote counts of all documents. Terms and weights are fitted on a
        sample of at most `max_examples` labelled ids and `max_examples` unlabelled ids. Known
        labels are used in place of the posterior.
        """
        unlabelled = docs.select("doc_id").join(
            labels.dropna(subset=label_col), "doc_id", "left_anti"
        )
        examples = _drop_near_duplicates(
            sample_labelled_documents(
                docs, labels, label_col, max_examples
            ).unionByName(
                sample_labelled_documents(
                    docs,
                    unlabelled.withColumn(label_col, F.lit(-1)),
                    label_col,
                    max_examples,
                )
            )
        )
        labelled = examples.filter("label >= 0")
        labelling_functions = LabellingFunctions(
            select_predictive_terms(labelled.selectExpr("text", "label AS belief"))
        )
        label_model = _fit_label_model(docs, labelled, labelling_functions)

        posterior = TextFunction(
            lambda texts: pa.array(
                label_model.posterior(labelling_functions.votes(texts))
            ),
            "double",
        )
        soft_label = F.when(F.col("label") < 0, posterior("text")).otherwise(
            F.col("label")
        )
        soft_labels = materialize(
            examples.select("rank", soft_label.alias("belief"))
        ).distinct()
        examples = examples.join(F.broadcast(soft_labels), "rank")
        terms = TermSet(
            np.append(
                labelling_functions.abusive_terms,
                select_predictive_terms(examples).hashes,
            )
        )
        return cls(terms, _fit_weights(examples, terms), label_model)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based solely on its full content.

        Null is scored as an empty string, which has no toxicity signals.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            row_indices, feature_indices, values = _features(texts, self.terms)
            return pa.array(
                sigmoid(
                    np.bincount(row_indices, values * self.weights[feature_indices])
                )
            )

        return TextFunction(score_batch, "double")(text)

    def voter_accuracies(self) -> dict[str, float]:
        """Return each labelling function's estimated accuracy when it does not abstain."""
        return dict(zip(LABELLING_FUNCTION_NAMES, self.label_model.accuracies.tolist()))


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep one example per group of near-duplicates.

    Otherwise every word in a heavily duplicated toxic text would be learned as abusive.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        shingles, offsets = tokenise_normalised(texts).shingles(3)
        signatures = np.full(
            (NEAR_DUPLICATE_HASHES, len(texts)), np.iinfo(np.uint64).max, np.uint64
        )
        for row in signatures:
            shingles = arrays.mix64(shingles)
            np.minimum.at(row, arrays.parent_indices(offsets), shingles)
        signature_offsets = NEAR_DUPLICATE_HASHES * np.arange(len(texts) + 1)
        return arrays.to_list_array(
            signatures.T.ravel().view(np.int64), signature_offsets
        )

    # Rank labelled examples first so they are not dropped in favour of an unlabelled duplicate.
    rank_expr = "shiftrightunsigned(xxhash64(doc_id, text), 2) - if(label < 0, 0, shiftleft(1L, 62))"
    hashes = TextFunction(compute_minhashes, "array<bigint>")("text").alias("hashes")
    sample = materialize(sample.select("*", hashes, *named_exprs(rank=rank_expr)))
    canonical_ranks = (
        sample.selectExpr("rank", "posexplode(hashes)")
        .groupBy("pos", "col")
        .agg(*named_exprs(rank="min(rank)"))
        .groupBy("rank")
        .count()
        .filter(f"count = {NEAR_DUPLICATE_HASHES}")
    )
    return sample.join(F.broadcast(canonical_ranks), "rank", "left_semi").drop("hashes")


def _fit_label_model(
    docs: DataFrame, labelled: DataFrame, labelling_functions: LabellingFunctions
) -> LabelModel:
    """Fit the label model on vote pattern counts across all documents.

    With few labelling functions, the distinct patterns are few enough to collect to the driver.
    """
    known_labels = labelled.groupBy("doc_id").agg(
        *named_exprs(label="double(max(label))")
    )
    vote_counts = (
        docs.select(
            "doc_id",
            TextFunction(labelling_functions.ballots, "array<boolean>")("text").alias(
                "votes"
            ),
        )
        .join(F.broadcast(known_labels), "doc_id", "left")
        .groupBy("votes", "label")
        .count()
        .orderBy("votes", "label")
        .toArrow()
    )
    votes = (
        arrays.flatten_lists(vote_counts["votes"])[0]
        .astype(bool)
        .reshape(-1, len(LABELLING_FUNCTION_NAMES))
    )
    return LabelModel.fit(
        votes,
        vote_counts["count"].to_numpy(),
        vote_counts["label"].to_numpy(),
        PRIOR_WEIGHTS,
    )


def _features(
    texts: pa.Array, terms: TermSet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features in COO format: row indices, feature indices and values.

    There is one feature per term, followed by summary features. The summaries aggregate over all
    terms so that rare terms still contribute.
    """
    words = tokenise_normalised(texts)
    hit_words, hit_terms = terms.hits(words)
    num_features = len(terms) + NUM_SUMMARY_FEATURES
    hit_rows = np.searchsorted(words.bounds, hit_words, "right") - 1
    flat_indices, counts = np.unique(
        hit_rows * num_features + hit_terms, return_counts=True
    )

    matched_words = np.unique(hit_words)
    offsets = np.searchsorted(matched_words, words.bounds)
    distinct_matches = np.diff(
        arrays.distinct_per_list(words.hashes[matched_words], offsets)[1]
    )
    match_pct = 100 * np.diff(offsets) / np.maximum(words.counts, 1)
    summaries = np.column_stack(
        [
            np.ones(len(texts)),
            distinct_matches > 0,
            distinct_matches > 1,
            np.log1p(distinct_matches),
            np.minimum(match_pct, 1),
            np.minimum(match_pct, 2) * (distinct_matches > 1),
        ]
    )
    row_indices, summary_indices = np.nonzero(summaries)
    return (
        np.concatenate([flat_indices // num_features, row_indices]),
        np.concatenate([flat_indices % num_features, len(terms) + summary_indices]),
        np.concatenate([np.log1p(counts), summaries[row_indices, summary_indices]]),
    )


def _fit_weights(examples: DataFrame, terms: TermSet) -> np.ndarray:
    """Fit weights by minimising the L2-regularised logistic loss on the examples' soft labels."""

    def vectorise(texts: pa.Array) -> pa.Array:
        entries = pa.table(
            dict(zip(("row", "places", "values"), _features(texts, terms)))
        )
        return arrays.to_contiguous_array(
            arrays.nest_by_key(entries, "row").drop_columns("row").to_struct_array()
        )

    vector = TextFunction(vectorise, "places array<bigint>, values array<double>")(
        "text"
    )
    sample = examples.select("rank", "belief", vector.alias("vector"))
    sample = sample.select("rank", "belief", "vector.*").toArrow().sort_by("rank")
    feature_indices, offsets = arrays.flatten_lists(sample["places"])
    values, _ = arrays.flatten_lists(sample["values"])
    soft_labels = sample["belief"].to_numpy()
    row_indices = arrays.parent_indices(offsets)
    num_features = len(terms) + NUM_SUMMARY_FEATURES
    penalties = np.repeat(
        [TERM_PENALTY, SUMMARY_PENALTY], [len(terms), NUM_SUMMARY_FEATURES]
    )
    # Use a negative prior intercept: without evidence, a text is far more likely clean than toxic.
    initial_weights = np.where(np.arange(num_features) == len(terms), -4.0, 0.0)

    def loss_and_gradient(delta: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = arrays.segment_sums(
            values * (initial_weights + delta)[feature_indices], offsets
        )
        loss = (np.logaddexp(0, log_odds) - soft_labels * log_odds).sum()
        gradient = np.bincount(
            feature_indices,
            values * (sigmoid(log_odds) - soft_labels)[row_indices],
            num_features,
        )
        return loss + (penalties * delta) @ delta / 2, gradient + penalties * delta

    return initial_weights + minimise(loss_and_gradient, num_features)
