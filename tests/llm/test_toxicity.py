"""Test the label model on votes of known accuracy and the classifier on unseen documents.

The toxic texts and the foreign-language toxic vocabulary are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
)
from tests.support import make_df, collect_tuples
from tillhouse.llm.label_model import LabelModel
from tillhouse.llm.terms import TermSet, select_predictive_terms
from tillhouse.llm.toxicity import ToxicityModel
from tillhouse.llm.voters import LABELLING_FUNCTION_NAMES, LabellingFunctions

LABELS_SCHEMA = "doc_id bigint, toxic int"
ENGLISH_TOXIC_WORDS = ["idiot", "Loser,", "scum", "PATHETIC!"]
FOREIGN_TOXIC_WORDS = [f"grumb{suffix}" for suffix in SYLLABLES]


def make_corpus(first_id: int, size: int, vocabularies: list[list[str]]) -> list[tuple]:
    """Generate a corpus in which every eighth document is toxic."""
    rng, rows = random.Random(first_id), []
    for doc_id in range(first_id, first_id + size):
        words = prose(rng, rng.randint(1, 8)).split(" ")
        for toxic_word in (
            rng.sample(rng.choice(vocabularies), 3) if doc_id % 8 == 0 else []
        ):
            words.insert(rng.randrange(len(words)), toxic_word)
        rows.append((doc_id, " ".join(words)))
    return rows


def predict_scores(spark, model: ToxicityModel, rows: list[tuple]) -> list[tuple]:
    return collect_tuples(
        make_documents_df(spark, rows).select("doc_id", model.score("text"))
    )


def count_misclassified(spark, model: ToxicityModel, rows: list[tuple]) -> int:
    return sum(
        (score >= 0.3) != (doc_id % 8 == 0)
        for doc_id, score in predict_scores(spark, model, rows)
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows, rng = make_corpus(
        0, 800, [ENGLISH_TOXIC_WORDS, FOREIGN_TOXIC_WORDS]
    ), random.Random(0)
    rows += [(800 + 8 * i, apply_random_edits(rng, rows[0][1], 1)) for i in range(400)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows if doc_id % 3] + [
        (None, 1),
        (3, None),
    ]
    docs_df = make_documents_df(spark, [*rows, *make_edge_case_rows()])
    return ToxicityModel.fit(docs_df, make_df(spark, LABELS_SCHEMA, labels * 2))


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.5], [0.01, 0.02, 0.05, 0.15]
    )
    votes = (rng.random(rates.shape) < rates)[:, [0, 1, 2, 3, 3, 3]]
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = LabelModel.fit(
        vote_patterns, counts, np.full(len(counts), np.nan), np.full(6, 0.25)
    )
    assert label_model.prior == pytest.approx(0.2, abs=0.02)
    assert label_model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.03
    )
    assert (
        label_model.correlations[3, 5] > 0.99
        and abs(label_model.correlations[0, 1]) < 0.05
    )
    correlated_prob, independent_prob = label_model.posterior(
        np.array([[0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0]], bool)
    )
    assert correlated_prob < 0.1 and independent_prob > 0.9


@pytest.mark.parametrize(
    "text, fired",
    [
        ("You are such a MORON", {"personal_attack", "insults"}),
        ("shut up or I will hurt you", {"dismissal", "threat"}),
        ("sh*t, quel CRÉTIN", {"masked_profanity", "french"}),
        ("BUY THIS NOW! Thanks.", {"shouting", "courtesy"}),
        ("A foolproof oxymoron.", set()),
    ],
)
def test_rule_based_labelling_functions(text, fired):
    (votes,) = LabellingFunctions(TermSet.of_words([])).votes(pa.array([text]))
    assert {
        name for name, vote in zip(LABELLING_FUNCTION_NAMES, votes) if vote
    } == fired


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    toxic_words = [f"{i}grumb" for i in range(5000)]
    clean_text = " ".join(f"ba{i}" for i in range(5000))
    rows = [(" ".join(toxic_words), 1)] * 6 + [(clean_text, 0)] * 30
    learned_terms = select_predictive_terms(
        make_df(spark, "text string, belief int", rows)
    )
    votes = LabellingFunctions(learned_terms).votes(
        pa.array([*toxic_words, clean_text])
    )[:, LABELLING_FUNCTION_NAMES.index("learned_word")]
    assert votes[:-1].all() and not votes[-1]


def test_held_out_accuracy_is_robust_to_near_duplicates_in_training_data(spark, model):
    assert (
        count_misclassified(
            spark,
            model,
            make_corpus(10_000, 400, [ENGLISH_TOXIC_WORDS, FOREIGN_TOXIC_WORDS]),
        )
        <= 2
    )
    assert model.voter_accuracies()["insults"] > 0.9


def test_classifier_generalizes_beyond_labelling_functions_without_labels(spark):
    docs_df = make_documents_df(
        spark, make_corpus(0, 1200, [[*ENGLISH_TOXIC_WORDS, "blorp", "snarg", "zwick"]])
    )
    fitted_model = ToxicityModel.fit(docs_df, make_df(spark, LABELS_SCHEMA, []))
    assert (
        count_misclassified(
            spark, fitted_model, make_corpus(10_000, 200, [ENGLISH_TOXIC_WORDS])
        )
        == 0
    )
    (_, toxic_score), (_, clean_score) = sorted(
        predict_scores(spark, fitted_model, [(1, "blorp snarg"), (2, "ba de")])
    )
    assert toxic_score > 10 * clean_score


def test_passes_edge_cases_and_flags_toxicity_at_end_of_long_text(spark, model):
    scores = predict_scores(spark, model, make_edge_case_rows())
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.3 for _, score in scores
    )
    long_text = f"{prose(random.Random(1), 2000)} {' '.join(ENGLISH_TOXIC_WORDS * 3)}"
    assert predict_scores(spark, model, [(1, long_text)])[0][1] > 0.3


def test_empty_corpus_and_labels(spark):
    untrained_model = ToxicityModel.fit(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert predict_scores(spark, untrained_model, []) == []
    assert predict_scores(spark, untrained_model, [(1, "ba de")])[0][1] < 0.3
