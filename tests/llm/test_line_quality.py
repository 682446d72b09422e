"""Tests for the line-quality CRF: inference against enumeration, and held-out accuracy."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    random_sentence,
)
from tests.support import make_df, collect_tuples
from tillhouse.llm.line_quality import LineQualityModel, forward_backward

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(rng: random.Random, lines: int) -> str:
    """Generate deliberately corrupted, low-quality text."""
    corrupt_word = rng.choice(
        [lambda w: f"{w.upper()}!!", lambda w: f"{w} |", lambda w: f"{w} " * 5]
    )
    return "\n".join(
        " ".join(map(corrupt_word, random_sentence(rng, 15).split()))
        for _ in range(lines)
    )


def make_corpus(first_id: int, n_docs: int) -> list[tuple]:
    rng = random.Random(first_id)
    ids = range(first_id, first_id + n_docs)
    return [
        (doc_id, (prose if doc_id % 5 else junk)(rng, rng.randint(1, 8)))
        for doc_id in ids
    ]


@pytest.fixture(scope="module")
def model(spark) -> LineQualityModel:
    rows = [*make_corpus(0, 400), *make_edge_case_rows()]
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(400)] + [
        (None, 1),
        (3, None),
        (9000, 0),
    ]
    return LineQualityModel.fit(
        make_documents_df(spark, rows), make_df(spark, LABELS_SCHEMA, labels * 2)
    )


def predict_quality(spark, model: LineQualityModel, rows: list[tuple]) -> list[tuple]:
    docs = make_documents_df(spark, rows)
    return collect_tuples(
        docs.select("doc_id", model.judge("text").alias("v")).select("doc_id", "v.*")
    )


def test_forward_backward_matches_enumeration():
    emissions = np.random.default_rng(0).normal(0, 2, 12)
    offsets = np.array([0, 1, 7, 9, 12])
    marginals = []
    expected_agreements = 0
    log_partition = 0
    for start, end in pairwise(offsets):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        agreements = (paths[:, 1:] == paths[:, :-1]).sum(axis=1)
        weights = np.exp(paths @ emissions[start:end] + 1.3 * agreements)
        marginals.extend(weights @ paths / weights.sum())
        expected_agreements += weights @ agreements / weights.sum()
        log_partition += np.log(weights.sum())
    actual_marginals, *totals = forward_backward(emissions, offsets, 1.3)
    assert [*actual_marginals, *totals] == pytest.approx(
        [*marginals, expected_agreements, log_partition]
    )


def test_held_out_accuracy(spark, model):
    predictions = predict_quality(spark, model, make_corpus(1000, 300))
    assert (
        np.mean(
            [(score >= 0.3) == (doc_id % 5 > 0) for doc_id, score, _ in predictions]
        )
        >= 0.98
    )


def test_mixed_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(1)
    text = f"{prose(rng, 30)}\n{junk(rng, 10)}"
    ((_, score, line_scores),) = predict_quality(spark, model, [(1, text)])
    lengths = [len(line.encode()) + 1 for line in text.split("\n")]
    assert [value > 0.5 for value in line_scores] == [True] * 30 + [False] * 10
    assert score == pytest.approx(np.average(line_scores, weights=lengths))


def test_scores_edge_case_rows(spark, model):
    predictions = predict_quality(spark, model, make_edge_case_rows())
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score, _ in predictions
    )
    null_score, empty_score = (
        next(score for doc_id, score, _ in predictions if doc_id == k)
        for k in (9000, 9002)
    )
    assert null_score == pytest.approx(empty_score)


def test_scores_document_with_half_a_million_lines(spark, model):
    ((_, score, line_scores),) = predict_quality(
        spark, model, [(1, "BUY!!\n" * 500_000)]
    )
    assert score < 0.3 and len(line_scores) == 500_001


def test_empty_input_and_labels(spark):
    untrained_model = LineQualityModel.fit(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert predict_quality(spark, untrained_model, []) == []
    assert predict_quality(spark, untrained_model, [(1, "a\nb")]) == [
        (1, 0.5, (0.5, 0.5))
    ]
