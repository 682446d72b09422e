"""Generative model of noisy labeling function (LF) votes, conditioned on a latent true label.

Within each class, an LF has its own firing rate, which may depend on one other LF. The dependencies
form a forest over the most correlated pairs (Chow and Liu, 1968), so two redundant LFs count
roughly as one. Expectation-maximization (EM) estimates the class prior, the rates and the forest
from the votes. Any known labels are held fixed to anchor the fit.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tillhouse.llm.optimise import sigmoid

MIN_CORRELATION = 0.2
MAX_STEPS = 100
# Pseudocount, in documents, that keeps every estimated rate away from 0 and 1.
SMOOTHING = 1.0


@dataclass(frozen=True)
class LabelModel:
    """Label model with firing probabilities `rates[label, lf, parent_vote]`; roots have parent -1."""

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        initial_weights: np.ndarray,
    ) -> Self:
        """Fit on distinct rows of `votes` weighted by `counts`; `labels` is NaN where unknown.

        `initial_weights` weights each LF when initializing EM; a negative weight votes for label 0.
        """
        probs = np.where(
            np.isnan(labels), np.clip(votes @ initial_weights, 0, 1), labels
        )
        for _ in range(MAX_STEPS):
            model = cls._estimate(
                votes, np.stack([1 - probs, probs]) * counts, initial_weights >= 0
            )
            prev_probs = probs
            probs = np.where(np.isnan(labels), model.posterior(votes), labels)
            if np.allclose(prev_probs, probs, rtol=0, atol=1e-5):
                break
        return model

    @classmethod
    def _estimate(
        cls, votes: np.ndarray, soft_counts: np.ndarray, is_positive_lf: np.ndarray
    ) -> Self:
        class_totals = soft_counts.sum(axis=1)
        vote_counts = soft_counts @ votes
        means = vote_counts / np.maximum(class_totals, 1e-9)[:, None]
        covariance = sum(
            ((votes - m).T * weights) @ (votes - m)
            for m, weights in zip(means, soft_counts)
        )
        std_devs = np.sqrt(np.diag(covariance) + SMOOTHING)
        correlations = covariance / np.outer(std_devs, std_devs)
        parents = _maximum_spanning_forest(np.abs(correlations))

        parent_votes = _parent_votes(votes, parents)
        firings = np.stack(
            [soft_counts @ (votes & (parent_votes == state)) for state in (0, 1)],
            axis=-1,
        )
        trials = np.stack(
            [soft_counts @ (parent_votes == state) for state in (0, 1)], axis=-1
        )
        pooled_rates = (firings.sum(axis=0) + SMOOTHING / 2) / (
            trials.sum(axis=0) + SMOOTHING
        )
        precision = (vote_counts[1] + SMOOTHING / 2) / (
            vote_counts.sum(axis=0) + SMOOTHING
        )
        return cls(
            prior=(class_totals[1] + SMOOTHING / 10) / (class_totals.sum() + SMOOTHING),
            parents=parents,
            rates=(firings + SMOOTHING * pooled_rates) / (trials + SMOOTHING),
            accuracies=np.where(is_positive_lf, precision, 1 - precision),
            correlations=correlations,
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_likelihoods = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + log_likelihoods[1]
            - log_likelihoods[0]
        )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(int)


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of edges above `MIN_CORRELATION`."""
    parents = np.full(len(weights), -1)
    best_weights = np.full(len(weights), MIN_CORRELATION)
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents
