"""Weak supervision from the votes of noisy labeling functions (Ratner et al., 2016).

Spark counts each combination of votes and features across all candidates. The label model and the
classifier are both fitted on these counts, so the training set size depends on the features rather
than on the corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prior on each labeling function's accuracy, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_RELIABILITY_RANGE = (0.5, 0.99)
_L2_PENALTY = 0.05
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class WeakClassifier:
    """Labeling function accuracies per kind, and the resulting logistic regression weights."""

    reliabilities: dict[str, list[float]]
    weights: dict[str, float]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a candidate's array of features."""
        weights = F.create_map(
            *(F.lit(part) for pair in self.weights.items() for part in pair)
        )
        weights = weights.cast("map<string, double>")
        logit = F.aggregate(
            features,
            F.lit(0.0),
            lambda acc, name: acc
            + F.coalesce(F.try_element_at(weights, name), F.lit(0.0)),
        )
        return 1 / (1 + F.exp(-logit))


def fit_weak_classifier(candidates: DataFrame) -> WeakClassifier:
    """Fit on each candidate's ``kind``, ``votes`` (1, -1, or 0 to abstain) and ``features``.

    All three must come from fixed, low-cardinality sets. Candidates on which every labeling
    function abstains are treated as negative examples.
    """
    patterns = sorted(candidates.groupBy("kind", "votes", "features").count().collect())
    if not patterns:
        return WeakClassifier({}, {})
    kinds, votes, features, counts = zip(*patterns)
    kinds = np.array(kinds)
    votes = np.array(votes)
    counts = np.array(counts, float)
    reliabilities = {}
    targets = np.zeros(len(patterns))
    for kind in np.unique(kinds).tolist():
        mask = (kinds == kind) & votes.any(axis=1)
        reliability = estimate_reliabilities(votes[mask], counts[mask])
        reliabilities[kind] = reliability.tolist()
        targets[mask] = _posterior(votes[mask], reliability)
    names = sorted(set().union(*features))
    multi_hot = np.array(
        [[name in row for name in names] for row in map(set, features)], float
    )
    weights = _fit_logistic_regression(multi_hot, targets, counts)
    return WeakClassifier(reliabilities, dict(zip(names, weights.tolist())))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy by expectation-maximisation.

    A single vote carries no information on accuracy, so only candidates with several are used.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    reliability = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_ITERATIONS):
        p_positive = _posterior(votes, reliability)[:, None]
        expected_correct = counts @ (
            (votes == 1) * p_positive + (votes == -1) * (1 - p_positive)
        )
        reliability = (expected_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliability = reliability.clip(*_RELIABILITY_RANGE)
    return reliability


def _posterior(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    return _sigmoid(votes @ np.log(reliability / (1 - reliability)))


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit weights to soft targets by Newton's method, with an L2 penalty and a capped step size."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (probs - targets)) + _L2_PENALTY * weights
        hessian = (inputs.T * (counts * probs * (1 - probs))) @ inputs
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
