"""Fit a label model and a classifier to aggregated counts of each distinct vote and feature pattern.

Spark counts the patterns over the whole corpus. The number of patterns depends on the labelers, not on the corpus
size, so the fit is exact and its cost is fixed.
"""

import numpy as np

# Prior on each labeler's reliability: the assumed accuracy and its weight in pseudo-votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 10

_RELIABILITY_RANGE = (0.51, 0.999)
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9
_L2_PENALTY = 0.01


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes, and the probability that each vote pattern is positive.

    Uses expectation-maximisation (Dawid and Skene, 1979), assuming labelers have independent errors and are better
    than chance. ``votes`` has one row of -1, 0 and 1 per pattern; ``known_labels`` holds its true label, or NaN.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        soft_labels = np.where(
            np.isnan(known_labels),
            _sigmoid(votes @ np.log(reliability / (1 - reliability))),
            known_labels,
        )
        correct_votes = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        estimate = (correct_votes + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliability, previous = np.clip(estimate, *_RELIABILITY_RANGE), reliability
        if np.abs(reliability - previous).max() < _TOLERANCE:
            break
    return reliability, soft_labels


def fit_classifier(
    features: np.ndarray, counts: np.ndarray, soft_labels: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to ``soft_labels`` with damped Newton steps and return its weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - soft_labels * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - soft_labels)) + _L2_PENALTY * weights
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
