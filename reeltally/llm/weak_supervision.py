"""Weak supervision: learn from agreement between labelers instead of from manual labels.

See Ratner et al., "Data Programming" (2016). Both models need only the candidate count for each
distinct combination of votes and features, a table that does not grow with the corpus.
"""

import numpy as np

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.9
_PRIOR_VOTE_COUNT = 20
_RELIABILITY_RANGE = (0.55, 0.99)
_MAX_STEPS = 200


def logit(probability):
    """Convert a probability to log-odds."""
    return np.log(probability / (1 - probability))


def sigmoid(log_odds):
    """Convert log-odds to a probability, the inverse of :func:`logit`."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def estimate_reliabilities(
    votes: np.ndarray, base_rates: np.ndarray, counts: np.ndarray
):
    """Estimate each labeler's accuracy by expectation-maximization.

    ``counts`` is the number of candidates for each row of ``votes``. Rows with a single vote are
    excluded, because no other labeler can contradict that vote.
    """
    weights = counts * (np.abs(votes).sum(axis=1) > 1)
    total_votes = weights @ np.abs(votes) + _PRIOR_VOTE_COUNT
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        posterior = sigmoid(logit(base_rates) + votes @ logit(reliabilities))[:, None]
        expected_correct = weights @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        accuracies = (
            expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTE_COUNT
        ) / total_votes
        reliabilities = accuracies.clip(*_RELIABILITY_RANGE)
    return reliabilities


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels by Newton's method, L2-regularized toward ``prior``."""
    weights = prior
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + weights - prior
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        weights = weights - step / max(1.0, np.abs(step).max())
    return weights
