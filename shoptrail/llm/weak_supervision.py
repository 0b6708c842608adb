"""Weak supervision from labeling functions that vote +1, -1 or 0 (abstain), without ground truth.

Accuracy estimation and model fitting need only the frequency of each pattern of votes and features.
Spark aggregates these counts over the whole corpus. The number of patterns is bounded by the labeling
functions and features, not by the size of the data.
"""

from collections.abc import Sequence

import numpy as np

# Weight of a labeling function's prior accuracy, as a pseudo-count of observed votes.
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.51, 0.999)
_EM_STEPS = 200
_NUM_SWEEPS = 60


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeling function's accuracy by expectation-maximization (Dawid and Skene, 1979).

    ``votes`` has one row per pattern and one column per labeling function. Errors are assumed to be
    independent, so agreement is evidence of accuracy. Patterns with fewer than two nonzero votes
    provide no such evidence and are excluded.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    accuracies = priors
    for _ in range(_EM_STEPS):
        positive_prob = posterior(votes, accuracies)[:, None]
        expected_correct = counts @ (
            positive_prob * (votes > 0) + (1 - positive_prob) * (votes < 0)
        )
        accuracies = np.clip(
            (expected_correct + _PRIOR_VOTES * priors)
            / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_ACCURACY_RANGE
        )
    return accuracies


def posterior(
    votes: np.ndarray, accuracies: np.ndarray, base_rate: float = 0.5
) -> np.ndarray:
    """Return the posterior probability that the true label is +1 for each vote pattern."""
    return _sigmoid(logit(base_rate) + votes @ logit(accuracies))


def fit_logistic(
    features: Sequence[Sequence[str]],
    soft_labels: np.ndarray,
    counts: np.ndarray,
    penalties: Sequence[float],
) -> dict[str, float]:
    """Fit a logistic regression on probabilistic labels and return the weights by feature name.

    Each pattern has one feature name per slot, and ``penalties`` gives each slot's L2 strength. Features
    within a slot are mutually exclusive, so their weights are updated together in a single Newton step.
    """
    slots = [np.unique(names, return_inverse=True) for names in zip(*features)]
    weights = [np.zeros(len(names)) for names, _ in slots]
    margins = np.zeros(len(counts))
    for _ in range(_NUM_SWEEPS):
        for (_, feature_idx), slot_weights, penalty in zip(slots, weights, penalties):
            predicted = _sigmoid(margins)
            gradient = (
                np.bincount(feature_idx, counts * (soft_labels - predicted))
                - penalty * slot_weights
            )
            step = np.clip(
                gradient
                / (
                    np.bincount(feature_idx, counts * predicted * (1 - predicted))
                    + penalty
                ),
                -1,
                1,
            )
            slot_weights += step
            margins += step[feature_idx]
    return {
        name: value
        for (names, _), slot_weights in zip(slots, weights)
        for name, value in zip(names.tolist(), slot_weights.tolist())
    }


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert a probability to log odds."""
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
