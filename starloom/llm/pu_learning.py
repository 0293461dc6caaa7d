"""Numerical routines for training a linear classifier on positive and unlabelled (PU) examples.

See Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", NeurIPS 2017, and Garg et al., "Mixture Proportion Estimation and PU Learning",
NeurIPS 2021.
"""

import numpy as np

STEPS = 200
LEARNING_RATE = 0.1
WEIGHT_DECAY = 0.02


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights with Adam to minimise the non-negative PU risk under the sigmoid loss.

    Given `prior`, the fraction of positives among the unlabelled rows, the risk is
    `prior * loss(positives as +) + max(0, loss(unlabelled as -) - prior * loss(positives as -))`.
    The difference is an unbiased estimate of the loss on negatives. It only falls below zero by
    overfitting, which triggers a gradient ascent step. The first feature must be the constant 1.
    """
    weights = np.zeros(positives.shape[1], np.float32)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    decay = np.full_like(weights, WEIGHT_DECAY / np.sqrt(len(positives)))
    decay[0] = 0
    for step in range(1, STEPS + 1):
        positive_score, positive_grad = _mean_score_and_gradient(positives, weights)
        unlabelled_score, unlabelled_grad = _mean_score_and_gradient(
            unlabelled, weights
        )
        negative_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_score - prior * positive_score >= 0:
            grad = negative_grad - prior * positive_grad + decay * weights
        else:
            grad = decay * weights - negative_grad
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3
        weights -= LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
    return weights


def estimate_best_bin_prior(
    positive_hist: np.ndarray, unlabelled_hist: np.ndarray
) -> float:
    """Estimate the fraction of positives among the unlabelled rows from two score histograms.

    Above a score that no negative reaches, the unlabelled tail fraction is the prior times the
    positive tail fraction. The threshold is chosen to minimise that ratio's upper confidence bound.
    The positives must be held out from the scoring model's training data.
    """
    totals = np.array([positive_hist.sum(), unlabelled_hist.sum()])
    tails = (
        np.cumsum([positive_hist[::-1], unlabelled_hist[::-1]], axis=1)
        / totals[:, None]
    )
    positive_tail, unlabelled_tail = tails[:, tails[0] > 0]
    error_bound = np.sqrt(np.log(40) / (2 * totals)).sum()
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1))


def _mean_score_and_gradient(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score (the loss with all rows labelled negative) and its gradient."""
    scores = sigmoid(features @ weights)
    return float(scores.mean()), (scores * (1 - scores)) @ features / len(features)
