"""Cumulative-link ordinal regression on sparse binary features.

Each example has a single score, the sum of its feature weights, which is shared across all grades:
``P(grade > k) = logistic(score - thresholds[k])``, with the thresholds in ascending order.
"""

from __future__ import annotations

import numpy as np

STEPS, STEP_SIZE = 600, 0.5

# Adam decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.95


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and each threshold index ``k``."""
    return _sigmoid(scores[:, None] - thresholds)


def _to_ordered_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then log gaps) to ascending thresholds."""
    return np.cumsum(
        np.concatenate((threshold_params[:1], np.exp(threshold_params[1:])))
    )


def _gradients(
    scores: np.ndarray, threshold_params: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to ``scores`` and ``threshold_params``."""
    cutpoints = np.concatenate(
        ([-np.inf], _to_ordered_thresholds(threshold_params), [np.inf])
    )
    lower_cdf = _sigmoid(cutpoints[labels] - scores)
    upper_cdf = _sigmoid(cutpoints[labels + 1] - scores)
    likelihood = np.maximum(upper_cdf - lower_cdf, 1e-12)
    cutpoint_grad = np.bincount(
        labels, lower_cdf * (1 - lower_cdf) / likelihood, len(cutpoints)
    )
    cutpoint_grad -= np.bincount(
        labels + 1, upper_cdf * (1 - upper_cdf) / likelihood, len(cutpoints)
    )
    suffix_sums = np.cumsum(cutpoint_grad[1:-1][::-1])[::-1]
    return 1 - upper_cdf - lower_cdf, suffix_sums * np.concatenate(
        ([1.0], np.exp(threshold_params[1:]))
    )


def fit(
    example_ids: np.ndarray,
    feature_ids: np.ndarray,
    labels: np.ndarray,
    lasso: np.ndarray,
    ridge: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with per-feature ``lasso`` (L1) and ``ridge`` (L2) penalties.

    Example ``example_ids[i]`` has feature ``feature_ids[i]``. ``labels`` holds each example's grade, numbered
    consecutively from 0, with at least two distinct grades. Uses full-batch proximal Adam, so it is deterministic.
    """
    n_features = len(lasso)
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log(label_cdf / (1 - label_cdf))
    parameters = np.concatenate(
        (
            np.zeros(n_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        )
    )
    lasso, ridge = (
        np.pad(penalty, (0, len(initial_thresholds))) for penalty in (lasso, ridge)
    )
    # Threshold gaps are on a log scale, so they use a lower learning rate.
    base_rates = (
        np.concatenate(
            (np.ones(n_features + 1), np.full(len(initial_thresholds) - 1, 0.1))
        )
        * STEP_SIZE
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    # Native indices and a reused buffer avoid several copies per step. take() is only in place without bounds checks.
    example_ids, feature_ids, buffer = (
        example_ids.astype(np.intp),
        feature_ids.astype(np.intp),
        np.empty(len(feature_ids)),
    )
    for step in range(1, STEPS + 1):
        scores = np.bincount(
            example_ids,
            parameters.take(feature_ids, out=buffer, mode="clip"),
            len(labels),
        )
        score_grad, threshold_grad = _gradients(scores, parameters[n_features:], labels)
        weight_grad = np.bincount(
            feature_ids,
            score_grad.take(example_ids, out=buffer, mode="clip"),
            n_features,
        )
        gradient = np.concatenate((weight_grad, threshold_grad)) + ridge * parameters
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        schedule_factor = min(step / 60, 1 - (step - 1) / STEPS)
        rates = (
            base_rates
            * schedule_factor
            / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + lasso + 1e-3)
        )
        updated = parameters - rates * first_moment / (1 - _MEAN_DECAY**step)
        parameters = np.sign(updated) * np.maximum(np.abs(updated) - rates * lasso, 0)
    return parameters[:n_features], _to_ordered_thresholds(parameters[n_features:])
