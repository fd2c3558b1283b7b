"""Proportional-odds regression (McCullagh, 1980) on sparse binary features.

An example's score is the sum of its features' weights, and ``P(level > k) = sigmoid(score - thresholds[k])``.
"""

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def significant_feature_mask(
    examples: np.ndarray, features: np.ndarray, levels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return a mask of features associated with the levels, by a chi-squared test adjusted for multiple comparisons."""
    level_counts = np.bincount(levels)
    entry_levels = levels[examples]
    observed = np.stack(
        [
            np.bincount(features[entry_levels == k], minlength=n_features)
            for k in np.unique(levels)
        ]
    )
    feature_freq = observed.sum(axis=0) / len(levels)
    expected = np.outer(level_counts, feature_freq)
    chi_squared = (
        (observed - expected) ** 2 / np.maximum(expected * (1 - feature_freq), 1)
    ).sum(axis=0)
    return chi_squared > len(level_counts) - 1 + 2 * np.log(
        max(np.count_nonzero(feature_freq), 1)
    )


def fit_ordinal(
    examples: np.ndarray,
    features: np.ndarray,
    levels: np.ndarray,
    penalty: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximum likelihood, with an L2 term of ``penalty * ||weights||^2 / 2``.

    Features are in coordinate (COO) format: example ``examples[i]`` has feature ``features[i]``. ``levels`` gives each
    example's level; every level from 0 to the maximum, which must be at least 1, has to occur. Thresholds are
    parameterized as the first threshold and the logarithms of the gaps, which keeps them ordered.
    """
    n_features = features.max(initial=-1) + 1
    n_thresholds = levels.max()

    def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            parameters, [n_features, n_features + 1]
        )
        return weights, np.cumsum(
            np.append(first_threshold, np.exp(log_gaps.clip(max=10)))
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_parameters(parameters)
        scores = np.bincount(examples, weights[features], len(levels))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_at_least = sigmoid(scores - bounds[levels])
        p_above = sigmoid(scores - bounds[levels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        grad_lower = p_at_least * (1 - p_at_least) / likelihood
        grad_upper = -p_above * (1 - p_above) / likelihood
        grad_weights = penalty * weights - np.bincount(
            features, (grad_lower + grad_upper)[examples], n_features
        )
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return penalty * weights @ weights / 2 - np.log(likelihood).sum(), np.append(
            grad_weights, grad_gaps
        )

    return unpack_parameters(
        _minimize(loss_and_gradient, np.zeros(n_features + n_thresholds), max_steps)
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize ``objective`` from ``x`` using L-BFGS with a backtracking line search. Warn if it does not converge."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    scale = 1 / max(np.abs(gradient).sum(), 1)
    for _ in range(max_steps):
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        step = step * scale
        for s, y in history:
            step = step + (alphas.pop() - y @ step / (s @ y)) * s
        while (trial := objective(x + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        loss_decrease = loss - trial[0]
        grad_delta = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if loss_decrease <= 1e-7 * loss:
            return x
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
            scale = step @ grad_delta / (grad_delta @ grad_delta)
    warnings.warn(
        f"The fit had not converged after {max_steps} steps.",
        RuntimeWarning,
        stacklevel=2,
    )
    return x
