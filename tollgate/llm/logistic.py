"""L2-regularised logistic regression on sparse examples, fitted within a single task."""

from collections import deque
from collections.abc import Callable

import numpy as np

MAX_STEPS = 100
REMEMBERED_STEPS = 10
TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    sparse_features: tuple[np.ndarray, np.ndarray, np.ndarray],
    num_features: int,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Return the fitted feature weights followed by the intercept, which is not regularised.

    `sparse_features` holds the nonzero entries in COO format: example indices, feature indices
    and values.
    """
    rows, cols, values = sparse_features

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        logits = np.bincount(rows, values * weights[cols], len(labels)) + intercept
        errors = sample_weights * (sigmoid(logits) - labels)
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        gradient = (
            np.bincount(cols, values * errors[rows], num_features)
            + l2_penalty * weights
        )
        return loss + l2_penalty / 2 * (weights @ weights), np.append(
            gradient, errors.sum()
        )

    return _minimise_lbfgs(loss_and_gradient, np.zeros(num_features + 1))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=REMEMBERED_STEPS)
    loss, gradient = objective(params)
    for _ in range(MAX_STEPS):
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1.0)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        vector = (
            vector + (alphas.pop() - grad_diff @ vector / (step @ grad_diff)) * step
        )
    return vector
