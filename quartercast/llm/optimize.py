"""L-BFGS optimizer for the small models that are fitted on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

LBFGS_HISTORY_SIZE = 12


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _descent_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the quasi-Newton direction by two-loop recursion over past (step, gradient change) pairs."""
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_steps: int = 150,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a convex `objective`, which returns its value and gradient, with L-BFGS (Nocedal, 1980) from zero."""
    params = np.zeros(num_params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        step = _descent_direction(gradient, history)
        if -(gradient @ step) <= tolerance * max(1.0, abs(loss)):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
