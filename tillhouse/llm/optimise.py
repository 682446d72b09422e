"""L-BFGS for smooth objectives with a few thousand weights, used to fit classifiers on a sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

LBFGS_HISTORY_SIZE = 10


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    max_steps: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run L-BFGS starting from zero weights. `objective` must return the loss and its gradient."""
    weights = np.zeros(n_weights)
    loss, gradient = objective(weights)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(weights + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return weights
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        weights, (loss, gradient) = weights + step, trial
        if improvement <= tolerance * max(abs(loss), 1):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
