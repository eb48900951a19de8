"""Numerical utilities shared by the lightweight models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

LBFGS_HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-12
TOLERANCE = 1e-7


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to a probability distribution."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    objective: Objective, initial_params: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run up to `max_iterations` L-BFGS iterations on an objective that returns its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while True:
            next_loss, next_gradient = objective(params + step_size * direction)
            if next_loss <= loss + SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            if (step_size := step_size / 2) < MIN_STEP_SIZE:
                return params
        step = step_size * direction
        grad_diff = next_gradient - gradient
        improvement = loss - next_loss
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if improvement <= TOLERANCE * abs(loss):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
