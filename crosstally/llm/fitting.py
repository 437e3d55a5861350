"""L-BFGS solver for fitting small models to bounded-size samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    objective: Objective, n_params: int, max_iterations: int = 100
) -> np.ndarray:
    """Return the parameters that minimise ``objective``, using L-BFGS initialised at zero.

    ``objective`` takes a vector of length ``n_params`` and returns the loss and its gradient.
    """
    params = np.zeros(n_params)
    history = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        step = -_times_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
            if np.abs(step).max() < 1e-9:
                return params
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-6 * abs(loss):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return params


def _times_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction = gradient.astype(np.float64)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
