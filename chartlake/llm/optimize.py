"""L-BFGS and Adam optimizers for training the small models in this package."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


def minimize(
    objective: Objective, x0: np.ndarray, max_steps: int = 100, tolerance: float = 1e-5
) -> np.ndarray:
    """Run L-BFGS with backtracking on a convex `objective` that returns its value and gradient."""
    x, history = x0, deque(maxlen=_HISTORY_SIZE)
    value, gradient = objective(x)
    for _ in range(max_steps):
        direction = -_inverse_hessian_times(gradient, history)
        slope, step_size = dot(gradient, direction), 1.0
        while True:
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + _SUFFICIENT_DECREASE * step_size * slope:
                break
            if (step_size := step_size / 2) < _MIN_STEP_SIZE:
                return x
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        x = x + delta_x
        if value - new_value <= tolerance * abs(value) or dot(delta_x, delta_grad) <= 0:
            break
        history.append((delta_x, delta_grad, dot(delta_x, delta_grad)))
        value, gradient = new_value, new_gradient
    return x


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a single-threaded dot product. Multithreading is slower, especially under load."""
    return np.einsum("i,i", a, b)


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(1.0, dot(vector, vector) ** 0.5)
    alphas = []
    for delta_x, delta_grad, curvature in reversed(history):
        alphas.append(dot(delta_x, vector) / curvature)
        vector = vector - alphas[-1] * delta_grad
    _, delta_grad, curvature = history[-1]
    vector = vector * (curvature / dot(delta_grad, delta_grad))
    for delta_x, delta_grad, curvature in history:
        vector = vector + (alphas.pop() - dot(delta_grad, vector) / curvature) * delta_x
    return vector


class Adam:
    """Updates `parameters` in place, decaying the learning rate linearly to zero over `steps`."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
