"""Non-negative least squares for a wide matrix whose columns are sums of a few unit vectors."""

import numpy as np

_TOLERANCE = 1e-9
# The algorithm terminates in exact arithmetic; this limit guards against cycling from rounding.
_MAX_STEPS_PER_ROW = 10
# Rank-one updates are buffered and applied together as a single matrix product.
_MAX_PENDING_UPDATES = 48


def solve(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes ||A x - target||, using the Lawson-Hanson algorithm.

    A[i, j] is the number of times row i appears in `columns[j]`; row 0 is padding and is ignored.
    The active columns stay linearly independent, so x has no more positive entries than A has rows.
    This sparsity lets it be rounded to integers with little loss.
    """
    scale = max(target[1:].max(initial=0), 1)
    target = np.append(0, target[1:]) / scale
    entries = np.ascontiguousarray(columns.T)
    norms = np.sqrt(((entries[:, None] == entries) & (entries > 0)).sum(axis=(0, 1)))
    active = _ActiveSet(columns, target)
    x = np.zeros(len(target))
    for _ in range(_MAX_STEPS_PER_ROW * len(target)):
        residual = target - active.times(x)
        gain = sum(residual.take(rows) for rows in entries) / norms
        gain[active.chosen[active.used]] = 0
        if gain.max(initial=0) <= _TOLERANCE or not active.add(gain.argmax()):
            break
        while (blocking := np.flatnonzero(active.used & (active.solution <= 0))).size:
            step_sizes = x[blocking] / np.maximum(
                x[blocking] - active.solution[blocking], 1e-300
            )
            x += step_sizes.min() * (active.solution - x)
            active.remove(blocking[step_sizes.argmin()])
        x = active.solution * active.used
    result = np.zeros(len(columns))
    result[active.chosen[active.used]] = scale * x[active.used]
    return result


class _ActiveSet:
    """The active columns, one per slot, and their unconstrained least-squares `solution`.

    The inverse Gram matrix is updated incrementally to avoid solving a linear system at each step.
    """

    def __init__(self, columns: np.ndarray, target: np.ndarray):
        num_slots = len(target)
        self._columns, self._target = columns, target
        self.used = np.zeros(num_slots, bool)
        self.chosen = np.zeros(num_slots, int)
        self.solution = np.zeros(num_slots)
        self._rows = np.zeros((num_slots, columns.shape[1]), int)
        self._inverse = np.zeros((num_slots, num_slots))
        self._corrections = np.zeros((_MAX_PENDING_UPDATES, num_slots))
        self._factors = np.zeros(_MAX_PENDING_UPDATES)
        self._pending = 0

    def times(self, x: np.ndarray) -> np.ndarray:
        return self._spread(self._rows.ravel(), x.repeat(self._rows.shape[1]))

    def add(self, column: int) -> bool:
        """Add a column, or return False if it is linearly dependent on the active columns."""
        rows = self._columns[column]
        dense = self._spread(rows, np.ones(len(rows)))
        gram_col = dense[self._rows].sum(axis=1)
        direction = self._inverse_times(gram_col)
        schur_complement = dense @ dense - gram_col @ direction
        if schur_complement <= _TOLERANCE:
            return False
        slot = self.used.argmin()
        direction[slot] = -1
        self.solution -= (
            direction
            * (dense @ self._target - gram_col @ self.solution)
            / schur_complement
        )
        self._correct(direction, 1 / schur_complement)
        self.used[slot], self.chosen[slot], self._rows[slot] = True, column, rows
        return True

    def remove(self, slot: int) -> None:
        direction = self._inverse_times(1.0 * (np.arange(len(self.used)) == slot))
        self.solution -= direction * self.solution[slot] / direction[slot]
        self._correct(direction, -1 / direction[slot])
        self.used[slot], self._rows[slot], self.solution[slot] = False, 0, 0
        self._inverse[slot] = self._inverse[:, slot] = self._corrections[:, slot] = 0

    def _spread(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights * (rows > 0), len(self._target))

    def _inverse_times(self, vector: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(vector)
        coefficients = self._factors * (self._corrections[:, nonzero] @ vector[nonzero])
        return (
            vector[nonzero] @ self._inverse[nonzero] + coefficients @ self._corrections
        )

    def _correct(self, direction: np.ndarray, factor: float) -> None:
        self._corrections[self._pending], self._factors[self._pending] = (
            direction,
            factor,
        )
        self._pending += 1
        if self._pending == _MAX_PENDING_UPDATES:
            self._inverse += (self._corrections.T * self._factors) @ self._corrections
            self._factors[:], self._pending = 0, 0
