"""Non-negative least squares (NNLS) for very wide, sparse matrices.

Implements the active-set method of Lawson and Hanson, "Solving Least Squares Problems" (1974). The
solution has no more nonzero coefficients than the matrix has rows, making it suitable for rounding.
"""

import numpy as np

_TOLERANCE = 1e-7
_STEPS_PER_ROW = 30
_DEFERRED_UPDATES = 64


def solve_nnls(
    columns: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``sum(weights * (A @ x - target) ** 2)``.

    ``A[i, j]`` is the number of times row index ``i`` occurs in ``columns[j]``.
    """
    active_set = _ActiveSet(columns, target, weights)
    row_index_arrays = [np.ascontiguousarray(row_indices) for row_indices in columns.T]
    threshold = _TOLERANCE * (weights * target).max()
    for _ in range(_STEPS_PER_ROW * len(target)):
        residual = active_set.weighted_residual()
        neg_gradient = sum(
            residual.take(row_indices) for row_indices in row_index_arrays
        )
        best_column = int(neg_gradient.argmax())
        if neg_gradient[best_column] <= threshold or not active_set.add(
            best_column, neg_gradient[best_column]
        ):
            break
    return np.bincount(active_set.members, active_set.amounts, len(columns))


class _ActiveSet:
    """Tracks the active columns, one per slot, and their least-squares coefficients.

    Adding or removing a column is a rank-one update to the inverse Gram matrix. Updates are applied
    in batches because a single matrix product is much faster than many individual updates.
    """

    def __init__(
        self, columns: np.ndarray, target: np.ndarray, weights: np.ndarray
    ) -> None:
        n_rows = len(target)
        self._columns = columns
        self._target = target
        self._weights = weights
        self.members = np.zeros(n_rows, np.intp)
        self.amounts = np.zeros(n_rows)
        self._in_use = np.zeros(n_rows, bool)
        self._inverse = np.zeros((n_rows, n_rows))
        self._vectors = np.zeros((_DEFERRED_UPDATES, n_rows))
        self._scales = np.zeros(_DEFERRED_UPDATES)
        self._deferred = 0

    def weighted_residual(self) -> np.ndarray:
        row_indices = self._columns[self.members]
        fitted = np.bincount(
            row_indices.ravel(),
            self.amounts.repeat(row_indices.shape[1]),
            len(self._target),
        )
        return self._weights * (self._target - fitted)

    def add(self, column: int, neg_gradient: float) -> bool:
        """Add a column and refit. Return False if its apparent gain is only floating-point error."""
        row_indices = self._columns[column]
        weighted_column = self._weights * np.bincount(
            row_indices, minlength=len(self._target)
        )
        inner_products = (
            weighted_column[self._columns[self.members]].sum(axis=1) * self._in_use
        )
        nonzero_slots = np.flatnonzero(inner_products)
        direction = self._inverse_times(nonzero_slots, inner_products[nonzero_slots])
        squared_norm = weighted_column[row_indices].sum()
        schur_complement = squared_norm - inner_products @ direction
        if schur_complement <= _TOLERANCE**2 * squared_norm or self._in_use.all():
            return False

        slot = int(self._in_use.argmin())
        self.members[slot], self._in_use[slot], direction[slot] = column, True, -1.0
        self._update(direction, 1 / schur_complement)
        self._move_towards(self.amounts - direction * neg_gradient / schur_complement)
        return True

    def _move_towards(self, solution: np.ndarray) -> None:
        """Step towards the unconstrained solution, dropping columns whose coefficients reach zero."""
        while len(negative_slots := np.flatnonzero(solution < 0)):
            step_sizes = self.amounts[negative_slots] / (
                self.amounts[negative_slots] - solution[negative_slots]
            )
            slot = negative_slots[step_sizes.argmin()]
            self.amounts = np.maximum(
                self.amounts + step_sizes.min() * (solution - self.amounts), 0
            )
            direction = self._inverse_times(np.array([slot]), np.ones(1))
            self._update(direction, -1 / direction[slot])
            solution = solution - direction * solution[slot] / direction[slot]
            self._in_use[slot], self.amounts[slot], solution[slot] = False, 0.0, 0.0
        self.amounts = solution

    def _inverse_times(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Multiply the inverse Gram matrix by a sparse vector with ``values`` at ``slots``."""
        deferred_correction = (
            self._vectors[:, slots] @ values * self._scales
        ) @ self._vectors
        return (values @ self._inverse[slots] + deferred_correction) * self._in_use

    def _update(self, vector: np.ndarray, scale: float) -> None:
        if self._deferred == _DEFERRED_UPDATES:
            self._inverse += (self._vectors.T * self._scales) @ self._vectors
            self._scales[:], self._deferred = 0.0, 0
        self._vectors[self._deferred], self._scales[self._deferred] = vector, scale
        self._deferred += 1
