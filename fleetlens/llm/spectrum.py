"""Compute the leading eigenpairs of a symmetric matrix by spectrum slicing.

By Sylvester's law of inertia, the number of positive pivots in the LDL^T factorization of
``A - shift * I`` equals the number of eigenvalues above ``shift``. Bisection on that count isolates
an eigenvalue, Rayleigh quotient iteration converges to it cubically, and two more counts verify its
index. See Parlett, "The Symmetric Eigenvalue Problem" (1980), chapters 3 and 4.
"""

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(np.float64).eps

# Each iteration halves the bracket, so it reaches machine precision well before this limit.
MAX_ITERATIONS = 200


class Spectrum:
    """Eigensolver for a symmetric matrix. Eigenvalues are indexed from 1 in descending order."""

    def __init__(self, matrix: np.ndarray):
        # Scale by the infinity norm so that all eigenvalues lie in [-1, 1].
        self._scale = float(np.abs(matrix).sum(axis=1).max(initial=0)) or 1.0
        self._matrix = matrix / self._scale
        self._noise = 4 * (len(matrix) + 4) * EPSILON
        diagonal, off_diagonal = _tridiagonalize(self._matrix)
        self._rows = list(zip(diagonal.tolist(), [0.0, *(off_diagonal**2).tolist()]))

    def count_above(self, shift: float) -> int:
        """Return the number of eigenvalues greater than ``shift``."""
        return self._inertia(shift / self._scale)

    def leading(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``count`` largest eigenvalues and their unit eigenvectors as columns.

        Repeated eigenvalues get an orthonormal basis of their eigenspace. The largest-magnitude
        entry of each vector is made positive so that the result is deterministic.
        """
        values = np.zeros(count)
        vectors = np.zeros((len(self._matrix), count))
        deflated = self._matrix
        for i in range(count):
            values[i], vector = self._eigenpair(i + 1, deflated)
            vectors[:, i] = vector * np.sign(vector[np.abs(vector).argmax()])
            deflated = _deflate(deflated, vector)
        return values * self._scale, vectors

    def _inertia(self, shift: float) -> int:
        """Count the positive LDL^T pivots. In tridiagonal form this is stable without pivoting."""
        num_positive, pivot = 0, 1.0
        for diagonal, off_diagonal_sq in self._rows:
            pivot = (diagonal - shift - off_diagonal_sq / pivot) or -(EPSILON**2)
            num_positive += pivot > 0
        return int(num_positive)

    def _brackets(self, k: int) -> Iterator[tuple[float, float]]:
        """Yield shrinking intervals that contain only the k-th eigenvalue and any equal to it."""
        low = -2.0
        high = 2.0
        above_low = len(self._matrix)
        above_high = 0
        for _ in range(MAX_ITERATIONS):
            midpoint = (low + high) / 2
            if (above_mid := self._inertia(midpoint)) >= k:
                low, above_low = midpoint, above_mid
            else:
                high, above_high = midpoint, above_mid
            if above_low - above_high == 1 or high - low <= self._noise:
                yield low, high

    def _eigenpair(self, k: int, matrix: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the k-th eigenpair by safeguarded Rayleigh quotient iteration.

        The shift falls back to the bracket's midpoint when the quotient is outside the bracket.
        Iteration stops once the inertia counts just above and below the quotient confirm its index.
        Their margin covers the rounding error of this eigenvector and all previous ones.
        """
        vector = np.random.default_rng(k).standard_normal(len(matrix))
        quotient = np.inf
        margin = 2 * np.sqrt(k) * self._noise
        for low, high in self._brackets(k):
            shift = quotient if low < quotient < high else (low + high) / 2
            if high - low <= margin:
                # Inertia cannot separate values this close. Approach from above to skip none.
                shift = high + margin
            vector = _solve_shifted(matrix, shift, vector)
            vector /= np.linalg.norm(vector)
            product = matrix @ vector
            quotient = float(vector @ product)
            if np.linalg.norm(product - quotient * vector) <= self._noise:
                if (
                    self._inertia(quotient + margin)
                    < k
                    <= self._inertia(quotient - margin)
                ):
                    return quotient, vector
        raise ArithmeticError(f"eigenvalue {k} could not be certified")


def _solve_shifted(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(matrix - shift * np.eye(len(vector)), vector)
    except np.linalg.LinAlgError:
        # The shift is exactly an eigenvalue, so the system is singular. Perturb it and retry.
        return _solve_shifted(matrix, shift + 2 * EPSILON, vector)


def _deflate(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Deflate the matrix so that ``vector`` is an exact eigenvector with the lowest eigenvalue."""
    projected = matrix - np.outer(matrix @ vector, vector)
    return (
        projected - np.outer(vector, vector @ projected) - 3 * np.outer(vector, vector)
    )


def _tridiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the diagonal and off-diagonal after Householder tridiagonalization.

    The reflections preserve inertia and reduce each inertia count from cubic to linear time.
    """
    work = matrix.copy()
    for row in range(len(work) - 2):
        reflector = work[row, row + 1 :].copy()
        submatrix = work[row + 1 :, row + 1 :]
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[0])
        if abs(signed_norm) > EPSILON**2:
            reflector[0] += signed_norm
            reflector /= np.linalg.norm(reflector)
            product = submatrix @ reflector
            update = 2 * np.outer(
                reflector, product - (reflector @ product) * reflector
            )
            submatrix -= update + update.T
            work[row, row + 1] = -signed_norm
    return np.diag(work), np.diag(work, 1)
