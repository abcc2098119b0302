"""Leading eigenvectors by Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006).

The matrix is only ever applied to a thin block of vectors. A Chebyshev polynomial is bounded by 1 on the unwanted
part of the spectrum and grows faster than any other outside it, so it needs about the square root of the number of
matrix products that power iteration does. After each filter, the block is orthonormalised and rotated to Ritz vectors.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Maximum amplification of one block direction relative to another; beyond this, the weaker is lost to rounding error.
MAX_GROWTH = 1e10
MAX_DEGREE = 24
# Double the block size if the gap from the wanted eigenvalues to the unwanted interval is below this fraction of its width.
MIN_GAP = 0.005

MatrixProduct = Callable[[np.ndarray], np.ndarray]


class EigenConvergenceError(ArithmeticError):
    """Raised when the eigenvectors do not converge to the requested tolerance within the allowed number of passes."""


class Eigenpairs(NamedTuple):
    """Descending ``values``, their ``vectors`` as columns, and the largest relative ``residual`` among them."""

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    passes: int


def _apply_chebyshev_filter(
    matmul: MatrixProduct,
    block: np.ndarray,
    product: np.ndarray,
    low: float,
    high: float,
    degree: int,
) -> np.ndarray:
    """Apply the interval's Chebyshev polynomial to ``block`` by recurrence; ``product`` is ``matmul(block)``."""
    centre = (high + low) / 2
    radius = (high - low) / 2
    previous = block
    current = (product - centre * block) / radius
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * (matmul(current) - centre * current) / radius - previous,
        )
    return current


def _estimate_min_eigenvalue(
    values: np.ndarray, high: float, trace: float, dimensions: int
) -> float:
    """Estimate the smallest eigenvalue, assuming those outside the block extend twice as far below their mean as above."""
    mean = (trace - values.sum()) / max(dimensions - len(values), 1)
    return max(3 * mean - 2 * high, 0.0) if mean < high else 0.0


def _growth_rate(eigenvalue: float, low: float, high: float) -> float:
    """Return the log of the amplification factor per filter degree for an eigenvalue above the interval."""
    return math.acosh(max(2 * (eigenvalue - low) / (high - low) - 1, 1 + 1e-9))


def compute_top_eigenpairs(
    matmul: MatrixProduct,
    dimensions: int,
    trace: float,
    k: int,
    n_oversamples: int,
    tolerance: float,
    max_passes: int,
) -> Eigenpairs:
    """Compute the ``k`` largest eigenpairs of the positive semi-definite matrix that ``matmul`` multiplies by.

    The block has ``n_oversamples`` extra vectors to widen the gap to the unwanted interval, whose upper bound is
    the block's last Ritz value. The lower bound is estimated, which damps a flat spectrum far more than using 0; an
    eigenvalue below it is amplified, appears in the block and corrects the estimate. Iteration has converged when
    every residual is at most ``tolerance`` times the largest eigenvalue. Raises ``EigenConvergenceError`` if that
    does not happen within ``max_passes``.
    """
    rng = np.random.default_rng(0)
    block = rng.normal(size=(dimensions, min(k + n_oversamples, dimensions)))
    passes = 0
    degree = 1
    low = 0.0
    high = 0.0
    max_low = math.inf
    while True:
        basis = np.linalg.qr(block)[0]
        product, passes = matmul(basis), passes + 1
        values, rotation = (
            array[..., ::-1] for array in np.linalg.eigh(basis.T @ product)
        )
        basis, product = basis @ rotation, product @ rotation
        residual = (
            np.linalg.norm((product - basis * values)[:, :k], axis=0).max() / values[0]
        )
        if residual <= tolerance:
            return Eigenpairs(values[:k], basis[:, :k], float(residual), passes)
        if passes >= max_passes:
            raise EigenConvergenceError(
                f"the residual is still {residual:.1e} after {passes} passes"
            )
        if low > 0 and values[-1] < low:
            block = np.where(values < low, rng.normal(size=basis.shape), basis)
            low = max_low = max(values[-1] - (low - values[-1]) / 4, 0.0)
            continue

        # A random block's Ritz values cluster around the spectrum's mean, so the first filter damps its lower half.
        cutoff = max(
            np.median(values) if passes == 1 else max(high, values[-1]),
            values[0] / MAX_GROWTH,
        )
        high = max(high, values[-1])
        min_estimate = _estimate_min_eigenvalue(
            values, values[0] if passes == 1 else cutoff, trace, dimensions
        )
        low = max(min(min_estimate, max_low, values[-1] * (1 - 1e-9)), 0.0)
        has_small_gap = passes > 1 and abs(values[k - 1] - cutoff) < MIN_GAP * (
            cutoff - low
        )
        if has_small_gap and len(values) < dimensions:
            block = np.hstack([basis, rng.normal(size=basis.shape)])[:, :dimensions]
            low = 0.0
            high = 0.0
            continue
        required_degree = math.ceil(
            math.log(4 * residual / tolerance)
            / _growth_rate(values[k - 1], low, cutoff)
        )
        max_stable_degree = int(
            math.log(MAX_GROWTH) / _growth_rate(values[0], low, cutoff)
        )
        degree = max(
            1,
            min(
                required_degree,
                max_stable_degree,
                3 * degree,
                MAX_DEGREE,
                max_passes - passes,
            ),
        )
        block = _apply_chebyshev_filter(matmul, basis, product, low, cutoff, degree)
        passes = passes + degree - 1
