"""Leading eigenpairs of a covariance matrix by contour integration (FEAST; Polizzi, 2009).

Integrating the resolvent (zI - V)^-1 around an interval gives the projector onto the eigenvectors
whose eigenvalues lie in it. Quadrature reduces the integral to a few complex shifted solves, and
Rayleigh-Ritz extracts the eigenpairs from the projected subspace. By Sylvester's law of inertia,
the number of positive pivots of V - sI equals the number of eigenvalues above s. These counts are
used to choose the intervals, size the subspaces, and verify that no eigenpair is missed.
"""

from collections.abc import Iterator

import numpy as np

QUADRATURE_POINTS = 16
PAIRS_PER_INTERVAL = 24
MAX_ITERATIONS = 30
# Eigenvalues below roughly this fraction of the trace are indistinguishable from rounding error.
NEGLIGIBLE_THRESHOLD = 1e-11
# Beyond this many radii from an interval's midpoint, the quadrature damps by 1e6 per iteration.
_REACH = 1.55
_NARROWEST, _WIDEST = 1.001, 64


class EigenvalueCounter:
    """Counts the eigenvalues of a symmetric matrix without computing them."""

    def __init__(self, matrix: np.ndarray) -> None:
        """Tridiagonalise with Householder reflections, so pivots are stable without reordering."""
        work = matrix.copy()
        self._couplings = np.zeros(len(matrix))
        for i in range(1, len(work)):
            reflector = work[i:, i - 1].copy()
            submatrix = work[i:, i:]
            self._couplings[i] = reflector @ reflector
            if self._couplings[i] > np.finfo(float).tiny:
                reflector[0] += np.copysign(np.sqrt(self._couplings[i]), reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update_vectors = np.stack(
                    [reflector, 2 * (product - (reflector @ product) * reflector)]
                )
                submatrix -= update_vectors.T @ update_vectors[::-1].copy()
        self._diagonal = np.diag(work)

    def n_above(self, shifts: np.ndarray | float) -> np.ndarray:
        """Count the eigenvalues above each shift from the positive pivots of the shifted matrix."""
        pivots = np.ones_like(shifts, float)
        counts = np.zeros_like(shifts, int)
        for diagonal, off_diagonal_sq in zip(
            self._diagonal, self._couplings, strict=True
        ):
            pivots = diagonal - shifts - off_diagonal_sq / pivots
            pivots = np.where(np.abs(pivots) < 1e-200, -1e-200, pivots)
            counts += pivots > 0
        return counts

    def n_between(self, low: float, high: float) -> int:
        return int(self.n_above(low) - self.n_above(high))

    def gap_between(self, low: float, high: float) -> float:
        """Return a point in a spectral gap between two positive bounds."""
        grid = np.geomspace(low, high, 4 * len(self._diagonal) + 4)
        counts = self.n_above(grid)
        return float(np.median(grid[counts == np.bincount(counts).argmax()]))


def _slice_spectrum(
    counter: EigenvalueCounter, low: float, high: float
) -> Iterator[tuple[float, float]]:
    """Intervals that hold the eigenvalues, from the top down. A tight cluster is never cut."""
    count = counter.n_between(low, high)
    ratio = high / low
    if count and (
        ratio > _WIDEST or (count > PAIRS_PER_INTERVAL and ratio > _NARROWEST)
    ):
        split_point = counter.gap_between(low * ratio**0.4, low * ratio**0.6)
        yield from _slice_spectrum(counter, split_point, high)
        yield from _slice_spectrum(counter, low, split_point)
    elif count:
        yield low, high


def spectral_projector(matrix: np.ndarray, low: float, high: float) -> np.ndarray:
    """Approximate the projector with the trapezoid rule on the circle through both bounds.

    By conjugate symmetry, only the upper half of the circle needs to be evaluated.
    """
    identity = np.eye(len(matrix))
    midpoint = (low + high) / 2
    angles = np.pi * (np.arange(QUADRATURE_POINTS) + 0.5) / QUADRATURE_POINTS
    node_offsets = (high - midpoint) * np.exp(1j * angles)
    solutions = (
        np.linalg.solve((midpoint + x) * identity - matrix, x * identity)
        for x in node_offsets
    )
    return sum(solution.real for solution in solutions) / QUADRATURE_POINTS


def _find_eigenpairs_in_interval(
    matrix: np.ndarray, counter: EigenvalueCounter, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run subspace iteration until the expected number of eigenpairs has converged."""
    midpoint = (low + high) / 2
    search_radius = _REACH * (high - low) / 2
    n_expected = counter.n_between(low, high)
    subspace_dim = counter.n_between(midpoint - search_radius, midpoint + search_radius)
    projector = spectral_projector(matrix, low, high)
    tolerance = 16 * np.finfo(float).eps * np.sqrt(len(matrix)) * np.linalg.norm(matrix)
    vectors = np.random.default_rng(0).standard_normal((len(matrix), subspace_dim))
    for _ in range(MAX_ITERATIONS):
        basis = np.linalg.qr(projector @ vectors).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ rotation
        residuals = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        converged = np.flatnonzero(
            (low < values) & (values < high) & (residuals <= tolerance)
        )[::-1]
        if len(converged) == n_expected:
            return values[converged], vectors[:, converged]
    raise ArithmeticError(
        f"found {len(converged)} of the {n_expected} eigenvalues in an interval"
    )


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` non-negligible eigenvalues, largest first, and their eigenvectors.

    Eigenvectors are unit-length columns whose largest-magnitude entry is positive. Repeated
    eigenvalues get an arbitrary orthonormal basis.
    """
    values = np.zeros(0)
    vectors = np.zeros((len(covariance), 0))
    if (trace := np.trace(covariance)) == 0:
        return values, vectors
    matrix = covariance / trace
    counter = EigenvalueCounter(matrix)
    for interval in _slice_spectrum(
        counter,
        counter.gap_between(NEGLIGIBLE_THRESHOLD, 2 * NEGLIGIBLE_THRESHOLD),
        1.25,
    ):
        new_values, new_vectors = _find_eigenpairs_in_interval(
            matrix, counter, *interval
        )
        values = np.append(values, new_values)
        vectors = np.hstack([vectors, new_vectors])
        if len(values) >= count:
            break
    largest_entries = np.take_along_axis(vectors, np.abs(vectors).argmax(0)[None], 0)
    return trace * values[:count], (vectors * np.sign(largest_entries))[:, :count]
