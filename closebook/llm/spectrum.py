"""Compute leading eigenpairs of an integer scatter matrix from its exact characteristic polynomial.

Matrices are symmetric, positive semidefinite and hold Python integers. A polynomial is a list of
coefficients in descending order of degree. Nothing is rounded until the roots are known, so the
rank and any repeated eigenvalues are determined exactly, regardless of the condition number.

The work for each prime and for each root is independent. Pass a parallel ``map`` as ``map_fn`` to
distribute it.
"""

import math
from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Root precision in bits, which is also the precision gained per step of inverse iteration.
_ROOT_BITS = 192
_ITERATIONS = 3
_GUARD_DIGITS = 90


class Eigenpair(NamedTuple):
    """An eigenvalue and its unit eigenvector of Decimals. The largest-magnitude entry is positive."""

    value: Decimal
    vector: np.ndarray


def _iter_primes(limit: int, product_bound: int) -> Iterator[int]:
    """Yield the largest primes below an even ``limit`` until their product exceeds the bound."""
    divisors = np.arange(3, math.isqrt(limit) + 1, 2)
    for candidate in range(limit - 1, divisors[-1], -2):
        if (candidate % divisors).all():
            yield candidate
            if not (product_bound := product_bound // candidate):
                return


def _hessenberg_mod_prime(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce a matrix to upper Hessenberg form by similarity transforms modulo a prime."""
    reduced = (matrix % prime).astype(np.int64)
    for row in range(1, len(reduced) - 1):
        if len(nonzero := np.flatnonzero(reduced[row:, row - 1])):
            swap = [row, row + nonzero[0]]
            reduced[swap] = reduced[swap[::-1]]
            reduced[:, swap] = reduced[:, swap[::-1]]
            factors = (
                reduced[row + 1 :, row - 1]
                * pow(int(reduced[row, row - 1]), -1, prime)
                % prime
            )
            reduced[row + 1 :] = (
                reduced[row + 1 :] - np.outer(factors, reduced[row])
            ) % prime
            reduced[:, row] = (
                reduced[:, row] + reduced[:, row + 1 :] @ factors
            ) % prime
    return reduced


def _charpoly_mod_prime(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo a prime, by a recurrence on leading minors."""
    hessenberg = _hessenberg_mod_prime(matrix, prime)
    minors = np.zeros((len(hessenberg) + 1, len(hessenberg) + 1), np.int64)
    minors[0, -1] = 1
    subdiagonal_products = np.ones(0, np.int64)
    for k in range(len(hessenberg)):
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[k, k - 1] % prime, 1
        )
        weights = hessenberg[: k + 1, k] * subdiagonal_products % prime
        minors[k + 1] = (np.roll(minors[k], -1) - weights @ minors[: k + 1]) % prime
    return minors[-1]


def characteristic_polynomial(matrix: np.ndarray, map_fn: Callable = map) -> list[int]:
    """Compute ``det(x * I - matrix)`` from its residues using the Chinese remainder theorem."""
    # The coefficients' absolute values sum to det(I + matrix), which Hadamard's inequality bounds.
    bound = math.prod(1 + entry for entry in matrix.diagonal())
    # The dot product of two rows of residues must fit in a signed 64-bit integer.
    primes = list(_iter_primes(1 << (62 - len(matrix).bit_length()) // 2, 2 * bound))
    coefficients, modulus = np.zeros(len(matrix) + 1, object), 1
    for prime, residues in zip(
        primes, map_fn(partial(_charpoly_mod_prime, matrix), primes)
    ):
        coefficients += (
            (residues.astype(object) - coefficients)
            * pow(modulus, -1, prime)
            % prime
            * modulus
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def _taylor_coefficients(polynomial: list[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at a dyadic point, lowest order first."""
    numerator = point.numerator
    bits = point.denominator.bit_length() - 1
    terms = [coefficient << bits * i for i, coefficient in enumerate(polynomial)]
    while terms:
        *terms, remainder = accumulate(terms, lambda acc, term: acc * numerator + term)
        yield remainder


def count_roots_above(polynomial: list[int], point: Fraction) -> int:
    """Count the roots above a point by Descartes' rule of signs, exact since all roots are real."""
    signs = (
        coefficient > 0
        for coefficient in _taylor_coefficients(polynomial, point)
        if coefficient
    )
    return sum(left != right for left, right in pairwise(signs))


def isolate_root(polynomial: list[int], rank: int) -> tuple[Fraction, int]:
    """Approximate the ``rank``-th largest root by bisection, and count the larger roots.

    The root must be positive, and the returned point is very close but never equal to it. Once the
    interval contains a single root, each bisection step needs only the polynomial's sign.
    """
    low = Fraction(0)
    high = Fraction(1 << polynomial[1].bit_length())
    n_above_low = count_roots_above(polynomial, low)
    n_above_high = 0
    while (high - low) * (1 << _ROOT_BITS) > high:
        mid = (low + high) / 2
        if n_above_low - n_above_high > 1:
            n_above = count_roots_above(polynomial, mid)
        else:
            n_above = n_above_high + (
                next(_taylor_coefficients(polynomial, mid)) * (-1) ** n_above_low > 0
            )
        if n_above >= rank:
            low, n_above_low = mid, n_above
        else:
            high, n_above_high = mid, n_above
    # Roots are integers or irrational, so a point that trisects the interval is never a root.
    return (low + 2 * high) / 3, n_above_high


def _build_solver(lu: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize a Decimal matrix in place and return a solver for its linear system."""
    permutation = np.arange(len(lu))
    for k in range(len(lu)):
        swap = [k, k + np.abs(lu[k:, k]).argmax()]
        lu[swap], permutation[swap] = lu[swap[::-1]], permutation[swap[::-1]]
        rest = slice(k + 1, None)
        lu[rest, k] /= lu[k, k]
        lu[rest, rest] -= np.outer(lu[rest, k], lu[k, rest])

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = rhs[permutation]
        for k, row in enumerate(lu):
            solution[k] -= row[:k] @ solution[:k]
        for k, row in reversed(list(enumerate(lu))):
            solution[k] = (solution[k] - row[k + 1 :] @ solution[k + 1 :]) / row[k]
        return solution

    return solve


def _compute_eigenpair(
    matrix: np.ndarray, polynomial: list[int], rank: int
) -> Eigenpair:
    """Compute the ``rank``-th largest eigenpair by shifted inverse iteration.

    All ranks of a repeated eigenvalue use the same initial vectors, each orthogonalizing one more
    than the previous rank, so their eigenvectors are orthogonal even though computed independently.
    """
    point, n_larger = isolate_root(polynomial, rank)
    condition_digits = (matrix.trace() // point).bit_length() // 3
    initial_vectors = np.random.default_rng(0).integers(
        -(1 << 60), 1 << 60, (rank - n_larger, len(matrix))
    )
    with localcontext(prec=_GUARD_DIGITS + condition_digits):
        root = Decimal(point.numerator) / point.denominator
        solve = _build_solver(matrix - root * np.identity(len(matrix), object))
        basis = []
        for vector in initial_vectors.astype(object):
            for _ in range(_ITERATIONS):
                vector = solve(vector)
                for basis_vector in basis:
                    vector -= (vector @ basis_vector) * basis_vector
                vector /= (vector @ vector).sqrt().copy_sign(max(vector, key=abs))
            basis.append(vector)
    return Eigenpair(root, basis[-1])


def leading_eigenpairs(
    matrix: np.ndarray, count: int, map_fn: Callable = map
) -> list[Eigenpair]:
    """Return up to ``count`` of the largest nonzero eigenvalues, with orthonormal eigenvectors."""
    polynomial = characteristic_polynomial(matrix, map_fn)
    ranks = range(1, min(count, count_roots_above(polynomial, Fraction(0))) + 1)
    return list(map_fn(partial(_compute_eigenpair, matrix, polynomial), ranks))
