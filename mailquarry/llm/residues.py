"""Exact integer matrix multiplication in single precision, using a residue number system.

A float32 represents every integer up to 2^24 exactly, so once all components are reduced modulo a
small prime, fast floating-point multiplication has no rounding error. The Chinese remainder theorem
(CRT) then reconstructs the signed result from the products modulo several primes.
"""

import functools
import math
import operator

import numpy as np

# The largest primes below 256. The product of all eight still fits in 63 bits.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
MAX_SCORE = math.prod(PRIMES) // 2
# Residues are within +-125, so a dot product with this many terms stays below 2^24.
_MAX_EXACT_TERMS = 1024


class ResidueMatrix:
    """Integer row vectors, stored as residues modulo enough primes to cover their score range."""

    def __init__(self, vectors: np.ndarray, max_query_norm: float) -> None:
        """``max_query_norm`` is an upper bound on the L2 norm of the query vectors."""
        self.primes = select_primes(max_l2_norm(vectors) * max_query_norm)
        self._residues = [_to_residues(vectors, prime) for prime in self.primes]

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """Return the inner product of every query with every vector, one row per query."""
        products = [
            _exact_matmul(_to_residues(queries, prime), residues)
            for prime, residues in zip(self.primes, self._residues)
        ]
        max_product_sum = len(products) * queries.shape[1] * (PRIMES[0] // 2) ** 2
        fits_int64 = max_product_sum * math.prod(self.primes) < 2**62
        return (_crt_weighted_sum if fits_int64 else _crt_garner)(products, self.primes)


def select_primes(bound: float) -> tuple[int, ...]:
    """Return the fewest primes that uniquely represent every score from ``-bound`` to ``bound``."""
    for count in range(1, len(PRIMES) + 1):
        # The margin allows for floating-point rounding error in the bound.
        if math.prod(PRIMES[:count]) // 2 >= bound * (1 + 1e-9):
            return PRIMES[:count]
    raise OverflowError(
        f"Scores may reach {bound:.3g}, but only {MAX_SCORE:.3g} can be computed"
    )


def max_l2_norm(vectors: np.ndarray) -> float:
    """Return the largest L2 norm among the row vectors."""
    return float(np.linalg.norm(vectors, axis=1).max(initial=0))


def _crt_weighted_sum(
    products: list[np.ndarray], primes: tuple[int, ...]
) -> np.ndarray:
    """Apply the standard CRT formula. It reduces only once, but the sum must fit in 64 bits."""
    modulus = math.prod(primes)
    for product, prime in zip(products, primes):
        product *= modulus // prime * pow(modulus // prime, -1, prime)
    return _centered_mod(functools.reduce(operator.iadd, products), modulus)


def _crt_garner(products: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Apply Garner's algorithm, in which no value exceeds the product of the primes."""
    result, modulus = np.int64(0), 1
    for product, prime in zip(products, primes):
        # Centering the digits on zero gives the mixed-radix sum the correct sign.
        digit = _centered_mod(
            _centered_mod(product - result, prime) * pow(modulus, -1, prime), prime
        )
        result = result + digit * modulus
        modulus = modulus * prime
    return result


def _exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    starts = range(0, max(left.shape[1], 1), _MAX_EXACT_TERMS)
    chunks = (slice(start, start + _MAX_EXACT_TERMS) for start in starts)
    partial_products = (
        (left[:, chunk] @ right[:, chunk].T).astype(np.int64) for chunk in chunks
    )
    return functools.reduce(operator.iadd, partial_products)


def _to_residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    return _centered_mod(vectors, prime).astype(np.float32)


def _centered_mod(values: np.ndarray, modulus: int) -> np.ndarray:
    """Return the residues with the smallest absolute value."""
    return values - (values + modulus // 2) // modulus * modulus
