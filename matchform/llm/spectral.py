"""Compute the leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of A - sI has the eigenvectors of A, with eigenvalue 1 for those above the shift s and -1 for those
below. This gives a projector that splits A into two smaller matrices, which are split recursively (Nakatsukasa and
Higham, "Stable and Efficient Spectral Divide and Conquer Algorithms for the Symmetric Eigenvalue Decomposition and
the SVD", 2013). Subproblems that contain none of the requested eigenvalues are skipped.
"""

from __future__ import annotations

import numpy as np
from numpy.linalg import norm, qr

EPSILON = np.finfo(float).eps

_MAX_SHIFT_ATTEMPTS = 50


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a symmetric matrix.

    Uses QR-based dynamically weighted Halley iteration (QDWH). Each iteration's weights map all singular values
    above ``lower_bound`` as close to 1 as a rational function of that degree allows. Six iterations suffice for any
    matrix that is not singular to working precision.
    """
    size = len(matrix)
    factor = matrix / norm(matrix)
    lower_bound = EPSILON
    while lower_bound < 1 - 10 * EPSILON:
        root = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        a = np.sqrt(1 + root) + np.sqrt(
            2 - root + 2 * (2 - lower_bound**2) / (lower_bound**2 * np.sqrt(1 + root))
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))[0]
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return (factor + factor.T) / 2


def _split_spectrum(
    block: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases for the invariant subspaces of the larger and the smaller eigenvalues, in that order.

    The first shift is the median of the diagonal, which is usually near the median eigenvalue. If it coincides with
    an eigenvalue or falls outside the spectrum, random shifts around the mean eigenvalue are tried.
    """
    size, identity = len(block), np.eye(len(block))
    centred = block - np.trace(block) / size * identity
    fallback_shifts = norm(centred) / size * rng.uniform(-0.5, 0.5, _MAX_SHIFT_ATTEMPTS)
    for shift in (np.median(np.diag(centred)), *fallback_shifts):
        projector = (identity + polar_factor(centred - shift * identity)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            initial_basis = qr(projector @ rng.standard_normal((size, rank)))[0]
            upper, lower = np.hsplit(
                qr(projector @ initial_basis, mode="complete")[0], [rank]
            )
            is_invariant = norm(
                lower.T @ centred @ upper
            ) <= 20 * size * EPSILON * norm(centred)
            if is_invariant and norm(projector @ projector - projector) < np.sqrt(
                EPSILON
            ):
                return upper, lower
    raise np.linalg.LinAlgError("No shift splits the spectrum.")


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal basis of
    their eigenspace.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    rng = np.random.default_rng(0)
    tolerance = EPSILON * norm(matrix / scale)
    values = []
    vectors = []
    pending = [(matrix / scale, np.eye(len(matrix)))]
    while pending and len(values) < count:
        block, basis = pending.pop()
        diagonal = np.diag(block)
        if norm(block - np.diag(diagonal)) <= len(block) * tolerance:
            top_indices = np.argsort(-diagonal, kind="stable")[: count - len(values)]
            values += list(scale * diagonal[top_indices])
            vectors += [
                vector * np.sign(vector[np.abs(vector).argmax()])
                for vector in basis.T[top_indices]
            ]
            continue
        for subspace in reversed(_split_spectrum(block, rng)):
            restricted = subspace.T @ block @ subspace
            pending.append(((restricted + restricted.T) / 2, basis @ subspace))
    return np.array(values), np.reshape(vectors, (len(values), len(matrix))).T
