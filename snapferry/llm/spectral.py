"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor of the shifted matrix is +1 on eigenvectors above the shift and -1 on those below, so it
yields a projector onto either set. This splits the space into two invariant subspaces, which are split recursively
until the matrix is diagonal in each. The algorithm needs only matrix products and QR factorizations.
"""

from __future__ import annotations

import math

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_SHIFT_ATTEMPTS = 20


def eigen_decomposition(
    matrix: np.ndarray, top_k: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `top_k` largest eigenvalues (default: all) in descending order, with unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary but deterministic
    orthonormal basis of their eigenspace. Subspaces with no requested eigenvalue are not split further.
    """
    top_k = len(matrix) if top_k is None else min(top_k, len(matrix))
    if not top_k:
        return np.zeros(0), np.zeros((len(matrix), 0))
    scale = abs(matrix).max() or 1.0
    scaled = (matrix + matrix.T) / (2 * scale)
    tolerance = 10 * math.sqrt(len(matrix)) * _EPSILON * np.linalg.norm(scaled)
    values, vectors = _divide_and_conquer(
        scaled, top_k, tolerance, np.random.default_rng(0)
    )
    return values * scale, vectors * np.sign(
        vectors[abs(vectors).argmax(axis=0), np.arange(top_k)]
    )


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH).

    `lower_bound` is a lower bound on the non-negligible singular values. Each iteration picks the weights that raise
    it the most, and six iterations take it from machine epsilon to 1.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = _EPSILON
    while 1 - lower_bound > 4 * _EPSILON:
        gamma = (4 * (1 - lower_bound**2) / lower_bound**4) ** (1 / 3)
        a = math.sqrt(1 + gamma) + math.sqrt(
            2
            - gamma
            + 2 * (2 - lower_bound**2) / (lower_bound**2 * math.sqrt(1 + gamma))
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)]))
        factor = b / c * factor + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _divide_and_conquer(
    matrix: np.ndarray, top_k: int, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    diagonal = np.diag(matrix)
    if not top_k or np.linalg.norm(matrix - np.diag(diagonal)) <= tolerance:
        order = np.argsort(-diagonal, kind="stable")[:top_k]
        return diagonal[order], np.eye(len(matrix))[:, order]
    values, vectors = [], []
    for basis in _split_spectrum(matrix, tolerance, rng):
        block = basis.T @ matrix @ basis
        block_values, block_vectors = _divide_and_conquer(
            (block + block.T) / 2, min(top_k, len(block)), tolerance, rng
        )
        values.append(block_values)
        vectors.append(basis @ block_vectors)
        top_k -= len(block_values)
    return np.concatenate(values), np.hstack(vectors)


def _split_spectrum(
    matrix: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Choose a shift and return orthonormal bases of the invariant subspaces above and below it.

    The first shift is the median of the diagonal, which usually bisects the spectrum. If it coincides with an
    eigenvalue or leaves one side empty, retry with random shifts around the mean eigenvalue.
    """
    size, identity = len(matrix), np.eye(len(matrix))
    mean = np.trace(matrix) / size
    shift = np.median(np.diag(matrix))
    spread = np.linalg.norm(matrix - mean * identity) / size
    for _ in range(_MAX_SHIFT_ATTEMPTS):
        sign_matrix = polar_factor(matrix - shift * identity)
        projector = (sign_matrix + sign_matrix.T) / 4 + identity / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            basis = rng.standard_normal((size, rank))
            for _ in range(2):
                basis, _ = np.linalg.qr(projector @ basis[:, :rank], mode="complete")
            upper_basis = basis[:, :rank]
            lower_basis = basis[:, rank:]
            if np.linalg.norm(lower_basis.T @ matrix @ upper_basis) <= tolerance:
                return upper_basis, lower_basis
        shift = mean + spread * rng.uniform(-1, 1)
    raise np.linalg.LinAlgError("no shift splits the spectrum")
