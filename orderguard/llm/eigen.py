"""The leading eigenvectors of a symmetric matrix that fits in memory.

Householder reflections make the matrix tridiagonal, counting sign changes of its Sturm
sequence brackets each wanted eigenvalue, and inverse iteration gives the vectors.
Vectors of eigenvalues that lie close together are made orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this, relative to the largest, form a cluster.
CLUSTER_GAP = 1e-3
#: Steps of inverse iteration; the first two nearly always suffice.
STEPS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal d, off-diagonal e and orthogonal q with matrix = q @ T(d, e) @ q.T."""
    a, n = np.array(matrix, float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def _count_below(d: np.ndarray, e: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For each x, how many eigenvalues are smaller."""
    tiny = np.finfo(float).tiny ** 0.5
    below, pivot = np.zeros(len(x), int), np.ones(len(x))
    for k in range(len(d)):
        pivot = d[k] - x - (e[k - 1] ** 2 / pivot if k else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(d: np.ndarray, e: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first."""
    n, reach = len(d), np.append(np.abs(e), 0) + np.append(0, np.abs(e))
    place = n - 1 - np.arange(count)
    low, high = np.full(count, (d - reach).min()), np.full(count, (d + reach).max())
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        above = _count_below(d, e, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, largest first, and their unit vectors as columns."""
    d, e, q = tridiagonal(matrix)
    values = leading_eigenvalues(d, e, min(count, len(d)))
    full, scale = np.diag(d) + np.diag(e, 1) + np.diag(e, -1), max(np.abs(d).max(), np.abs(e).max(initial=0)) or 1.0
    vectors, start = np.zeros((len(d), len(values))), np.random.default_rng(1)
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * scale:
            first = k
        # Shifted a little, and differently within a cluster, so that no system is singular.
        shifted = full - (value + (k - first + 1) * 4 * np.finfo(float).eps * scale) * np.eye(len(d))
        v = start.standard_normal(len(d))
        for _ in range(STEPS):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= vectors[:, first:k] @ (vectors[:, first:k].T @ v)
        vectors[:, k] = v / np.linalg.norm(v)
    return values, q @ vectors
