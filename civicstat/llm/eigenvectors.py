"""Eigenvectors of a symmetric matrix, refined from single to beyond double precision.

A float32 decomposition gives a first estimate. Each step then corrects all
vectors at once with four matrix products in extended precision (the method
of Ogita and Aishima), which about doubles the number of right digits. Where
eigenvalues lie too close together for that correction, the cluster's vectors
are rotated by a small decomposition of their own, shifted by the cluster's
mean so that its differences keep their digits.
"""

from __future__ import annotations

import numpy as np

WIDE = np.longdouble
# Steps at most; digits double with each, so clusters of clusters fit too.
MAX_STEPS = 20


def _norm(x: np.ndarray) -> np.floating:
    return np.sqrt((x * x).sum())


def split_clusters(a: np.ndarray, vectors: np.ndarray, values: np.ndarray,
                   width: np.floating) -> np.ndarray:
    """Rotate the vectors of eigenvalues at most ``width`` apart to those of their own problem."""
    order = np.argsort(values)
    breaks = np.flatnonzero(np.diff(values[order]) > width) + 1
    for members in np.split(order, breaks):
        if len(members) > 1:
            basis = vectors[:, members]
            inner = basis.T @ (a @ basis)
            inner[np.diag_indices(len(members))] -= values[members].mean()
            size = np.abs(inner).max()
            if size:
                inner = ((inner + inner.T) / (2 * size)).astype(np.float64)
                vectors[:, members] = basis @ np.linalg.eigh(inner)[1].astype(WIDE)
    return vectors


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns.

    Vectors of equal eigenvalues are an orthonormal basis of their space.
    """
    a = matrix.astype(WIDE)
    scale = np.abs(a).max() if a.size else WIDE(0)
    if not scale:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / scale
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(WIDE)
    last = np.inf
    for _ in range(MAX_STEPS):
        skew = np.eye(len(a), dtype=WIDE) - vectors.T @ vectors
        inner = vectors.T @ (a @ vectors)
        values = np.diag(inner) / (1 - np.diag(skew))
        error = _norm(inner - np.diag(values))
        width = 2 * (error + _norm(a) * _norm(skew))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= width
        change = np.where(close, skew / 2, (inner + values[None, :] * skew) / np.where(close, 1, gaps))
        vectors = vectors + vectors @ change
        size = _norm(change)
        if size < 1e-17 or size >= last and size < 1e-14:
            break
        last = size
        vectors = split_clusters(a, vectors, values, width)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), vectors[:, order].astype(np.float64)
