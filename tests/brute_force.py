"""Brute-force reference implementations of the clustering metrics, on NumPy arrays with one row per stay."""

from __future__ import annotations

import numpy as np


def pairwise_distances(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(targets - source, axis=1) for source in sources])


def silhouette(vectors: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for distances, label in zip(pairwise_distances(vectors, vectors), labels):
        n_other_members = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(n_other_members, 1)
        nearest_dist = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            (nearest_dist - intra_dist) / max(intra_dist, nearest_dist)
            if n_other_members and max(intra_dist, nearest_dist) > 1e-12
            else 0.0
        )
    return float(np.mean(scores))


def principal_axes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample variances and principal axes, with each axis signed so its largest loading is positive."""
    _, singular_values, axes = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).round(9).argmax(axis=1)])
    return singular_values**2 / (len(vectors) - 1), axes * signs[:, None]


def project(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    return (vectors - vectors.mean(axis=0)) @ principal_axes(vectors)[1][:dimensions].T


def centres(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.stack(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(vectors: np.ndarray, labels: np.ndarray) -> float:
    return float(
        sum(
            vectors[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )
    )


def best_inertia(vectors: np.ndarray, k: int, n_restarts: int = 20) -> float:
    rng = np.random.default_rng(0)
    distinct_vectors = np.unique(vectors, axis=0)
    inertias = []
    for _ in range(n_restarts):
        centroids = rng.choice(distinct_vectors, k, replace=False)
        for _ in range(25):
            labels = pairwise_distances(centroids, vectors).argmin(axis=0)
            centroids = centres(vectors, labels)
        inertias.append(inertia(vectors, labels))
    return min(inertias)


def assert_good_kmeans(vectors: np.ndarray, labels: np.ndarray, k: int) -> None:
    """Assert non-empty clusters, nearest-centroid assignments, and inertia at most 5% above the best random restart."""
    distances = pairwise_distances(centres(vectors, labels), vectors)
    assert set(labels) == set(range(k))
    assert (
        distances[labels, np.arange(len(labels))] <= distances.min(axis=0) + 1e-8
    ).all()
    assert inertia(vectors, labels) <= 1.05 * best_inertia(vectors, k) + 1e-9
