"""Brute-force NumPy reference implementations of the library's algorithms. Points are ``n x width`` arrays."""

from collections import Counter

import numpy as np
import pandas as pd

from offcentre.sources.tables import MEASUREMENTS

FEATURES = list(MEASUREMENTS.columns)


def measured(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read the rows of a table whose measurements are all finite."""
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return pdf[
        np.isfinite(pdf[FEATURES].to_numpy(dtype=float)).all(axis=1)
    ].reset_index(drop=True)


def read_points(data_dir: str, table_name: str) -> np.ndarray:
    return measured(data_dir, table_name)[FEATURES].to_numpy()


def read_saved_centres(data_dir: str, model_name: str) -> np.ndarray:
    return np.stack(
        pd.read_parquet(f"{data_dir}/saved_models.parquet")
        .set_index("model_name")
        .centres[model_name]
    )


def sq_distances(points: np.ndarray, others) -> np.ndarray:
    others = np.asarray(others)
    return sum(
        (points[:, [axis]] - others[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def nearest(points: np.ndarray, centres) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    distances = sq_distances(points, centres)
    return distances.argmin(axis=1), distances.min(axis=1)


def predict_leaf(points: np.ndarray, centres: dict) -> np.ndarray:
    """Traverse a tree of centres and return each point's leaf node number."""
    nodes = np.ones(len(points), dtype=int)
    for node in sorted(node for node in centres if 2 * node in centres):
        mask = nodes == node
        nodes[mask] = (
            2 * node
            + nearest(points[mask], [centres[2 * node], centres[2 * node + 1]])[0]
        )
    return nodes


def silhouettes(points: np.ndarray, labels, squared: bool = True) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    cluster_idx = np.unique(labels, return_inverse=True)[1]
    one_hot = np.eye(cluster_idx.max() + 1)[cluster_idx]
    chunks = (
        sq_distances(chunk, points)
        for chunk in np.array_split(points, len(points) // 32 + 1)
    )
    distance_sums = np.vstack(
        [(chunk if squared else np.sqrt(chunk)) @ one_hot for chunk in chunks]
    )
    sizes = one_hot.sum(axis=0)
    a = (distance_sums * one_hot).sum(axis=1) / np.maximum(sizes[cluster_idx] - 1, 1)
    b = np.where(one_hot > 0, np.inf, distance_sums / sizes).min(axis=1)
    return np.divide(
        b - a,
        np.maximum(a, b),
        out=np.zeros(len(a)),
        where=(sizes[cluster_idx] > 1) & (a != b),
    )


def means(points: np.ndarray, labels: np.ndarray, centres) -> np.ndarray:
    """Return the mean of each cluster, or its current centre if the cluster is empty."""
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else c
            for i, c in enumerate(centres)
        ]
    )


def lloyd(
    points: np.ndarray, centres: np.ndarray, radius: float = np.inf
) -> tuple[np.ndarray, int]:
    """Run Lloyd's k-means from the given centres, and return the final centres and the iteration count."""
    for iteration in range(1, 21):
        labels, sq_dists = nearest(points, centres)
        is_inlier = sq_dists <= radius**2
        centres, previous_centres = (
            means(points[is_inlier], labels[is_inlier], centres),
            centres,
        )
        if np.linalg.norm(centres - previous_centres, axis=1).max() <= 1e-4:
            return centres, iteration
    return centres, 20


def relative_cost_reduction(
    points: np.ndarray, centres, labels: np.ndarray | None = None
) -> float:
    """Return the fraction of the k-means cost saved by moving every centre to its cluster mean."""
    centres = np.asarray(centres)
    labels = nearest(points, centres)[0] if labels is None else labels
    old_cost, new_cost = (
        ((points - c[labels]) ** 2).sum()
        for c in (centres, means(points, labels, centres))
    )
    return (old_cost - new_cost) / old_cost if old_cost > 1e-18 else 0.0


def frequency_codes(values) -> dict[str, float]:
    counts = Counter(value for value in values if value is not None)
    return {
        value: float(code)
        for code, value in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))
    }


def adjusted_rand(left: np.ndarray, right: np.ndarray) -> float:
    def count_pairs(labels) -> float:
        return sum(n * (n - 1) / 2 for n in Counter(labels).values())

    expected = count_pairs(left) * count_pairs(right) / count_pairs([0] * len(left))
    return (count_pairs(zip(left, right, strict=True)) - expected) / (
        (count_pairs(left) + count_pairs(right)) / 2 - expected
    )
