"""NumPy k-means routines for a single batch or sample of unit vectors."""

import math

import numpy as np
import pyarrow as pa

from afterbell.functions.matrices import (
    iter_row_blocks,
    rowwise_dot,
    to_matrix,
    normalize_rows,
)

# Vectors closer than this are treated as equal. It matches the precision of the stored floats.
VECTOR_EQUALITY_TOLERANCE = 1e-6

# Centroid seeding: the minimum number of steps and maximum seeds per step. Each step keeps the best of a few trials.
_MIN_STEPS = 32
_MAX_SEEDS_PER_STEP = 64
_TRIALS_PER_STEP = 4
_LLOYD_ITERATIONS = 6


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    assignments = np.empty(len(points), np.intp)
    for block in iter_row_blocks(len(points), len(centroids)):
        scores = points[block] @ centroids.T
        scores -= half_squared_norms
        assignments[block] = scores.argmax(axis=1)
    return assignments


def sum_by_cell(
    points: np.ndarray, cell_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the IDs, point counts and vector sums of the non-empty cells."""
    order = np.argsort(cell_ids, kind="stable")
    nonempty_cells, offsets, sizes = np.unique(
        cell_ids[order], return_index=True, return_counts=True
    )
    return nonempty_cells, sizes, np.add.reduceat(points[order], offsets)


def init_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Initialize up to ``num_cells`` centroids with batched greedy k-means++, then a few Lloyd iterations."""
    if not len(sample):
        return sample

    def compute_sq_distances(seeds: np.ndarray) -> np.ndarray:
        return np.maximum(2 - 2 * (seeds @ sample.T).max(axis=0), 0)

    rng = np.random.default_rng(0)
    centroids = sample[:1]
    sq_distances = compute_sq_distances(centroids)
    while (
        len(centroids) < num_cells and sq_distances.max() > VECTOR_EQUALITY_TOLERANCE**2
    ):
        num_seeds = min(
            math.ceil(num_cells / _MIN_STEPS),
            _MAX_SEEDS_PER_STEP,
            num_cells - len(centroids),
        )
        trials = rng.choice(
            len(sample),
            (_TRIALS_PER_STEP, num_seeds),
            p=sq_distances / sq_distances.sum(),
        )
        trial_sq_distances = [
            np.minimum(sq_distances, compute_sq_distances(sample[trial]))
            for trial in trials
        ]
        best_trial = np.argmin([distances.sum() for distances in trial_sq_distances])
        centroids, sq_distances = (
            np.vstack([centroids, sample[trials[best_trial]]]),
            trial_sq_distances[best_trial],
        )
    for _ in range(_LLOYD_ITERATIONS):
        _, sizes, sums = sum_by_cell(sample, find_nearest_centroids(sample, centroids))
        centroids = sums / sizes[:, None]
    return centroids


def estimate_effective_dimensions(sample: np.ndarray, centroids: np.ndarray) -> float:
    """Estimate the effective dimensionality (participation ratio) of the residuals. Correlation lowers it."""
    if not len(sample):
        return 1.0
    residuals = sample - centroids[find_nearest_centroids(sample, centroids)]
    covariance = residuals.T @ residuals
    return (
        float(np.trace(covariance) ** 2 / np.square(covariance).sum())
        if covariance.any()
        else 1.0
    )


def select_probe_cells(
    queries: pa.Table | pa.RecordBatch, cells: pa.Table, num_stddevs: float
) -> np.ndarray:
    """Return paired row indices of queries and the cells that may contain their ``k`` nearest neighbours.

    A query probes all cells up to the nearest one with at least ``k`` vectors. It also probes every cell whose
    centroid scores within ``num_stddevs`` standard deviations (of that cell's scores) of this threshold. A query
    inside a cluster therefore probes few cells and one between clusters probes many, unlike a fixed probe count.
    """
    centroids = to_matrix(cells["centre"])
    sizes = cells["size"].to_numpy()
    spreads = cells["spread"].to_numpy()
    probe_pairs = [np.empty((0, 2), np.int64)]
    for block in iter_row_blocks(len(queries) if len(cells) else 0, len(cells)):
        scores = normalize_rows(to_matrix(queries["embedding"][block])) @ centroids.T
        has_k_vectors = sizes >= queries["k"][block].to_numpy()[:, None]
        thresholds = np.where(has_k_vectors, scores, -np.inf).max(axis=1, keepdims=True)
        # The farther a query is from a centroid, the more its scores vary within that cell.
        distances = np.sqrt(
            np.maximum(1 - 2 * scores + rowwise_dot(centroids, centroids), 0)
        )
        probe_pairs.append(
            np.argwhere(scores + num_stddevs * spreads * distances >= thresholds)
            + [block.start, 0]
        )
    return np.concatenate(probe_pairs).T
