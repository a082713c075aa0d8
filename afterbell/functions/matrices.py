"""A batch of vectors as a NumPy matrix, inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A block of this many scores stays in the processor's cache.
_MAX_SCORES_PER_BLOCK = 2**17


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix of doubles."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of vectors."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1. A row of zeros stays as it is."""
    lengths = np.sqrt(rowwise_dot(matrix, matrix))
    return matrix / np.where(lengths > 0, lengths, 1)[:, None]


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The dot product of each row of one matrix with the same row of the other."""
    return np.einsum("ij,ij->i", left, right)


def sum_rows_by_group(
    matrix: np.ndarray, rows: np.ndarray, groups: np.ndarray, size: int
) -> np.ndarray:
    """A matrix of ``size`` sums, in which row ``rows[i]`` of ``matrix`` counts towards sum ``groups[i]``."""
    sums = np.zeros((matrix.shape[1], size))
    for total, column in zip(sums, matrix.T):
        total[:] = np.bincount(groups, column.copy()[rows], size)
    return sums.T


def iter_row_blocks(rows: int, partners: int) -> Iterator[slice]:
    """Slices of ``rows`` rows, each small enough to be scored against all ``partners`` at once."""
    step = max(_MAX_SCORES_PER_BLOCK // max(partners, 1), 64)
    return (slice(start, start + step) for start in range(0, rows, step))
