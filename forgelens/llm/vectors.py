"""Matrix conversion and double-precision cosine similarity for Arrow vector columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_by_dimension(vectors: pa.Array) -> dict[int, np.ndarray]:
    """Group row indices by vector dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    return {
        length: np.flatnonzero(lengths == length)
        for length in np.unique(lengths).tolist()
    }


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each by a power of two to avoid overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def pairwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of each left row with each right row. Rows must be non-zero."""
    return (
        left @ right.T / np.sqrt(np.outer(_squared_norms(left), _squared_norms(right)))
    )


def paired_cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return row-wise cosine similarity, or 0 for a zero vector (which a centroid can be)."""
    cosines = np.empty(len(left))
    for indices in group_by_dimension(left).values():
        a = to_scaled_matrix(left.take(indices))
        b = to_scaled_matrix(right.take(indices))
        norms = np.sqrt(_squared_norms(a) * _squared_norms(b))
        cosines[indices] = (a * b).sum(axis=1) / np.where(norms > 0, norms, 1)
    return pa.array(cosines)


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
