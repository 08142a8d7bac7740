"""Vector helpers. Vectors are serialized as bytes between tasks and held as NumPy array rows within a task."""

from collections.abc import Sequence

import numpy as np

# Cells whose angles are within this margin of the threshold are compared point by point.
ROUNDING_MARGIN = 1e-6


def unpack_vectors(vectors: Sequence[bytes], dtype: type) -> np.ndarray:
    """Deserialize equal-length vectors from raw bytes into an array with one row per vector."""
    return np.frombuffer(b"".join(vectors), dtype).reshape(len(vectors), -1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, in double precision."""
    doubles = vectors.astype(float)
    # Rescale first so that squaring cannot overflow or underflow.
    scaled = doubles / np.abs(doubles).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def angles_between(
    unit_vectors: np.ndarray, other_unit_vectors: np.ndarray
) -> np.ndarray:
    return np.arccos(
        np.clip(np.einsum("ij,ij->i", unit_vectors, other_unit_vectors), -1, 1)
    )
