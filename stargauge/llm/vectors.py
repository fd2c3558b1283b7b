"""Helpers for integer-quantized embeddings, which keep scores, distances and ties exact."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.functions.numbers import is_finite

# Doubles represent every integer up to this limit, so the faster floating-point matmul is exact for sums below it.
_MAX_EXACT_DOUBLE_INT = 2.0**53


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return vector.isNotNull() & F.forall(vector, is_finite)


def quantize_vector(vector: Column, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down to an integer."""
    return F.transform(
        vector, lambda component: F.floor(component.cast("double") * scale)
    )


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    """Convert Arrow integer lists to matrix rows, padding lists shorter than ``width`` with ``fill_value``."""
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise inner products between the rows of two integer matrices."""
    if (
        left.shape[1]
        * float(np.abs(left).max(initial=0))
        * float(np.abs(right).max(initial=0))
        < _MAX_EXACT_DOUBLE_INT
    ):
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T
