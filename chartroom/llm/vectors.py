"""Helpers for validating embedding columns, converting them to matrices and normalizing them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    exists,
    greatest,
    isnull,
    lit,
)


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, nonzero and has only finite components. Spark sorts NaN above infinity."""
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    return coalesce(
        (max_abs > 0) & (max_abs < float("inf")) & ~exists(vector, isnull), lit(False)
    )


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of valid, equal-length vectors to a float64 matrix with one row per vector."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by its largest absolute value to avoid overflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
