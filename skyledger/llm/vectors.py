"""Shared helpers for embedding operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.arrays import as_matrix


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null, empty or all zeros, and that every component is non-null and finite."""
    # Spark orders NaN above infinity, so checking the min and max detects both.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    has_no_nulls = ~F.exists(vector, lambda component: component.isNull())
    return F.coalesce(
        (max_abs > 0) & (max_abs < float("inf")) & has_no_nulls, F.lit(False)
    )


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group ``vectors`` by dimension, yielding each group's row indices and matrix."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, as_matrix(vectors.take(indices))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row near 1 so it is safe to square. Power-of-two scaling keeps this exact."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
