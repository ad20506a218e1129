"""Linear and logistic models, each fitted from one aggregation over the data.

Spark reduces the rows to sufficient statistics, whose size depends only on the model. NumPy then solves
for the weights, so each fit needs a single pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import sum_columns


def sum_cross_products(left: Sequence[str], right: Sequence[str]) -> Column:
    """Sum the product of each ``left`` and ``right`` column pair into a flattened row-major matrix."""
    return F.expr(
        "array(" + ", ".join(f"sum({a} * {b})" for a in left for b in right) + ")"
    )


def solve(matrix: Column | str, vector: Column | str, regular: bool = False) -> Column:
    """Solve a symmetric linear system per row, returning the minimum-norm solution if there are several.

    Set ``regular`` to use a much faster solver when the matrices are known to be non-singular.
    """

    def to_column_vectors(arrays: pa.Array) -> np.ndarray:
        return arrays.flatten().to_numpy().reshape(len(arrays), -1, 1)

    @F.arrow_udf("array<double>")
    def solve_batch(matrices: pa.Array, vectors: pa.Array) -> pa.Array:
        rhs = to_column_vectors(vectors)
        batch_size, dim, _ = rhs.shape
        lhs = to_column_vectors(matrices).reshape(batch_size, dim, dim)
        solutions = (
            np.linalg.solve(lhs, rhs)
            if regular
            else np.linalg.pinv(lhs, hermitian=True) @ rhs
        )
        return pa.ListArray.from_arrays(
            np.arange(batch_size + 1) * dim, solutions.ravel()
        )

    return solve_batch(matrix, vector)


def fit_ridge(
    train_df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> Column:
    """Fit a ridge regression of ``label`` on non-null ``features`` and return the prediction; 0 for empty input."""
    row_count, gram, moments = train_df.agg(
        F.count("*"),
        sum_cross_products(features, features),
        sum_cross_products(features, [label]),
    ).first()
    if not row_count:
        return F.lit(0.0)
    num_features = len(features)
    weights = np.linalg.solve(
        np.reshape(gram, (num_features, num_features)) + penalty * np.eye(num_features),
        moments,
    )
    return sum_columns(
        F.col(name) * float(weight) for name, weight in zip(features, weights)
    )


@dataclass(frozen=True, eq=False)
class BinnedFeature:
    """A discretised feature whose bin ``index`` ranges from 0 to ``size - 1``."""

    index: Column
    size: int

    @classmethod
    def of(cls, value: Column | str, edges: Sequence[float]) -> BinnedFeature:
        """Bin a numeric column into a null bin, one right-inclusive bin per edge, and an overflow bin."""
        value = F.col(value) if isinstance(value, str) else value
        return cls(
            F.coalesce(
                1 + sum_columns((value > edge).cast("int") for edge in edges), F.lit(0)
            ),
            len(edges) + 2,
        )

    def by(self, other: BinnedFeature) -> BinnedFeature:
        """Return the feature cross with ``other``, which has one bin per pair of input bins."""
        return BinnedFeature(
            self.index * other.size + other.index, self.size * other.size
        )


def fit_log_odds(
    train_df: DataFrame,
    features: Sequence[BinnedFeature],
    outcomes: Sequence[Column],
    penalty: float = 0.3,
) -> list[Column]:
    """Fit one logistic regression per outcome on the one-hot encoded bins and return the log-odds columns.

    Rows are counted per combination of bins, so the product of the feature sizes bounds the rows collected
    to the driver. Counts are exact, so the fit does not depend on how the input is partitioned.
    """
    bins = [feature.index.alias(f"bin_{i}") for i, feature in enumerate(features)]
    positive_counts = [
        F.count_if(outcome).alias(f"hits_{i}") for i, outcome in enumerate(outcomes)
    ]
    table = (
        train_df.groupBy(*bins)
        .agg(F.count("*").alias("cases"), *positive_counts)
        .toArrow()
    )
    bin_stats = np.unique(
        np.column_stack([column.to_numpy() for column in table.columns]), axis=0
    )
    one_hot = [
        np.eye(feature.size)[bin_stats[:, i]] for i, feature in enumerate(features)
    ]
    design = np.hstack(one_hot)
    trials = bin_stats[:, len(features)]

    def fit_outcome(positives: np.ndarray) -> Column:
        weights = _logistic_weights(design, trials, positives, penalty)
        feature_weights = np.split(
            weights, np.cumsum([feature.size for feature in features])[:-1]
        )
        return sum_columns(
            _lookup(values, feature.index)
            for values, feature in zip(feature_weights, features)
        )

    return [fit_outcome(positives) for positives in bin_stats[:, len(features) + 1 :].T]


def _logistic_weights(
    design: np.ndarray, trials: np.ndarray, positives: np.ndarray, penalty: float
) -> np.ndarray:
    """Maximise the L2-penalised binomial log-likelihood using Newton's method."""
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probability = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = design.T @ (positives - trials * probability) - penalty * weights
        hessian = (
            design.T * (trials * probability * (1 - probability))
        ) @ design + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _lookup(values: np.ndarray, index: Column) -> Column:
    return F.expr(
        "array(" + ", ".join(f"{value!r}D" for value in values.tolist()) + ")"
    )[index]
