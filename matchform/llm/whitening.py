"""PCA whitening: centre embeddings and project them onto uncorrelated components with unit variance.

The first pass sums the vectors. The second sums the outer products of the centred vectors, one matrix per partition.
Centring first avoids catastrophic cancellation when the mean is large. Only the covariance is collected to the driver,
and only the components are broadcast; both scale with the dimension rather than the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall

from matchform.llm.corpus import stage
from matchform.llm.spectral import EPSILON, leading_eigenpairs

NUM_COMPONENTS = 16

# Size limit for the covariance matrix, and hence for the broadcast components. Allows over 11,000 dimensions.
MAX_MATRIX_BYTES = 1 << 30

# Larger entries are treated as infinite, since their sums of squares could overflow.
_MAX_ABS_VALUE = 1e140


@dataclass(frozen=True)
class Moments:
    """The count, per-dimension sums and population covariance of a set of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two groups by combining their within-group and between-group covariance."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = (self.n * other.sums - other.n * self.sums) / self.n / other.n
        self_weight = self.n / n
        other_weight = other.n / n
        covariance = (
            self_weight * self.covariance
            + other_weight * other.covariance
            + self_weight * other_weight * np.outer(delta, delta)
        )
        return Moments(n, self.sums + other.sums, covariance)


@dataclass(frozen=True)
class Whitening:
    """The principal components of ``vectors``: unit ``axes`` as columns, with ``variances`` in descending order.

    ``vectors`` is None for a loaded or extended model.
    """

    vectors: DataFrame | None
    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (np.trace(self.moments.covariance) or 1)


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite entries."""
    finite = forall(vector, lambda entry: F.abs(entry.cast("double")) <= _MAX_ABS_VALUE)
    return ((F.size(vector) > 0) & finite).eqNullSafe(True)


def _as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert the vectors to a matrix with one row per vector. Null entries become NaN."""
    return vectors.flatten().to_numpy(False).reshape(len(vectors), dimension)


def _centre_rows(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Subtract the mean from each row, dividing last so that integers lose no precision to a rounded mean."""
    return (n * rows - sums) / n


def _sum_over_batches(
    vectors: DataFrame, size: int, batch_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Sum the length-``size`` arrays returned by ``batch_fn`` over all batches, grouping by element index."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((batch_fn(batch["vector"]) for batch in batches), np.zeros(size))
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "value": total[indices]})

    sums_by_index = (
        vectors.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums_by_index[0].to_numpy()] = sums_by_index[1].to_numpy()
    return total


def compute_moments(vectors: DataFrame, n: int, dimension: int) -> Moments:
    """Compute moments in two passes. The ``vector`` column must hold ``n`` finite arrays of ``dimension`` doubles."""
    sums = _sum_over_batches(
        vectors, dimension, lambda batch: _as_matrix(batch, dimension).sum(axis=0)
    )

    def sum_outer_products(batch: pa.Array) -> np.ndarray:
        centred = _centre_rows(_as_matrix(batch, dimension), n, sums)
        return (centred.T @ centred)[np.tri(dimension, dtype=bool)]

    lower = np.zeros((dimension, dimension))
    lower[np.tri(dimension, dtype=bool)] = _sum_over_batches(
        vectors, dimension * (dimension + 1) // 2, sum_outer_products
    ) / max(n, 1)
    return Moments(n, sums, lower + np.tril(lower, -1).T)


def _distinct_vectors(df: DataFrame, column: str) -> DataFrame:
    valid_vectors = df.select(col(column).cast("array<double>").alias("vector")).filter(
        is_finite(col("vector"))
    )
    return stage(valid_vectors.distinct())


def _decompose(
    vectors: DataFrame | None, moments: Moments, components: int
) -> Whitening:
    variances, axes = leading_eigenpairs(
        moments.covariance, min(components, moments.n - 1)
    )
    above_tolerance = variances > 10 * len(moments.sums) * EPSILON * variances.max(
        initial=0
    )
    return Whitening(
        vectors, moments, axes[:, above_tolerance], variances[above_tolerance]
    )


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    components: int = NUM_COMPONENTS,
    matrix_bytes: int = MAX_MATRIX_BYTES,
) -> Whitening:
    """Fit up to ``components`` principal components on the distinct vectors in ``column``.

    Vectors are deduplicated so that duplicates cannot bias the components; partial aggregation removes them before
    the shuffle. Only vectors that pass ``is_finite`` and have the most common length (the greater on a tie) are used.
    Zero-variance directions are dropped, so there are fewer components than distinct vectors, and none for empty
    input. Components with equal variance form an arbitrary basis of their subspace.

    Raises ``MemoryError`` before computing the covariance matrix if its size would exceed ``matrix_bytes``.
    """
    if components < 1:
        raise ValueError(f"Whitening needs at least one component, not {components}.")
    distinct_vectors = _distinct_vectors(df, column)
    n, dimension = max(
        (
            (n, size)
            for size, n in distinct_vectors.groupBy(F.size("vector")).count().collect()
        ),
        default=(0, 0),
    )
    if 8 * dimension**2 > matrix_bytes:
        raise MemoryError(
            f"The covariance of {dimension} dimensions needs matrix_bytes of {8 * dimension**2}."
        )
    vectors = distinct_vectors.filter(F.size("vector") == dimension)
    return _decompose(vectors, compute_moments(vectors, n, dimension), components)


def extend_whitening(
    model: Whitening,
    df: DataFrame,
    column: str = "embedding",
    components: int = NUM_COMPONENTS,
) -> Whitening:
    """Incrementally refit ``model`` with the distinct vectors in ``column``, without rereading earlier data.

    The model does not track individual vectors, so previously seen ones are counted again. Vectors it cannot whiten
    are ignored, and empty input leaves its moments unchanged. A model fitted on no vectors is refitted from scratch.
    """
    if model.moments.n == 0:
        return fit_whitening(df, column, components)
    dimension = len(model.moments.sums)
    new_vectors = _distinct_vectors(df.filter(F.size(column) == dimension), column)
    return _decompose(
        None,
        model.moments + compute_moments(new_vectors, new_vectors.count(), dimension),
        components,
    )


def whiten_vector(vector: Column, model: Whitening) -> Column:
    """Centre a vector and project it onto unit-variance components. Return null for vectors a fit would exclude."""
    n = model.moments.n
    sums = model.moments.sums
    n_components = len(model.variances)
    broadcast_projection = SparkSession.active().sparkContext.broadcast(
        model.axes / np.sqrt(model.variances)
    )

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        valid_mask = (
            pc.equal(vectors.value_lengths(), len(sums) or -1)
            .fill_null(False)
            .to_numpy(False)
        )
        matrix = _as_matrix(vectors.filter(valid_mask), len(sums))
        finite_mask = (np.abs(matrix) <= _MAX_ABS_VALUE).all(axis=1)
        valid_mask[valid_mask] = finite_mask
        offsets = n_components * np.append(0, np.cumsum(valid_mask)).astype(np.int32)
        values = _centre_rows(matrix[finite_mask], n, sums) @ broadcast_projection.value
        return pa.ListArray.from_arrays(
            offsets, values.ravel(), mask=pa.array(~valid_mask)
        )

    # Mark the UDF as nondeterministic so that pushing down a filter on its result does not evaluate it twice.
    return project.asNondeterministic()(vector.cast("array<double>"))


def with_whitened(
    df: DataFrame, model: Whitening, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column without a shuffle. Duplicate rows are preserved, and empty input yields empty output.

    The value is null if the vector is null, empty, non-finite or has the wrong dimension. An existing ``whitened``
    column is replaced.
    """
    return df.withColumn("whitened", whiten_vector(col(column), model))


def identity_error(model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened training vectors' covariance and the identity."""
    if model.vectors is None:
        raise ValueError(
            "This model has no vectors to measure. Give some to whitening_store.drift."
        )
    n_components = len(model.variances)
    whitened_moments = compute_moments(
        model.vectors.select(whiten_vector(col("vector"), model).alias("vector")),
        model.moments.n,
        n_components,
    )
    return float(
        np.abs(whitened_moments.covariance - np.eye(n_components)).max(initial=0)
    )
