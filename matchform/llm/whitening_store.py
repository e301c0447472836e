"""Persistence for whitening models, so that new vectors are projected into the same space as those already indexed.

Refitting rotates the axes, which requires whitening all stored vectors again. ``measure_drift`` shows when a refit is
needed, and ``extend_whitening`` then refits using only the saved moments and the new vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchform.llm.corpus import stage
from matchform.llm.whitening import Moments, Whitening, compute_moments, whiten_vector
from matchform.runtime import create_small_df
from matchform.sources import files

_DIMENSIONS_SCHEMA = (
    "place int, total double, covariances array<double>, loadings array<double>"
)


class Drift(NamedTuple):
    """Maximum absolute deviations from zero mean and identity covariance for ``n`` distinct whitened vectors."""

    n: int
    mean_shift: float | None
    identity_error: float | None


def save_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    """Save a model to the directory ``path``, with one row per dimension and without its training vectors.

    Overwrites any existing model. ``card.json`` is cleared first, so an interrupted save is never loaded as a model.
    """
    columns = (
        model.moments.sums.tolist(),
        model.moments.covariance.tolist(),
        model.axes.tolist(),
    )
    dimensions = create_small_df(
        spark, [(i, *row) for i, row in enumerate(zip(*columns))], _DIMENSIONS_SCHEMA
    )
    files.write_json(spark, f"{path}/card.json", None)
    dimensions.write.mode("overwrite").parquet(f"{path}/dimensions.parquet")
    files.write_json(
        spark,
        f"{path}/card.json",
        {"n": model.moments.n, "variances": model.variances.tolist()},
    )


def load_whitening(spark: SparkSession, path: str) -> Whitening | None:
    """Load a bit-exact copy of the model saved at ``path``, or return None if it is missing or incomplete."""
    metadata = files.read_json(spark, f"{path}/card.json")
    if metadata is None:
        return None
    dimensions = (
        spark.read.schema(_DIMENSIONS_SCHEMA)
        .parquet(f"{path}/dimensions.parquet")
        .toArrow()
        .sort_by("place")
    )

    def to_matrix(column: str, width: int) -> np.ndarray:
        return (
            dimensions[column]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(dimensions), width)
        )

    moments = Moments(
        metadata["n"],
        dimensions["total"].to_numpy(),
        to_matrix("covariances", len(dimensions)),
    )
    return Whitening(
        None,
        moments,
        to_matrix("loadings", len(metadata["variances"])),
        np.array(metadata["variances"]),
    )


def measure_drift(df: DataFrame, model: Whitening, column: str = "embedding") -> Drift:
    """Measure how well ``model`` whitens all distinct vectors in ``column``.

    Both metrics are near zero for the training vectors, and a few times 1 / sqrt(n) for others from the same
    distribution. Vectors that the model cannot whiten are ignored; if none remain, both metrics are None.
    """
    distinct_vectors = df.select(
        col(column).cast("array<double>").alias("vector")
    ).distinct()
    vectors = stage(
        distinct_vectors.select(
            whiten_vector(col("vector"), model).alias("vector")
        ).dropna()
    )
    n = vectors.count()
    n_components = len(model.variances)
    if n == 0:
        return Drift(0, None, None)
    whitened_moments = compute_moments(vectors, n, n_components)
    deviations = whitened_moments.sums / n, whitened_moments.covariance - np.eye(
        n_components
    )
    return Drift(
        n, *[float(np.abs(deviation).max(initial=0)) for deviation in deviations]
    )
