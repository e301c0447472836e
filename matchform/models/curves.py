"""Validation curves of accuracy against ensemble size, used to choose the number of trees.

Training and scoring costs are linear in the number of trees. Forest accuracy plateaus and boosting eventually
overfits, so the curve shows which range of sizes is worth searching.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from matchform.columns import LABEL, MATCH_KEY, PREDICTORS
from matchform.functions.numbers import round_score
from matchform.models.estimators import FIXED_BOOSTER, FIXED_FOREST, TreeParams
from matchform.models.search import cross_validate
from matchform.operators.leaderboard import candidate_scores
from matchform.operators.sampling import DEFAULT_FOLDS, SEARCH_SEED, with_fold
from matchform.runtime import materialize

ENSEMBLES = {"forest": FIXED_FOREST, "boosting": FIXED_BOOSTER}
ENSEMBLE_SIZES = (1, 2, 5, 10, 20, 50, 100)


def with_one_standard_error_flag(curves_df: DataFrame) -> DataFrame:
    """Add ``enough``: true for each ensemble's smallest size within one standard error of its best validation score.

    Cross-validation cannot distinguish that size from the best one. Sizes with a null score are never flagged.
    """
    ensemble_window = Window.partitionBy("ensemble")
    score = col("mean_test_score")
    standard_error = try_divide("std_test_score", sqrt(col("n_folds") - 1))
    ranking_key = struct(round_score(score), -col("n_estimators"))
    threshold = max_by(score - standard_error, ranking_key).over(ensemble_window)
    flagged_df = curves_df.withColumn(
        "enough", round_score(score) >= round_score(threshold)
    )
    min_size = F.min(when(col("enough"), col("n_estimators"))).over(ensemble_window)
    return flagged_df.withColumn("enough", col("n_estimators").eqNullSafe(min_size))


def compute_size_curves(
    df: DataFrame,
    ensembles: Mapping[str, TreeParams] = ENSEMBLES,
    sizes: Sequence[int] = ENSEMBLE_SIZES,
    n_folds: int = DEFAULT_FOLDS,
    seed: int = SEARCH_SEED,
    log_path: str | None = None,
) -> DataFrame:
    """Cross-validate each named ensemble at every size on all of ``df``, resuming from the fit log at ``log_path``.

    Smaller ensembles are prefixes of the largest, so a full curve needs one fit per fold and evaluates each tree
    once. Returns an empty DataFrame if there are too few rows to populate the folds.
    """
    if not sizes or min(sizes) < 1:
        raise ValueError(f"A curve needs sizes of at least one tree, not {sizes}.")
    grid = list(product(ensembles, sorted(set(sizes))))
    candidates = [replace(ensembles[name], n_estimators=size) for name, size in grid]
    folds_df = materialize(
        with_fold(df.select(*MATCH_KEY, *PREDICTORS, LABEL), seed, n_folds)
    )
    scores_df = candidate_scores(
        cross_validate(folds_df, candidates, n_folds, seed, log_path), n_folds
    )
    curves_df = scores_df.filter(isnotnull("mean_test_score")).select(
        get(lit([name for name, _ in grid]), "candidate").alias("ensemble"),
        *[
            "params.n_estimators",
            "n_folds",
            "mean_train_score",
            "mean_test_score",
            "std_test_score",
        ],
    )
    return with_one_standard_error_flag(curves_df)
