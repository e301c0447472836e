"""Jobs for train/test splitting, fold assignment, shuffling and class balancing of the model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.columns import LABEL, MATCH_KEY, PREDICTORS
from matchform.operators import sampling
from matchform.operators.features import labelled_fixtures, labelled_sides
from matchform.operators.sampling import (
    CUTOFF_ROUND,
    CUTOFF_SEASON,
    EXPERIMENT_SEED,
    DEFAULT_FOLDS,
    SEARCH_SEED,
    TEST_FRACTION,
)
from matchform.plans.inputs import load_clean_seasons, load_model_table
from matchform.runtime import materialize
from matchform.sources.tables import OutputFolder

_TRAINING_COLUMNS = [*MATCH_KEY, *PREDICTORS, LABEL]


def _load_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_seasons(spark, data_dir).map(labelled_fixtures).rows()


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins and non-wins in the model table and identify the majority class."""
    return sampling.class_distribution(_load_fixtures(spark, data_dir))


def time_split(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CUTOFF_SEASON,
    round_no: int = CUTOFF_ROUND,
) -> DataFrame:
    """Split the model table at a round's first match date. Fixtures on the cutoff date belong to neither subset."""
    sides = materialize(load_clean_seasons(spark, data_dir).map(labelled_sides).rows())
    return sampling.with_time_split(
        sides.filter("is_model_row").select(*MATCH_KEY, LABEL), sides, season, round_no
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEARCH_SEED,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Randomly split the model table into exactly sized train and test sets, stratified by class."""
    return sampling.with_stratified_subset(
        materialize(_load_fixtures(spark, data_dir)), seed, test_share
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = EXPERIMENT_SEED,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Randomly split the model table into exactly sized train and test sets, without stratification."""
    return sampling.with_random_subset(
        materialize(_load_fixtures(spark, data_dir)), seed, test_share
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEARCH_SEED,
    folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Assign model table rows to shuffled, stratified cross-validation folds."""
    return sampling.with_fold(materialize(_load_fixtures(spark, data_dir)), seed, folds)


def shuffle_rows(
    spark: SparkSession, data_dir: str, *, seed: int = SEARCH_SEED
) -> DataFrame:
    """Assign model table rows a dense index in reproducible random order."""
    return sampling.with_random_index(_load_fixtures(spark, data_dir), seed)


def downsample_majority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_path: str | None = None,
    seed: int = SEARCH_SEED,
) -> DataFrame:
    """Balance the classes by downsampling the majority class. Writes the retained rows to ``downsampled``."""
    flagged = sampling.with_kept_flag(
        load_model_table(spark, data_dir, features_path, columns=_TRAINING_COLUMNS),
        seed,
    )
    OutputFolder(spark, output_dir).write(
        "downsampled", flagged.filter("kept").select(_TRAINING_COLUMNS)
    )
    return flagged.select(*MATCH_KEY, LABEL, "kept")


def upsample_minority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_path: str | None = None,
    seed: int = SEARCH_SEED,
) -> DataFrame:
    """Balance the classes by resampling the minority class with replacement. Writes the result to ``upsampled``."""
    model_table = load_model_table(
        spark, data_dir, features_path, columns=_TRAINING_COLUMNS
    )
    with_copy_counts = sampling.with_copies(model_table, seed)
    OutputFolder(spark, output_dir).write(
        "upsampled", sampling.explode_copies(with_copy_counts)
    )
    return with_copy_counts.select(*MATCH_KEY, LABEL, "copies")
