"""Jobs that evaluate recorded training runs from their test rows (``holdout_log``) and fits (``fold_scores``)."""

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import leaderboard, metrics
from matchform.operators.sampling import DEFAULT_CANDIDATES, DEFAULT_FOLDS
from matchform.runtime import materialize
from matchform.sources.tables import OutputFolder, read_table

_RUN_KEY = ["run_id"]


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        read_table(spark, data_dir, "holdout_log"), _RUN_KEY
    )


def _load_candidate_scores(spark: SparkSession, data_dir: str, folds: int) -> DataFrame:
    return leaderboard.candidate_scores(
        read_table(spark, data_dir, "fold_scores"), folds
    )


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and win precision for each run."""
    return metrics.summary_metrics(_load_confusion_counts(spark, data_dir), _RUN_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return metrics.confusion_cells(_load_confusion_counts(spark, data_dir), _RUN_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages, for each run."""
    return metrics.class_report(_load_confusion_counts(spark, data_dir), _RUN_KEY)


def early_season_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each recipe's accuracy drop in a season's first five rounds, where form features have little history."""
    return metrics.accuracy_by_stage(
        read_table(spark, data_dir, "holdout_log"), ["recipe"]
    )


def cv_summary(
    spark: SparkSession, data_dir: str, *, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return the cross-validation scores and rank of each candidate in each hyperparameter search."""
    return leaderboard.with_test_rank(
        materialize(_load_candidate_scores(spark, data_dir, folds).drop("params"))
    )


def top_candidates(
    spark: SparkSession, data_dir: str, *, folds: int = DEFAULT_FOLDS, limit: int = 5
) -> DataFrame:
    """Return the top candidates per search, with their parameters and training scores to help detect overfitting."""
    return leaderboard.best_candidates(
        _load_candidate_scores(spark, data_dir, folds), limit
    )


def best_run_per_league(
    spark: SparkSession, data_dir: str, *, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return each league's most accurate run, with the cross-validation score of its best candidate."""
    return leaderboard.best_runs(
        read_table(spark, data_dir, "holdout_log"),
        _load_candidate_scores(spark, data_dir, folds),
    )


def pending_search_fits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fits_path: str | None = None,
    candidates: int = DEFAULT_CANDIDATES,
    folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Find the remaining fits of each interrupted or partially failed search and write them to ``pending_fits``.

    Recorded fits are read from ``fold_scores``, or from a tuning job's ``finished_fits`` at ``fits_path``.
    """
    pending = leaderboard.pending_fits(
        read_table(spark, data_dir, "fold_scores", fits_path), candidates, folds
    )
    return OutputFolder(spark, output_dir).write("pending_fits", pending)
