"""Data quality jobs for the match log and the model table."""

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import audits
from matchform.plans.inputs import load_clean_log, load_features
from matchform.sources.tables import read_table


def round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw log rows per round label, most frequent first, to detect rounds with missing matches."""
    return audits.count_rounds(read_table(spark, data_dir, "match_log"))


def name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that appear only as a team or only as an opponent, and flag whether an alias resolves them."""
    return audits.find_one_sided_names(
        read_table(spark, data_dir, "match_log"),
        read_table(spark, data_dir, "team_aliases"),
    )


def suggest_missing_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing aliases from how each team is spelled in its opponent's row for the same fixture."""
    return audits.suggest_aliases(load_clean_log(spark, data_dir, ["opponent"]))


def mirror_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixtures whose pair of rows is incomplete or inconsistent."""
    return audits.find_mirror_mismatches(
        load_clean_log(
            spark, data_dir, ["opponent", "venue", "gf", "ga", "match_result"]
        )
    )


def missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing match measures per league season."""
    return audits.count_missing_measures(read_table(spark, data_dir, "match_log"))


def approx_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of teams, opponents and team matches per season of the raw log."""
    return audits.estimate_coverage(read_table(spark, data_dir, "match_log"))


def feature_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the feature job, per league season."""
    return audits.count_rows_by_stage(
        read_table(spark, data_dir, "match_log"), load_features(spark, data_dir)
    )


def predictor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's quantiles for wins and for non-wins."""
    return audits.class_quantiles(load_features(spark, data_dir).model_table)
