"""Input loaders shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchform.columns import CLEAN_LOG_COLUMNS, MODEL_TABLE_COLUMNS
from matchform.functions.outcomes import is_played
from matchform.operators.cleaning import clean_log, clean_seasons
from matchform.operators.features import MODEL_SOURCE_COLUMNS, Features, build_features
from matchform.operators.requests import INDEX_COLUMNS, build_fixture_index
from matchform.operators.seasons import SeasonPartitions
from matchform.runtime import materialize
from matchform.sources.tables import read_table


def load_clean_log(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_LOG_COLUMNS
) -> DataFrame:
    """Return the key and the given ``columns`` of the cleaned ``match_log``, without materializing the result."""
    log, aliases = (
        read_table(spark, data_dir, name) for name in ("match_log", "team_aliases")
    )
    return clean_log(log, aliases, columns=columns)


def load_clean_seasons(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_LOG_COLUMNS
) -> SeasonPartitions:
    """Like ``load_clean_log``, but partitioned by league season for jobs with further per-season transformations."""
    log, aliases = (
        read_table(spark, data_dir, name) for name in ("match_log", "team_aliases")
    )
    return clean_seasons(log, aliases, columns=columns)


def load_features(spark: SparkSession, data_dir: str) -> Features:
    """Build features from the cleaned ``match_log``."""
    seasons = load_clean_seasons(spark, data_dir, MODEL_SOURCE_COLUMNS)
    return build_features(seasons, read_table(spark, data_dir, "prior_ranks"))


def filter_fixtures(model_table: DataFrame, played_only: bool) -> DataFrame:
    """If ``played_only`` is set, drop fixtures without a result, which would otherwise count as non-wins."""
    return model_table.filter(is_played()) if played_only else model_table


def load_model_table(
    spark: SparkSession,
    data_dir: str,
    features_path: str | None = None,
    played_only: bool = False,
    columns: Sequence[str] = MODEL_TABLE_COLUMNS,
) -> DataFrame:
    """Read the model table from ``features_path``, or build it from the log and materialize it.

    The result is cheap to scan repeatedly. Only the given ``columns`` are joined to the ranks and materialized.
    """
    if features_path:
        model_table = read_table(spark, data_dir, "match_features", features_path)
        return filter_fixtures(model_table, played_only).select(*columns)
    return materialize(
        filter_fixtures(load_features(spark, data_dir).model_table, played_only).select(
            *columns
        )
    )


def load_fixture_index(
    spark: SparkSession,
    data_dir: str,
    features_path: str | None = None,
    columns: Sequence[str] = INDEX_COLUMNS,
) -> DataFrame:
    """Build the fixture index for request lookups, as a snapshot unaffected by later changes to ``features_path``."""
    return build_fixture_index(
        load_model_table(spark, data_dir, features_path, columns=columns), columns
    )
