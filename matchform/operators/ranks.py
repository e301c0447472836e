"""Team rankings within a league season and previous-season rank lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, isnull, lit, when

from matchform.columns import LEAGUE_SEASON, TEAM_SEASON
from matchform.functions.outcomes import PROMOTED
from matchform.operators.keyed import lookup_join
from matchform.operators.ordering import with_row_number


def _previous_season_rank(rank_col: str, league_col: str) -> Column:
    """Return the previous season's rank. Uses a range frame so that a team that skipped a season counts as promoted."""
    previous_season_window = (
        Window.partitionBy(league_col, "team")
        .orderBy(col("season").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return coalesce(F.min(rank_col).over(previous_season_window), lit(PROMOTED))


def with_last_rank(
    ranked: DataFrame,
    prior_ranks: DataFrame,
    rank_col: str,
    league_col: str = "comp",
    seasons: DataFrame | None = None,
) -> DataFrame:
    """Add ``last_rank``, each team's best ``rank_col`` in its league exactly one season earlier.

    For a league's first season (the earliest in ``seasons`` if given, otherwise in ``ranked``), the rank comes from
    ``prior_ranks`` and ``lacks_prior_rank`` flags teams missing from it. Missing ranks default to ``PROMOTED``.
    """
    row_id = [league_col, "season", "team"]
    first_seasons = (
        (ranked if seasons is None else seasons)
        .groupBy(league_col)
        .agg(F.min("season").alias("_first_season"))
    )
    rows = ranked.withColumn("last_rank", _previous_season_rank(rank_col, league_col))
    rows = lookup_join(
        lookup_join(rows, first_seasons, [league_col], row_id),
        prior_ranks,
        ["team"],
        row_id,
    )
    is_first_season = col("season") == col("_first_season")
    last_rank = when(is_first_season, coalesce("prior_rank", lit(PROMOTED))).otherwise(
        col("last_rank")
    )
    lacks_prior_rank = is_first_season & isnull("prior_rank")
    return rows.select(
        *ranked.columns,
        last_rank.alias("last_rank"),
        lacks_prior_rank.alias("lacks_prior_rank"),
    )


def alphabetical_ranks(teams: DataFrame, prior_ranks: DataFrame) -> DataFrame:
    """Rank the distinct teams of each league season alphabetically as ``season_rank``, and add ``last_rank``."""
    return with_last_rank(
        with_row_number(teams, LEAGUE_SEASON, ["team"], "season_rank"),
        prior_ranks,
        "season_rank",
    )


def teams_without_prior_rank(ranks: DataFrame) -> DataFrame:
    """Return first-season teams that are treated as promoted only because their prior rank is missing."""
    return ranks.filter("lacks_prior_rank").select(*TEAM_SEASON)


def league_standings(clean: DataFrame) -> DataFrame:
    """Compute each team's totals and ``table_rank``, ordered by points, goal difference, goals scored, then name."""
    result = col("match_result")
    has_result = result.isin("W", "D", "L")

    def sum_goals(column: str) -> Column:
        return coalesce(F.sum(when(has_result, col(column))), lit(0))

    totals = clean.groupBy(*TEAM_SEASON).agg(
        count_if(has_result).alias("played"),
        F.sum(when(result == "W", 3).when(result == "D", 1).otherwise(0)).alias(
            "points"
        ),
        sum_goals("gf").alias("goals_for"),
        sum_goals("ga").alias("goals_against"),
    )
    order = [
        desc("points"),
        (col("goals_for") - col("goals_against")).desc(),
        desc("goals_for"),
        "team",
    ]
    return with_row_number(totals, LEAGUE_SEASON, order, "table_rank")


def with_last_table_rank(standings: DataFrame) -> DataFrame:
    """Add each team's ``table_rank`` from exactly one season earlier, defaulting to ``PROMOTED``."""
    return standings.withColumn(
        "last_table_rank", _previous_season_rank("table_rank", "comp")
    )
