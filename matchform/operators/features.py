"""Pre-match features: each side's form, unbeaten streak and previous-season rank, relative to its opponent's."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from matchform.columns import (
    LABEL,
    LEAGUE_SEASON,
    MATCH_KEY,
    MATCH_STAT_COLUMNS,
    MODEL_TABLE_COLUMNS,
    REQUIRED_DIFF_COLUMNS,
)
from matchform.functions.numbers import all_not_null, round_hundredths
from matchform.functions.outcomes import is_home, promoted_matchup, win_label
from matchform.operators.cleaning import distinct_team_seasons
from matchform.operators.form import FORM_COLUMNS, with_form, with_form_and_streak
from matchform.operators.ordering import with_category_code
from matchform.operators.pairing import (
    filter_mirrored_rows,
    with_mirror,
    with_named_flag,
    with_named_flag_by_day,
)
from matchform.operators.ranks import alphabetical_ranks
from matchform.operators.seasons import SeasonPartitions, partition_by_season
from matchform.runtime import materialize

DIFF_COLUMNS = [f"{stat}_diff" for stat in MATCH_STAT_COLUMNS]

# Match stats whose differences are rounded to two decimals.
ROUNDED_MEASURES = ("sh", "xg", "xga")

# Non-key columns of the clean log needed to build the model table.
MODEL_SOURCE_COLUMNS = [
    "opponent",
    "round_no",
    "venue",
    "match_result",
    "gf",
    "ga",
    "xg",
    "xga",
    "poss",
    "sh",
    "sot",
]

# Model table columns that depend only on the row's own league season.
_SEASON_LOCAL_COLUMNS = [
    name
    for name in MODEL_TABLE_COLUMNS
    if name not in ("rank_diff", "promoted_matchup")
]


def _form_diff_columns(form_columns: Sequence[str] = FORM_COLUMNS) -> dict[str, Column]:
    def compute_diff(stat: str, form: str) -> Column:
        value = col(form) - col("mirror")[form]
        return round_hundredths(value) if stat in ROUNDED_MEASURES else value

    column_names = zip(DIFF_COLUMNS, MATCH_STAT_COLUMNS, FORM_COLUMNS)
    return {
        name: compute_diff(stat, form)
        for name, stat, form in column_names
        if form in form_columns
    }


def with_form_differences(clean: DataFrame) -> DataFrame:
    """Return mirrored rows with team minus opponent form. Rows without a mirror still count toward later form."""
    return (
        with_mirror(with_form(clean), FORM_COLUMNS)
        .filter(isnotnull("mirror"))
        .withColumns(_form_diff_columns())
    )


def _with_side_differences(flagged: DataFrame) -> DataFrame:
    """Add the label and differences. Form uses all rows, streaks only those whose team is listed as an opponent that day."""
    sides = with_form_and_streak(flagged, counts=col("named"))
    form_columns = [form for form in FORM_COLUMNS if form in sides.columns]
    derived_columns = {
        "mirrored": isnotnull("mirror"),
        **_form_diff_columns(form_columns),
        "opp_streak": col("mirror.streak"),
        "unbeaten_streak_diff": col("streak") - col("mirror.streak"),
        LABEL: win_label(),
    }
    return (
        with_mirror(sides, [*form_columns, "streak"])
        .withColumns(derived_columns)
        .drop("mirror", *FORM_COLUMNS, *MATCH_STAT_COLUMNS)
    )


def build_side_features(clean: DataFrame) -> DataFrame:
    """Return every clean row with its label and, if it is ``mirrored``, its form and streak differences."""
    return _with_side_differences(with_named_flag(clean)).select(
        *_SEASON_LOCAL_COLUMNS, "mirrored"
    )


def _with_differences_by_season(
    clean: DataFrame | SeasonPartitions,
) -> SeasonPartitions:
    return (
        partition_by_season(clean)
        .map(with_named_flag_by_day, if_large=with_named_flag)
        .map(_with_side_differences)
    )


def build_season_features(
    clean: DataFrame | SeasonPartitions, extra_columns: Sequence[str] = ()
) -> SeasonPartitions:
    """Return the ``build_side_features`` rows plus ``extra_columns``, with one shuffle for all normal-sized seasons."""
    return _with_differences_by_season(clean).map(
        lambda sides: sides.select(*_SEASON_LOCAL_COLUMNS, "mirrored", *extra_columns)
    )


def get_teams_to_rank(sides: DataFrame) -> DataFrame:
    """Return the teams to rank in each league season: those with at least one mirrored fixture."""
    return distinct_team_seasons(sides.filter("mirrored"))


def get_paired_teams(clean: SeasonPartitions) -> DataFrame:
    """Return the same teams as ``get_teams_to_rank`` from season partitions, using only names and dates.

    Ranks computed up front can be joined in the shuffle that pairs each fixture's sides, avoiding a wider shuffle.
    """
    return clean.map(
        lambda df: distinct_team_seasons(
            filter_mirrored_rows(df.select(*MATCH_KEY, "opponent"))
        )
    ).rows()


def with_rank_features(
    sides: DataFrame | SeasonPartitions, ranks: DataFrame
) -> DataFrame:
    """Add both sides' previous-season ranks, their difference, and which side is newly promoted."""
    seasons = partition_by_season(sides)
    for side, name in (("team", "last_rank"), ("opponent", "opp_last_rank")):
        side_ranks = ranks.select(
            *LEAGUE_SEASON, col("team").alias(side), col("last_rank").alias(name)
        )
        seasons = seasons.left_join(side_ranks, side)
    ranked = seasons.rows()
    team_rank = col("last_rank")
    opp_rank = col("opp_last_rank")
    return ranked.withColumns(
        {
            "rank_diff": team_rank - opp_rank,
            "promoted_matchup": promoted_matchup(team_rank, opp_rank),
        }
    )


def is_model_row() -> Column:
    """Return the model table filter: home rows whose required differences are all non-null."""
    return is_home() & all_not_null(REQUIRED_DIFF_COLUMNS)


def select_model_rows(
    sides: DataFrame | SeasonPartitions, ranks: DataFrame
) -> DataFrame:
    """Build the model table from side features and ranks."""
    condition = is_model_row()
    fixtures = (
        sides.map(lambda df: df.filter(condition))
        if isinstance(sides, SeasonPartitions)
        else sides.filter(condition)
    )
    return with_rank_features(fixtures, ranks).select(MODEL_TABLE_COLUMNS)


@dataclass(frozen=True)
class Features:
    """The model table and the two materialized intermediate results that other jobs use."""

    sides: DataFrame
    ranks: DataFrame
    model_table: DataFrame


def build_features(
    clean: DataFrame | SeasonPartitions,
    prior_ranks: DataFrame,
    extra_columns: Sequence[str] = (),
) -> Features:
    """Build the model table in a single pass over the clean log.

    Only teams with a mirrored fixture are ranked, so side features are materialized once and reused for both the
    ranks and the table. They also include ``extra_columns`` from the clean log. The required differences are
    stored only for rows that enter the table.
    """
    differences = {
        name: when(is_model_row(), col(name)) for name in REQUIRED_DIFF_COLUMNS
    }
    sides = materialize(
        build_season_features(clean, extra_columns).rows().withColumns(differences)
    )
    ranks = materialize(alphabetical_ranks(get_teams_to_rank(sides), prior_ranks))
    return Features(sides, ranks, select_model_rows(sides, ranks))


def _distinct_category_values(clean: DataFrame | SeasonPartitions) -> DataFrame:
    """Return distinct ``mirrored`` teams, opponents of ``named`` teams, and venues per league season (a few rows per team)."""

    def extract_categories(flagged: DataFrame) -> DataFrame:
        team_expr = "struct(if(mirror IS NULL, NULL, team) AS team, string(NULL) AS opponent, venue)"
        opp_expr = "struct(string(NULL) AS team, if(named, opponent, NULL) AS opponent, string(NULL) AS venue)"
        return (
            with_mirror(flagged, ["named"])
            .selectExpr(*LEAGUE_SEASON, f"inline(array({team_expr}, {opp_expr}))")
            .distinct()
        )

    return (
        partition_by_season(clean)
        .map(with_named_flag_by_day, if_large=with_named_flag)
        .map(extract_categories)
        .rows()
    )


def build_wide_features(
    clean: DataFrame | SeasonPartitions,
    prior_ranks: DataFrame,
    pairings: DataFrame | SeasonPartitions | None = None,
) -> DataFrame:
    """Build all features for both sides of every fixture, including category codes and calendar columns no model uses.

    Ranks and codes are computed first so they can be joined to the wide rows in the shuffle that pairs the sides.
    That first pass reads ``pairings``, if given: a projection of the same rows to their key, opponent and venue.
    """
    categories = materialize(
        _distinct_category_values(clean if pairings is None else pairings)
    )
    teams = materialize(distinct_team_seasons(categories.filter(isnotnull("team"))))
    # The opponent of a mirrored row also has a mirrored row, so encode it once per season rather than per match.
    opponents = teams.withColumnRenamed("team", "opponent")
    codes = with_category_code(
        opponents, "opponent", "opp_code", opponents.columns, among=categories
    )
    encoded = (
        _with_differences_by_season(clean)
        .map(lambda sides: sides.filter("mirrored"))
        .left_join(codes, "opponent")
    )
    ranked = with_rank_features(
        encoded, materialize(alphabetical_ranks(teams, prior_ranks))
    )
    wide = with_category_code(
        ranked, "venue", "venue_code", MATCH_KEY, among=categories
    )
    return wide.select(
        *MATCH_KEY,
        *[
            "opponent",
            "venue",
            "round_no",
            "kickoff_hour",
            "day_code",
            "venue_code",
            "opp_code",
        ],
        *DIFF_COLUMNS,
        *["streak", "opp_streak", "unbeaten_streak_diff"],
        *["last_rank", "opp_last_rank", "rank_diff", "promoted_matchup"],
        LABEL,
    )


def labelled_sides(clean: DataFrame) -> DataFrame:
    """Return each mirrored row's round, label and ``is_model_row`` flag, without computing ranks or streaks."""
    sides = with_form_differences(clean)
    return sides.select(
        *MATCH_KEY,
        "round_no",
        win_label().alias(LABEL),
        is_model_row().alias("is_model_row"),
    )


def labelled_fixtures(clean: DataFrame) -> DataFrame:
    """Return the keys and labels of the model table, without its predictors."""
    return labelled_sides(clean).filter("is_model_row").select(*MATCH_KEY, LABEL)
